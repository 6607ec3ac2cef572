"""Traffic statistics per site and per authority."""
