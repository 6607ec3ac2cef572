"""Weather statistics, and the effect of weather on traffic."""
