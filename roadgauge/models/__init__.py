"""Models trained on traffic counts: site types, indexes, predictions and forecasts."""
