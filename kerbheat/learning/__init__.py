"""Models fitted to pickups: demand centres, Gaussian mixtures, hourly profile clusters and forecasts."""
