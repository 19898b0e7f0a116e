"""Models fitted to counts and readings: forecasts, station clusters and fault detection."""
