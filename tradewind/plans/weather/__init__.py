"""Daily, time series and geospatial reports on the stored weather data."""
