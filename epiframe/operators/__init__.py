"""DataFrame operators: key checks, dimensions, validation and time series."""
