"""DataFrame building blocks for time series, graphs, splits and metrics."""
