"""DataFrame transformations for features, labels, statistics and metrics."""
