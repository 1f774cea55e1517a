"""Hotel guest churn analytics on Spark: feature snapshots, labels, statistics, models and scores."""

__version__ = "0.1.0"
