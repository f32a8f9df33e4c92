"""Card-fraud analytics on Apache Spark: profile, train, score, monitor and retrain."""

__version__ = "0.1.0"
