"""Payments analytics on Spark: revenue, channel, churn and risk reports over
merchants and their transactions, with validated loading, generation,
maintenance and streaming jobs for those tables."""

__version__ = "0.1.0"
