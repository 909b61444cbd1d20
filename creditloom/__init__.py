"""Credit-risk analytics for loan portfolios on Apache Spark."""

__version__ = "0.1.0"
