"""Next-close forecasting for market price series on Apache Spark."""

__version__ = "0.1.0"
