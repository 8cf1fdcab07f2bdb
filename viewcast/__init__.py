"""Page-view analytics and forecasting on Spark."""

__version__ = "0.1.0"
