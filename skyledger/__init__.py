"""Skyledger maintains a versioned history of weather forecasts on Spark and builds reports from it."""

__version__ = "0.1.0"
