"""Weather history, forecasts and weather markets for many stations at once, on Apache Spark."""

__version__ = "0.1.0"
