"""Hospital stay cohorts and length-of-stay forecasts on Apache Spark."""

__version__ = "0.1.0"
