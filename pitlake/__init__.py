"""Apache Spark pipeline that loads motor-racing results from JSON into a star schema and builds reports."""

__version__ = "0.2.0"
