"""Change data capture on Spark: decode MySQL binary logs, filter them by JSON rules, and deliver the rows."""

__version__ = "0.1.0"
