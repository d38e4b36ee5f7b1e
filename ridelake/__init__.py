"""Trip analytics on Spark: clean raw ride-hailing trip records, load them idempotently into a date-partitioned
fact table (in one batch or as a stream), and report on that table with composable DataFrame functions."""

__version__ = "0.1.0"
