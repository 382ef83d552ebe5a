"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns, in fractional seconds."""
    return expr(f"double(CAST({end_col} - {start_col} AS decimal(20, 6)))")


def time_bucket(timestamp_col: str, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` that contains the timestamp."""
    return expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {minutes} MINUTES"
    )
