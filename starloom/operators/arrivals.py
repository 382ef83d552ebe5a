"""Detect new or changed periods in a growing table for incremental processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MAX_PERIODS = 10_000


def landed(records: DataFrame, period: Column | str) -> dict:
    """Map each period, in sorted order, to a fingerprint of its row count and record ids.

    A job that checkpoints the fingerprints it has processed needs no watermark, so records may
    arrive arbitrarily late and out of order. Only the period column and ``record_id`` are read.
    """
    checksum_expr = expr("count(*) || '_' || sum(decimal(hash(record_id)))")
    rows = records.groupBy(period).agg(checksum_expr).limit(MAX_PERIODS + 1).collect()
    if len(rows) > MAX_PERIODS:
        raise ValueError(f"expected at most {MAX_PERIODS} different periods")
    return {value: f"{value}_{checksum}" for value, checksum in sorted(rows)}
