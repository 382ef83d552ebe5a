"""Streaming jobs that process and monitor crawled pages as they arrive."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    window,
)

from starloom.functions.columns import quoted
from starloom.functions.times import time_bucket, seconds_between
from starloom.operators.copies import deduplicate_stream
from starloom.operators.extraction import Items, Text, extract_fields
from starloom.operators.joins import lookup_join
from starloom.plans.crawl.listings import PAGE_KEY, HAS_DETAILS_EXPR
from starloom.plans.crawl.rules import read_field_rules
from starloom.register.fields import DOCTORS, FIELDS
from starloom.session import shuffle_partitions
from starloom.sources.tables import read_stream, repartition_if_small
from starloom.storage import files
from starloom.storage.scratch import measure, create_scratch_folder, materialize
from starloom.streaming.runner import (
    LiveTable,
    LiveTables,
    append_to_table,
    compute_upserts,
)

DIGEST_FIELDS = ("facility_code", "facility_name", DOCTORS)
SESSION_GAP_MINUTES = 10
JOIN_WINDOW_MINUTES = 15
MIN_SALT_BUCKETS = 8

WINDOW_COUNTS = LiveTable(
    "window_counts",
    "window_start timestamp_ntz, search_id bigint, captures bigint, failed bigint",
    key=("window_start", "search_id"),
)
CAPTURE_TIMES = LiveTable(
    "capture_times",
    "search_id bigint, page_no int, slot_no int, captured_at timestamp_ntz",
)
SESSIONS = LiveTable(
    "sessions",
    "search_id bigint, first_at timestamp_ntz, last_at timestamp_ntz,"
    " captures bigint, slots bigint",
    key=("search_id", "first_at"),
)


def stream_page_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each capture's 56 extracted fields to a table once; return a summary per record."""
    rules = read_field_rules(spark, data_dir)
    extractors = [
        (Items if rule.is_list else Text)(rule.field_name, rule.element)
        for rule in rules
    ]
    extracted_fields = {rule.field_name for rule in rules}
    found_flags = [f"int({quoted(rule.field_name)} IS NOT NULL)" for rule in rules]
    item_counts = [
        f"nvl(array_size({quoted(rule.field_name)}), 0)"
        for rule in rules
        if rule.is_list
    ]

    pages = read_stream(spark, data_dir, "detail_pages", files_per_batch)
    pages = pages.select("capture_id", "captured_at", "html")
    records = (
        extract_fields(
            repartition_if_small(pages, data_dir, "detail_pages"),
            extractors,
            "capture_id",
        )
        .dropDuplicates(["capture_id"])
        .selectExpr(
            "*",
            *[
                f"string(NULL) AS {name}"
                for name in FIELDS
                if name not in extracted_fields
            ],
            f"{' + '.join(['0', *found_flags])} AS fields_found",
            f"{' + '.join(['0', *item_counts])} AS service_items",
        )
    )
    table = append_to_table(
        records, f"{output_dir or create_scratch_folder(spark)}/page_records"
    )
    digest_exprs = [f"nullif({name}, '') AS {name}" for name in DIGEST_FIELDS]
    return table.selectExpr(
        "capture_id", "captured_at", *digest_exprs, "fields_found", "service_items"
    )


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute crawl volume and failure rate over one-hour windows sliding every 15 minutes."""
    captures = read_stream(spark, data_dir, "detail_pages", files_per_batch).selectExpr(
        "capture_id",
        "search_id",
        "captured_at",
        f"NOT {HAS_DETAILS_EXPR} AS has_failed",
    )
    counts = (
        deduplicate_stream(captures, "capture_id")
        .groupBy(window("captured_at", "1 hour", "15 minutes"), "search_id")
        .agg(count("*").alias("captures"), count_if("has_failed").alias("failed"))
        .selectExpr("window.start AS window_start", "search_id", "captures", "failed")
    )
    tables = LiveTables(
        spark,
        f"{output_dir or create_scratch_folder(spark)}/crawl_health",
        [WINDOW_COUNTS],
    )
    tables.follow(
        counts, lambda batch_df: {WINDOW_COUNTS: batch_df}, output_mode="update"
    )
    return (
        tables.read(WINDOW_COUNTS)
        .groupBy("window_start")
        .agg(
            F.sum("captures").alias("captures"),
            F.sum("failed").alias("failed"),
            count("*").alias("searches"),
        )
        .withColumn("failed_share", expr("failed / captures"))
    )


def sessionize_captures(captures: DataFrame) -> DataFrame:
    """Split each search's captures into sessions at gaps of more than ten minutes.

    Such a gap cannot fall within a ten-minute time bucket, so the window only has to sort one row
    per bucket, regardless of how many captures a search has.
    """
    bucket_key = ["search_id", "period"]
    captures = captures.withColumn(
        "period", time_bucket("captured_at", SESSION_GAP_MINUTES)
    )
    time_bounds = [
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    ]
    search_window = Window.partitionBy("search_id").orderBy("period")
    is_new_session = seconds_between("paused_at", "first_at") > SESSION_GAP_MINUTES * 60
    bucket_sessions = (
        captures.groupBy(*bucket_key)
        .agg(*time_bounds)
        .withColumn("paused_at", lag("last_at").over(search_window))
        .select(
            *bucket_key,
            count_if(is_new_session).over(search_window).alias("session_no"),
        )
    )
    return (
        lookup_join(captures, bucket_sessions, bucket_key, keys_from=captures)
        .groupBy("search_id", "session_no")
        .agg(
            *time_bounds,
            count("*").alias("captures"),
            count_distinct("page_no", "slot_no").alias("slots"),
        )
        .drop("session_no")
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each search's sessions, used to time scrapes and tell first passes from retries.

    A late capture can merge two sessions, so sessions are recomputed for every search in a
    micro-batch.
    """
    folder = f"{output_dir or create_scratch_folder(spark)}/crawl_sessions"
    tables = LiveTables(spark, folder, [CAPTURE_TIMES, SESSIONS])

    def compute_changes(batch_df: DataFrame) -> dict[LiveTable, DataFrame]:
        batch_df = materialize(batch_df)
        search_ids = measure(batch_df.select("search_id").distinct())
        sessions = sessionize_captures(
            batch_df.unionByName(tables.read(CAPTURE_TIMES, only=search_ids))
        )
        upserts = compute_upserts(
            tables.read(SESSIONS, only=search_ids), sessions, SESSIONS.key
        )
        return {CAPTURE_TIMES: batch_df, SESSIONS: upserts}

    captures = read_stream(spark, data_dir, "detail_pages", files_per_batch).drop(
        "html"
    )
    tables.follow(
        deduplicate_stream(captures, "capture_id").drop("capture_id"), compute_changes
    )
    return tables.read(SESSIONS)


def _get_salt_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the number of salt buckets per page and 15-minute time bucket.

    The count is persisted on first use because the streaming state depends on it. Fetches are
    replicated to every salt bucket, so it scales with the square root of the partition count.
    """
    if not files.list_folder(spark, f"{folder}/salts"):
        salt_count = max(MIN_SALT_BUCKETS, math.isqrt(shuffle_partitions(spark)))
        files.touch(spark, f"{folder}/salts/{salt_count}")
    return int(files.list_folder(spark, f"{folder}/salts")[0])


def stream_listing_capture_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Full outer join captures to successful fetches of their page in the preceding 15 minutes.

    The stream-stream join key is the page, a 15-minute time bucket and a salt that reduces skew
    from hot pages. A match can arrive arbitrarily late, so every row is also stored unjoined and
    is returned as unmatched only while the table contains no match for it.
    """
    fetches = read_stream(spark, data_dir, "listing_pages", files_per_batch)
    fetches = fetches.where("http_status = 200").select(
        "fetch_id", *PAGE_KEY, "fetched_at"
    )
    captures = read_stream(spark, data_dir, "detail_pages", files_per_batch)
    captures = captures.select("capture_id", *PAGE_KEY, "captured_at")

    folder = f"{output_dir or create_scratch_folder(spark)}/capture_pairs"
    salt_count = _get_salt_bucket_count(spark, folder)
    fetch_bucket = time_bucket("fetched_at", JOIN_WINDOW_MINUTES)
    salted_fetches = (
        deduplicate_stream(fetches, "fetch_id")
        .withColumn("period", explode(array(fetch_bucket, fetch_bucket + 1)))
        .withColumn("salt", expr(f"explode(sequence(0, {salt_count - 1}))"))
    )
    pairs = (
        deduplicate_stream(captures, "capture_id")
        .withColumn("period", time_bucket("captured_at", JOIN_WINDOW_MINUTES))
        .withColumn("salt", expr(f"int(pmod(xxhash64(capture_id), {salt_count}))"))
        .join(salted_fetches, [*PAGE_KEY, "period", "salt"])
        .withColumn("delay_seconds", seconds_between("fetched_at", "captured_at"))
        .where(col("delay_seconds").between(0, JOIN_WINDOW_MINUTES * 60))
        .select("fetch_id", "capture_id", *PAGE_KEY, "delay_seconds")
    )
    output_stream = pairs
    for unjoined in (fetches.drop("fetched_at"), captures.drop("captured_at")):
        output_stream = output_stream.unionByName(unjoined, allowMissingColumns=True)
    table = append_to_table(output_stream, folder)

    result = matched = table.where("delay_seconds IS NOT NULL")
    for id_column, other_id_column in (
        ("fetch_id", "capture_id"),
        ("capture_id", "fetch_id"),
    ):
        unjoined = table.where(f"{other_id_column} IS NULL").distinct()
        unmatched = unjoined.join(
            matched.select(id_column).distinct(), id_column, "left_anti"
        )
        result = result.unionByName(unmatched)
    return result
