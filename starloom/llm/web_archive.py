"""Archive web pages as WARC with payload deduplication, and list an archive's contents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from starloom.llm.corpus import store, materialize_with_stats
from starloom.llm.warc_source import read_warc, write_warc
from starloom.operators.joins import lookup_join

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base32hex alphabet produced by Spark's conv(), and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row (page_id, url, html), with the id in a Page-Id header.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id (nulls last) becomes a response record and the others become revisit records. Null html is
    written as an empty payload, and a null url omits the header. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces an empty directory.
    """
    hashed = (
        pages.selectExpr(
            "page_id", "url AS target_uri", "binary(nvl(html, '')) AS payload"
        )
        .withColumn("sha1", sha1("payload"))
        .withColumn("name", md5(to_json(struct("page_id", "target_uri", "sha1"))))
    )
    originals = (
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            expr("min(struct(page_id IS NULL, page_id, name)) AS first"),
            expr("count(*) n"),
        )
        .where("n > 1")
        .selectExpr("sha1", "first.name AS original")
    )
    joined = lookup_join(
        hashed, materialize_with_stats(originals), ["sha1"], "left", keys_from=hashed
    )
    is_revisit = col("original") != col("name")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("name").alias("record_id"),
        lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        "page_id",
        concat(lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(is_revisit, IDENTICAL_PAYLOAD).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEAD), length("payload")).alias("http_head"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, path)


def list_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url) per record.

    Size and digest are computed from the stored payload. A revisit takes them from the response it
    refers to, and they are null if that response is not found under ``path``.
    """

    def read_records(record_type: str, extra_columns: str) -> DataFrame:
        schema = (
            f"record_type string, page_id bigint, target_uri string, {extra_columns}"
        )
        return read_warc(spark, path, schema, where=col("record_type") == record_type)

    responses = store(
        read_records("response", "record_id string, payload binary")
        .withColumns(
            {"payload_bytes": length("payload").cast("long"), "sha1": sha1("payload")}
        )
        .withColumn("payload_digest", _hex_to_base32("sha1"))
        .drop("payload", "sha1")
    )
    revisits = read_records("revisit", "refers_to string")
    revisits = store(revisits.withColumnRenamed("refers_to", "record_id"))
    originals = (
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .selectExpr(
            "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
        )
        .distinct()
    )
    resolved = lookup_join(
        revisits, originals, ["record_id"], "left", keys_from=revisits
    )
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri AS url",
    )


def _record_id(md5_column: str) -> Column:
    """Format an MD5 digest as a name-based UUID, so record ids are stable across task retries."""
    return regexp_replace(
        md5_column, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_column: str) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    parts = [
        conv(substring(sha1_column, start, 10), 16, 32) for start in range(1, 40, 10)
    ]
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)
