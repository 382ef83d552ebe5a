import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from starloom.llm import warc_records
from starloom.llm.corpus import SCHEMAS
from starloom.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from starloom.llm.web_archive import archive_pages, list_archive
from tests.llm.corpora import CONFLICTING_COLUMNS, CONFLICTING_SCHEMA, generate_text
from tests.support import assert_same_rows, get_executed_plan, create_partitioned_df

# Synthetic archive covering an older WARC version, nonstandard header casing and a folded header.
ARCHIVE = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\nNote: two\r\n"
    b"\tlines\r\nContent-Type: application/http\r\nContent-Length: 31\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n"
    b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)
TYPE, URI = ("record_type",), ("target_uri",)


def read_directly(path, filters=(), schema=SCHEMA):
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path)})
    assert list(reader.pushFilters(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.fixture(params=["made.warc", "made.warc.gz"])
def archive(request, spark, tmp_path):
    path = tmp_path / request.param
    path.write_bytes(gzip.compress(ARCHIVE) if path.suffix == ".gz" else ARCHIVE)
    return path


def test_parses_headers_and_payloads(archive):
    rows = read_directly(
        archive, schema="record_type string, note string, payload binary"
    )
    assert [tuple(row.values()) for row in rows] == [
        ("warcinfo", None, b"info"),
        ("response", "two lines", b"WARC/1.0\r\n\r\n"),
        ("resource", None, b""),
    ]


@pytest.mark.parametrize(
    "condition, types",
    [
        (api.EqualTo(TYPE, "response"), ["response"]),
        (api.In(TYPE, ("warcinfo", "resource")), ["warcinfo", "resource"]),
        (api.Not(api.In(TYPE, ("warcinfo", None))), []),
        (api.Not(api.StringStartsWith(URI, "http")), ["resource"]),
        (api.Not(api.EqualNullSafe(URI, "ftp://b.example/")), ["warcinfo", "response"]),
        (api.IsNull(URI), ["warcinfo"]),
        (api.GreaterThan(("content_length",), 4), ["response"]),
    ],
)
def test_filter_pushdown_reads_only_matching_record_blocks(
    archive, monkeypatch, condition, types
):
    types_read = []
    original_read_block = warc_records.read_block

    def spy_read_block(stream, headers):
        types_read.append(headers["record_type"])
        return original_read_block(stream, headers)

    monkeypatch.setattr(warc_records, "read_block", spy_read_block)
    for schema in (SCHEMA, "record_type string, target_uri string"):
        assert [
            row["record_type"] for row in read_directly(archive, [condition], schema)
        ] == types
        assert types_read == types


@pytest.mark.parametrize("schema", [SCHEMA, "record_type string"])
@pytest.mark.parametrize("damaged", [ARCHIVE[:56], b"no archive", b"WARC/1.1\r\n\r\n"])
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damaged, schema):
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(ValueError, match="bad.warc"):
        read_directly(tmp_path, schema=schema)


def test_pushes_down_header_filters_and_leaves_residual_filters_to_spark(
    spark, tmp_path
):
    (tmp_path / "made.warc").write_bytes(ARCHIVE)
    condition = "record_type <> 'warcinfo' AND length(payload) > 0"
    filtered_df = read_warc(spark, str(tmp_path), where=condition)
    assert_same_rows(filtered_df.select("record_type"), [("response",)])
    post_scan_plan = get_executed_plan(filtered_df).partition("BatchScan")[0]
    assert "length(payload" in post_scan_plan and "warcinfo" not in post_scan_plan


def test_filters_do_not_leak_between_scans_of_same_dataframe(spark, tmp_path):
    (tmp_path / "made.warc").write_bytes(ARCHIVE)
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.union(records_df.where("record_type = 'response'")).count() == 4


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    rows = [("resource", bytes([i]) * 1000) for i in range(40)]
    schema = "record_type string, payload binary"
    write_warc(
        create_partitioned_df(spark, rows, schema),
        str(tmp_path),
        compress=False,
        file_bytes=2000,
    )
    (tmp_path / ".attempt.warc").write_bytes(ARCHIVE)
    assert len(list(tmp_path.glob("[!.]*.warc"))) >= 20
    records_df = read_warc(spark, str(tmp_path), schema, partition_bytes=11_000)
    assert records_df.rdd.getNumPartitions() in (4, 5)
    assert_same_rows(records_df, rows)


@pytest.mark.parametrize("least", [0, 5])
def test_archive_deduplicates_pages_by_payload(spark, as_if_large, tmp_path, least):
    html_bodies = [
        None,
        "",
        "é\r\n\r\n",
        "é\r\n\r\n",
        "tiny",
        "tiny",
        generate_text(1, 700_000),
        *["copy!"] * 50,
    ]
    pages = [
        (100 - i, f"http://example.org/{i}", html) for i, html in enumerate(html_bodies)
    ]
    pages += [
        pages[2],
        pages[3],
        (None, None, "copy!"),
        (200, "http://a/\r\nWARC-Type: x", "own"),
    ]
    schema = f"{SCHEMAS['pages']}, {CONFLICTING_SCHEMA}"
    pages_df = create_partitioned_df(
        spark, [(*page, *CONFLICTING_COLUMNS) for page in pages], schema
    )
    archive_pages(pages_df, str(tmp_path), least)

    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id
        )
        is_revisit = page_id != canonical_id and len(payload) >= least
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        digest = b32encode(sha1(payload).digest()).decode()
        escaped_url = url and url.replace("\r\n", "%0D%0A")
        expected.append(
            (page_id, len(payload), digest, *type_and_reference, escaped_url)
        )
    assert_same_rows(list_archive(spark, str(tmp_path)), expected)
    header_digests_df = read_warc(
        spark, str(tmp_path), "page_id bigint, payload_digest string"
    )
    assert_same_rows(
        header_digests_df, [(row[0], f"sha1:{row[2]}") for row in expected]
    )


def test_handles_empty_input(spark, output_dir):
    archive_pages(create_partitioned_df(spark, [], SCHEMAS["pages"]), output_dir)
    assert list_archive(spark, output_dir).collect() == []
