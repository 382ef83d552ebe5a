import csv
import random
from pathlib import Path

import pytest

from starloom.session import session_settings
from starloom.sources.csv_files import read_csv, read_records, write_csv
from starloom.sources.tables import create_small_dataframe
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

SCHEMA = "name string, `N/M` string"
EDGE_CASE_STRINGS = (
    *filter(None, EDGE_CASE_TEXTS),
    '"',
    "#remark",
    " padded\t",
    "lone\rreturn",
    "x" * 100_000,
    None,
)


def test_csv_round_trip_preserves_edge_case_strings(spark, output_dir):
    rows = [(text, text) for text in EDGE_CASE_STRINGS] + [("name", "N/M")]
    write_csv(create_small_dataframe(spark, [("replaced", None)], SCHEMA), output_dir)
    write_csv(create_small_dataframe(spark, rows, SCHEMA), output_dir)
    assert_same_rows(read_csv(spark, output_dir, SCHEMA), rows)

    stdlib_rows = []
    for path in Path(output_dir).glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["name", "N/M"]
        stdlib_rows += records
    assert sorted(stdlib_rows) == sorted([text or "" for text in row] for row in rows)


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "part.csv").write_text("name,N/M\na,b,c\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("block_bytes", ["97", "1000000"])
def test_read_records_is_independent_of_split_boundaries(spark, tmp_path, block_bytes):
    """The malformed records are synthetic test data."""
    sample_records = ["a,b", "few", '"one\n\n""two""\r\n",c', '5" nail,x', '"\n"']
    sample_records.append('",\n' + "long\n" * 50 + '"')
    rng = random.Random(1)
    expected = {
        "first.csv": [*rng.choices(sample_records, k=50), 'cut,"off\nhere'],
        "second.csv": rng.choices(sample_records, k=10),
        "header.csv": [],
    }
    for name, records in expected.items():
        separators = rng.choices(["\n", "\r\n", "\n\r\n\n"], k=len(records))
        body = "".join(separator + text for separator, text in zip(separators, records))
        (tmp_path / name).write_bytes(f'\ufeff\n"head\ner"{body}'.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        records_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        records_df.selectExpr(
            "substring_index(file_name, '/', -1)", "record_no", "record_text"
        ),
        [
            (name, *numbered)
            for name in expected
            for numbered in enumerate(expected[name], 1)
        ],
    )
