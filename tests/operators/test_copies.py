"""Tests for deduplicating redelivered records in a large table."""

import re

from starloom.register.records import read_raw_records
from starloom.storage import files
from tests.support import assert_same_rows, get_executed_plan, record, write_rows


def test_large_table_shuffles_only_duplicate_records(spark, data_dir, monkeypatch):
    monkeypatch.setattr(files, "size_in_bytes", lambda *_: 10**12)
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e")]
    records = [
        {**record(0, state=state), "record_id": record_id} for record_id, state in rows
    ]
    write_rows(data_dir, "facility_records", records)
    result_df = read_raw_records(spark, data_dir, ["state"])
    unshuffled_plan, shuffled_plan = re.split(
        r"\bExchange ", get_executed_plan(result_df)
    )
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan
    assert_same_rows(result_df, set(rows))
