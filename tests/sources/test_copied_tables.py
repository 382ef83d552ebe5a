"""Tests for copying a stored table to another location."""

from pathlib import Path
from starloom.sources.tables import copy_table, read_table
from tests.support import assert_same_rows


def read_part_files(folder):
    return {part.name: part.read_bytes() for part in Path(folder).glob("part-*")}


def test_copy_overwrites_destination_even_if_source_is_empty(spark, tmp_path):
    output_dir = f"file://{tmp_path}/our tables"
    for count in (20, 5, 0):
        spark.range(count).write.parquet(f"{tmp_path}/{count}")
        assert copy_table(spark, f"{tmp_path}/{count}", output_dir, "numbers")
        assert_same_rows(
            read_table(spark, output_dir, "numbers"), list(zip(range(count)))
        )
