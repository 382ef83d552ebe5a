from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.storage import files
from starloom.storage.scratch import (
    CHECKPOINT_SETTING,
    measure,
    create_scratch_folder,
    get_checkpoint_folder,
)
from tests.support import collect_tuples, write_rows


@pytest.mark.parametrize("as_table", [False, True])
def test_staged_rows_are_materialized_in_checkpoint_dir(spark, as_table):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    staged = measure(spark.range(50).selectExpr("uuid() AS drawn"), as_table)
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert (
        staged.rows
        == len({*collect_tuples(staged.frame), *collect_tuples(staged.frame)})
        == 50
    )


def test_size_estimate_includes_nested_values(spark):
    nested_expr = "struct(array_repeat(repeat('é', 100), 10) AS texts) AS nested"
    assert measure(spark.range(5).selectExpr(nested_expr)).size_in_bytes > 5 * 10 * 200


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_folder_never_reuses_existing_path(spark, tmp_path):
    assert create_scratch_folder(spark) != create_scratch_folder(spark)
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_fingerprint_changes_only_when_files_change(spark, data_dir):
    write_rows(data_dir, "numbers", [{"number": 1}])
    before = files.fingerprint(spark, data_dir)
    assert files.fingerprint(spark, data_dir) == before
    write_rows(data_dir, "numbers", [{"number": 2}])
    assert files.fingerprint(spark, data_dir) != before
