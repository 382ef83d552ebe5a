"""Test tables that are updated incrementally across runs."""

from itertools import compress

import pytest

from starloom.plans.history.current_star import current_star_refresh
from starloom.plans.history.master_list import master_list_upsert
from starloom.register.star import FACT, REGISTER_STAR
from starloom.sources.tables import read_table
from tests.support import (
    stop,
    write_rows,
)

MISSING_CODE_VALUES = (None, "", "[]")


def resolve_surrogate_keys(tables):
    """Return each table's rows as a set, replacing surrogate keys with dimension attributes."""
    members = {
        dim.key: {
            row[dim.key]: tuple(map(row.get, dim.columns)) for row in tables[dim.table]
        }
        for dim in REGISTER_STAR.dimensions
    }
    for dim in REGISTER_STAR.dimensions:
        assert len(members[dim.key]) == len(tables[dim.table])
    fact_rows = {
        (
            *(members[key][row[key]] for key in members),
            *map(row.get, REGISTER_STAR.measures),
        )
        for row in tables[FACT]
    }
    dimensions = {
        dim.table: set(members[dim.key].values()) for dim in REGISTER_STAR.dimensions
    }
    return {FACT: fact_rows, **dimensions}


@pytest.mark.parametrize("job", [master_list_upsert, current_star_refresh])
def test_empty_input_returns_no_rows(spark, data_dir, job):
    write_rows(data_dir, "facility_records", [])
    assert job(spark, data_dir).collect() == []
