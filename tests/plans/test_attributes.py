"""Tests for looking up dimension attributes by a fact table's foreign keys."""

from starloom.register.star import with_attributes
from tests.support import assert_same_rows, get_executed_plan, create_partitioned_df


def test_fact_uses_a_single_join_for_all_large_dimensions(spark, as_if_large):
    keys = [(1, 1), (1, 1), (1, 2), (2, 2), (3, 1)]
    fact_df = create_partitioned_df(spark, keys, "institution_key int, loc_key int")
    owners = [(1, "Public"), (2, None)]
    states = [(1, "North"), (2, "South")]
    dimensions = {
        "dim_institutions": create_partitioned_df(
            spark, owners, "institution_key int, ownership string"
        ),
        "dim_location": create_partitioned_df(
            spark, states, "loc_key int, state string"
        ),
    }
    joined_df = with_attributes(fact_df, dimensions, ["state", "ownership"])
    assert get_executed_plan(joined_df).count("Join") == 1
    expected = [(a, b, dict(owners)[a], dict(states)[b]) for a, b in keys[:4]]
    assert_same_rows(joined_df, expected)
