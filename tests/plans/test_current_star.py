"""Test shuffle and broadcast behaviour of the current star schema's change logs."""

import re

from starloom.plans.history.current_star import CurrentStar, current_star_refresh
from starloom.register.star import FACT
from tests.support import assert_same_rows, get_executed_plan, record, write_rows


def test_fact_changes_are_logged_without_shuffle_and_read_with_one_shuffle(
    spark, stored_plans, data_dir, output_dir
):
    initial = [
        record(n, facility_code="A", number_of_doctors=str(n)) for n in range(20)
    ]
    updates = [
        record(n, crawl=2, facility_code="A", number_of_doctors=str(n))
        for n in (30, 31, 31)
    ]
    unchanged = record(40, crawl=3, facility_code="A", number_of_doctors="31.0")
    write_rows(data_dir, "facility_records", [*initial, *updates, unchanged])
    current_star_refresh(spark, data_dir, output_dir)
    (change_log_plan,) = [plan for plan in stored_plans if "Generate stack" in plan]
    assert not re.search(r"\bExchange ", change_log_plan.split("Generate explode")[0])

    changes = CurrentStar(spark, output_dir).changes(FACT)
    assert len(re.findall(r"\bExchange ", get_executed_plan(changes))) == 1
    expected = [(1, 19, True), (2, 19, False), (2, 31, True)]
    assert_same_rows(
        changes.select("round_no", "number_of_doctors", "is_insert"), expected
    )


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_fact_changes_are_reaggregated_only_after_correction(
    spark, data_dir, output_dir
):
    def refresh_and_get_changes(records):
        write_rows(data_dir, "facility_records", records)
        current_star_refresh(spark, data_dir, output_dir)
        changes = CurrentStar(spark, output_dir).changes(FACT)
        return changes.select("round_no", "number_of_doctors", "is_insert")

    original = record(1, facility_code="A", number_of_doctors="1")
    without_code = [record(2), record(3, facility_code="", number_of_doctors="9")]
    refresh_and_get_changes(
        [original, original, *without_code, record(4, facility_code="B")]
    )
    updated = record(5, crawl=2, facility_code="A", number_of_doctors="2")
    reverted = record(6, crawl=3, facility_code="A", number_of_doctors="1")
    changes = refresh_and_get_changes([updated, reverted])
    assert not re.search(
        r"Exchange hashpartitioning|HashAggregate|Window", get_final_plan(changes)
    )
    initial = [(1, 1, True), (1, None, True)]
    assert_same_rows(
        changes, [*initial, (2, 1, False), (2, 2, True), (3, 2, False), (3, 1, True)]
    )

    late = record(7, crawl=2, facility_code="A", number_of_doctors="1")
    newer = record(8, crawl=4, facility_code="B", number_of_doctors="5")
    assert_same_rows(
        refresh_and_get_changes([late, newer]),
        [*initial, (4, None, False), (4, 5, True)],
    )


def test_dimension_changes_are_logged_without_broadcasting_attributes(
    spark, stored_plans, data_dir, output_dir
):
    unnamed = record(1, facility_code="A")
    renamed = record(2, crawl=2, facility_code="A", facility_name="Hill Clinic")
    write_rows(data_dir, "facility_records", [unnamed, renamed, renamed, record(3)])
    current_star_refresh(spark, data_dir, output_dir)
    (change_log_plan,) = [
        plan for plan in stored_plans if "uses#" in plan and "facility_name#" in plan
    ]
    assert "facility_name" not in change_log_plan.split("BroadcastExchange")[1]
    assert "uses#" in change_log_plan.split("BroadcastExchange")[1]

    changes = CurrentStar(spark, output_dir).changes("dim_institutions")
    expected = [(1, None, True), (2, None, False), (2, "Hill Clinic", True)]
    assert_same_rows(changes.select("round_no", "facility_name", "is_insert"), expected)
