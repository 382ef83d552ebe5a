"""Tests for per-area staffing totals across multiple micro-batches."""

from starloom.streaming.records import stream_area_staffing
from starloom.streaming.runner import LiveTables
from tests.support import assert_same_rows, record, write_rows


def test_area_change_retracts_previous_totals_without_pandas_udf(
    spark, data_dir, monkeypatch
):
    plans, original_follow = [], LiveTables.follow

    def spy_follow(self, stream, changes):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        original_follow(self, stream, changes)

    def make_facility_record(record_id, code, state):
        fields = {
            "operation_status": "Operational",
            "number_of_doctors": str(record_id),
        }
        return record(record_id, facility_code=code, state=state, **fields)

    monkeypatch.setattr(LiveTables, "follow", spy_follow)
    first_batch = [
        make_facility_record(1, "A", "North"),
        make_facility_record(5, "B", None),
        make_facility_record(7, "C", None),
    ]
    write_rows(data_dir, "facility_records", first_batch)
    write_rows(
        data_dir,
        "facility_records",
        [
            make_facility_record(2, "A", "East"),
            make_facility_record(3, "B", "West"),
            first_batch[2],
        ],
    )
    totals_df = stream_area_staffing(spark, data_dir, files_per_batch=1)
    assert_same_rows(totals_df, [("East", None, 1, 2, 0), (None, None, 2, 12, 0)])
    assert plans and "Pandas" not in plans[0]
