"""Parse opening hours from free text such as '8am - 4pm', '08:00-16:00' or '24 Hours'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lower, replace, size, split, when

from starloom.register.records import read_current_facilities, open_weekdays

MINUTES_PER_DAY = 24 * 60
ALWAYS_OPEN_VALUES = ("24hours", "24hrs")
_TIME_PATTERN = (
    "(?:(?:0?[1-9]|1[0-2])(?::[0-5][0-9])?[ap]m|(?:[01][0-9]|2[0-3]):[0-5][0-9])"
)
_TIME_RANGE_PATTERN = rf"\A{_TIME_PATTERN}(?:-|to){_TIME_PATTERN}\z"

_MINUTE_OF_DAY = """
    60 * (int(regexp_extract(clock, '[0-9]+', 0)) % if(endswith(clock, 'm'), 12, 24))
    + if(endswith(clock, 'pm'), 720, 0)
    + int(concat('0', regexp_extract(clock, ':([0-9]+)')))"""


def with_daily_hours(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``daily_hours``, which is null for unparseable text. Ranges may span midnight."""
    text = replace(lower(text_column), lit(" "))
    times = when(text.rlike(_TIME_RANGE_PATTERN), split(text, "-|to"))
    duration_hours = expr(
        f"(pmod(_minutes[1] - _minutes[0] - 1, {MINUTES_PER_DAY}) + 1) / 60"
    )
    return (
        df.withColumn("_times", times)
        .withColumn("_minutes", expr(f"transform(_times, clock -> {_MINUTE_OF_DAY})"))
        .withColumn(
            "daily_hours",
            when(text.isin(*ALWAYS_OPEN_VALUES), 24.0).otherwise(duration_hours),
        )
        .drop("_times", "_minutes")
    )


def weekly_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's daily and weekly opening hours."""
    facilities = read_current_facilities(
        spark, data_dir, ["hours_of_operation", "days_of_operation"]
    )
    return (
        with_daily_hours(facilities, "hours_of_operation")
        .select(
            "facility_code", "daily_hours", size(open_weekdays()).alias("open_days")
        )
        .withColumn("weekly_hours", expr("daily_hours * nullif(open_days, 0)"))
    )
