from pyspark.sql.functions import trim

from starloom.functions.cleaning import to_integer
from starloom.operators.cleaning import Convert, Placeholders, Rewrite, clean, rule_hits
from starloom.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

RULES = (
    Rewrite("trim", ("N/M", "absent"), trim),
    Placeholders("filler", ("N/M", "note"), ("nil", "999")),
    Convert("unreadable", ("N/M",), to_integer),
)
ROWS = [(1, " 999 ", " nil"), (2, "two", "nil"), (3, "4", None)]
SCHEMA = "id int, `N/M` string, note string"


def test_rules_apply_in_order_and_only_to_their_columns(spark):
    cleaned_df = clean(create_small_dataframe(spark, ROWS, SCHEMA), RULES)
    assert cleaned_df.dtypes == [("id", "int"), ("N/M", "int"), ("note", "string")]
    assert_same_rows(cleaned_df, [(1, None, " nil"), (2, None, None), (3, 4, None)])


def test_nullified_value_does_not_trigger_later_rules(spark):
    expected = [
        (1, "N/M", " 999 ", "trim"),
        (1, "N/M", " 999 ", "filler"),
        (2, "N/M", "two", "unreadable"),
        (2, "note", "nil", "filler"),
    ]
    assert_same_rows(
        rule_hits(create_small_dataframe(spark, ROWS, SCHEMA), RULES, ["id"]), expected
    )
