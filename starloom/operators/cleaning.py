"""Apply declarative cleaning rules and audit the values each rule affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from starloom.functions.columns import quoted


@dataclass(frozen=True)
class Placeholders:
    """A rule that replaces missing-value placeholders with null, using exact string matching."""

    name: str
    columns: tuple[str, ...]
    values: tuple[str, ...]

    def apply(self, text: Column) -> Column:
        return when(~text.isin(*self.values), text)

    def hits(self, text: Column) -> Column:
        return text.isin(*self.values)


@dataclass(frozen=True)
class Rewrite:
    """A rule that applies a string-to-string transformation, which must preserve nulls."""

    name: str
    columns: tuple[str, ...]
    apply: Callable[[Column], Column]

    def hits(self, text: Column) -> Column:
        return ~self.apply(text).eqNullSafe(text)


@dataclass(frozen=True)
class Convert:
    """A rule that parses strings into another type, giving null on failure. It must come last."""

    name: str
    columns: tuple[str, ...]
    apply: Callable[[Column], Column]

    def hits(self, text: Column) -> Column:
        return text.isNotNull() & self.apply(text).isNull()


Rule = Placeholders | Rewrite | Convert


def clean(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in order in a single projection, ignoring columns missing from ``df``."""
    return df.select(
        *[
            _clean_column(name, tuple(rule for rule in rules if name in rule.columns))
            for name in df.columns
        ]
    )


@cache
def _clean_column(name: str, rules: tuple[Rule, ...]) -> Column:
    return _chain_rules(col(quoted(name)), rules).alias(name)


def _chain_rules(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Compose the rules, merging consecutive placeholder checks to keep generated code small."""
    if not rules:
        return text
    placeholder_rules = list(
        takewhile(lambda rule: isinstance(rule, Placeholders), rules)
    )
    if not placeholder_rules:
        return _chain_rules(rules[0].apply(text), rules[1:])
    values = [value for rule in placeholder_rules for value in rule.values]
    return when(
        ~text.isin(*values), _chain_rules(text, rules[len(placeholder_rules) :])
    )


def rule_hits(
    df: DataFrame, rules: Sequence[Rule], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row (id_columns, field_name, raw_value, rule_name) per rule hit.

    A hit is a value that a string rule changes or that a conversion fails to parse.
    """
    fields = [
        name for name in df.columns if any(name in rule.columns for rule in rules)
    ]
    cells = df.unpivot(
        list(id_columns), [quoted(name) for name in fields], "field_name", "raw_value"
    )
    cells = cells.where("raw_value IS NOT NULL").withColumn("_text", col("raw_value"))
    text = col("_text")
    hit_columns = [f"_hit_{index}" for index in range(len(rules))]
    for hit_column, rule in zip(hit_columns, rules):
        applies_to_all = set(fields) <= set(rule.columns)
        applies = lit(True) if applies_to_all else col("field_name").isin(*rule.columns)
        updates = {hit_column: when(applies & rule.hits(text), rule.name)}
        if not isinstance(rule, Convert):
            updates["_text"] = when(applies, rule.apply(text)).otherwise(text)
        cells = cells.withColumns(updates)
    return cells.select(
        *id_columns,
        "field_name",
        "raw_value",
        explode(array(*hit_columns)).alias("rule_name"),
    ).where("rule_name IS NOT NULL")
