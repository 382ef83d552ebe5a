"""Convert to first normal form by exploding multi-valued columns into one row per item."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import StringType

from starloom.functions.columns import named, quoted
from starloom.functions.lists import parse_list


@dataclass(frozen=True)
class MultiValued:
    """Specification of one or more string columns that list items of the same kind.

    ``item`` names the output column that holds a single item. With multiple ``sources``, ``tag``
    names a discriminator column that identifies each item's source by its entry in ``labels``.
    """

    item: str
    sources: tuple[str, ...]
    tag: str | None = None
    labels: tuple[str, ...] = ()
    parse: Callable[[Column], Column] = parse_list

    def __post_init__(self):
        if len(self.sources) != (len(self.labels) if self.tag else 1):
            raise ValueError(
                f"{self.item}: give one source, or a tag and a label per source"
            )

    def explode(self, parsed_df: DataFrame) -> DataFrame:
        """Explode the parsed sources into one row per item. Empty lists and items yield null."""
        return self._row_per_item(self._row_per_source(parsed_df))

    def exploded_rows(self) -> Column:
        """Return the number of rows that `explode` produces for a parsed row."""
        sizes = [f"greatest(size({source}), 1L)" for source in named(self.sources)]
        return expr(" + ".join(sizes))

    def item_set(self) -> Column:
        """Return an array of the distinct items that `explode` produces for a parsed row."""
        arrays = [
            f"if(size({col}) > 0, {col}, array(NULL))" for col in named(self.sources)
        ]
        items = f"transform(concat({', '.join(arrays)}), _item -> nullif(_item, ''))"
        return array_distinct(expr(items))

    def vocabulary(self, df: DataFrame) -> DataFrame:
        """Return the rows that `explode` would produce, without preserving duplicate counts.

        Lists repeat far more than rows do, so they are deduplicated before exploding. The sources
        may be parsed arrays or raw strings.
        """
        lists_df = self._row_per_source(df).distinct()
        if isinstance(lists_df.schema["_list"].dataType, StringType):
            lists_df = lists_df.withColumn("_list", _parse_column("_list", self.parse))
        return self._row_per_item(lists_df)

    def _row_per_source(self, df: DataFrame) -> DataFrame:
        if not self.tag:
            return df.withColumnRenamed(self.sources[0], "_list")
        by_label = map_from_arrays(lit(list(self.labels)), array(*named(self.sources)))
        return df.select("*", F.explode(by_label).alias(self.tag, "_list")).drop(
            *self.sources
        )

    def _row_per_item(self, lists_df: DataFrame) -> DataFrame:
        exploded = lists_df.withColumn("_item", explode_outer("_list"))
        return exploded.withColumn(self.item, expr("nullif(_item, '')")).drop(
            "_list", "_item"
        )


def parse_sources(df: DataFrame, specs: Sequence[MultiValued]) -> DataFrame:
    """Parse the source columns present in ``df`` from strings into arrays."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            source: _parse_column(source, spec.parse)
            for spec in specs
            for source in spec.sources
            if source in existing_cols
        }
    )


@cache
def _parse_column(source: str, parse: Callable[[Column], Column]) -> Column:
    return parse(F.col(quoted(source)))


def to_first_normal_form(df: DataFrame, specs: Sequence[MultiValued]) -> DataFrame:
    """Explode each row into one row per combination of its list items. No input row is dropped."""
    result = parse_sources(df, specs)
    for spec in specs:
        result = spec.explode(result)
    return result
