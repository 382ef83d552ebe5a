"""Build a star schema from its definition: dimensions with sequential keys and a fact table."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from starloom.functions.columns import content_hash, named, quoted
from starloom.operators.joins import (
    fits_broadcast,
    partition_with_skew_split,
    lookup_join,
    lookup_join_all,
)
from starloom.operators.normalize import MultiValued, parse_sources
from starloom.operators.ordering import add_row_numbers_to_all, add_row_numbers
from starloom.session import run_concurrently
from starloom.storage.scratch import Measured, measure, materialize_wide

MAX_KEY_BY_TYPE = {"int": 2**31 - 1, "bigint": 2**63 - 1}
# Maximum group size whose lists are still cheap to collect into one row and scan for each item.
ROWS_MERGED_AS_SETS = 64


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per distinct value of the natural key ``columns``.

    Surrogate keys are assigned in ``columns`` order. Nulls compare equal and sort first, so missing
    values form a regular member and a surrogate key is never null. ``attributes`` are descriptive
    non-key columns; conflicting values are resolved by taking the minimum.
    """

    table: str
    key: str
    columns: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    key_type: str = "int"

    @property
    def hash_name(self) -> str:
        return f"_{self.key}_hash"

    def require_room_for(self, member_count: int) -> None:
        if member_count > MAX_KEY_BY_TYPE[self.key_type]:
            raise OverflowError(
                f"{self.table} has too many members for {self.key_type} keys"
            )


@dataclass(frozen=True)
class StarSchema:
    """A star schema with one fact row per distinct combination of dimension keys and measures."""

    fact: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    lists: tuple[MultiValued, ...] = ()

    @property
    def keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def tables(self) -> list[str]:
        return [self.fact, *(dimension.table for dimension in self.dimensions)]

    @property
    def input_columns(self) -> list[str]:
        """The columns required in the denormalized input."""
        dimension_columns = [dim.columns + dim.attributes for dim in self.dimensions]
        groups = [
            *dimension_columns,
            self.measures,
            *(lists.sources for lists in self.lists),
        ]
        derived = {name for lists in self.lists for name in (lists.item, lists.tag)}
        return [name for name in dict.fromkeys(chain(*groups)) if name not in derived]

    def narrowed(
        self, dimensions: Sequence[Dimension], measures: Sequence[str] = ()
    ) -> "StarSchema":
        """Return a schema pruned to the given dimensions and measures, so less input is read.

        Keys are assigned per dimension, so the remaining dimensions keep their members and keys.
        """
        lists = tuple(
            spec for spec in self.lists if spec in map(self.list_behind, dimensions)
        )
        return replace(
            self, dimensions=tuple(dimensions), measures=tuple(measures), lists=lists
        )

    def list_behind(self, dimension: Dimension) -> MultiValued | None:
        """Return a dimension's multi-valued source column, or None for a row-level dimension."""
        return next(
            (lists for lists in self.lists if lists.item in dimension.columns), None
        )

    def dimensions_of(self, lists: MultiValued | None) -> list[Dimension]:
        return [dim for dim in self.dimensions if self.list_behind(dim) == lists]


def distinct_members(
    rows: DataFrame, schema: StarSchema, dimension: Dimension
) -> DataFrame:
    """Return a dimension's members, without surrogate keys, from cleaned, unexploded rows."""
    if lists := schema.list_behind(dimension):
        rows = lists.vocabulary(
            rows.selectExpr(*named(schema.narrowed([dimension]).input_columns))
        )
    if not dimension.attributes:
        return rows.selectExpr(*named(dimension.columns)).distinct()
    min_attributes = [F.min(quoted(name)).alias(name) for name in dimension.attributes]
    return rows.groupBy(*named(dimension.columns)).agg(*min_attributes)


def number_members(members: DataFrame, dimension: Dimension) -> Measured:
    """Assign surrogate keys to distinct members and return the dimension table in key order."""
    return _with_surrogate_key(
        add_row_numbers(members, named(dimension.columns), "_number"),
        dimension,
        after=0,
    )


def build_keyed_dimensions(
    members: Mapping[Dimension, DataFrame],
    after: Mapping[Dimension, int] | None = None,
    first_by: Sequence[str] = (),
) -> dict[str, Measured]:
    """Build dimension tables from their distinct members and return them by table name.

    Keys continue from the offsets in ``after``, ordered by ``first_by`` and then the natural key.
    """
    sort_inputs = [
        df.selectExpr(*named(first_by, dimension.columns, dimension.attributes))
        for dimension, df in members.items()
    ]
    return {
        dimension.table: _with_surrogate_key(
            numbered, dimension, after[dimension] if after else 0
        )
        for dimension, numbered in zip(
            members, add_row_numbers_to_all(sort_inputs, "_number")
        )
    }


def _with_surrogate_key(
    numbered: Measured, dimension: Dimension, after: int
) -> Measured:
    dimension.require_room_for(after + numbered.rows)
    key_expr = (
        f"CAST(_number + {after} AS {dimension.key_type}) AS {quoted(dimension.key)}"
    )
    keyed = numbered.frame.selectExpr(
        key_expr, *named(dimension.columns, dimension.attributes)
    )
    return replace(numbered, frame=keyed)


def _build_hash_key_lookup(
    members: Measured, dimension: Dimension, rows: DataFrame
) -> Measured | None:
    """Build a hash-to-key lookup, or return None if the dimension is small or hashing is unsafe.

    Every row in ``rows`` matches a member, so joining on the hash is exact as long as equal
    values hash identically on both sides and there are no hash collisions between members.
    """
    row_types = dict(rows.dtypes)
    member_types = dict(members.frame.dtypes)
    is_hash_compatible = all(
        row_types.get(name) == member_types[name]
        and "collate" not in member_types[name]
        for name in dimension.columns
    )
    if fits_broadcast(members) or not is_hash_compatible:
        return None
    hash_col = content_hash(dimension.columns).alias(dimension.hash_name)
    lookup = measure(members.frame.select(hash_col, quoted(dimension.key)))
    collisions = (
        lookup.frame.groupBy(quoted(dimension.hash_name)).count().where("count > 1")
    )
    return None if collisions.count() else lookup


@dataclass(frozen=True)
class Star:
    """Staged input rows and the dimensions containing every member they reference.

    Row-level keys are looked up before lists are exploded, so wide natural keys are compared once
    per row rather than once per combination of items. Large dimensions are joined on a hash of
    the natural key to avoid shuffling the natural key itself.
    """

    schema: StarSchema
    parsed: DataFrame
    members: Mapping[str, Measured]
    keyed: DataFrame | None = None
    _by_hash: dict[Dimension, Measured | None] = field(default_factory=dict, init=False)

    def dimension(self, table: str) -> DataFrame:
        return self.members[table].frame

    def keyed_rows(self) -> DataFrame:
        """Return the unexploded input rows with their row-level dimension keys."""
        return self._with_keys(self.parsed, None) if self.keyed is None else self.keyed

    def keyed_once(
        self, store: Callable[[DataFrame], DataFrame] | None = None
    ) -> "Star":
        """Return a copy with `keyed_rows` materialized, for jobs that derive several outputs.

        To persist them elsewhere, pass a ``store`` function that writes and returns the stored rows.
        """
        rows = self.keyed_rows()
        staged = (
            store(rows) if store else materialize_wide(rows, sized_like=self.parsed)
        )
        return replace(self, keyed=staged)

    def normalized_rows(self) -> DataFrame:
        """Return the input in first normal form, with all input columns and dimension keys."""
        return self._exploded(self.keyed_rows())

    def fact(self, in_order: bool = False, keep: Sequence[str] = ()) -> DataFrame:
        """Return the distinct key and measure combinations; ``in_order`` sorts them, keys first.

        Rows that could produce duplicate fact rows are co-located before exploding, so the much
        larger exploded output is deduplicated and sorted without another shuffle. Only rows with
        skewed keys are exploded in their current partitions and shuffled afterwards.

        Input columns in ``keep`` are also returned and, like measures, count toward distinctness.
        """
        row_columns = [
            *(dim.key for dim in self.schema.dimensions_of(None)),
            *self.schema.measures,
        ]
        sources = [source for lists in self.schema.lists for source in lists.sources]
        rows = self.keyed_rows().selectExpr(*named(row_columns, keep, sources))
        columns = named(self.schema.keys, self.schema.measures, keep)
        parts, facts = [rows], []
        if row_columns and sources:
            fan_out = math.prod(lists.exploded_rows() for lists in self.schema.lists)
            parts = partition_with_skew_split(
                rows.distinct(), row_columns, in_order, fan_out
            )
            if self._merges_as_sets(parts[0], [*row_columns, *keep]):
                facts = [
                    self._exploded_once(parts.pop(0), [*row_columns, *keep]).selectExpr(
                        *columns
                    )
                ]
        facts += [
            self._exploded(part).selectExpr(*columns).distinct() for part in parts
        ]
        fact = reduce(DataFrame.union, facts)
        return fact.orderBy(*named(row_columns, self.schema.keys)) if in_order else fact

    def tables(self, in_order: bool = False) -> dict[str, DataFrame]:
        """Return the fact table and all dimension tables by name."""
        dimensions = {table: self.dimension(table) for table in self.members}
        return {self.schema.fact: self.fact(in_order), **dimensions}

    def _exploded(self, rows: DataFrame) -> DataFrame:
        for lists in self.schema.lists:
            rows = self._with_keys(lists.explode(rows), lists)
        return rows

    def _merges_as_sets(self, rows: DataFrame, group_columns: Sequence[str]) -> bool:
        """Return whether there are multiple lists, each keyed by item only, and groups are small."""
        keyed_by_item = [
            {dim.columns for dim in self.schema.dimensions_of(lists)} == {(lists.item,)}
            for lists in self.schema.lists
        ]
        if len(keyed_by_item) < 2 or not all(keyed_by_item):
            return False
        group_sizes = rows.groupBy(*named(group_columns)).agg(count("*").alias("_rows"))
        return not group_sizes.where(col("_rows") > ROWS_MERGED_AS_SETS).count()

    def _exploded_once(
        self, rows: DataFrame, group_columns: Sequence[str]
    ) -> DataFrame:
        """Explode each group into unique item combinations, so no deduplication is needed.

        An item is combined only with items from the rows in its group that contain it.
        """
        ordered_lists = [
            *dict.fromkeys(map(self.schema.list_behind, self.schema.dimensions))
        ]
        lists_by_name = {
            f"items_{i}": lists for i, lists in enumerate(ordered_lists) if lists
        }
        item_sets = struct(
            *[lists.item_set().alias(name) for name, lists in lists_by_name.items()]
        )
        rows = rows.groupBy(*named(group_columns)).agg(
            collect_list(item_sets).alias("_sets")
        )
        for name, lists in lists_by_name.items():
            items = sort_array(array_distinct(flatten(f"_sets.{name}")))
            has_item = f"exists(_set.{name}, _item -> _item <=> {quoted(lists.item)})"
            rows = self._with_keys(
                rows.withColumn(lists.item, explode_outer(items)), lists
            )
            rows = rows.withColumn("_sets", expr(f"filter(_sets, _set -> {has_item})"))
        return rows.drop("_sets")

    def _with_keys(self, rows: DataFrame, lists: MultiValued | None) -> DataFrame:
        source = lists.explode(self.parsed) if lists else self.parsed
        dimensions = self.schema.dimensions_of(lists)
        columns = named(rows.columns, [dim.key for dim in dimensions])
        for dim in dimensions:
            if dim not in self._by_hash:
                self._by_hash[dim] = _build_hash_key_lookup(
                    self.members[dim.table], dim, source
                )
        if hashed_dims := [dim for dim in dimensions if self._by_hash[dim]]:
            hashes = {dim.hash_name: content_hash(dim.columns) for dim in hashed_dims}
            lookups = {dim.hash_name: self._by_hash[dim] for dim in hashed_dims}
            rows = lookup_join_all(
                rows.withColumns(hashes), lookups, source.withColumns(hashes)
            )
        for dimension in [dim for dim in dimensions if dim not in hashed_dims]:
            lookup = self.members[dimension.table]
            if dimension.attributes:
                lookup = lookup.select(*named([dimension.key], dimension.columns))
            rows = lookup_join(rows, lookup, dimension.columns, keys_from=source)
        return rows.selectExpr(*columns) if hashed_dims else rows


class HashKeyedStar(Star):
    """A star whose surrogate keys are natural key hashes, so assigning them needs no join."""

    def _with_keys(self, rows: DataFrame, lists: MultiValued | None) -> DataFrame:
        dimensions = self.schema.dimensions_of(lists)
        return rows.withColumns(
            {dim.key: content_hash(dim.columns) for dim in dimensions}
        )


def build_hash_keyed_star(rows: DataFrame, schema: StarSchema) -> Star:
    """Like `build_star`, but with bigint hash keys that need no sort and are stable across loads.

    Hash collisions are possible and become likely with billions of members. Validate the result
    with `integrity.require_sound_keys`.
    """
    parsed = materialize_wide(parse_sources(rows, schema.lists))

    def build_dimension(dimension: Dimension) -> tuple[str, Measured]:
        key = content_hash(dimension.columns).alias(dimension.key)
        members = distinct_members(parsed, schema, dimension)
        return dimension.table, measure(members.select(key, "*"))

    members = run_concurrently(rows.sparkSession, build_dimension, schema.dimensions)
    return HashKeyedStar(schema, parsed, dict(members))


def build_star(rows: DataFrame, schema: StarSchema) -> Star:
    """Materialize cleaned ``rows`` and assign surrogate keys for all dimensions in one sort."""
    return extend_star(rows, schema, stored={})[0]


def restore_star(keyed: DataFrame, schema: StarSchema) -> Star:
    """Rebuild a `build_star` result from its stored `keyed_rows`, reproducing the same keys."""
    members = {dim: distinct_members(keyed, schema, dim) for dim in schema.dimensions}
    return Star(
        schema, keyed.drop(*schema.keys), build_keyed_dimensions(members), keyed
    )


def extend_star(
    rows: DataFrame,
    schema: StarSchema,
    stored: Mapping[str, DataFrame],
    first_by: Sequence[str] = (),
    greatest_keys: Mapping[str, int] | None = None,
    narrowing: Callable[[Dimension, Measured], Column] = lambda *_: lit(True),
) -> tuple[Star, dict[str, Measured]]:
    """Assign keys to cleaned ``rows`` incrementally, preserving the keys in ``stored``.

    ``stored`` must contain every dimension, or be empty on the initial load. Stored dimensions are
    only scanned, so sorting and staging scale with the incoming rows alone. To reduce scanning,
    pass each table's maximum key in ``greatest_keys`` and a ``narrowing`` predicate that matches
    all incoming members.

    Returns the star for these rows and the new members to insert into each dimension.
    """
    parsed = materialize_wide(parse_sources(rows, schema.lists))
    members = {dim: distinct_members(parsed, schema, dim) for dim in schema.dimensions}
    if not stored:
        added = build_keyed_dimensions(members, first_by=first_by)
        return Star(schema, parsed, added), added

    existing, new_members, key_offsets = {}, {}, {}

    def classify_members(dimension: Dimension) -> None:
        table = dimension.table
        columns = dimension.columns
        incoming = measure(members[dimension])
        candidates = stored[table].where(narrowing(dimension, incoming))
        candidates = candidates.selectExpr(
            *named([dimension.key], columns, dimension.attributes)
        )
        existing[table] = measure(
            lookup_join(candidates, incoming, columns, "left_semi", skewed=False)
        )
        new_members[dimension] = lookup_join(
            incoming.frame, existing[table], columns, "left_anti", skewed=False
        )
        if greatest_keys is None:
            key_offsets[dimension] = (
                stored[table].agg(F.max(dimension.key)).first()[0] or 0
            )
        else:
            key_offsets[dimension] = greatest_keys[table]

    run_concurrently(rows.sparkSession, classify_members, schema.dimensions)
    added = build_keyed_dimensions(new_members, key_offsets, first_by)
    return (
        Star(
            schema,
            parsed,
            {table: existing[table].union(added[table]) for table in added},
        ),
        added,
    )
