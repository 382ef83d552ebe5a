"""Expression helpers that support column names containing dots, slashes or spaces."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(*column_groups: Iterable[str]) -> list[str]:
    """Return the distinct names in ``column_groups``, quoted for ``selectExpr`` and ``groupBy``."""
    return [quoted(name) for name in dict.fromkeys(chain(*column_groups))]


def struct_of(columns: Iterable[str]) -> Column:
    """Pack columns into a struct. Structs compare by field; nulls are equal and sort first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def content_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash of the columns.

    Spark's hash skips nulls, so ('a', null) and (null, 'a') would collide without the null flags.
    """
    hash_inputs = [f"{name}, {name} IS NULL" for name in map(quoted, columns)]
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def int_map_literal(
    entries: Mapping[int, int], value_type: str = "bigint", key_type: str = "int"
) -> Column:
    """Build an integer-to-integer map literal for lookups without a join."""
    entries_sql = ", ".join(f"{key}, {value}" for key, value in entries.items())
    return expr(f"CAST(map({entries_sql}) AS map<{key_type}, {value_type}>)")
