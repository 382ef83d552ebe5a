"""Train/test split and numeric feature builders shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.register.fields import COMMON_SERVICES, LIST_FIELDS

# Hold out 25% of facilities by hash, so the split is stable across reruns and new records.
IS_HOLDOUT = "left(sha2(facility_code, 256), 1) IN ('0', '1', '2', '3')"
# When building features, larger counts are treated as placeholders (e.g. 9999) and flagged missing.
MAX_PLAUSIBLE_COUNT = 5000


def to_feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into a vector, encoding true as 1 and false or null as 0."""
    values = ", ".join(f"nvl(double({expr}), 0D)" for expr in feature_exprs)
    return array_to_vector(F.expr(f"array({values})"))


def build_capacity_features(count_columns: Sequence[str]) -> list[str]:
    """Build SQL feature expressions for the given counts, parsed list sizes and common services."""
    range_checks = {
        name: f"{name} BETWEEN 0 AND {MAX_PLAUSIBLE_COUNT}" for name in count_columns
    }
    return [
        *(f"if({range_checks[name]}, log1p({name}), 0)" for name in count_columns),
        *range_checks.values(),
        *(f"log1p(size(array_distinct({name})))" for name in LIST_FIELDS),
        *(f"lower(trim({name})) = 'yes'" for name in COMMON_SERVICES),
    ]
