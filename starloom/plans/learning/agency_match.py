"""Record linkage between agency entries and registered facilities, trained on manual reviews."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exp,
    expr,
    levenshtein,
    lit,
    nullif,
    struct,
    trim,
    when,
    zip_with,
)

from starloom.functions.geo import distance_km, is_located, to_point
from starloom.functions.text import digits, lower_trim, jaccard, name_key, trigrams
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import get_latest_per_key
from starloom.plans.learning.features import IS_HOLDOUT, to_feature_vector
from starloom.plans.matching.agencies import MATCH_COLUMNS
from starloom.register.fields import COORDINATES
from starloom.register.records import read_current_facilities
from starloom.sources.tables import read_table
from starloom.storage.scratch import materialize

# Matches and mismatches are separate features, so a missing value counts as neither.
PAIR_FEATURES = (
    "entry.code = facility.code",
    "contains(facility.code, entry.code)",
    "NOT contains(facility.code, entry.code)",
    "entry.phone = facility.phone",
    "entry.phone <> facility.phone",
    "entry.state <> facility.state",
    "entry.lga <> facility.lga",
    "shared_trigrams",
    "1 - name_edits / greatest(length(entry.name), length(facility.name))",
    "left(entry.name, 4) = left(facility.name, 4)",
    "apart_km IS NOT NULL",
    "exp(-apart_km)",
    "log1p(apart_km)",
)


def _build_comparison_struct() -> Column:
    coordinates = [col(name) for name in COORDINATES]
    normalized_fields = {
        "code": trim("facility_code"),
        "name": name_key("facility_name"),
        "phone": digits("phone_number"),
        "state": lower_trim("state"),
        "lga": lower_trim("lga"),
    }
    return struct(
        *[
            nullif(column, lit("")).alias(name)
            for name, column in normalized_fields.items()
        ],
        when(is_located(*coordinates), to_point(*coordinates)).alias("point"),
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression over ``features``.

    In Spark 4.1, a binary model's own ``transform`` cannot be serialized to tasks once its session
    has observed any metrics.
    """
    weights = lit(model.coefficients.toArray())
    terms = zip_with(
        vector_to_array(col("features")), weights, lambda x, weight: x * weight
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
    )


def learn_agency_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed pair's latest label and predicted match probability.

    Trains a logistic regression on field similarity features, excluding the holdout pairs.
    """
    pair_keys = ["entry_id", "facility_code"]
    labeled_reviews = read_table(spark, data_dir, "match_reviews").where(
        "is_same IS NOT NULL"
    )
    latest_reviews = get_latest_per_key(
        labeled_reviews, pair_keys, ["reviewed_at", "review_id"]
    )
    entries = read_table(spark, data_dir, "agency_entries")
    entries = entries.select(
        "entry_id", _build_comparison_struct().alias("entry")
    ).distinct()
    facilities = read_current_facilities(
        spark, data_dir, [*MATCH_COLUMNS, *COORDINATES]
    )
    facilities = facilities.select(
        "facility_code", _build_comparison_struct().alias("facility")
    )

    pairs = lookup_join(
        latest_reviews, entries, ["entry_id"], keys_from=labeled_reviews
    )
    pairs = lookup_join(pairs, facilities, ["facility_code"], keys_from=labeled_reviews)
    both_have_coordinates = expr(
        "entry.point IS NOT NULL AND facility.point IS NOT NULL"
    )
    derived_columns = {
        "shared_trigrams": jaccard(trigrams("entry.name"), trigrams("facility.name")),
        "name_edits": levenshtein("entry.name", "facility.name"),
        "apart_km": when(
            both_have_coordinates, distance_km("entry.point", "facility.point")
        ),
        "held_out": expr(IS_HOLDOUT),
    }
    features = to_feature_vector(PAIR_FEATURES).alias("features")
    examples = materialize(
        pairs.withColumns(derived_columns).select(
            *pair_keys, "is_same", "held_out", features
        )
    )

    train_df = examples.where("NOT held_out").withColumn(
        "label", expr("double(is_same)")
    )
    match_rate = train_df.agg(avg("label")).first()[0]
    if match_rate in (None, 0, 1):
        score = lit(0.5 if match_rate is None else match_rate)
    else:
        score = _predict_probability(
            LogisticRegression(regParam=0.005, maxIter=20, tol=1e-4).fit(train_df)
        )
    return examples.select(
        *pair_keys, "is_same", "held_out", score.alias("match_score")
    )
