"""Models for facility level classification, doctor count imputation and facility segmentation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    log1p,
    when,
)

from starloom.functions.columns import content_hash
from starloom.plans.learning.features import (
    IS_HOLDOUT,
    to_feature_vector,
    build_capacity_features,
)
from starloom.register.fields import (
    COMMON_SERVICES,
    COUNT_FIELDS,
    DOCTORS,
    LEVELS,
    LIST_FIELDS,
)
from starloom.register.records import read_current_facilities
from starloom.sources.tables import create_small_dataframe
from starloom.storage.scratch import materialize

CAPACITY_FIELDS = ("facility_level", *COUNT_FIELDS, *LIST_FIELDS, *COMMON_SERVICES)
# Declares all three classes to the estimator, even if one is absent from the training data.
LEVEL_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(LEVELS)}}
NUM_SEGMENTS = 6
MAX_REPRESENTABLE_COUNT = 2**31 - 1


def learn_facility_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's reported level and the level predicted from its staff and services.

    Uses multinomial logistic regression, with the holdout set excluded from training.
    """
    levels = lit(list(LEVELS))
    level = col("facility_level")
    features_df = materialize(
        read_current_facilities(spark, data_dir, CAPACITY_FIELDS).select(
            "facility_code",
            when(level.isin(*LEVELS), level).alias("stated_level"),
            expr(IS_HOLDOUT).alias("held_out"),
            to_feature_vector(build_capacity_features(COUNT_FIELDS)).alias("features"),
        )
    )
    label = array_position(levels, col("stated_level")) - 1
    train_df = features_df.where("stated_level IS NOT NULL AND NOT held_out").select(
        "features", label.alias("label", metadata=LEVEL_LABEL_METADATA)
    )
    if train_df.isEmpty():
        predictions = features_df.withColumn("prediction", lit(0))
    else:
        estimator = LogisticRegression(
            family="multinomial", regParam=0.005, maxIter=20, tol=1e-4
        )
        predictions = estimator.fit(train_df).transform(features_df)
    predicted_level = levels[col("prediction").cast("int")].alias("predicted_level")
    return predictions.select(
        "facility_code", "stated_level", "held_out", predicted_level
    )


def learn_missing_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's reported doctor count and an estimate based on its other fields.

    Fits a regression on ln(1 + doctors) without removing outliers. Huber loss keeps placeholder
    values such as 9999 from biasing the fit.
    """
    feature_exprs = [
        *build_capacity_features([name for name in COUNT_FIELDS if name != DOCTORS]),
        *(f"lower(trim(facility_level)) = '{level.lower()}'" for level in LEVELS),
        "lower(trim(ownership)) = 'private'",
    ]
    features_df = materialize(
        read_current_facilities(
            spark, data_dir, [*CAPACITY_FIELDS, "ownership"]
        ).select(
            "facility_code",
            expr(f"if({DOCTORS} < 0, NULL, {DOCTORS}) AS stated_doctors"),
            expr(IS_HOLDOUT).alias("held_out"),
            to_feature_vector(feature_exprs).alias("features"),
        )
    )
    train_df = features_df.where("stated_doctors IS NOT NULL AND NOT held_out")
    train_df = train_df.withColumn("label", log1p("stated_doctors"))
    if train_df.isEmpty():
        predictions = features_df.withColumn("prediction", lit(0.0))
    else:
        estimator = LinearRegression(loss="huber", regParam=0.01, maxIter=40, tol=1e-4)
        predictions = estimator.fit(train_df).transform(features_df)
    return predictions.selectExpr(
        "facility_code",
        "stated_doctors",
        "held_out",
        f"least(greatest(expm1(prediction), 0D), {MAX_REPRESENTABLE_COUNT}D) AS predicted_doctors",
    )


def learn_facility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into six segments by size and staff mix, numbered largest first.

    Runs k-means on ln(1 + count) of the 17 count fields; the reported level is not a feature.
    Returns each facility's segment and its distance to the centroid.
    """
    log_count_exprs = [f"log1p(greatest({name}, 0)) AS {name}" for name in COUNT_FIELDS]
    features_df = read_current_facilities(spark, data_dir, COUNT_FIELDS).selectExpr(
        "facility_code", *log_count_exprs
    )
    features_df = materialize(
        features_df.withColumn("features", to_feature_vector(COUNT_FIELDS))
    )
    has_distinct_vectors = F.min(content_hash(COUNT_FIELDS)) < F.max(
        content_hash(COUNT_FIELDS)
    )
    if features_df.agg(has_distinct_vectors).first()[0]:
        model = KMeans(k=NUM_SEGMENTS, seed=1, maxIter=20, tol=0.01).fit(features_df)
        predictions = model.transform(features_df)
    else:
        predictions = features_df.withColumn("prediction", lit(0))

    clusters = predictions.groupBy("prediction").agg(
        count("*"), array(*map(avg, COUNT_FIELDS))
    )
    clusters_by_size = sorted(
        clusters.collect(), key=lambda cluster: (-cluster[1], cluster[2])
    )
    segments = create_small_dataframe(
        spark,
        [
            (cluster[0], segment, cluster[2])
            for segment, cluster in enumerate(clusters_by_size, 1)
        ],
        "prediction int, segment int, centre array<double>",
    )
    squared_distance = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(COUNT_FIELDS)
    )
    # There is one row per segment, so at most six are broadcast.
    return predictions.join(broadcast(segments), "prediction").selectExpr(
        "facility_code", "segment", f"sqrt({squared_distance}) AS distance_to_centre"
    )
