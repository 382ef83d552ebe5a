"""Predict services that a facility probably offers but does not list.

The model is a linear autoencoder (Steck, 2019): each service is predicted from all the others.
Training only needs service co-occurrence counts, which tasks compute as matrix products.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, explode, lit

from starloom.plans.learning.features import IS_HOLDOUT
from starloom.register.fields import SERVICE_LISTS
from starloom.register.records import read_current_facilities, offered_services
from starloom.storage.scratch import Measured, measure, materialize

MIN_SUPPORT_DENOMINATOR = 100
NUM_RECOMMENDATIONS = 3
RIDGE_PENALTY = 20.0
# The model has one weight per pair of frequent services. The support threshold bounds the number
# of frequent services at 100 times the average list length. At this limit the model is 200 MB.
MAX_FREQUENT_SERVICES = 5000
MATRIX_BATCH_SIZE = 2048


def find_frequent_services(facility_services: Measured) -> list[str]:
    """Return the services listed by at least 1% of facilities, sorted by name."""
    service_counts = (
        facility_services.frame.select(explode("services").alias("name"))
        .groupBy("name")
        .count()
    )
    frequent = service_counts.where(
        col("count") * MIN_SUPPORT_DENOMINATOR >= facility_services.rows
    )
    service_names = sorted(
        row.name for row in frequent.limit(MAX_FREQUENT_SERVICES + 1).collect()
    )
    if len(service_names) > MAX_FREQUENT_SERVICES:
        raise ValueError(f"more than {MAX_FREQUENT_SERVICES} services are common")
    return service_names


def _iter_indicator_matrices(
    batches: Iterator[pa.RecordBatch], service_names: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices, each with a multi-hot matrix encoding its ``visible`` services."""
    vocabulary = pa.array(service_names, pa.string())
    for batch in batches:
        for start in range(0, batch.num_rows, MATRIX_BATCH_SIZE):
            chunk = batch.slice(start, MATRIX_BATCH_SIZE)
            visible = chunk["visible"]
            row_indices = np.repeat(
                np.arange(chunk.num_rows), visible.value_lengths().to_numpy()
            )
            matrix = np.zeros((chunk.num_rows, len(service_names)))
            matrix[
                row_indices, pc.index_in(visible.flatten(), vocabulary).to_numpy()
            ] = 1
            yield chunk, matrix


def fit_weights(baskets: DataFrame, service_names: list[str]) -> np.ndarray:
    """Fit the weight matrix from listed services (rows) to predicted services (columns).

    The last row holds the intercept for each service.
    """
    dim = len(service_names) + 1

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((dim, dim))
        for _, matrix in _iter_indicator_matrices(batches, service_names):
            matrix = np.column_stack([matrix, np.ones(len(matrix))])
            gram_matrix += matrix.T @ matrix
        nonzero_indices = np.flatnonzero(gram_matrix)
        yield pa.record_batch(
            {"cell": nonzero_indices, "times": gram_matrix.ravel()[nonzero_indices]}
        )

    partial_counts = baskets.select("visible").mapInArrow(
        count_cooccurrences, "cell bigint, times double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    gram_matrix = np.zeros(dim * dim)
    gram_matrix[total_counts["cell"].to_numpy()] = total_counts["times"].to_numpy()
    precision = np.linalg.inv(
        gram_matrix.reshape(dim, dim) + RIDGE_PENALTY * np.eye(dim)
    )
    return (np.eye(dim) - precision / np.diag(precision))[:, :-1]


def recommend_services(
    baskets: DataFrame, service_names: list[str], weights: np.ndarray
) -> DataFrame:
    """Replace ``visible`` with the three highest-scoring services that it does not contain."""
    broadcast_weights = baskets.sparkSession.sparkContext.broadcast(weights)
    passthrough_df = baskets.drop("visible")
    suggestion_columns = [
        f"suggestion_{rank}" for rank in range(1, NUM_RECOMMENDATIONS + 1)
    ]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_weights.value
        vocabulary = pa.array(service_names, pa.string())
        for chunk, matrix in _iter_indicator_matrices(batches, service_names):
            scores = np.where(
                matrix > 0, -np.inf, (matrix @ model[:-1] + model[-1]).round(9)
            )
            chunk = chunk.drop_columns(["visible"])
            for column in suggestion_columns:
                top_indices = scores.argmax(axis=1)
                no_candidates = np.isneginf(scores).all(axis=1)
                chunk = chunk.append_column(
                    column, vocabulary.take(pa.array(top_indices, mask=no_candidates))
                )
                scores[np.arange(len(top_indices)), top_indices] = -np.inf
            yield chunk

    schema = passthrough_df.selectExpr(
        "*", *[f"string(NULL) AS {column}" for column in suggestion_columns]
    ).schema
    return baskets.mapInArrow(predict_batches, schema)


def learn_missing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three likely but unlisted services for each facility.

    For leave-one-out evaluation, one listed service of each holdout facility is masked from the
    model and returned as ``hidden_service``.
    """
    facilities = read_current_facilities(spark, data_dir, SERVICE_LISTS)
    facility_services = measure(
        facilities.select("facility_code", offered_services().alias("services"))
    )
    service_names = find_frequent_services(facility_services)
    vocabulary = lit(service_names).cast("array<string>")
    hashed_services = "transform(common, name -> struct(sha2(concat(facility_code, name), 256), name))"
    hidden_service = f"if({IS_HOLDOUT} AND size(common) > 1, array_min({hashed_services}).name, NULL)"
    baskets = materialize(
        facility_services.frame.withColumn(
            "common", array_intersect("services", vocabulary)
        )
        .where("size(common) > 0")
        .selectExpr(
            "facility_code",
            f"{hidden_service} AS hidden_service",
            "array_except(common, array(hidden_service)) AS visible",
        )
    )
    return recommend_services(
        baskets, service_names, fit_weights(baskets, service_names)
    )
