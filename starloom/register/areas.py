"""Join keys for matching reported areas to official ones, and coordinate validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, struct, when

from starloom.functions.geo import is_located, to_point
from starloom.functions.text import lower_trim
from starloom.sources.tables import read_table


def area_key(*columns: str) -> Column:
    """Build the ``area_key`` join key from trimmed, lowercased area names; null if any is null."""
    key = struct(*[lower_trim(name).alias(name) for name in columns])
    return when(concat(*columns).isNotNull(), key).alias("area_key")


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add a ``point`` column."""
    longitude = col("longitude")
    latitude = col("latitude")
    valid_df = df.where(is_located(longitude, latitude))
    return valid_df.withColumn("point", to_point(longitude, latitude))


def located_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_coordinates(read_table(spark, data_dir, "wards"))
