"""Frequent itemset mining over the specialized services that facilities offer."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, product, try_divide

from starloom.operators.joins import lookup_join
from starloom.register.fields import SERVICE_LISTS
from starloom.register.records import read_current_facilities, offered_services
from starloom.session import shuffle_partitions
from starloom.storage.scratch import measure, materialize

MIN_SUPPORT_COUNT = 20
MIN_SUPPORT_DENOMINATOR = 50


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every set of services offered together by at least 20 facilities and 2% of the total.

    ``lift`` is the ratio of observed support to the support expected for independent services.
    """
    facilities = read_current_facilities(spark, data_dir, SERVICE_LISTS)
    baskets = measure(facilities.select(offered_services().alias("items")))
    min_count = max(
        MIN_SUPPORT_COUNT, math.ceil(baskets.rows / MIN_SUPPORT_DENOMINATOR)
    )
    # Subtract 0.5 so that rounding error in the support fraction cannot add or drop an itemset.
    min_support = (min_count - 0.5) / max(baskets.rows, min_count)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=shuffle_partitions(spark)
    )
    train_df = baskets.frame if baskets.rows >= min_count else baskets.frame.limit(0)
    itemsets = materialize(fp_growth.fit(train_df).freqItemsets)
    itemsets = itemsets.withColumn("share", try_divide("freq", lit(baskets.rows)))
    item_support = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS item", "share AS alone"
    )
    exploded_items = itemsets.withColumn("item", explode("items"))
    return (
        lookup_join(exploded_items, item_support, ["item"], keys_from=exploded_items)
        .groupBy(*itemsets.columns)
        .agg(product("alone").alias("if_independent"))
        .selectExpr(
            "array_join(sort_array(items), '; ') AS bundle",
            "size(items) AS bundle_size",
            "freq AS facilities",
            "share / if_independent AS lift",
        )
    )
