"""Alternative dimensional models built with the same operators as the register's star schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_distinct, col, count, split

from starloom.functions.lists import distinct_items
from starloom.operators.integrity import require_sound_keys
from starloom.operators.joins import lookup_join
from starloom.operators.normalize import MultiValued, parse_sources
from starloom.operators.ordering import add_row_numbers
from starloom.operators.star import (
    Dimension,
    StarSchema,
    build_hash_keyed_star,
    build_star,
)
from starloom.register.fields import COUNT_FIELDS, FIELDS, LIST_FIELDS, SERVICE_LISTS
from starloom.register.records import (
    SERVICES,
    apply_cleaning_rules,
    read_current_facilities,
    offered_services,
    read_raw_records,
)
from starloom.register.star import REGISTER_STAR
from starloom.sources.tables import read_table, repartition_if_small, write_tables
from starloom.storage.scratch import create_scratch_folder, materialize


def _split_words(text: Column) -> Column:
    return split(text, " ")


ORDERS_STAR = StarSchema(
    fact="fact_order_lines",
    dimensions=(
        Dimension(
            "dim_customer",
            "customer_key",
            ("c_name", "c_mktsegment"),
            key_type="bigint",
        ),
        Dimension(
            "dim_product",
            "product_key",
            ("p_brand", "p_type", "p_size"),
            key_type="bigint",
        ),
        Dimension(
            "dim_status",
            "status_key",
            ("l_returnflag", "l_linestatus"),
            key_type="bigint",
        ),
        Dimension("dim_word", "word_key", ("word",), key_type="bigint"),
    ),
    measures=("l_quantity",),
    lists=(MultiValued("word", ("p_name",), parse=_split_words),),
)


def hash_keyed_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the register's star schema with keys stable across reloads, and return the fact table.

    Each key is a 64-bit hash of its dimension member, which avoids the sort and joins needed for
    sequential keys. On a hash collision, the job fails rather than returning incorrect results.
    """
    listings = (
        read_table(spark, data_dir, "facility_records").select(*FIELDS).distinct()
    )
    star = build_hash_keyed_star(apply_cleaning_rules(listings), REGISTER_STAR)
    written_tables = write_tables(
        star.tables(), f"{output_dir or create_scratch_folder(spark)}/hash_keyed"
    )
    require_sound_keys(written_tables, REGISTER_STAR)
    return written_tables[REGISTER_STAR.fact]


def declared_star_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: StarSchema = ORDERS_STAR,
) -> DataFrame:
    """Build and write the tables in ``schema`` from order lines, and return the fact table."""
    lines, orders, customers, parts = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "part")
    )

    def select_required_columns(df: DataFrame, **join_keys: str) -> DataFrame:
        columns = [name for name in df.columns if name in schema.input_columns]
        return df.select(
            *[col(key).alias(name) for name, key in join_keys.items()], *columns
        )

    lines = select_required_columns(lines, order_id="l_orderkey", part_id="l_partkey")
    orders = select_required_columns(
        orders, order_id="o_orderkey", customer_id="o_custkey"
    )
    customers = select_required_columns(customers, customer_id="c_custkey")
    parts = select_required_columns(parts, part_id="p_partkey")

    customer_orders = lookup_join(
        orders, customers, ["customer_id"], "left", keys_from=orders
    )
    df = repartition_if_small(lines, data_dir, "lineitem")
    df = lookup_join(df, customer_orders, ["order_id"], "left", keys_from=lines)
    df = lookup_join(df, parts, ["part_id"], "left", keys_from=lines)
    star = build_star(df.select(*schema.input_columns), schema)
    return write_tables(star.tables(), output_dir)[schema.fact]


def services_by_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a services dimension keyed by name and type, including the name-only dimension's key.

    A ``type_count`` above 1 marks a name for which the name-only dimension can keep just one type.
    """
    parsed_df = parse_sources(
        apply_cleaning_rules(read_raw_records(spark, data_dir, SERVICE_LISTS)),
        [SERVICES],
    )
    deduplicated_df = parsed_df.withColumns(
        {name: array_distinct(name) for name in SERVICE_LISTS}
    )
    key_cols = ["service_name", "service_type"]
    services = (
        SERVICES.explode(deduplicated_df)
        .groupBy(*key_cols)
        .agg(count("*").alias("records"))
    )
    # Each name has at most one row per service type here, so window partitions stay small.
    services = services.withColumn(
        "type_count", count("*").over(Window.partitionBy("service_name"))
    )
    services = add_row_numbers(services, key_cols, "typed_key").frame
    name_keys = add_row_numbers(
        services.select("service_name").distinct(), ["service_name"], "ss_key"
    )
    return lookup_join(services, name_keys, ["service_name"], skewed=False).selectExpr(
        "int(typed_key)", *key_cols, "int(ss_key)", "records", "int(type_count)"
    )


def _build_bridge(facilities: DataFrame, name: str, members: Column) -> DataFrame:
    return facilities.withColumn("members", members).selectExpr(
        "facility_code",
        f"'{name}' AS bridge",
        "explode_outer(members) AS member_name",
        "1 / greatest(size(members), 1) AS weight",
    )


def star_bridges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an additive model: a facility-grain fact table with day and service bridge tables.

    A facility's weights sum to 1 in each bridge table, so weighted totals avoid double counting.
    Returns the union of both bridge tables.
    """
    facilities = materialize(
        read_current_facilities(spark, data_dir, [*COUNT_FIELDS, *LIST_FIELDS])
    )
    tables = {
        "fact_facilities": facilities.select("facility_code", *COUNT_FIELDS),
        "bridge_days": _build_bridge(
            facilities, "day", distinct_items("days_of_operation")
        ),
        "bridge_services": _build_bridge(facilities, "service", offered_services()),
    }
    written_tables = write_tables(tables, output_dir)
    return written_tables["bridge_days"].union(written_tables["bridge_services"])
