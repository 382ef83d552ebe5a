"""Publish the warehouse for analysts using the data model's names, with a data dictionary."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from starloom.functions.columns import quoted
from starloom.plans.warehouse.load import Warehouse, load_uploads
from starloom.register.star import FACT, REGISTER_STAR, get_declared_types
from starloom.register.views import model_column, model_table
from starloom.sources.tables import create_small_dataframe, write_table
from starloom.storage.scratch import create_scratch_folder

DOCTORS_REPORT = """
    SELECT Facility_Key, Facility_Name FROM {database}.dim_institutions
    WHERE Facility_Key IN (
        SELECT DISTINCT Facility_Key FROM {database}.fact_personnel WHERE Number_of_Doctors > 0)
    ORDER BY Facility_Key"""
# Maps Spark types to the data model's type names.
MODEL_TYPES = {
    "int": "integer",
    "string": "text",
    "double": "double precision",
    "timestamp_ntz": "timestamp without time zone",
}
DECLARED_COLUMNS_SCHEMA = (
    "table_name string, column_name string, data_type string, refers_to string,"
    " is_attribute boolean"
)


def publish_views(warehouse: Warehouse, database: str = "default") -> None:
    """Create seven catalog views over the latest complete load, without copying data.

    The views are visible to all sessions sharing the catalog. Fact table files are sorted by key.
    """
    spark = warehouse.spark
    latest_batch = warehouse.latest()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for table in REGISTER_STAR.tables:
        columns = [
            f"{name} AS {quoted(model_column(name))}"
            for name in get_declared_types(table)
        ]
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{model_table(table)}"
            f" AS SELECT {', '.join(columns)} FROM parquet.{quoted(latest_batch.path(table))}"
        )


def build_data_dictionary(spark: SparkSession, database: str = "default") -> DataFrame:
    """Return one row per published column with its type, foreign key target and statistics."""
    referenced_tables = {
        dim.key: model_table(dim.table) for dim in REGISTER_STAR.dimensions
    }
    # Conflicting attribute values are resolved by picking one, so distinct counts are meaningless.
    attributes = {name for dim in REGISTER_STAR.dimensions for name in dim.attributes}
    column_metadata, cols_by_view_and_type = [], {}
    for table in REGISTER_STAR.tables:
        for name, data_type in get_declared_types(table).items():
            view, column = model_table(table), model_column(name)
            refers_to = referenced_tables.get(name) if table == FACT else None
            column_metadata.append(
                (view, column, MODEL_TYPES[data_type], refers_to, name in attributes)
            )
            cols_by_view_and_type.setdefault((view, data_type), []).append(column)
    stats_dfs = [
        _compute_column_stats(spark, database, view, names)
        for (view, _), names in cols_by_view_and_type.items()
    ]
    column_stats = reduce(DataFrame.union, stats_dfs)
    return (
        create_small_dataframe(spark, column_metadata, DECLARED_COLUMNS_SCHEMA)
        .join(column_stats, ["table_name", "column_name"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "data_type",
            "refers_to",
            "nvl(row_count, 0) AS row_count",
            "nvl(null_count, 0) AS null_count",
            "if(is_attribute, NULL, nvl(distinct_values, 0)) AS distinct_values",
        )
    )


def _compute_column_stats(
    spark: SparkSession, database: str, view: str, columns: list[str]
) -> DataFrame:
    """Compute row, null and distinct counts for a view's ``columns``, which must share a type.

    Values are counted with map-side aggregation. A separate distinct count for each column would
    instead duplicate every full-width row once per column.
    """
    return (
        spark.table(f"{quoted(database)}.{view}")
        .select(posexplode(array(*map(quoted, columns))).alias("place", "value"))
        .groupBy("place", "value")
        .agg(count("*").alias("cells"))
        .groupBy(lit(columns)[col("place")].alias("column_name"))
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
            expr("count(value) AS distinct_values"),
        )
        .withColumn("table_name", lit(view))
    )


def data_model_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Load the uploads, publish the data model's views and return the data dictionary.

    Also runs the recurring doctors report on the views and writes it to the warehouse folder.
    """
    warehouse = Warehouse(spark, output_dir or create_scratch_folder(spark))
    load_uploads(warehouse, data_dir)
    publish_views(warehouse, database)
    report = spark.sql(DOCTORS_REPORT.format(database=quoted(database)))
    write_table(report, warehouse.folder, "doctors_report")
    return build_data_dictionary(spark, database)
