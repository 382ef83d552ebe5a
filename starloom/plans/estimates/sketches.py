"""Approximate distinct counts, quantiles and frequent items. Shuffles sketches, not raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from starloom.functions.columns import content_hash
from starloom.operators.arrivals import landed
from starloom.operators.normalize import parse_sources
from starloom.plans.reports.workforce import unpivot_reported_counts
from starloom.register.fields import CONTACTS, COUNT_FIELDS, SERVICE_LISTS
from starloom.register.records import (
    SERVICES,
    apply_cleaning_rules,
    read_current_facilities,
    offered_services,
)
from starloom.register.star import LISTING_DIMENSIONS, REGISTER_STAR
from starloom.sources.tables import read_table, repartition_if_small
from starloom.storage.batches import BatchStore
from starloom.storage.scratch import measure, create_scratch_folder

# 2**14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most (value count / QUANTILE_ACCURACY).
QUANTILE_ACCURACY = 2000
INDIVIDUAL_FIELDS = (
    "facility_name",
    "alternate_name",
    "registration_no",
    "postal_address",
    *CONTACTS,
)
PLACEHOLDER_ONE_IN = 200
MIN_FACILITIES_PER_PLACEHOLDER = 3


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each large dimension's cardinality per crawl and overall (null ``round_no``)."""
    columns = REGISTER_STAR.narrowed(LISTING_DIMENSIONS).input_columns
    records = read_table(spark, data_dir, "facility_records")
    tables = [dim.table for dim in LISTING_DIMENSIONS]
    hashes = [content_hash(dim.columns).alias(dim.table) for dim in LISTING_DIMENSIONS]
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(table, SKETCH_BITS)).alias(table)
        for table in tables
    ]
    return (
        apply_cleaning_rules(records.select("record_id", "round_no", *columns))
        .select("record_id", "round_no", *hashes)
        .distinct()
        .rollup("round_no")
        .agg(count("*").alias("records"), *estimates)
        .unpivot(["round_no", "records"], tables, "table_name", "members")
        .select("table_name", "round_no", "records", "members")
    )


def service_sketches(records: DataFrame) -> DataFrame:
    """Build an HLL sketch of facility codes per crawl, state and service from raw ``records``."""
    valid_records = apply_cleaning_rules(records).where("facility_code IS NOT NULL")
    return (
        parse_sources(valid_records, [SERVICES])
        .withColumn("service_name", explode(offered_services()))
        .groupBy("round_no", "state", "service_name")
        .agg(hll_sketch_agg("facility_code", SKETCH_BITS).alias("sketch"))
    )


def approx_facilities_per_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many facilities have ever listed each service, per state and nationwide.

    Sketches are stored per crawl. Incremental runs process only crawls that are new or have new
    records. Reprocessing a crawl is safe because merging HLL sketches is idempotent.
    """
    store = BatchStore(
        spark, f"{output_dir or create_scratch_folder(spark)}/service_sketches"
    )
    records = read_table(spark, data_dir, "facility_records")
    crawl_labels = landed(records, "round_no")
    processed_labels = store.everything_written()
    pending = [
        round_no
        for round_no, label in crawl_labels.items()
        if label not in processed_labels
    ]
    if pending or not processed_labels:
        records = records.where(col("round_no").isin(pending))
        records = records.select("round_no", "state", "facility_code", *SERVICE_LISTS)
        sketches = service_sketches(
            repartition_if_small(records, data_dir, "facility_records")
        )
        batch = store.begin_for([crawl_labels[round_no] for round_no in pending])
        batch.write("sketches", sketches)
        batch.publish()
    return (
        store.accumulated("sketches")
        .groupingSets(
            [["state", "service_name"], ["service_name"]], "state", "service_name"
        )
        .agg(
            expr("if(grouping(state) = 0, 'state', 'all') AS area_level"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS facilities"),
        )
        .select("area_level", "state", "service_name", "facilities")
    )


def approx_staff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the bed count and each staff count per facility level."""
    group_columns = ["facility_level", "field_name"]
    estimates = percentile_approx(
        "stated_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = [f"q[{index}] AS {name}" for index, name in enumerate(QUANTILES)]
    return (
        unpivot_reported_counts(
            read_current_facilities(spark, data_dir, ["facility_level", *COUNT_FIELDS])
        )
        .groupBy(*group_columns)
        .agg(count("*").alias("reporting"), estimates.alias("q"))
        .selectExpr(*group_columns, "reporting", *quantile_exprs)
    )


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: supposedly unique values shared by at least 1 in 200 facilities.

    The first pass finds candidates with a fixed number of counters per field and has no false
    negatives. The second counts only those candidates, avoiding a shuffle of the many unique values.
    """
    fields = list(INDIVIDUAL_FIELDS)
    facilities = measure(
        read_current_facilities(spark, data_dir, fields).select(*fields)
    )
    hashes = facilities.frame.select(*[xxhash64(name).alias(name) for name in fields])
    candidates = hashes.freqItems(fields, 0.8 / PLACEHOLDER_ONE_IN).first()
    candidate_exprs = [
        f"if(xxhash64({name}) IN ({', '.join(map(str, frequent_hashes or [0]))}), {name}, NULL) AS {name}"
        for name, frequent_hashes in zip(fields, candidates)
    ]
    return (
        facilities.frame.selectExpr(*candidate_exprs)
        .unpivot([], fields, "field_name", "field_text")
        .where("field_text IS NOT NULL")
        .groupBy("field_name", "field_text")
        .agg(count("*").alias("facilities"))
        .where(f"facilities >= {MIN_FACILITIES_PER_PLACEHOLDER}")
        .where(f"facilities * {PLACEHOLDER_ONE_IN} >= {facilities.rows}")
    )
