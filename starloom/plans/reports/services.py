"""Service reports: availability by area, weekday coverage and staffing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
)

from starloom.functions.lists import distinct_items
from starloom.functions.text import lower_trim
from starloom.operators.joins import lookup_join
from starloom.register.areas import area_key
from starloom.register.fields import (
    COMMON_SERVICES,
    DOCTORS,
    SERVICE_LISTS,
    SERVICE_TYPES,
    WEEKDAYS,
)
from starloom.register.records import (
    IS_OPERATING,
    SERVICES,
    read_current_facilities,
    non_empty_service_lists,
    open_weekdays,
)
from starloom.sources.tables import read_table
from starloom.storage.scratch import materialize

# Any one of the listed professions satisfies the staffing requirement for a service type.
REQUIRED_STAFF_BY_SERVICE = {
    "surgical_services": (DOCTORS,),
    "dental_services": ("number_of_dentists", "number_of_dt"),
    "og_services": (DOCTORS, "number_of_midwifes", "number_of_nm"),
}


def services_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operating facilities that list surgical, dental or obstetric services without staff."""
    staff_cols = sorted(
        {
            name
            for required_cols in REQUIRED_STAFF_BY_SERVICE.values()
            for name in required_cols
        }
    )
    service_structs = [
        struct(
            lit(name).alias("field_name"),
            size(distinct_items(name)).alias("services"),
            array(*required_cols).alias("needed"),
        )
        for name, required_cols in REQUIRED_STAFF_BY_SERVICE.items()
    ]
    return (
        read_current_facilities(
            spark,
            data_dir,
            ["state", "operation_status", *REQUIRED_STAFF_BY_SERVICE, *staff_cols],
        )
        .where(IS_OPERATING)
        .select("facility_code", "state", inline(array(*service_structs)))
        .where("services > 0 AND nvl(array_max(needed), 0) <= 0")
        .selectExpr(
            "facility_code",
            "field_name",
            "state",
            "services",
            "if(forall(needed, count -> count <=> 0), 'no_staff', 'not_reported') AS finding",
        )
    )


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operating facilities and LGAs that offer each specialized service, by state."""
    fields = ["state", "lga", "operation_status", DOCTORS, *SERVICE_LISTS]
    operating_df = materialize(
        read_current_facilities(spark, data_dir, fields)
        .where(IS_OPERATING)
        .select("state", "lga", DOCTORS, *SERVICE_LISTS)
        .withColumns({name: distinct_items(name) for name in SERVICE_LISTS})
    )
    group_cols = ["state", "service_type", "service_name"]
    provider_counts = (
        SERVICES.explode(operating_df)
        .where("service_name IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("providers"),
            count_if(col(DOCTORS) > 0).alias("providers_with_doctor"),
            count_distinct("lga").alias("lgas"),
        )
    )
    return (
        lookup_join(provider_counts, operating_df.groupBy("state").count(), ["state"])
        .withColumn("provider_share", expr("providers / count"))
        .drop("count")
    )


def service_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operating providers for every official LGA, service type and weekday.

    Each LGA is aggregated to one row of 42 counts, so LGAs and days without a provider appear
    without joining against the Cartesian product of all combinations.
    """
    weekday_aggs = [
        expr(f"count_if(array_contains(days, '{day.lower()}'))") for day in WEEKDAYS
    ]
    fields = ["state", "lga", "operation_status", "days_of_operation", *SERVICE_LISTS]
    provider_counts = (
        read_current_facilities(spark, data_dir, fields)
        .where(IS_OPERATING)
        .withColumns({"area_key": area_key("state", "lga"), "days": open_weekdays()})
        .withColumn("list", explode(non_empty_service_lists()))
        .groupBy("area_key", "list")
        .agg(array(*weekday_aggs).alias("per_day"))
        .groupBy("area_key")
        .agg(expr("map_from_entries(collect_list(struct(list, per_day))) AS per_list"))
    )
    service_type_map = map_from_arrays(
        lit(list(SERVICE_TYPES)), lit(list(SERVICE_TYPES.values()))
    )
    return (
        read_table(spark, data_dir, "wards")
        .select("state", "lga", area_key("state", "lga"))
        .distinct()
        .join(provider_counts, "area_key", "left")
        .select("*", explode(service_type_map).alias("list", "service_type"))
        .select("*", posexplode(lit(list(WEEKDAYS))).alias("day_no", "day"))
        .selectExpr(
            "state",
            "lga",
            "service_type",
            "day",
            "nvl(per_list[list][day_no], 0) AS providers",
            "providers = 0 AS is_gap",
        )
    )


def common_service_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of facilities offering each common service, by state and level."""
    group_cols = ["state", "facility_level"]
    return (
        read_current_facilities(spark, data_dir, [*group_cols, *COMMON_SERVICES])
        .unpivot(group_cols, list(COMMON_SERVICES), "field_name", "answer")
        .withColumn("answer", lower_trim("answer"))
        .groupBy(*group_cols, "field_name")
        .agg(
            expr("count_if(answer = 'yes') AS yes_count"),
            expr("count_if(answer = 'no') AS no_count"),
            expr("count_if(nvl(answer, '') NOT IN ('yes', 'no')) AS unknown_count"),
        )
        .withColumn("yes_share", expr("try_divide(yes_count, yes_count + no_count)"))
    )
