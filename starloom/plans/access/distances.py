"""Distances between facilities and wards, independent of stated areas and their boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, min_by

from starloom.functions.geo import distance_km, is_located, to_point
from starloom.operators.joins import lookup_join
from starloom.operators.spatial import nearest_neighbour_join, distance_join
from starloom.register.areas import area_key, filter_valid_coordinates, located_wards
from starloom.register.fields import AREA, COORDINATES, DOCTORS, SERVICE_LISTS
from starloom.register.records import (
    IS_OPERATING,
    read_current_facilities,
    non_empty_service_lists,
)
from starloom.storage.scratch import materialize

MISPLACED_KM = 25
REFERRALS_PER_FACILITY = 3
NEARBY_KM = 10
CATCHMENT_KM = 25


def read_operating_sites(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read the code, point and given fields of operating facilities with valid coordinates."""
    facilities = read_current_facilities(
        spark, data_dir, ["operation_status", *COORDINATES, *fields]
    )
    return filter_valid_coordinates(facilities.where(IS_OPERATING)).select(
        "facility_code", "point", *fields
    )


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities more than 25 km from their stated ward.

    Each row includes the nearest ward and whether latitude and longitude appear to be swapped.
    """
    wards = located_wards(spark, data_dir)
    stated_wards = wards.groupBy(area_key(*AREA)).agg(
        F.min("ward_id").alias("stated_ward_id"),
        min_by("point", "ward_id").alias("centre"),
    )
    facilities = filter_valid_coordinates(
        read_current_facilities(spark, data_dir, [*AREA, *COORDINATES])
    )
    swapped = col("latitude"), col("longitude")
    looks_swapped = is_located(*swapped) & (
        distance_km("swapped", "centre") <= MISPLACED_KM
    )
    misplaced = (
        lookup_join(facilities.select("*", area_key(*AREA)), stated_wards, ["area_key"])
        .withColumns(
            {"off_by_km": distance_km("point", "centre"), "swapped": to_point(*swapped)}
        )
        .where(col("off_by_km") > MISPLACED_KM)
        .withColumn("looks_swapped", looks_swapped)
        .select(
            "facility_code", "point", "stated_ward_id", "off_by_km", "looks_swapped"
        )
    )
    return nearest_neighbour_join(
        misplaced, "facility_code", wards, "ward_id"
    ).selectExpr(
        "facility_code",
        "stated_ward_id",
        "off_by_km AS distance_km",
        "ward_id AS nearest_ward_id",
        "looks_swapped",
    )


def nearest_referral_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each primary facility's three nearest secondary or tertiary facilities with a doctor."""
    sites = materialize(
        read_operating_sites(spark, data_dir, ["facility_level", DOCTORS])
    )
    primary = sites.where("facility_level = 'Primary'").select("facility_code", "point")
    hospitals = sites.where(
        f"facility_level IN ('Secondary', 'Tertiary') AND {DOCTORS} > 0"
    )
    hospitals = hospitals.selectExpr("facility_code AS hospital_code", "point")
    nearest_hospitals = nearest_neighbour_join(
        primary,
        "facility_code",
        hospitals,
        "hospital_code",
        count=REFERRALS_PER_FACILITY,
        to_the_metre=True,
    )
    return nearest_hospitals.select(
        "facility_code", "place", "hospital_code", "distance_km"
    )


def ward_service_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nearest-provider distance and provider count within 10 km per ward and service list."""
    key = ["ward_id", "field_name"]
    wards = located_wards(spark, data_dir).select("ward_id", "point")
    provider_locations = materialize(
        read_operating_sites(spark, data_dir, SERVICE_LISTS)
        .select("point", explode(non_empty_service_lists()).alias("field_name"))
        .groupBy("field_name", "point")
        .count()
    )
    nearby_providers = (
        distance_join(provider_locations, wards, NEARBY_KM)
        .groupBy(*key)
        .agg(F.min("distance_km").alias("nearby_km"), F.sum("count").alias("providers"))
    )
    ward_services = wards.withColumn("field_name", explode(lit(list(SERVICE_LISTS))))
    ward_services = materialize(ward_services.join(nearby_providers, key, "left"))
    # Run the nearest-neighbour search only for wards with no nearby provider.
    unserved = ward_services.where("providers IS NULL").select(*key, "point")
    targets = provider_locations.withColumn("spot", col("point"))
    nearest = nearest_neighbour_join(
        unserved, "ward_id", targets, "spot", by=["field_name"]
    )
    return ward_services.join(
        nearest.select(*key, "distance_km"), key, "left"
    ).selectExpr(
        *key,
        "nvl(nearby_km, distance_km) AS nearest_km",
        "nvl(providers, 0) AS providers_within_10km",
    )


def catchment_doctor_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's doctors per 10,000 people by two-step floating catchment area (2SFCA).

    Each facility's doctor count is divided by the population within 25 km, and each ward sums the
    ratios of the facilities in range (Luo and Wang, 2003). Facilities with identical coordinates
    are aggregated first.
    """
    wards = located_wards(spark, data_dir).where("population > 0")
    supply = (
        read_operating_sites(spark, data_dir, [DOCTORS])
        .where(col(DOCTORS) > 0)
        .groupBy("point")
        .agg(count("*").alias("suppliers"), F.sum(DOCTORS).alias("doctors"))
    )
    catchments = distance_join(
        materialize(supply),
        wards.select("ward_id", "population", "point"),
        CATCHMENT_KM,
    )
    demand = catchments.groupBy("point").agg(F.sum("population").alias("people"))
    ward_access = (
        lookup_join(catchments, demand, ["point"], keys_from=catchments)
        .groupBy("ward_id")
        .agg(
            F.sum("suppliers").alias("suppliers"),
            expr("sum(doctors / people) AS share"),
        )
    )
    return wards.join(ward_access, "ward_id", "left").selectExpr(
        "ward_id",
        "nvl(suppliers, 0) AS suppliers",
        "1e4 * nvl(share, 0) AS doctors_per_10k",
    )
