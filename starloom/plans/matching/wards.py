"""Assign facilities to official wards, tolerating misspelt or missing area names."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from starloom.functions.text import lower_trim
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.joins import lookup_join
from starloom.operators.spatial import nearest_neighbour_join
from starloom.register.areas import filter_valid_coordinates
from starloom.register.fields import AREA, COORDINATES
from starloom.register.records import read_current_facilities
from starloom.sources.tables import read_table
from starloom.storage.scratch import measure, materialize

MAX_DISTANCE_METRES = 25_000


def official_ward_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each facility to the ward with the unique best name match, or else the nearest ward.

    A name matches if it is missing or within one edit. Distance breaks ties between equally good
    matches, or selects from all wards if none match. Distance matching is limited to 25 km.
    """
    area_names = struct(*[lower_trim(level).alias(level) for level in AREA])
    facilities = read_current_facilities(spark, data_dir, [*AREA, *COORDINATES])
    facilities = materialize(
        facilities.select("facility_code", area_names.alias("stated"), *COORDINATES)
    )
    wards = read_table(spark, data_dir, "wards")
    patterns = materialize(
        _build_wildcard_patterns(wards.withColumn("official", area_names))
    )

    best_matches = _find_best_matches(facilities.select("stated").distinct(), patterns)
    facility_matches = materialize(
        lookup_join(facilities, best_matches, ["stated"], "left", keys_from=facilities)
    )
    name_matches = facility_matches.where("candidates = 1").selectExpr(
        "facility_code", "ward_id", "'name'"
    )
    spatial_matches = _find_nearest_candidates(
        facility_matches.where("NOT candidates <=> 1"), patterns
    )
    assignments = name_matches.union(spatial_matches.selectExpr("*", "'coordinates'"))
    assignments = assignments.toDF("facility_code", "ward_id", "matched_by")
    assigned_wards = lookup_join(
        assignments, wards.select("ward_id", *AREA), ["ward_id"]
    )
    return facilities.join(assigned_wards, "facility_code", "left").selectExpr(
        "facility_code", "ward_id", *AREA, "nvl(matched_by, 'none') AS matched_by"
    )


def _build_wildcard_patterns(wards: DataFrame) -> DataFrame:
    """Explode each ward into all eight name/null combinations so that missing names still join."""
    level_exprs = [
        (f"official.{level} AS {level}", f"string(NULL) AS {level}") for level in AREA
    ]
    patterns_sql = ", ".join(
        f"struct({', '.join(fields)})" for fields in product(*level_exprs)
    )
    return wards.selectExpr(
        "ward_id", *COORDINATES, f"explode(array({patterns_sql})) AS pattern"
    )


def _find_best_matches(areas: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each ``stated`` area's lowest-edit-distance patterns and its candidate ward count."""

    def unpivot_names(df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(f"{column}.*").unpivot([], list(AREA), "level", "text").dropna()
        )

    fuzzy_matches = edit_distance_join(
        unpivot_names(areas, "stated"), unpivot_names(patterns, "pattern"), ["level"], 1
    )
    fuzzy_matches = measure(fuzzy_matches)
    for level in AREA:
        probes = areas.withColumns(
            {"level": lit(level), "left_text": col(f"stated.{level}")}
        )
        areas = (
            lookup_join(probes, fuzzy_matches, ["level", "left_text"], "left")
            .where("left_text IS NULL OR right_text IS NOT NULL")
            .selectExpr(
                *areas.columns,
                f"right_text AS {level}",
                f"nvl(edits, 0) AS {level}_edits",
            )
        )
    aggregations = [count("*").alias("wards"), F.min("ward_id").alias("id")]
    pattern_counts = patterns.groupBy("pattern").agg(*aggregations)
    area_window = Window.partitionBy("stated")
    return (
        lookup_join(
            areas.withColumn("pattern", struct(*AREA)), pattern_counts, ["pattern"]
        )
        .withColumn("edits", sum(col(f"{level}_edits") for level in AREA))
        .withColumn("fewest", F.min("edits").over(area_window))
        .where("edits = fewest")
        .withColumn("candidates", F.sum("wards").over(area_window))
        .selectExpr("stated", "pattern", "candidates", "id AS ward_id")
    )


def _find_nearest_candidates(
    facility_matches: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Return (facility_code, ward_id) for each facility's nearest candidate ward.

    Facilities with no matching pattern use the all-null pattern, which matches every ward.
    """
    wildcard_pattern = struct(
        *[lit(None).cast("string").alias(level) for level in AREA]
    )
    probes = filter_valid_coordinates(facility_matches).select(
        "facility_code", coalesce("pattern", wildcard_pattern).alias("pattern"), "point"
    )
    targets = filter_valid_coordinates(patterns).select("ward_id", "pattern", "point")
    return (
        nearest_neighbour_join(
            probes,
            "facility_code",
            targets,
            "ward_id",
            by=["pattern"],
            to_the_metre=True,
        )
        .withColumn("metres", expr("floor(distance_km * 1000 + 0.5D)"))
        .where(col("metres") <= MAX_DISTANCE_METRES)
        .groupBy("facility_code")
        .agg(expr("min_by(ward_id, (metres, ward_id)) AS ward_id"))
    )
