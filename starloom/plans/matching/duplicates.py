"""Detect facilities registered more than once and deduplicate the facility list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.functions.geo import AXES, EARTH_RADIUS_KM, distance_km
from starloom.functions.text import name_key
from starloom.operators.components import connected_components
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.joins import lookup_join
from starloom.operators.similar_texts import find_similar_texts
from starloom.operators.spatial import (
    nearest_neighbour_join,
    grid_cell,
    explode_to_cells_in_radius,
)
from starloom.register.areas import filter_valid_coordinates
from starloom.register.fields import COORDINATES, DOCTORS
from starloom.register.records import RECENCY_COLUMNS, read_current_facilities
from starloom.sources.tables import write_tables
from starloom.storage.scratch import Measured, measure, materialize

MAX_DUPLICATE_DISTANCE_KM = 0.2
MAX_NAME_EDIT_DISTANCE = 3
# The grid cell for this radius is a cube whose diagonal is just under MAX_DUPLICATE_DISTANCE_KM.
CLUSTER_CELL_KM = MAX_DUPLICATE_DISTANCE_KM / 3.5
LISTING_SIMILARITY_THRESHOLD = 0.8
MERGED_FIELDS = ("facility_name", "phone_number", "email_address", DOCTORS)


def select_named_sites(facilities: DataFrame) -> DataFrame:
    """Return (code, text, point) for facilities with both a name and valid coordinates."""
    sites = filter_valid_coordinates(facilities).select(
        col("facility_code").alias("code"),
        name_key("facility_name").alias("text"),
        "point",
    )
    return sites.where("text <> ''")


def find_duplicate_site_pairs(
    sites: DataFrame,
    radius_km: float = MAX_DUPLICATE_DISTANCE_KM,
    margin: str | None = None,
) -> DataFrame:
    """Return pairs of sites within ``radius_km`` whose names are at most three edits apart.

    ``margin`` names an optional column of per-site kilometres added to the distance threshold.

    Names are matched once per grid cell and then joined back to their sites, which avoids a cross
    join of co-located facilities with different names. Each pair is probed from the site with the
    larger margin (the lower cell on ties), so a few large margins don't widen every site's search.
    """
    margin_km = col(margin) if margin else lit(0.0)
    sites = materialize(
        sites.select("code", "text", "point", margin_km.alias("margin"))
    )
    targets = sites.withColumn("cell", grid_cell("point", radius_km))
    probes = explode_to_cells_in_radius(
        sites, radius_km + 2 * col("margin"), radius_km
    ).where((col("margin") > 0) | (col("cell") >= grid_cell("point", radius_km)))
    name_matches = edit_distance_join(probes, targets, ["cell"], MAX_NAME_EDIT_DISTANCE)
    site_columns = ("code", "point", "margin")
    left = probes.selectExpr(
        "cell", "text AS left_text", *[f"{c} AS {c}_a" for c in site_columns]
    )
    right = targets.selectExpr(
        "cell", "text AS right_text", *[f"{c} AS {c}_b" for c in site_columns]
    )
    matched = lookup_join(left, name_matches, ["cell", "left_text"], keys_from=left)
    return (
        lookup_join(matched, right, ["cell", "right_text"])
        .withColumn("cell_a", grid_cell("point_a", radius_km))
        .where(
            "code_a <> code_b AND (margin_b, cell_a, code_a) < (margin_a, cell, code_b)"
        )
        .withColumn("distance_km", distance_km("point_a", "point_b"))
        .where(f"distance_km <= {radius_km}D + margin_a + margin_b")
        .selectExpr(
            "least(code_a, code_b) AS code_a",
            "greatest(code_a, code_b) AS code_b",
            "edits AS name_edits",
            "distance_km",
        )
    )


def build_spanning_edges(sites: DataFrame) -> DataFrame:
    """Build edges (a, b) with the same connected components as `find_duplicate_site_pairs`.

    To limit the edge count in dense areas, sites with the same name in one small cell form a
    cluster of mutual duplicates. Connecting two clusters takes only one pair within the distance
    threshold, which a nearest-neighbour search finds.
    """
    sites = materialize(sites.withColumn("cell", grid_cell("point", CLUSTER_CELL_KM)))
    squared_diagonal = " + ".join(
        f"pow(max(point.{axis}) - min(point.{axis}), 2)" for axis in AXES
    )
    clusters = measure(
        sites.groupBy("text", "cell").agg(
            F.min("code").alias("huddle"),
            min_by("point", "code").alias("point"),
            expr(
                f"1.001D * {EARTH_RADIUS_KM}D * sqrt({squared_diagonal}) AS across_km"
            ),
        )
    )
    cluster_ids = clusters.select("text", "cell", "huddle")
    members = lookup_join(sites, cluster_ids, ["text", "cell"], keys_from=sites).drop(
        "text", "cell"
    )

    representatives = clusters.frame.selectExpr(
        "huddle AS code", "text", "point", "across_km"
    )
    pairs = materialize(find_duplicate_site_pairs(representatives, margin="across_km"))
    is_in_range = col("distance_km") <= MAX_DUPLICATE_DISTANCE_KM
    edges = members.select("huddle", "code").union(
        pairs.where(is_in_range).select("code_a", "code_b")
    )
    unverified_pairs = measure(pairs.where(~is_in_range).select("code_a", "code_b"))
    if unverified_pairs.rows:
        edges = edges.union(_verify_cluster_pairs(unverified_pairs, members))
    return edges.toDF("a", "b")


def _verify_cluster_pairs(pairs: Measured, members: DataFrame) -> DataFrame:
    """Return the cluster pairs whose closest members are within the distance threshold."""
    left_members = members.withColumnRenamed("huddle", "code_a")
    right_members = members.selectExpr("huddle AS code_b", "code AS other", "point")
    probes = lookup_join(left_members, pairs, ["code_a"], keys_from=left_members)
    targets = lookup_join(
        right_members, pairs, ["code_b"], "left_semi", keys_from=right_members
    )
    nearest = nearest_neighbour_join(probes, "code", targets, "other", by=["code_b"])
    verified_pairs = nearest.where(col("distance_km") <= MAX_DUPLICATE_DISTANCE_KM)
    return verified_pairs.select("code_a", "code_b").distinct()


def duplicate_facility_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of nearby facilities with different codes and near-identical names."""
    facilities = read_current_facilities(
        spark, data_dir, ["facility_name", *COORDINATES]
    )
    return find_duplicate_site_pairs(select_named_sites(facilities))


def merge_duplicate_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicates transitively, then write the merged list and the master code mapping.

    A group's master code comes from its most recently scraped member, and each field takes the
    latest non-null value in the group. Returns every facility with its group's merged fields.
    """
    facilities = materialize(
        read_current_facilities(spark, data_dir, [*MERGED_FIELDS, *COORDINATES])
    )
    edges = build_spanning_edges(select_named_sites(facilities))
    components = connected_components(edges).withColumnRenamed("node", "facility_code")
    members = lookup_join(
        facilities, components, ["facility_code"], "left", skewed=False
    )
    members = members.withColumn("component", coalesce("component", "facility_code"))
    recency = struct(*RECENCY_COLUMNS)
    merged = measure(
        members.groupBy("component").agg(
            max_by("facility_code", recency).alias("master_code"),
            count("*").alias("group_size"),
            *[
                max_by(name, when(col(name).isNotNull(), recency)).alias(name)
                for name in MERGED_FIELDS
            ],
        )
    )
    mapped = lookup_join(
        members.select("facility_code", "component"), merged, ["component"]
    )
    tables = {
        "merged_facilities": merged.frame.drop("component"),
        "master_codes": mapped.select("facility_code", "master_code"),
    }
    write_tables(tables, output_dir)
    return mapped.drop("component")


def approx_similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates by name and address only, for lists with unreliable coordinates.

    Pairs share at least 80% of their trigrams. Identical texts are deduplicated before the
    similarity search and are always paired.
    """
    text = name_key(concat("facility_name", "physical_location")).alias("text")
    facilities = read_current_facilities(
        spark, data_dir, ["facility_name", "physical_location"]
    )
    listings = materialize(
        facilities.select("facility_code", text).where("length(text) >= 3")
    )
    distinct_texts = measure(
        listings.groupBy("text").agg(F.min("facility_code").alias("id"))
    )
    facility_text_ids = measure(
        lookup_join(listings, distinct_texts, ["text"], keys_from=listings).drop("text")
    )
    exact_matches = facility_text_ids.frame.where("facility_code <> id").selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    matches = find_similar_texts(
        distinct_texts, LISTING_SIMILARITY_THRESHOLD
    ).unionByName(exact_matches.distinct())
    left, right = (
        facility_text_ids.select(
            col("id").alias(f"id_{side}"), col("facility_code").alias(side)
        )
        for side in "ab"
    )
    return (
        lookup_join(
            lookup_join(left.frame, matches, ["id_a"], keys_from=left.frame),
            right,
            ["id_b"],
        )
        .where("id_a <> id_b OR a < b")
        .selectExpr("least(a, b) AS code_a", "greatest(a, b) AS code_b", "similarity")
    )
