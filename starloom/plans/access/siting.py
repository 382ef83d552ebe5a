"""Select sites for new facilities using greedy maximum coverage."""

from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from starloom.operators.joins import lookup_join
from starloom.operators.spatial import distance_join
from starloom.plans.access.distances import NEARBY_KM, read_operating_sites
from starloom.register.areas import located_wards
from starloom.sources.tables import create_small_dataframe
from starloom.storage.scratch import materialize

NUM_NEW_SITES = 20
PICKS_SCHEMA = "pick_no int, ward_id bigint, wards_gained bigint, people_gained bigint, people_left bigint"


def greedy_cover(coverage: DataFrame, num_sites: int) -> list[Row]:
    """Return the first ``num_sites`` greedy selections as (site, wards, people) rows.

    ``coverage`` has columns (site, need, wards, people), where ``need`` identifies a demand point.

    Marginal gains never increase, so a site that ranks first for every demand point it covers will
    be selected with its current gain, regardless of earlier selections. Each iteration selects all
    such sites at once, so a few iterations suffice instead of one per site.
    """

    def sort_key(row: Row) -> tuple[int, int]:
        return -row.people, row.site

    selected = []
    while True:
        coverage = materialize(coverage)
        gains = coverage.groupBy("site").agg(
            struct(
                F.sum("people").alias("people"), F.sum("wards").alias("wards")
            ).alias("gain")
        )
        dominant_sites = (
            lookup_join(coverage, gains, ["site"], keys_from=coverage)
            .groupBy("need", "wards")
            .agg(expr("min_by(struct(site, gain), struct(-gain.people, site)) AS best"))
            .groupBy("best.site", "best.gain")
            .agg(F.sum("wards").alias("wards_won"))
            .where("wards_won = gain.wards")
            .select("site", "gain.*")
            .orderBy(desc("people"), "site")
            .take(num_sites)
        )
        selected = sorted(selected + dominant_sites, key=sort_key)[:num_sites]
        if not dominant_sites or (
            len(selected) == num_sites
            and sort_key(dominant_sites[0]) >= sort_key(selected[-1])
        ):
            return selected
        covered = coverage.where(
            col("site").isin([row.site for row in dominant_sites])
        ).select("need")
        coverage = lookup_join(
            coverage, covered, ["need"], "left_anti", keys_from=coverage
        )


def new_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the 20 ward centres that cover the most unserved people within 10 km."""
    centres = materialize(
        located_wards(spark, data_dir)
        .groupBy("point")
        .agg(
            F.min("ward_id").alias("need"),
            expr("count_if(population > 0) AS wards"),
            expr("sum(greatest(population, 0)) AS people"),
        )
    )
    inhabited = centres.where("people > 0")
    facilities = read_operating_sites(spark, data_dir, []).select("point").distinct()
    served = distance_join(facilities, inhabited, NEARBY_KM).select("need").distinct()
    unserved = materialize(inhabited.join(served, "need", "left_anti"))
    coverage = distance_join(
        centres.selectExpr("need AS site", "point"), unserved, NEARBY_KM
    )
    selected = greedy_cover(
        coverage.select("site", "need", "wards", "people"), NUM_NEW_SITES
    )

    unserved_population = unserved.agg(F.sum("people")).first()[0]
    cumulative_gains = accumulate(row.people for row in selected)
    rows = [
        (
            pick_no,
            row.site,
            row.wards,
            row.people,
            unserved_population - cumulative_gain,
        )
        for pick_no, (row, cumulative_gain) in enumerate(
            zip(selected, cumulative_gains), 1
        )
    ]
    return create_small_dataframe(spark, rows, PICKS_SCHEMA)
