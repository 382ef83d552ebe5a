"""Exact geospatial distance joins, implemented as equi-joins on ``point`` rows (see `geo`)."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    row_number,
    sequence,
    struct,
)

from starloom.functions.geo import AXES, EARTH_RADIUS_KM, km_to_chord, distance_km
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import add_row_numbers
from starloom.session import shuffle_partitions
from starloom.storage.scratch import Measured, measure

BOXES_PER_BOX = 16
_ROUNDING_ERROR = 1e-12


def _search_radius(km: float) -> float:
    return km_to_chord(km) + _ROUNDING_ERROR


def grid_cell(point: str, km: float) -> Column:
    """Return the cell containing a point, in a 3D grid with cells twice as wide as ``km``."""
    indices = [
        f"floor({point}.{axis} / {2 * _search_radius(km)}D) AS {axis}" for axis in AXES
    ]
    return expr(f"struct({', '.join(indices)})")


def nearby_cells(point: str, km: float) -> Column:
    """Return the eight grid cells that together cover everything within ``km`` of a point."""
    min_index = {
        axis: f"floor({point}.{axis} / {2 * _search_radius(km)}D - 0.5D)"
        for axis in AXES
    }
    cells = [
        ", ".join(
            f"{min_index[axis]} + {offset} AS {axis}"
            for axis, offset in zip(AXES, offsets)
        )
        for offsets in product((0, 1), repeat=len(AXES))
    ]
    return expr(f"array({', '.join(f'struct({cell})' for cell in cells)})")


def explode_to_cells_in_radius(
    points: DataFrame, radius_km: Column, km: float
) -> DataFrame:
    """Explode each row to every ``cell`` of the ``km`` grid that may lie within ``radius_km``."""
    radius = radius_km / EARTH_RADIUS_KM + _ROUNDING_ERROR
    cell_size = 2 * _search_radius(km)
    exploded = points
    for axis in AXES:
        bounds = [
            floor((col("point")[axis] + offset) / cell_size)
            for offset in (-radius, radius)
        ]
        exploded = exploded.withColumn(f"_{axis}", explode(sequence(*bounds)))
    cell = struct(*[col(f"_{axis}").alias(axis) for axis in AXES])
    return exploded.select(*points.columns, cell.alias("cell"))


def distance_join(points: DataFrame, centres: DataFrame, km: float) -> DataFrame:
    """Join each point to every centre at most ``km`` away, adding ``distance_km``.

    Centres are replicated to their nearby cells, so they should be the smaller side. Their point
    is returned as ``centre``.
    """
    replicated = centres.withColumnRenamed("point", "centre").withColumn(
        "_cell", explode(nearby_cells("centre", km))
    )
    return (
        lookup_join(
            points.withColumn("_cell", grid_cell("point", km)), replicated, ["_cell"]
        )
        .withColumn("distance_km", distance_km("point", "centre"))
        .where(col("distance_km") <= km)
        .drop("_cell")
    )


def nearest_neighbour_join(
    probes: DataFrame,
    probe_id: str,
    targets: DataFrame,
    target_id: str,
    count: int = 1,
    by: Sequence[str] = (),
    to_the_metre: bool = False,
) -> DataFrame:
    """Join each probe to its ``count`` nearest targets matching on ``by``, with no distance limit.

    Adds ``place`` (the rank), ``target_id`` and ``distance_km``. Ties go to the smaller target id.
    With ``to_the_metre``, distances are rounded to the nearest metre for ranking.

    Targets are sorted along a space-filling curve and packed into an R-tree, which stays balanced
    regardless of point density. Probes descend one level per join and prune every bounding box
    that lies beyond one guaranteed to contain enough targets.
    """
    levels = _build_rtree_levels(targets, target_id, count, by)
    tolerance = km_to_chord(0.001 if to_the_metre else 0) + _ROUNDING_ERROR
    min_deltas = [
        f"greatest(low.{a} - point.{a}, point.{a} - high.{a}, 0D)" for a in AXES
    ]
    max_deltas = [f"greatest(point.{a} - low.{a}, high.{a} - point.{a})" for a in AXES]
    min_dist, max_dist = (
        f"sqrt({' + '.join(f'{d} * {d}' for d in deltas)})"
        for deltas in (min_deltas, max_deltas)
    )
    in_bounds = f"_edge <= _bound + {tolerance}D"
    probe_window = Window.partitionBy(probe_id, *by)

    def expand_frontier(frontier: DataFrame, level: Measured) -> DataFrame:
        """Join the frontier's boxes to their children. A top-level box is its own parent."""
        parent_id = "_box" if level is levels[-1] else f"_box div {BOXES_PER_BOX}"
        children = level.select("*", expr(parent_id).alias("_outer"))
        return lookup_join(
            frontier.withColumnRenamed("_box", "_outer"), children, [*by, "_outer"]
        )

    frontier = probes.repartition(shuffle_partitions(probes.sparkSession), probe_id)
    root_boxes = f"explode(sequence(0L, {BOXES_PER_BOX - 1})) AS _box"
    frontier = frontier.selectExpr("*", root_boxes, "double('Infinity') AS _bound")
    for boxes in reversed(levels[1:]):
        upper_bound = expr(f"if(targets >= {count}, {max_dist}, NULL)")
        frontier = (
            expand_frontier(frontier, boxes)
            .select(
                *frontier.columns,
                expr(min_dist).alias("_edge"),
                upper_bound.alias("_enough"),
            )
            .where(in_bounds)
            .withColumn("_bound", least("_bound", F.min("_enough").over(probe_window)))
            .where(in_bounds)
            .select(*frontier.columns)
        )
    distance = expr(
        "floor(distance_km * 1000 + 0.5D)" if to_the_metre else "distance_km"
    )
    return (
        expand_frontier(frontier, levels[0])
        .withColumn("_edge", expr(min_dist))
        .where(in_bounds)
        .select(
            *probes.columns, target_id, distance_km("point", "low").alias("distance_km")
        )
        .withColumn(
            "place", row_number().over(probe_window.orderBy(distance, target_id))
        )
        .where(col("place") <= count)
    )


def _build_rtree_levels(
    targets: DataFrame, target_id: str, count: int, by: Sequence[str]
) -> list[Measured]:
    """Build the R-tree levels bottom-up, starting with one leaf bounding box per target."""
    # Among targets with identical coordinates, only those with the smallest ids can be selected.
    rank_at_point = row_number().over(
        Window.partitionBy(*by, "point").orderBy(target_id)
    )
    eligible = targets.withColumn("_rank", rank_at_point).where(col("_rank") <= count)
    z_indexed = eligible.select(
        *by, target_id, "point", _z_order("point").alias("_curve")
    )
    numbered = add_row_numbers(z_indexed, [*by, "_curve", target_id], "_number")
    leaf_exprs = [
        "_number - 1 AS _box",
        "point AS low",
        "point AS high",
        "1L AS targets",
    ]
    levels = [numbered.select(*by, target_id, *map(expr, leaf_exprs))]

    bbox_aggs = [
        expr(
            f"struct({', '.join(f'{agg_func}({name}.{a}) AS {a}' for a in AXES)}) AS {name}"
        )
        for name, agg_func in (("low", "min"), ("high", "max"))
    ]
    while BOXES_PER_BOX ** len(levels) < numbered.rows:
        by_parent = levels[-1].frame.groupBy(
            *by, expr(f"_box div {BOXES_PER_BOX} AS _box")
        )
        levels.append(
            measure(by_parent.agg(*bbox_aggs, F.sum("targets").alias("targets")))
        )
    return levels


def _z_order(point: str) -> Column:
    """Return a point's Z-order (Morton) index over longitude and latitude."""
    normalized = (
        f"atan2({point}.y, {point}.x) / (2 * pi()) + 0.5D",
        f"asin({point}.z) / (2 * pi()) + 0.5D",
    )
    # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
    lon_bits, lat_bits = (
        f"bigint(conv(bin(bigint(({coord}) * {2**30})), 4, 10))" for coord in normalized
    )
    return expr(f"2 * {lon_bits} + {lat_bits}")
