"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its leader: the lowest-ranked of itself and its neighbours.
A ranking is used for two iterations, which collapses any hub with its whole neighbourhood. Each new
pseudo-random ranking removes a constant fraction of a path's nodes, so the number of iterations is
logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.joins import lookup_join
from starloom.session import compute_task_count
from starloom.storage.scratch import Measured, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node that ``edges`` (a, b) connects to another node.

    The component id is one of the component's nodes; the choice is arbitrary but deterministic.
    """
    remaining = measure(_normalize_edges(edges))
    leader_maps = []
    while not leader_maps or remaining.rows:
        num_partitions = compute_task_count(edges.sparkSession, remaining.rows)
        leaders = _choose_leaders(remaining.frame, ranking=len(leader_maps) // 2)
        leader_maps.append(
            measure(leaders.coalesce(num_partitions), as_table=bool(leader_maps))
        )
        contracted = _contract_edges(remaining.frame, leader_maps[-1])
        remaining = measure(
            contracted.coalesce(num_partitions), as_table=len(leader_maps) > 1
        )

    components = leader_maps.pop().frame.withColumnRenamed("leader", "component")
    for depth, leaders in enumerate(reversed(leader_maps)):
        lookup = measure(
            components.withColumnRenamed("node", "leader"), as_table=depth > 0
        )
        joined = lookup_join(
            leaders.frame, lookup, ["leader"], "left", keys_from=leaders.frame
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, ranking: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Ranking 0 orders by node id, because callers tend to use the lowest id as the hub.
    """
    ranks = {
        endpoint: f"xxhash64({ranking}, {endpoint})" if ranking else "0"
        for endpoint in "ab"
    }
    ranked = [
        f"struct({rank} AS rank, {endpoint} AS node)"
        for endpoint, rank in ranks.items()
    ]
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({', '.join(ranked)}) AS lowest"
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: Measured) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        lookup = leaders.select(
            col("node").alias(endpoint), col("leader").alias(f"new_{endpoint}")
        )
        relabelled = lookup_join(relabelled, lookup, [endpoint], keys_from=edges)
    return _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
