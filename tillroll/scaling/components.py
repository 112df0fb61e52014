"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
pass merges every node into the neighbour with the lowest hash, which shrinks the graph by a
constant factor on average, so even a long chain takes only a logarithmic number of passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize

_EDGES_PER_TASK = 2_000_000


def with_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    ``nodes`` has a bigint ``node``, and ``input_edges`` has the columns ``node`` and ``other``.
    """
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    edges = materialize(_distinct_edges(input_edges))
    leaders_by_pass: list[Lookup] = []
    while num_edges := edges.count():
        num_partitions = max(parallelism, num_edges // _EDGES_PER_TASK)
        edges = edges.coalesce(num_partitions)
        leaders = Lookup(
            _select_leaders(edges, seed=len(leaders_by_pass)).coalesce(num_partitions),
            "node",
        )
        leaders_by_pass.append(leaders)
        contracted_edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, leaders), leaders
        )
        edges = materialize(_distinct_edges(contracted_edges).coalesce(num_partitions))
    if not leaders_by_pass:
        return nodes.withColumn("component", col("node"))

    roots = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        joined_df = roots.join(leaders.table.toDF("follower", "node"))
        root = coalesce("leader", "node")
        roots = Lookup(
            joined_df.select("follower", root).toDF("node", "leader"), "node"
        )
    return (
        roots.join(nodes)
        .withColumn("component", coalesce("leader", "node"))
        .drop("leader")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: whichever of itself and its neighbours has the lowest sort key.

    Sort keys are hashes, except in the first pass. That pass uses node ids, so that any number of
    duplicates that are all linked to the lowest id among them are contracted in one step.
    """

    def sort_key(column: str) -> Column:
        priority = xxhash64(column, lit(seed)) if seed else col(column)
        return struct(priority.alias("lot"), col(column).alias("id"))

    bidirectional_edges = edges.union(edges.select("other", "node"))
    min_key = least(F.min(sort_key("other")), sort_key("node"))
    return bidirectional_edges.groupBy("node").agg(min_key["id"].alias("leader"))


def _relabel_and_reverse_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace ``node`` with its leader and swap endpoints, so a second call relabels the other."""
    return leaders.join(edges).select(
        col("other").alias("node"), col("leader").alias("other")
    )
