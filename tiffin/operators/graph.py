"""Connected components of a graph given as an edge DataFrame.

Every round rewires the graph in two steps: each node's larger neighbours
are linked to the smallest node around it, then each node and its smaller
neighbours likewise.  Paths halve in length from round to round, so the
number of rounds grows with the logarithm of the graph's size, not with its
diameter.  Neighbourhood minimums are combined map-side, so a node with a
third of all edges ships one partial minimum per task, and the joins that
follow are plain equi-joins, which adaptive execution splits when skewed.
Each round's edges are checkpointed to the cluster's shared folder: that
cuts the lineage, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.relational import prefer_hash_joins
from tiffin.settings import work_root


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over (high, low) edges; returns (high, low) edges, repeats removed."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy(F.col("high").alias("node")).agg(F.min(F.least("high", "low")).alias("least"))
    outer = (
        edges.join(nearest, edges["low"] == nearest["node"])
        .select("high", F.col("least").alias("low")).distinct()
    )
    lowest = outer.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    linked = outer.join(lowest, outer["high"] == lowest["node"])
    inner = linked.select(F.explode(F.array(
        F.struct(F.col("high").alias("high"), F.col("least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
    )).alias("e")).select("e.high", "e.low")
    return inner.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``component`` is the smallest node reachable, the node itself included.
    Edges may repeat, run either way and join a node to itself; edges with a
    NULL end are ignored.  Nodes without an edge to another node are absent.
    """
    work_root(edges.sparkSession)
    prefer_hash_joins(edges.sparkSession)
    links = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    )
    state = None
    while True:
        # Once every edge leads straight to its component's smallest node, a round changes nothing.
        now = links.agg(
            F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"), F.expr("bit_xor(xxhash64(low, high, 1))")
        ).first()
        if now == state or now[0] == 0:
            break
        state, links = now, _rewired(links).checkpoint()
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``left`` id in its component.

    Returns (left labels: ``left, component``; right labels: ``right,
    component``).  Left and right ids may overlap: they are told apart by side.
    """
    sided = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.struct(F.lit(0).alias("side"), F.col(left).alias("id")).alias("a"),
        F.struct(F.lit(1).alias("side"), F.col(right).alias("id")).alias("b"),
    )
    nodes = connected_components(sided, "a", "b").checkpoint()

    def labels(side: int, name: str) -> DataFrame:
        return nodes.where(F.col("node.side") == side).select(
            F.col("node.id").alias(name), F.col("component.id").alias("component")
        )

    return labels(0, left), labels(1, right)


def component_sizes(left_labels: DataFrame, right_labels: DataFrame) -> DataFrame:
    """Per component: number of left and right nodes."""
    lefts = left_labels.groupBy("component").agg(F.count(F.lit(1)).alias("left_nodes"))
    rights = right_labels.groupBy("component").agg(F.count(F.lit(1)).alias("right_nodes"))
    return lefts.join(rights, "component", "left").fillna(0, subset=["right_nodes"])
