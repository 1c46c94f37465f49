"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from rentledger.operators.joins import find_hot_keys, salted_lookup
from rentledger.sources.literals import create_literal_df
from rentledger.sources.scratch import materialize

_MAX_DRIVER_EDGES = 2000


def connected_components(
    edges: DataFrame, max_driver_edges: int = _MAX_DRIVER_EDGES
) -> DataFrame:
    """Label the nodes of the undirected graph whose edges are the bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the id of one of the component's nodes. Nodes that have
    only self-loops are omitted.

    In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
    leader, and the graph is contracted to the edges between leaders. Each iteration removes a
    constant fraction of the nodes in expectation, so the iteration count is logarithmic even for
    one long chain. The last ``max_driver_edges`` edges would take many iterations with almost no
    work each, so they are merged on the driver with union-find instead.
    """
    edges = _deduplicate_edges(edges)
    leader_dfs = []
    while not leader_dfs or not edges.offset(max_driver_edges).isEmpty():
        leader_dfs.append(_select_leaders(edges, seed=len(leader_dfs)))
        edges = _contract_edges(edges, leader_dfs[-1])

    labels = _label_components_on_driver(edges)
    for leaders in reversed(leader_dfs):
        labelled_df = salted_lookup(
            leaders, labels.toDF("leader", "label"), "leader", "left", salt="node"
        )
        labels = labelled_df.select(
            "node", coalesce("label", "leader").alias("component")
        )
    return labels


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per node. Isolated nodes use their own id."""
    labelled_df = df.join(
        connected_components(edges).toDF(node_column, "component"), node_column, "left"
    )
    return materialize(
        labelled_df.withColumn("component", coalesce("component", node_column))
    )


def build_group_edges(
    df: DataFrame, node_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Connect each group's nodes to its minimum node, which avoids generating all pairs."""
    bounds_df = df.groupBy(*group_by).agg(
        F.min(node_column).alias("a"), F.max(node_column).alias("last")
    )
    joined_df = salted_lookup(
        df, bounds_df.filter("a < last"), group_by, salt=node_column
    )
    return joined_df.select("a", col(node_column).alias("b"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    a_if_lower = when(xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a"))
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"),
        a_if_lower.otherwise(col("b")).alias("offer"),
    )
    leader = min_by("offer", xxhash64(lit(seed), "offer"))
    return materialize(candidates_df.groupBy("node").agg(leader.alias("leader")))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(edges, "a", "b")
    for endpoint in ("a", "b"):
        edges = salted_lookup(
            edges,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            salt=["a", "b"],
            hot=hot_keys,
        )
    return _deduplicate_edges(edges.select("leader_a", "leader_b").toDF("a", "b"))


def _label_components_on_driver(edges: DataFrame) -> DataFrame:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges.collect():
        parent[find_root(a)] = find_root(b)
    labels = [(node, find_root(node)) for node in parent]
    return create_literal_df(
        edges.sparkSession, labels, "node bigint, component bigint"
    )
