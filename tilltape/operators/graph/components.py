"""Connected components by repeated contraction (after Lulli et al., TPDS 2017)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    xxhash64,
)

from tilltape.operators.graph import symmetrize_edges, in_task
from tilltape.operators.joins import many_to_few_join
from tilltape.settings import TASK_EDGES
from tilltape.workspace import write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of the component's nodes.

    In each iteration, every task contracts the components of its local edges to one root each. Roots
    that share a node form the edges of the next iteration. Choosing roots by hash removes a constant
    fraction of the nodes even on a long chain, so the number of iterations is logarithmic.
    """
    min_root = col("roots")[0]
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        node_roots = write_and_reload(_roots_by_node(edges, seed=len(levels)))
        levels.append(node_roots.select("node", min_root.alias("leader")))
        edges = node_roots.select(
            min_root.alias("src"), explode("roots").alias("dst")
        ).where("src != dst")

    labels = levels.pop().toDF("node", "component")
    for leaders in reversed(levels):
        labelled = many_to_few_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _roots_by_node(edges: DataFrame, seed: int) -> DataFrame:
    """Collect each node's local ``roots``: at most one per chunk of edges, regardless of the node's degree."""
    # Rebalancing splits the edges of high-degree nodes, and sorting keeps chunks deterministic across task retries.
    arcs = (
        symmetrize_edges(edges)
        .hint("rebalance", "src")
        .sortWithinPartitions("src", "dst")
    )
    hashed = arcs.withColumns(
        {
            f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    find_roots = partial(in_task.find_roots, TASK_EDGES.of(edges.sparkSession))
    local_roots = hashed.mapInArrow(find_roots, arcs.toDF("node", "root").schema)
    return local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )
