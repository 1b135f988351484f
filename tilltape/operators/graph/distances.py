"""Multi-source shortest paths."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, stack, struct

from tilltape.operators.graph import symmetrize_edges, following
from tilltape.operators.joins import many_to_few_join
from tilltape.workspace import write_and_reload

# With this many chain nodes or fewer, searching them directly is faster than contracting them.
_CHAIN_NODE_THRESHOLD = 8


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and nearest ``source`` for every node reachable from ``sources``.

    Edges are undirected, and ties are broken by smallest source. Non-source nodes of degree at most two are chain
    nodes; all others are junctions. Each chain is contracted to one weighted arc in O(log length) steps, and dead
    ends are pruned. This can turn junctions into chain nodes, so it is repeated. The remaining graph is searched
    with one iteration per junction on a path, and chain nodes then derive their distances from the chain endpoints.
    """
    source_nodes = write_and_reload(sources.select("node").distinct())
    arcs = _simplify_arcs(symmetrize_edges(edges).withColumn("length", lit(1)))
    contractions = []
    prev_chain_count = math.inf
    while True:
        nodes = _classify_nodes(arcs, source_nodes)
        chain_count, total_count = nodes.agg(count_if("is_link"), count("*")).first()
        # Continue only while chain nodes halve or the graph shrinks by a fifth, keeping the iteration count logarithmic.
        if (
            chain_count <= _CHAIN_NODE_THRESHOLD
            or prev_chain_count / 2 < chain_count < total_count / 5
        ):
            break
        paths = _contract_chains(arcs, nodes.where("is_link"))
        prev_chain_count = chain_count
        contractions.append(paths.where("on_chain"))
        arcs = _simplify_arcs(paths.where("NOT on_chain"))

    distances = _find_shortest_paths(arcs, source_nodes)
    for paths in reversed(contractions):
        candidates = _propagate_distances(
            many_to_few_join(
                paths, distances.withColumnRenamed("node", "dst"), ["dst"]
            ),
            "src",
        )
        distances = distances.union(
            write_and_reload(
                candidates.groupBy("node").agg(F.min("best").alias("best"))
            )
        )
    return distances.select("node", "best.hops", "best.source")


def _simplify_arcs(arcs: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate parallel arcs, keeping the shortest."""
    return write_and_reload(
        arcs.where("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def _classify_nodes(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Flag chain nodes with ``is_link``. Their neighbours are ``one`` and ``other``, which are equal for a leaf."""
    nodes = (
        arcs.groupBy("src")
        .agg(F.min("dst"), F.max("dst"), count("*"))
        .toDF("node", "one", "other", "degree")
    )
    flagged = nodes.join(sources.withColumn("is_source", lit(True)), "node", "left")
    return flagged.withColumn("is_link", expr("degree <= 2 AND is_source IS NULL"))


def _contract_chains(arcs: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Extend each arc along its chain to the junction ``dst``, which is ``length`` hops from ``src``.

    Uses pointer jumping: a path ending on a chain stores its next hop in ``onward``, and doubles by appending the
    path that starts with that hop. Paths that could only backtrack from a dead end are dropped.
    """
    neighbour_pairs = stack(lit(2), "one", "other", "other", "one")
    next_hops = (
        chain_nodes.select("node", neighbour_pairs)
        .toDF("dst", "src", "onward")
        .distinct()
    )
    chain_arcs = next_hops.select(
        col("dst").alias("src"), col("src").alias("dst"), lit(True).alias("on_chain")
    )
    annotated = arcs.join(next_hops, ["src", "dst"], "left").join(
        chain_arcs, ["src", "dst"], "left"
    )
    initial_paths = (
        annotated.where("NOT onward <=> src")
        .fillna({"on_chain": False})
        .withColumn("first", col("dst"))
    )
    paths = write_and_reload(initial_paths)
    completed = []
    prev_pending_count = None
    while True:
        completed.append(paths.where("onward IS NULL"))
        pending = paths.where("onward IS NOT NULL")
        # Every chain completes a path per iteration. If the count stalls, only cycles unreachable from any source remain.
        if (pending_count := pending.count()) in (0, prev_pending_count):
            return reduce(DataFrame.union, completed)
        extensions = (
            reduce(DataFrame.union, [*completed[:-1], paths])
            .where("on_chain")
            .alias("b")
        )
        extended = pending.alias("a").join(
            extensions, expr("a.dst = b.src AND a.onward = b.first")
        )
        length = (col("a.length") + col("b.length")).alias("length")
        paths = write_and_reload(
            extended.select(
                "a.src", "b.dst", length, "b.onward", "a.on_chain", "a.first"
            )
        )
        prev_pending_count = pending_count


def _find_shortest_paths(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the ``best`` hops and source per ``node`` with Bellman-Ford, relaxing only arcs from updated nodes."""
    zero_distance = struct(lit(0).alias("hops"), col("node").alias("source"))
    distances = frontier = sources.withColumn("best", zero_distance)
    with following(arcs) as join_arcs:
        while not frontier.isEmpty():
            candidates = _propagate_distances(
                join_arcs(frontier.withColumnRenamed("node", "src")), "dst"
            )
            combined = distances.withColumn("old", col("best")).unionByName(
                candidates, allowMissingColumns=True
            )
            merged = write_and_reload(
                combined.groupBy("node").agg(
                    *(F.min(name).alias(name) for name in ("best", "old"))
                )
            )
            distances, frontier = merged.drop("old"), merged.where(
                "NOT best <=> old"
            ).drop("old")
    return distances


def _propagate_distances(arcs: DataFrame, target_col: str) -> DataFrame:
    """Add each arc's length to ``best`` to produce a candidate distance for the node in ``target_col``."""
    candidate = col("best").withField("hops", col("best.hops") + col("length"))
    return arcs.select(col(target_col).alias("node"), candidate.alias("best"))
