"""Weighted PageRank, computed by power iteration until convergence."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tilltape.operators.graph import following
from tilltape.operators.joins import many_to_few_join
from tilltape.workspace import write_and_reload

DAMPING = 0.85

# Iterations run in one Spark query before the scores are written and checked for convergence.
_STEPS_PER_ROUND = 6


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``. Scores sum to 1.

    Transition probabilities are proportional to edge ``weight``. Teleportation and dangling nodes
    distribute their score uniformly over all nodes. Iteration stops once the L1 error of the scores
    is guaranteed to be within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transition_prob = damping * col("weight") / col("total")
    transitions = many_to_few_join(edges, out_weights, ["src"]).select(
        "src", "dst", transition_prob.alias("chance")
    )
    # Zero-probability self-loops keep every node in the table, even if it has no edges.
    links = write_and_reload(transitions.union(nodes.select("node", "node", lit(0.0))))

    node_count = nodes.count()
    scores = nodes.select("node", lit(1 / max(node_count, 1)).alias("score"))
    # Each round leaves at most this fraction of the error, so the latest delta bounds the remaining error.
    contraction_factor = damping**_STEPS_PER_ROUND
    error_bound = math.inf if node_count else 0.0
    with following(links) as join_edges:
        while error_bound > tolerance:
            scores = _run_power_iterations(scores, join_edges)
            delta = scores.agg(F.sum(F.abs(col("score") - col("old_score")))).first()[0]
            error_bound = delta * contraction_factor / (1 - contraction_factor)
    return scores.drop("old_score")


def _run_power_iterations(
    scores: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run several power iterations without a global aggregation between them.

    ``walked`` is the score propagated along edges in every iteration. The remaining mass (1 minus its
    sum) teleported at some point and is redistributed in proportion to ``landed``, which accumulates
    the result of a uniform teleport in each iteration.
    """
    columns = ("src", "old_score", "walked", "landed")
    state = scores.select("node", "score", "score", lit(0.0)).toDF(*columns)
    aggregates = [
        F.max(when(col("src") == col("dst"), col("old_score"))),
        F.sum(col("walked") * col("chance")),
        F.sum(col("landed") * col("chance")) + 1,
    ]
    for _ in range(_STEPS_PER_ROUND):
        state = join_edges(state).groupBy("dst").agg(*aggregates).toDF(*columns)
    state = write_and_reload(state)
    propagated_mass, teleport_weight = state.agg(
        F.sum("walked"), F.sum("landed")
    ).first()
    score = col("walked") + col("landed") * ((1 - propagated_mass) / teleport_weight)
    return state.select(col("src").alias("node"), score.alias("score"), "old_score")
