"""Graph algorithms over an edge table with the columns ``src`` and ``dst``.

The algorithms shuffle on each iteration and truncate lineage by writing tables to the shared directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from tilltape.operators.skew import HotKeys
from tilltape.settings import shuffle_partitions
from tilltape.workspace import cached


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two arcs, one in each direction."""
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse_edge)))


@contextmanager
def following(arcs: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the arcs to a DataFrame with one row per ``src``.

    The arcs are repartitioned once and cached for all joins. High-degree nodes are salted across several tasks.
    """
    hot_keys = HotKeys.find(arcs, ["src"])
    num_partitions = shuffle_partitions(arcs.sparkSession)
    join_keys = ["src", "_salt"] if hot_keys else ["src"]
    with cached(
        (hot_keys.deal(arcs, "_salt") if hot_keys else arcs).repartition(
            num_partitions, *join_keys
        )
    ) as partitioned:
        # Spark only reuses a cache's partitioning after the cache has been materialized.
        partitioned.count()
        yield lambda nodes: partitioned.join(
            (hot_keys.repeat(nodes, "_salt") if hot_keys else nodes).hint(
                "shuffle_hash"
            ),
            join_keys,
        )
