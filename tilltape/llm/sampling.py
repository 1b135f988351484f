"""Training samples and holdout splits for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    desc,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from tilltape.llm.frames import stored

NUM_FOLDS = 5

_HASH_RANGE = 1 << 53


def is_held_out(doc_id: Column) -> Column:
    """Return true for a deterministic 20% of ids, and null for a null id."""
    return crc32(doc_id.cast("string")) % NUM_FOLDS == 0


def balanced_sample(
    df: DataFrame, rows_per_label: int, max_labels: int | None
) -> tuple[DataFrame, dict]:
    """Sample up to ``rows_per_label`` rows by hash for each ``label``, or for only the ``max_labels`` most frequent.

    Also returns the total row count of each of these labels. Each row gets its sampling hash, ``lot``, and its
    zero-based rank by that hash within its label, ``place``. Rows are downsampled before the shuffle, so a label that
    dominates the corpus costs no more than any other.
    """
    counts = (
        df.dropna(subset=["label"])
        .groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
    )
    totals = dict(counts.collect() if max_labels is None else counts.take(max_labels))
    cutoffs = [
        when(col("label") == label, 2.0 * _HASH_RANGE * rows_per_label / total)
        for label, total in totals.items()
    ]
    hashed = df.withColumn("lot", pmod(xxhash64(*df.columns), lit(_HASH_RANGE)))
    sampled = stored(hashed.where(col("lot") < coalesce(*cutoffs, lit(0.0))).distinct())
    # Rank only the hashes (about twice ``rows_per_label`` per label) to avoid shuffling full rows by label.
    lowest = sampled.groupBy("label").agg(
        F.slice(sort_array(collect_set("lot")), 1, rows_per_label).alias("lots")
    )
    ranks = lowest.select("label", posexplode("lots").alias("place", "lot"))
    return sampled.join(broadcast(ranks), ["label", "lot"]), totals
