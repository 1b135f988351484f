"""Exact Jaccard self-join on word shingles using prefix filtering (based on Xiao et al., WWW 2008).

Each set is sorted by ascending shingle frequency, and sets are joined on their prefix shingles. The length and
positional filters are join conditions. Each candidate pair then goes through the suffix filter and is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from tilltape.llm.frames import (
    row_key,
    force_shuffle,
    stored,
    unique_column_name,
    integer_div,
)
from tilltape.llm.ragged import Ragged
from tilltape.llm.shingles import prefix_length, order_by_frequency, shingle_documents
from tilltape.operators.graph.components import connected_components
from tilltape.operators.ranking import top_n
from tilltape.sources.tables import create_empty_df

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Factor by which the number of probe sets per prefix shingle grows after each clustering pass.
_PROBE_GROWTH = 16

# Number of segments the suffix filter splits a suffix into, equivalent to three levels of bisection.
_SUFFIX_PARTS = 8


class JaccardJoin:
    """Find pairs of ``documents`` whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A-Z are lowercased. A shingle set contains the distinct
    n-grams of ``width`` words; a shorter text is a single shingle. A null or blank text has an empty set and
    matches nothing. Texts are never truncated, and the threshold is inclusive.
    Each row is compared by its own text, even if its integer ``doc_id`` is null or duplicated. Other columns are
    ignored, and empty input yields empty results. The constructor reads the corpus and materializes its index.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be above 0 and at most 1"
            )
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        shingled = shingle_documents(documents, width, self._threshold)
        set_ids, self._sets = order_by_frequency(shingled)
        # Documents with a null digest bypass the join, where they would form a single hot key.
        self._loners = shingled.where(col("digest").isNull()).select(
            "row", "n_shingles"
        )
        self._numbered = shingled.join(set_ids, "digest").select(
            "row", "n_shingles", "set_id"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the smallest id in the row's connected component, or null if all its ids are null.
        """
        return self._with_leaders().select(
            "row.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the smallest id per group and preserving all columns."""
        key_col = unique_column_name(self._documents, "row")
        canonical = (
            self._with_leaders()
            .where(col("row") == col("leader"))
            .select(col("row").alias(key_col))
        )
        keyed = self._documents.withColumn(
            key_col, row_key("text").cast(canonical.schema[key_col].dataType)
        )
        return (
            keyed.dropDuplicates([key_col])
            .join(canonical.distinct(), key_col, "left_semi")
            .drop(key_col)
        )

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the mapping from documents to sets.

        The first DataFrame has ``left_id`` < ``right_id`` and ``similarity``, where each set is identified by its
        smallest document id. The second maps each ``doc_id`` to that id, as ``class_id``. Near-duplicates of a text
        all match each other, so the pair count can be quadratic in group size; ``groups`` avoids enumerating them.
        """
        classes = stored(
            self._numbered.groupBy("set_id").agg(F.min("row.doc_id").alias("class_id"))
        )
        postings = self._postings()
        edges = stored(
            self._verify(_find_candidate_pairs(postings, postings)).where(
                col("similarity").isNotNull()
            )
        )
        for side in ("src", "dst"):
            edges = edges.join(classes.toDF(side, f"{side}_class"), side)
        class_ids = sort_array(array("src_class", "dst_class"))
        members = self._numbered.join(classes, "set_id").select(
            "row.doc_id", "class_id"
        )
        return (
            edges.select(
                class_ids[0].alias("left_id"),
                class_ids[1].alias("right_id"),
                "similarity",
            ),
            members.union(self._loners.select("row.doc_id", "row.doc_id")),
        )

    def _with_leaders(self) -> DataFrame:
        """Return each ``row`` with ``n_shingles`` and its group's canonical row as ``leader``."""
        labelled = self._numbered.join(self._components(), "set_id", "left")
        members = stored(
            labelled.select(
                "row", "n_shingles", coalesce("group", "set_id").alias("group")
            )
        )
        canonical = min_by("row", struct(col("row.doc_id").isNull(), "row"))
        joined = members.join(
            stored(members.groupBy("group").agg(canonical.alias("leader"))), "group"
        ).drop("group")
        return joined.unionByName(self._loners.withColumn("leader", col("row")))

    def _components(self) -> DataFrame:
        """Compute the ``group`` of each matched ``set_id``, skipping comparisons within a group.

        In each pass, some sets in each prefix shingle's posting list probe the rest and are then removed from it.
        The first pass uses one probe, the most typical set, which clusters most near-duplicates in linear time.
        Passes repeat until no posting list spans multiple groups, so no cross-group match is missed.

        Larger corpora need more passes, so later passes process only the sets that may still merge two groups.
        """
        spark = self._documents.sparkSession
        checked_pairs = create_empty_df(spark, "src long, dst long, similarity double")
        groups = create_empty_df(spark, "set_id long, group long")
        active_join = self
        postings = self._postings()
        probes_per_token = 1
        while not (
            active_postings := stored(_filter_cross_group_postings(postings))
        ).isEmpty():
            if probes_per_token > 1:
                active_join = active_join._among(active_postings)
            probe_candidates = active_postings.where(col("group") != col("main_group"))
            probes = stored(
                top_n(
                    probe_candidates,
                    ["token"],
                    ["is_misfit", "position", "set_id"],
                    probes_per_token,
                )
            )
            pairs = _find_candidate_pairs(probes, active_postings).join(
                checked_pairs, ["src", "dst"], "left_anti"
            )
            scored_pairs = stored(active_join._verify(pairs))
            checked_pairs = checked_pairs.union(scored_pairs)
            if not scored_pairs.dropna().isEmpty():
                groups = stored(
                    connected_components(checked_pairs.dropna()).toDF("set_id", "group")
                )
            postings = _update_posting_groups(
                active_postings.join(probes, ["token", "set_id"], "left_anti"), groups
            )
            probes_per_token *= _PROBE_GROWTH
        return groups

    def _among(self, postings: DataFrame) -> JaccardJoin:
        """Return a copy of this join restricted to the sets referenced by ``postings``."""
        restricted = copy(self)
        restricted._sets = stored(
            self._sets.join(postings.select("set_id").distinct(), "set_id", "left_semi")
        )
        return restricted

    def _postings(self) -> DataFrame:
        """Build the inverted index: one row per prefix ``token`` of each set, with each set in its own group.

        If a token is the first that two sets share, their overlap is at most the number of tokens from its
        ``position`` onward. ``reach`` is the largest size of the other set for which that overlap meets the threshold.
        """
        numer, denom = self._threshold.as_integer_ratio()
        size = col("size")
        n_unshared = col("size") - F.size("tokens")
        prefix = F.slice(
            "tokens",
            1,
            greatest(
                integer_div(size * (denom - numer), denom) + 1 - n_unshared, lit(0)
            ),
        )
        position = col("private") + col("pos")
        prefixes = self._sets.select(
            "set_id", "size", n_unshared.alias("private"), prefix.alias("prefix")
        )
        return prefixes.select(
            "set_id", "size", "private", posexplode("prefix")
        ).select(
            col("col").alias("token"),
            "set_id",
            "size",
            position.alias("position"),
            (integer_div((size - position) * (denom + numer), numer) - size).alias(
                "reach"
            ),
            col("set_id").alias("group"),
            lit(1).alias("group_size"),
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's ``similarity``, which is null if it is below the threshold."""
        threshold = self._threshold

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = [
                    zip(
                        Ragged.of_lists(batch[f"{side}_tokens"]),
                        batch[f"{side}_size"].to_pylist(),
                    )
                    for side in ("src", "dst")
                ]
                scores = [
                    verify_similarity(*left, *right, threshold)
                    for left, right in zip(*sides)
                ]
                yield batch.select(["src", "dst"]).append_column(
                    "similarity", pa.array(scores, pa.float64())
                )

        for side in ("src", "dst"):
            pairs = pairs.join(
                self._sets.toDF(side, f"{side}_size", f"{side}_tokens"), side
            )
        return pairs.mapInArrow(verify_batches, "src long, dst long, similarity double")


def _find_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return cross-group pairs that share a prefix token and pass the length and positional filters.

    Comparing ``size`` with ``reach`` applies both filters: at position 0, ``reach`` equals the length bound.
    """
    join_condition = expr(
        "a.token = b.token AND a.group != b.group AND a.size <= b.reach AND b.size <= a.reach"
    )
    id_cols = "a.set_id", "b.set_id"
    matches = probes.alias("a").join(postings.alias("b"), join_condition)
    return matches.select(
        least(*id_cols).alias("src"), greatest(*id_cols).alias("dst")
    ).distinct()


def _filter_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that may still merge two groups, adding each token's largest group as ``main_group``.

    Every cross-group pair has a set outside the main group, so sets in the main group never need to probe.
    ``is_misfit`` flags postings that would fail the filters against their token's average, which make poor first probes.
    """
    token_stats = postings.groupBy("token").agg(
        (F.min("group") != F.max("group")).alias("is_mixed"),
        max_by("group", col("group_size") - 1 / (col("position") + 1)).alias(
            "main_group"
        ),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        avg("size").alias("mean_size"),
        avg("reach").alias("mean_reach"),
    )
    joined = postings.join(force_shuffle(token_stats.where("is_mixed")), "token")
    is_outlier = expr("mean_size > reach OR size > mean_reach").alias("is_misfit")
    return joined.where("least_size <= reach AND size <= most_reach").select(
        *postings.columns, "main_group", is_outlier
    )


def _update_posting_groups(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Update each posting with its set's current group and that group's size."""
    with_sizes = groups.join(
        force_shuffle(groups.groupBy("group").agg(count("*").alias("group_size"))),
        "group",
    )
    joined = postings.drop("group", "group_size", "main_group", "is_misfit").join(
        with_sizes, "set_id", "left"
    )
    return joined.withColumns(
        {
            "group": coalesce("group", "set_id"),
            "group_size": ifnull("group_size", lit(1)),
        }
    )


def verify_similarity(
    left: np.ndarray,
    left_size: int,
    right: np.ndarray,
    right_size: int,
    threshold: Fraction,
) -> float | None:
    """Return the Jaccard similarity of two sets with overlapping prefixes, or None if it is below the threshold.

    The arrays hold each set's trailing tokens in ascending order. The prefixes are intersected first. The suffix filter
    then splits both suffixes at the same pivot tokens: the shorter side of each segment bounds its overlap.
    """
    numer, denom = threshold.as_integer_ratio()
    min_overlap = -(-numer * (left_size + right_size) // (numer + denom))
    sides = (left, left_size), (right, right_size)
    boundary_token = min(
        tokens[prefix_length(size, threshold) - size - 1] for tokens, size in sides
    )
    left_split = left.searchsorted(boundary_token, "right")
    right_split = right.searchsorted(boundary_token, "right")
    overlap = _overlap(left[:left_split], right[:right_split])
    left, right = left[left_split:], right[right_split:]

    pivots = left[:: len(left) // _SUFFIX_PARTS + 1]
    segment_sizes = [
        np.diff([0, *suffix.searchsorted(pivots), len(suffix)])
        for suffix in (left, right)
    ]
    if overlap + np.minimum(*segment_sizes).sum() < min_overlap:
        return None

    overlap += _overlap(left, right)
    return (
        overlap / (left_size + right_size - overlap) if overlap >= min_overlap else None
    )


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))
