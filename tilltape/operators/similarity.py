"""Exact set similarity self-join using prefix filtering (after Xiao et al., WWW 2008) and parity bitmaps.

With many sets and few distinct members, even the rarest member occurs in a fixed fraction of the sets, so a fixed
fraction of all pairs have overlapping prefixes. The bitmaps prune those pairs inside the join, before they are shuffled.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha1,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
)

from tilltape.functions.numbers import zero_if_null
from tilltape.operators.joins import (
    LookupTable,
    many_to_few_join,
    many_to_many_join,
    tiled_join,
)
from tilltape.operators.skew import HotKeys
from tilltape.settings import shuffle_partitions
from tilltape.workspace import materialize

# Set sizes within about this factor of each other share a join key.
_BAND_RATIO = 1.25

# The bitmap width, in 64-bit words, affects how many candidate pairs need verifying, but never the result.
# Going far above the maximum would make the join too wide for Spark to compile.
_BITS_PER_MEMBER = 2
_LEAST_WORDS, _MOST_WORDS = 4, 32

# Maximum comparisons per join tile, as a fraction of an average partition's comparisons.
_TILE_FRACTION = 1 / 4


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``sets`` has one row per ``owner``, with its distinct, sorted ``members``. The result has
    ``owner_a`` < ``owner_b``, ``shared`` and ``similarity``. Sets are deduplicated before comparison,
    so owners with identical sets only add the cost of their output pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    sets = materialize(sets.withColumn("set_id", unhex(sha1(to_json("members")))))
    ordered = _sort_members_by_frequency(sets.select("set_id", "members").distinct())
    # A numeric ID is cheaper to replicate and compare than a digest, and the checkpoint keeps it stable.
    distinct_sets = materialize(
        ordered.withColumn("number", monotonically_increasing_id())
    )
    candidates = materialize(
        _generate_candidate_pairs(
            distinct_sets, Fraction(threshold).limit_denominator(1_000_000)
        )
    )
    self_pairs = distinct_sets.select("set_id", "set_id", F.size("members"), lit(1.0))
    pairs = materialize(
        _verified(candidates, distinct_sets, threshold).union(self_pairs)
    )
    for side in ("a", "b"):
        owners = sets.select(
            col("set_id").alias(f"set_{side}"), col("owner").alias(side)
        )
        pairs = many_to_many_join(pairs, owners, [f"set_{side}"])
    return pairs.where((col("set_a") != col("set_b")) | (col("a") < col("b"))).select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        "shared",
        "similarity",
    )


def _sort_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's members by ascending global frequency, breaking ties by value."""
    exploded = sets.select("set_id", explode("members").alias("member"))
    with_frequency = LookupTable(exploded.groupBy("member").count(), ["member"]).attach(
        exploded
    )
    sorted_members = sort_array(collect_list(struct("count", "member")))["member"]
    return with_frequency.groupBy("set_id").agg(sorted_members.alias("members"))


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the candidate pairs that pass the prefix, positional and bitmap filters.

    Sets of sizes a <= b need an overlap of (a + b) t / (1 + t). The overlap is bounded by either set's suffix length
    (``left``), counted from their first common member. So only a prefix of each set is joined, a shorter one for the
    smaller set, and the larger set is replicated only to the size bands that its suffix could match.

    Each bit in which two bitmaps differ implies a member that only one of the sets has. With Hamming distance d the
    overlap is at most (a + b - d) / 2, so hash collisions never cause false negatives.
    """
    numer, denom = threshold.as_integer_ratio()
    size, suffix_len = col("size"), col("left")
    sized_sets = sets.select(
        "number", "members", F.size("members").cast("bigint").alias("size")
    )
    words = [f"word_{index}" for index in range(_choose_bitmap_width(sized_sets))]
    exploded = _with_bitmap(sized_sets, words).select(
        "*", posexplode("members").alias("pos", "member")
    )
    postings = exploded.withColumn("left", size - col("pos"))
    smaller = postings.where(
        suffix_len * (numer + denom) >= size * 2 * numer
    ).withColumn("band", _size_band(size))
    min_match_size = ceil(size * numer / denom)
    max_match_size = least(
        size, floor(try_divide(suffix_len * denom, lit(numer))) + suffix_len - size
    )
    bands = explode(sequence(_size_band(min_match_size), _size_band(max_match_size)))
    larger = postings.where(min_match_size <= max_match_size).withColumn("band", bands)

    keys = ["member", "band"]
    payload_cols = ["number", "size", "left", *words]
    smaller, larger = (
        _fold_bitmaps(df, words).select(
            *keys, *(col(name).alias(f"{name}_{side}") for name in payload_cols)
        )
        for df, side in ((smaller, "a"), (larger, "b"))
    )
    hot_keys = HotKeys.of_join(
        smaller, larger, keys, least=_choose_tile_size(smaller, larger, keys)
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it might otherwise broadcast a side.
    joined = tiled_join(smaller, larger.hint("merge"), *hot_keys)
    size_sum = col("size_a") + col("size_b")
    hamming_distance = sum(
        bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b"))) for word in words
    )
    bitmap_filter = (size_sum - hamming_distance) * (
        numer + denom
    ) >= size_sum * 2 * numer
    positional_filter = least("left_a", "left_b") * (numer + denom) >= size_sum * numer
    is_ordered = expr("size_a < size_b OR size_a = size_b AND number_a < number_b")
    return (
        joined.where(bitmap_filter & positional_filter & is_ordered)
        .select("number_a", "number_b")
        .distinct()
    )


def _size_band(size: Column) -> Column:
    return floor(log1p(size) / math.log(_BAND_RATIO))


def _choose_tile_size(smaller: DataFrame, larger: DataFrame, keys: list[str]) -> int:
    """Choose the tile side length. With a fixed size, row replication would grow quadratically with the input."""
    combined = smaller.unionByName(larger, allowMissingColumns=True)
    by_key = combined.groupBy(*keys).agg(
        (F.count("number_a").cast("double") * F.count("number_b")).alias("comparisons")
    )
    (comparisons,) = by_key.agg(zero_if_null(F.sum("comparisons"))).first()
    return math.ceil(
        math.sqrt(
            _TILE_FRACTION * comparisons / shuffle_partitions(combined.sparkSession)
        )
    )


def _choose_bitmap_width(sets: DataFrame) -> int:
    """Choose the bitmap width in words, ignoring the largest sqrt(n) of n sets, which form fewer than n pairs."""
    size_counts = sorted(sets.groupBy("size").count().collect(), reverse=True)
    outlier_budget = math.isqrt(sum(count for _, count in size_counts))
    for size, count in size_counts:
        outlier_budget -= count
        if outlier_budget < 0:
            return min(
                max(math.ceil(size * _BITS_PER_MEMBER / 64), _LEAST_WORDS), _MOST_WORDS
            )
    return _LEAST_WORDS


def _with_bitmap(sets: DataFrame, words: list[str]) -> DataFrame:
    """Add a parity bitmap, stored in the ``words`` columns, in which each member flips the bit it hashes to."""

    def build_word(index: int) -> Column:
        def flip_bit(acc: Column, bit: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
            )

        word_bits = F.filter("bits", lambda bit: shiftright(bit, 6) == index)
        # Make the word non-nullable, or the join would compute it a second time just for a null check.
        return zero_if_null(aggregate(word_bits, lit(0).cast("bigint"), flip_bit))

    bits = transform(
        "members", lambda member: pmod(F.hash(member), lit(64 * len(words)))
    )
    return sets.withColumn("bits", bits).withColumns(
        {name: build_word(index) for index, name in enumerate(words)}
    )


def _fold_bitmaps(postings: DataFrame, words: list[str]) -> DataFrame:
    """XOR-fold the bitmaps in small size bands into their leading words. The zeroed words are cheap to shuffle."""
    is_small = col("band") < _size_band(lit(64 * _LEAST_WORDS // _BITS_PER_MEMBER))
    folded = [
        reduce(lambda a, b: a.bitwiseXOR(b), map(col, words[i::_LEAST_WORDS]))
        for i in range(_LEAST_WORDS)
    ]
    padded = zip_longest(words, folded, fillvalue=lit(0))
    return postings.withColumns(
        {name: when(is_small, word).otherwise(col(name)) for name, word in padded}
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    for side in ("a", "b"):
        side_sets = sets.toDF(f"set_{side}", f"members_{side}", f"number_{side}")
        pairs = many_to_few_join(pairs, side_sets, [f"number_{side}"])
    with_overlap = pairs.withColumn(
        "shared", F.size(array_intersect("members_a", "members_b")).cast("bigint")
    )
    similarity = col("shared") / (
        F.size("members_a") + F.size("members_b") - col("shared")
    )
    scored = with_overlap.select(
        "set_a", "set_b", "shared", similarity.alias("similarity")
    )
    return scored.where(col("similarity") >= threshold)
