"""Build word shingle sets in ascending frequency order, as input to the Jaccard join.

In this order, a set starts with the shingles exclusive to its document. If they fill the whole prefix, the document
cannot match any other. This check prunes most of a corpus, so exclusive shingles are counted first in a cheap pass,
and only the remaining candidate sets are materialised and fully sorted. Shingles are compared by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    sort_array,
)

from tilltape.llm.frames import row_key, step_settings, stored
from tilltape.llm.ragged import Ragged
from tilltape.llm.tasks import iter_slices
from tilltape.llm.words import Words, hash_ngrams
from tilltape.operators.history import KeyedWindow, key_total
from tilltape.operators.joins import LookupTable
from tilltape.settings import shuffle_partitions

# Bytes of text whose shingles are counted together: per batch before the shuffle, and per bucket after it.
_COUNT_BATCH_BYTES = 8 << 20

# Sentinel owner for a shingle that occurs in multiple documents.
_NO_OWNER = -1

# A token packs a frequency bin into the high bits and the shingle hash into the low bits, so rare shingles sort first.
_HASH_BITS = 56
_BINS_PER_DOUBLING = 3


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing."""
    word_hashes = Words(Ragged.of_texts(pc.ascii_lower(texts))).hashes()
    return hash_ngrams(word_hashes, range(width), keep_short=True).distinct()


def prefix_length(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the prefix filter length: two similar sets must share a shingle within their prefixes."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def shingle_documents(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``row`` key and ``n_shingles``, plus ``shingles`` and ``digest`` for match candidates."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            sets = shingle_sets(chunk["text"], width)
            is_candidate = np.asarray(chunk["private"].fill_null(0)) < prefix_length(
                sets.lengths, threshold
            )
            candidates = sets.holding(sets.values.view(np.int64)).where(
                sets.spread(is_candidate)
            )
            digests = [
                hashlib.blake2b(row, digest_size=16).digest() if len(row) else None
                for row in candidates
            ]
            columns = [
                chunk["row"],
                pa.array(sets.lengths),
                pa.array(digests, pa.binary()),
                candidates.to_lists(),
            ]
            yield pa.record_batch(columns, ["row", "n_shingles", "digest", "shingles"])

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    counted = LookupTable(_count_exclusive_shingles(texts, width), ["doc_id"]).attach(
        texts
    )
    schema = "row struct<doc_id: long, content: long>, n_shingles long, digest binary, shingles array<long>"
    return stored(
        counted.select(row_key("text").alias("row"), "text", "private").mapInArrow(
            shingle_batches, schema
        )
    )


def order_by_frequency(shingled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign an id to each distinct set and sort its shingles by the number of sets that contain them.

    Returns two DataFrames: (``digest``, ``set_id``) and (``set_id``, ``size``, ``tokens``). A shingle found in only one
    set cannot be in any intersection, so it counts toward ``size`` and ranks first but is omitted from ``tokens``.
    """
    deduplicated = (
        shingled.where(col("digest").isNotNull())
        .select("digest", "shingles")
        .dropDuplicates(["digest"])
    )
    sets = stored(deduplicated.withColumn("set_id", monotonically_increasing_id()))
    exploded = sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    with step_settings(shingled.sparkSession):
        by_shingle = KeyedWindow.of(exploded, ["shingle"], ["set_id"])
    shared = by_shingle.add(count=key_total(lit(1))).rows.where(col("count") > 1)
    frequency_bin = floor(_BINS_PER_DOUBLING * log2("count"))
    token = shiftleft(frequency_bin, _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    sorted_sets = shared.groupBy("set_id", "size").agg(sort_array(collect_list(token)))
    return sets.select("digest", "set_id"), stored(
        sorted_sets.toDF("set_id", "size", "tokens")
    )


def _count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return a lower bound on the number of shingles exclusive to each ``doc_id``, as ``private``.

    Texts are processed in batches, identified by ``lot``. Each batch shuffles its shingles to hash buckets, which
    return the owners of the shingles that occur in no other batch. More buckets mean each owner is shuffled more
    often, so it is encoded as a small batch-local index. The dictionary of document ids is sent once per batch.

    Within a bucket, shingles are compared on 32 bits. A collision makes an exclusive shingle look shared, which adds
    work but never loses a match. Null and duplicate ids get no count.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = max(n_partitions, text_bytes // _COUNT_BATCH_BYTES)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], _COUNT_BATCH_BYTES)
        ):
            sets = [
                shingle_sets(chunk["text"][rows], width)
                for rows in iter_slices(chunk["text"])
            ]
            codes, shingles = pd.factorize(
                np.concatenate([part.values for part in sets])
            )
            sizes = np.concatenate([part.lengths for part in sets])
            encoded_ids = chunk["doc_id"].dictionary_encode()
            owners = np.empty(len(shingles), np.int16)
            owners[codes] = np.repeat(
                np.asarray(encoded_ids.indices.cast(pa.int16()).fill_null(_NO_OWNER)),
                sizes,
            )
            owners[np.bincount(codes) > 1] = _NO_OWNER
            yield _pack_buckets(
                (shingles >> 32) % n_buckets,
                owners,
                shingles,
                np.asarray(encoded_ids.dictionary),
            )

    def filter_exclusive(packed: pa.Table) -> pa.Table:
        owners, shingles = _unpack_buckets(packed)
        is_exclusive = ~pd.Index(shingles).duplicated(keep=False) & (
            owners.values != _NO_OWNER
        )
        return packed.select(["lot", "ids"]).append_column(
            "owners", owners.where(is_exclusive).to_lists()
        )

    def count_by_doc(group: pa.Table) -> pa.Table:
        ids = pc.list_flatten(group["ids"])
        counts = np.bincount(
            Ragged.of_lists(group["owners"]).values, minlength=len(ids)
        )
        return pa.table({"doc_id": ids, "private": counts}).filter(counts > 0)

    owners_schema = "lot long, ids array<long>, owners array<short>"
    bucketed = texts.mapInArrow(
        bucket_shingles, f"bucket long, {owners_schema}, shingles binary"
    )
    exclusive = bucketed.groupBy("bucket").applyInArrow(filter_exclusive, owners_schema)
    # These rows are small only while compressed. An explicit partition count stops AQE from coalescing partitions.
    counts = (
        exclusive.repartition(n_partitions, "lot")
        .groupBy("lot")
        .applyInArrow(count_by_doc, "doc_id long, private long")
    )
    duplicate_ids = texts.groupBy("doc_id").count().where(col("count") > 1)
    return stored(counts.join(duplicate_ids, "doc_id", "left_anti"))


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, shingles: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Pack a batch's shingles and owners into one row per bucket, which shuffles far less than one row per shingle.

    Only the first row carries ``ids``. The batch id, ``lot``, is a content hash, so owner indices stay valid even if
    a retried task splits its batches differently.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    batch_hash = hashlib.blake2b(
        f"{ids.tolist()} {shingles.sum()}".encode(), digest_size=8
    ).digest()
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int64()),
            "lot": np.full(
                len(bucket_ids), int.from_bytes(batch_hash, signed=True), np.int64
            ),
            "ids": pa.array(
                [None if row else ids for row in range(len(bucket_ids))],
                pa.list_(pa.int64()),
            ),
            "owners": Ragged.of_lengths(owners[order], counts).to_lists(),
            "shingles": Ragged.of_lengths(
                shingles.astype(np.uint32)[order], counts
            ).to_binary(),
        }
    )


def _unpack_buckets(packed: pa.Table) -> tuple[Ragged, np.ndarray]:
    return Ragged.of_lists(packed["owners"]), np.frombuffer(
        b"".join(packed["shingles"].to_pylist()), np.uint32
    )
