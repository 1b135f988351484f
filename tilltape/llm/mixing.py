"""Mix sources according to target weights, in fixed-size blocks of words.

Each source is concatenated into one word sequence and split into blocks. The number of slots each source gets is
sampled per output shard. A source's slots are numbered consecutively across shards and mapped to its blocks through a
different pseudorandom permutation in each epoch, so blocks are sampled without replacement within an epoch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tilltape.llm.frames import (
    row_key,
    force_shuffle,
    stored,
    unique_column_name,
    integer_div,
)
from tilltape.settings import shuffle_partitions

BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
MAX_EPOCHS = 3

# Partitions per source when computing offsets, so even a source that dominates the corpus is spread across all tasks.
_LAYOUT_PARTITIONS = 4096

_SHUFFLE_ROUNDS = 32
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up the weight of ``source`` in a mapping, defaulting to 0 for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of 0 to ``size`` - 1 determined by ``key``.

    Uses the swap-or-not shuffle (Hoang et al., CRYPTO 2012), which supports any size and needs no lookup table.
    """

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = pmod(pmod(xxhash64(round_key), size) - current, size)
        return when(
            xxhash64(round_key, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    first_key = shiftright(xxhash64(key), 1)
    return aggregate(
        sequence(first_key, first_key + _SHUFFLE_ROUNDS - 1),
        index.cast("long"),
        swap_or_not,
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return integer_div(dividend + divisor - 1, divisor)


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


class CorpusMix:
    """A weighted mix of ``documents`` (``doc_id``, ``source``, ``text``) with ``volume`` times their word count.

    ``weight`` is evaluated on a DataFrame with one row per ``source`` and its ``source_size``. Words are allocated by
    weight, with each source capped at ``max_epochs`` times its size and the excess redistributed by weight. Each source
    contributes exactly its target, rounded to a word. Only the last block of a source or of its quota can be partial.

    Null is treated as a regular source. Sources with a null or non-positive weight contribute nothing. Null or blank
    texts have size 0 and are never sampled; long texts span multiple blocks. Every row is a separate document, even
    if it is duplicated or has no id. Other columns do not affect the mix, and empty input yields empty results. The
    mix is deterministic for the same rows and ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        volume: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0,
    ):
        if volume < 0 or min(max_epochs, block_words, shard_blocks) < 1:
            raise ValueError(
                "the volume must not be negative; epochs, blocks and shards need a size of 1 at least"
            )
        self._documents = documents
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = lit(seed)
        # A few count rows explode into many. An explicit partition count stops Spark from coalescing them into one task.
        self._partitions = shuffle_partitions(documents.sparkSession)
        # Wrap the source in a struct, which is never null, to make the join key null-safe.
        doc_sizes = documents.select(
            struct("source").alias("pool"),
            row_key("source", "text").alias("row"),
            word_count("text").alias("size"),
        )
        self._layout = stored(self._lay_out(stored(doc_sizes)))
        self._pools = stored(
            self._quotas(
                _compute_source_targets(self._layout, weight, volume, max_epochs)
            )
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with ``source_size``, ``weight``, ``target`` and its sampled word count, ``taken``."""
        return self._pools.select(
            "pool.source",
            "source_size",
            "weight",
            "target",
            col("words").alias("taken"),
        )

    def spans(self) -> DataFrame:
        """Return the document spans in each ``shard`` and ``slot``, with start ``position`` and length in ``words``."""
        columns = (
            "shard",
            "slot",
            "pool.source",
            "epoch",
            "block",
            "position",
            "row.doc_id",
            "first_word",
            "words",
        )
        return self._spans().select(*columns)

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` for every row."""
        word_counts = (
            self._spans()
            .groupBy("pool", "offset", "size")
            .agg(F.sum("words").alias("taken"))
        )
        joined = self._layout.join(
            force_shuffle(word_counts), ["pool", "offset", "size"], "left"
        ).join(self._pools, "pool")
        return joined.fillna({"taken": 0}).select(
            "row.doc_id", "size", "source_size", "target", "taken", "pool.source"
        )

    def blocks(self) -> DataFrame:
        """Return the training data: ``shard``, ``slot``, ``source`` and the array of ``words`` in that slot."""
        doc_spans = (
            self._spans()
            .groupBy("row", "offset")
            .agg(
                collect_list(
                    struct(
                        "shard",
                        "slot",
                        "pool.source",
                        "position",
                        "first_word",
                        "words",
                    )
                ).alias("spans")
            )
        )
        texts = self._documents.select(
            row_key("source", "text").alias("row"), "text"
        ).dropDuplicates(["row"])
        tokenized = texts.join(doc_spans, "row").select(
            "spans",
            _evaluate_once(_extract_all("text", f"[^{_WHITESPACE_CHARS}]+")).alias(
                "all_words"
            ),
        )
        spans = tokenized.select(inline("spans"), "all_words")
        segment = struct(
            "position",
            F.slice("all_words", col("first_word") + 1, "words").alias("words"),
        )
        ordered_words = flatten(sort_array(collect_list(segment))["words"])
        return spans.groupBy("shard", "slot", "source").agg(
            ordered_words.alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch in which it is sampled.

        Fully sampled documents keep their exact text. In a source's last epoch, a document that spans multiple
        blocks keeps only the words in the sampled blocks, along with their trailing whitespace.
        """
        key_col, spans_col, words_col = (
            unique_column_name(self._documents, name)
            for name in ("row", "spans", "words")
        )
        is_partial = F.sum("words") < col("size")
        sampled = (
            self._spans()
            .groupBy("row", "offset", "size", "epoch")
            .agg(
                when(
                    is_partial, sort_array(collect_list(struct("first_word", "words")))
                ).alias("spans")
            )
        )
        unique_docs = self._documents.withColumn(
            key_col, row_key("source", "text")
        ).dropDuplicates([key_col])
        joined = unique_docs.join(
            sampled.select("row", "spans").toDF(key_col, spans_col), key_col
        )
        tokens = when(
            col(spans_col).isNotNull(),
            _extract_all("text", f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"),
        )
        span_tokens = transform(
            spans_col,
            lambda span: F.slice(words_col, span["first_word"] + 1, span["words"]),
        )
        text = coalesce(array_join(flatten(span_tokens), ""), "text")
        return (
            joined.withColumn(words_col, _evaluate_once(tokens))
            .withColumn("text", text)
            .drop(key_col, spans_col, words_col)
        )

    def _lay_out(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each document's word ``offset`` within its source, concatenating documents in pseudorandom order."""
        bucketed = doc_sizes.withColumn(
            "part", pmod(xxhash64(self._seed, "row"), lit(_LAYOUT_PARTITIONS))
        )
        part_sizes = bucketed.groupBy("pool", "part").agg(
            F.sum("size").alias("part_size")
        )
        starts = part_sizes.withColumn(
            "start",
            _exclusive_prefix_sum(
                "part_size", Window.partitionBy("pool").orderBy("part")
            ),
        )
        local_offset = _exclusive_prefix_sum(
            "size",
            Window.partitionBy("pool", "part").orderBy(
                xxhash64(self._seed, "row"), "row"
            ),
        )
        return bucketed.join(starts, ["pool", "part"]).select(
            *doc_sizes.columns, (col("start") + local_offset).alias("offset")
        )

    def _quotas(self, targets: DataFrame) -> DataFrame:
        """Add each source's quota in ``words`` and in blocks (``tickets``), and its range of global block indices."""
        size = greatest("source_size", lit(1))
        words = col("words")
        block_quota = integer_div(words, size) * col("blocks") + _ceil_div(
            words % size, self._block_words
        )
        return (
            targets.withColumn("words", F.round("target").cast("long"))
            .withColumn("blocks", _ceil_div(size, self._block_words))
            .withColumn("tickets", block_quota)
            .withColumn(
                "first_ticket", _exclusive_prefix_sum("tickets", Window.orderBy("pool"))
            )
            .withColumn("slots", F.sum("tickets").over(Window.partitionBy()))
        )

    def _shard_counts(self) -> DataFrame:
        """Count the slots assigned to each source in each shard.

        Global block indices are permuted across all slots. This makes a shard's counts multinomial, conditional on
        each source's total matching its quota; independent sampling would miss a small source's target by a wide margin.
        """
        last_idx = col("first_ticket") + col("tickets") - 1
        chunk_start = explode(
            sequence("first_ticket", last_idx, lit(self._shard_blocks))
        ).alias("run")
        chunks = self._pools.where("tickets > 0").select(
            "pool", "slots", last_idx.alias("last"), chunk_start
        )
        global_idx = explode(
            sequence("run", least("last", col("run") + self._shard_blocks - 1))
        ).alias("ticket")
        shard = integer_div(
            permute_index(col("ticket"), col("slots"), self._seed), self._shard_blocks
        )
        global_indices = chunks.repartition(self._partitions, "run").select(
            "pool", "slots", global_idx
        )
        return global_indices.groupBy("pool", shard.alias("shard")).count()

    def _draws(self) -> DataFrame:
        """Return the sampled ``block`` for each slot, its ``epoch`` and the number of words used (``length``)."""
        source_window = Window.partitionBy("pool").orderBy("shard")
        counts = self._shard_counts().withColumn(
            "first_draw", _exclusive_prefix_sum("count", source_window)
        )
        sample_idx = explode(
            sequence("first_draw", col("first_draw") + col("count") - 1)
        )
        samples = (
            counts.join(self._pools, "pool")
            .repartition(self._partitions, "shard")
            .withColumn("draw", sample_idx)
        )

        epoch = integer_div(col("draw"), col("blocks"))
        step = col("draw") % col("blocks")
        # A source's partial final block always comes last, so a truncated epoch samples only from full blocks.
        full_blocks = integer_div(col("source_size"), self._block_words)
        block = when(
            step < full_blocks,
            permute_index(step, full_blocks, xxhash64(self._seed, "pool", epoch)),
        )
        remaining_words = (
            least("source_size", col("words") - epoch * col("source_size"))
            - step * self._block_words
        )
        slot_window = Window.partitionBy("shard").orderBy(
            xxhash64(self._seed, "pool", "draw"), "pool", "draw"
        )
        return samples.withColumn("slot", row_number().over(slot_window) - 1).select(
            "shard",
            "slot",
            "pool",
            epoch.alias("epoch"),
            _evaluate_once(block.otherwise(step)).alias("block"),
            least(remaining_words, lit(self._block_words)).alias("length"),
        )

    def _spans(self) -> DataFrame:
        """Join the sampled blocks to the document spans they contain, by source and block index."""
        doc_start = col("offset")
        doc_end = col("offset") + col("size")
        block_ids = sequence(
            integer_div(doc_start, self._block_words),
            integer_div(doc_end - 1, self._block_words),
        )
        doc_blocks = self._layout.where("size > 0").withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * self._block_words
        span_start = greatest(doc_start, block_start)
        span_exprs = {
            "position": span_start - block_start,
            "first_word": span_start - doc_start,
            "words": least(doc_end, block_start + col("length")) - span_start,
        }
        # Force a sort-merge join: the optimizer sizes the samples from their pre-explode rows and would broadcast them.
        joined = doc_blocks.join(self._draws().hint("merge"), ["pool", "block"])
        return joined.withColumns(
            {name: expr.cast("int") for name, expr in span_exprs.items()}
        ).where("words > 0")


def _compute_source_targets(
    layout: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count. The windows run over one row per source, not over the documents.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier ones are capped
    gives a candidate number of words per unit of weight for the rest. The largest candidate is the correct rate.
    """
    sizes = (
        layout.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("pool.source"))
    )
    weighted = sizes.withColumn(
        "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    )
    with_caps = weighted.withColumn(
        "cap", when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    )
    cap_window = Window.orderBy(try_divide("cap", "weight"), "pool")
    global_window = Window.partitionBy()
    remaining_words = volume * F.sum("source_size").over(
        global_window
    ) - _exclusive_prefix_sum("cap", cap_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_prefix_sum(
        "weight", cap_window
    )
    with_rates = with_caps.withColumn(
        "level", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
    )
    target = least(
        col("cap").cast("double"), col("weight") * F.max("level").over(global_window)
    )
    return with_rates.select("pool", "source_size", "weight", target.alias("target"))


def _extract_all(text_column: str, pattern: str) -> Column:
    return regexp_extract_all(text_column, lit(pattern), 0)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer does not inline it at every reference."""
    return explode_outer(array(expr))
