"""Count BPE tokens without materialising the token sequences.

The vocabulary entries that encode as a single token are determined once, before the job runs. A pre-token in that set
is counted with one lookup, and only the rest go through BPE merging.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tilltape.llm.pretokens import SLICE_BYTES, PreTokenizer
from tilltape.llm.tasks import broadcast_model, text_udf
from tilltape.llm.vocabulary import Vocabulary

CONTEXT_TOKENS = 2048


class TokenCounter:
    """Counts the tokens of each text in a slice. Its memory footprint is proportional to the vocabulary."""

    def __init__(self, tokenizer: dict):
        self._splitter = PreTokenizer(tokenizer)
        self._vocabulary = Vocabulary(tokenizer)
        self.whole_tokens = self._vocabulary.texts.filter(
            self._vocabulary.stands_alone & self._vocabulary.can_end_word
        )

    def count(self, texts: pa.Array) -> pa.Array:
        text_chunks, chunk_words, words = self._splitter.split(texts)
        needs_merge = ~np.asarray(pc.is_in(words, self.whole_tokens))
        per_word = np.ones(len(words), np.int64)
        per_word[needs_merge] = self._vocabulary.merge(
            self._vocabulary.symbols(words.filter(needs_merge))
        ).lengths
        count_lookup = np.concatenate(
            [np.ones_like(self._splitter.special_ids), per_word]
        )
        per_chunk = chunk_words.holding(count_lookup[chunk_words.values]).sums()
        return pa.array(text_chunks.holding(per_chunk[text_chunks.values]).sums())


def count_tokens(
    df: DataFrame, tokenizer: dict, limit: int = CONTEXT_TOKENS, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and an ``over_limit`` flag, without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added and no truncation. Null text is treated as
    empty, and a count equal to ``limit`` is not flagged. Every row is counted, including duplicates, and empty input
    produces empty output. Existing columns with these three names are replaced; all others are preserved.
    """
    counter_bc = broadcast_model(df.sparkSession, TokenCounter(tokenizer))
    count_cols = {
        "n_bytes": coalesce(octet_length(text_col), lit(0)).cast("long"),
        "n_tokens": text_udf(
            lambda texts: counter_bc.value.count(texts), text_col, "long", SLICE_BYTES
        ),
    }
    return df.withColumns(count_cols).withColumn("over_limit", col("n_tokens") > limit)
