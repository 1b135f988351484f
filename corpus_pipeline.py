"""Convert raw documents to token ids: filter by toxicity and language, remove near duplicates, mix sources, encode.

Each stage consumes the output of the previous one. Its result is written to the shared directory and read back,
so losing an executor only requires recomputing part of one stage.

Every stage processes the full text and returns an empty DataFrame for empty input. All stages except the last pass
extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tilltape.llm.frames import stored
from tilltape.llm.jaccard import JaccardJoin
from tilltape.llm.language import has_letter, identify_languages, train_language_model
from tilltape.llm.mixing import CorpusMix
from tilltape.llm.queries import encode_documents, read_corpus_table, source_weight
from tilltape.llm.toxicity import score_toxicity, train_toxicity_model

# Keep a document if its predicted language is at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``document`` struct, so classifier output cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts to be toxic.

    Null and empty texts score like any text with no predictive words. Nothing is dropped unless both classes have labels.
    """
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_nest_document(docs), model)
        .where(col("predicted") == 0)
        .select("document.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not identified as one of the corpus languages.

    Null texts and texts without letters are always dropped. If no document has a language label, all others are kept.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.where(has_letter("text"))
    identified = identify_languages(_nest_document(docs), model)
    return identified.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with Jaccard similarity >= 0.8 on five-word shingles, keeping the smallest id per group.

    Duplicate rows are kept once, null ids rank last, and texts without words are never treated as duplicates.
    """
    return JaccardJoin(docs).without_duplicates()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears up to three times and may be truncated at a block boundary.

    Null is treated as a separate source, duplicate rows count individually, and texts without words are dropped.
    """
    return (
        CorpusMix(docs, source_weight())
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each input row, with digests of the ids and of the decoded text.

    Null text is encoded as an empty string.
    """
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
