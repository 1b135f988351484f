"""Queries that run each operator with its production settings on the full ``<data_dir>/<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    sha2,
)

from tilltape.llm.bpe import BpeCodec
from tilltape.llm.jaccard import JaccardJoin
from tilltape.llm.language import identify_languages, train_language_model
from tilltape.llm.mixing import CorpusMix
from tilltape.llm.norm_buckets import quantize, top_k_inner_products
from tilltape.llm.sampling import is_held_out
from tilltape.llm.sharding import ShardTable
from tilltape.llm.token_counts import count_tokens
from tilltape.llm.toxicity import score_toxicity, train_toxicity_model
from tilltape.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tilltape.llm.vantage_trees import build_forest, search_forest
from tilltape.llm.vocabulary import read_tokenizer
from tilltape.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 256
RELAXATION = 4.0
# The required recall is 0.9. It is estimated from a sample, so the target includes a safety margin.
MIN_RECALL = 0.95
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def source_weight() -> Column:
    """Assign weights 1, 2, 3 round-robin to sources sorted by name (code point order, nulls last)."""
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1


def _with_fold(documents: DataFrame) -> DataFrame:
    """Flag holdout rows as ``held_out``. Rows with a null id are in neither the holdout nor the training set."""
    return documents.select(
        "doc_id",
        coalesce(is_held_out(col("doc_id")), lit(False)).alias("held_out"),
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capping each source at three epochs."""
    return CorpusMix(
        read_corpus_table(spark, data_dir, "documents"), source_weight()
    ).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards by id."""
    return ShardTable(NUM_SHARDS).place(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~is_held_out(col("doc_id"))))
    return identify_languages(_with_fold(documents), model).drop("text")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for each quantized embedding whose id is divisible by 50."""
    items = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("embedding")
    )
    return top_k_inner_products(items.where(col("vec_id") % 50 == 0), items, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).groups()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 2,048-token context window."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, read_tokenizer(TOKENIZER)).drop("text")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    items = read_corpus_table(spark, data_dir, "embeddings")
    queries = items.where(col("vec_id") % 20 == 0)
    return search_forest(
        build_forest(items), queries, k=20, relaxation=RELAXATION, min_recall=MIN_RECALL
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded text."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def encode_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests for verifying the encoding, and the packed token ``ids``."""
    codec = BpeCodec(documents.sparkSession, read_tokenizer(TOKENIZER))
    return documents.select("doc_id", codec.round_trip("text").alias("tokens")).select(
        "doc_id",
        (octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        "tokens.ids",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched. Unmatched pages are allowed by default."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = train_toxicity_model(documents, labels.where(~is_held_out(col("doc_id"))))
    return score_toxicity(_with_fold(documents), model).drop("text")
