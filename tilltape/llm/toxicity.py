"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., KDD 2013).

Features record the presence, not the frequency, of hashed words, word stems, bigrams and skip-grams, so a toxic term
has the same weight regardless of document length. Each feature has its own learning rate, and the L1 penalty leaves
most weights at exactly 0, so the model is sparse and small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, log, sqrt

from tilltape.llm.frames import stored
from tilltape.llm.ragged import Ragged
from tilltape.llm.sampling import balanced_sample
from tilltape.llm.tasks import broadcast_model, text_udf
from tilltape.llm.words import Words, hash_ngrams, normalize_letters
from tilltape.operators.ranking import top_n
from tilltape.settings import shuffle_partitions

SAMPLE_ROWS = 5000
MAX_FEATURES = 200_000

# Word offsets for each n-gram type: unigram, bigram, and skip-gram with a one-word gap.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

# A word's leading bytes serve as its stem, an extra unigram shared by its inflected forms.
_STEM_BYTES = 5

# A feature's value is its absolute log odds ratio between the classes, minus this many standard errors.
_SIGNIFICANCE_THRESHOLD = 2.0

_SHARD_ROWS = 4000
_SLICE_BYTES = 1 << 18


def extract_features(texts: pa.Array) -> list[Ragged]:
    """Return each text's 64-bit hashes, grouped by feature type. Narrower hashes would collide on long texts."""
    words = Words(normalize_letters(texts))
    word_hashes = words.hashes()
    groups = [
        words.hashes(_STEM_BYTES),
        *(hash_ngrams(word_hashes, offsets) for offsets in _NGRAM_OFFSETS),
    ]
    return [group.holding(group.values.view(np.int64)) for group in groups]


def _merge_features(groups: list[Ragged]) -> Ragged:
    """Merge the feature groups into one deduplicated row per text."""
    text_order = np.argsort(
        np.concatenate([group.row_numbers() for group in groups]), kind="stable"
    )
    values = np.concatenate([group.values for group in groups])
    return Ragged(values[text_order], sum(group.offsets for group in groups)).distinct()


def _lookup_feature_indices(texts: pa.Array, known: pd.Index) -> Ragged:
    """Return each text's features as indices into ``known``, dropping unknown features."""
    indexed = (
        group.holding(known.get_indexer(group.values))
        for group in extract_features(texts)
    )
    return _merge_features([group.where(group.values >= 0) for group in indexed])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer. Its state has one column per feature and two rows: adjusted (z) and squared (n) gradient sums."""

    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 3
    passes: int = 2

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, values: np.ndarray, examples: Ragged, labels: list[int]
    ) -> None:
        """Update ``state`` in place for each example, over ``passes`` passes. The last feature is the intercept."""
        rows = [np.append(features, len(values) - 1) for features in examples]
        for features, label in list(zip(rows, labels)) * self.passes:
            prev_state = state[:, features]
            inputs = values[features]
            weights = self.weights(prev_state)
            gradient = (_sigmoid(weights @ inputs) - label) * inputs
            n = prev_state[1] + gradient**2
            state[0, features] += (
                gradient - (np.sqrt(n) - np.sqrt(prev_state[1])) / self.rate * weights
            )
            state[1, features] = n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores only the features with non-zero weights."""

    features: pd.Index
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        indices = _lookup_feature_indices(texts, self.features)
        return pa.array(
            _sigmoid(
                indices.holding(self.weights[indices.values]).sums() + self.intercept
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The sample has at most ``sample_rows`` untruncated texts per class, and the model at most ``max_features`` weights.
    Tasks train on shards of the sample, and their states are averaged after each epoch. Null text is treated as empty.
    Ids are deduplicated, and an id is toxic if any of its labels is 1. If either class has no examples, the model
    scores every text 0.
    """
    spark = documents.sparkSession
    targets = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sampled_ids, totals = balanced_sample(
        targets.join(documents.select("doc_id"), "doc_id", "left_semi"), sample_rows, 2
    )
    n_clean, n_toxic = (min(totals.get(label, 0), sample_rows) for label in (0, 1))
    if not n_clean or not n_toxic:
        return ToxicityModel(pd.Index([], np.int64), np.zeros(0), -np.inf)
    texts = top_n(
        documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id"),
        ["doc_id"],
        ["text"],
        1,
    )
    sample = stored(
        texts.select("lot", "label", "text").repartition(
            shuffle_partitions(spark), "lot"
        )
    )

    selected = (
        _select_features(sample, n_clean, n_toxic)
        .orderBy(desc("value"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = pd.Index(np.asarray(selected["feature"]))
    values = np.append(selected["value"], 1.0)
    features_bc = broadcast_model(spark, features)
    indices = text_udf(
        lambda batch: _lookup_feature_indices(batch, features_bc.value).to_lists(),
        "text",
        "array<long>",
        _SLICE_BYTES,
    )
    shard = col("lot") % ((n_clean + n_toxic) // _SHARD_ROWS + 1)
    examples = stored(
        sample.select(shard.alias("shard"), "lot", "label", indices.alias("features"))
    )

    state = np.zeros((2, len(values)))
    for _ in range(optimizer.epochs):
        state = _train_epoch(examples, optimizer, state, values)
    weights = optimizer.weights(state)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], (weights * values)[nonzero], weights[-1])


def _select_features(sample: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Select each ``feature`` significantly associated with one class, with the association strength as ``value``.

    Scaling inputs by this value (based on Wang and Manning, ACL 2012) keeps the thousands of neutral features in a long
    text from outweighing the few informative ones.
    """

    def log_odds_and_variance(count: Column, total: int) -> tuple[Column, Column]:
        n_present = count + 0.5
        n_absent = total - count + 0.5
        return log(n_present / n_absent), 1 / n_present + 1 / n_absent

    features = text_udf(
        lambda texts: _merge_features(extract_features(texts)).to_lists(),
        "text",
        "array<long>",
        _SLICE_BYTES,
    )
    exploded = sample.select("label", features.alias("features")).select(
        "label", explode("features").alias("feature")
    )
    toxic_log_odds, toxic_variance = log_odds_and_variance(F.sum("label"), n_toxic)
    clean_log_odds, clean_variance = log_odds_and_variance(
        F.sum(1 - col("label")), n_clean
    )
    value = F.abs(toxic_log_odds - clean_log_odds) - _SIGNIFICANCE_THRESHOLD * sqrt(
        toxic_variance + clean_variance
    )
    return exploded.groupBy("feature").agg(value.alias("value")).where(col("value") > 0)


def _train_epoch(
    examples: DataFrame, optimizer: Ftrl, state: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the average of the resulting states."""
    params_bc = broadcast_model(examples.sparkSession, (state, values))

    def train_shard(shard: pa.Table) -> pa.Table:
        shuffled = shard.take(np.argsort(pd.util.hash_array(np.asarray(shard["lot"]))))
        local_state = params_bc.value[0].copy()
        optimizer.learn(
            local_state,
            params_bc.value[1],
            Ragged.of_lists(shuffled["features"]),
            shuffled["label"].to_pylist(),
        )
        return pa.table({"shard": shard["shard"][:1], "state": [local_state.tobytes()]})

    shard_states = sorted(
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard long, state binary")
        .collect()
    )
    return np.mean(
        [np.frombuffer(row.state).reshape(state.shape) for row in shard_states], axis=0
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the full text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text scores the same as text with no known features. Every row is scored, including duplicates, and
    empty input produces empty output. Existing columns with these two names are replaced; all others are preserved.
    No shuffle is required.
    """
    model_bc = broadcast_model(df.sparkSession, model)
    score = text_udf(
        lambda texts: model_bc.value.score(texts), text_col, "double", _SLICE_BYTES
    )
    return df.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
