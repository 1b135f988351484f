"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear SVMs over hashed byte n-grams of the full text. Families are well separated, so one-vs-rest
classifiers are sufficient, and the cost of that stage is linear in the number of families. Within a family,
one-vs-one classifiers focus on the features that distinguish each pair of languages.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, broadcast, col

from tilltape.llm.frames import unique_column_name
from tilltape.llm.ragged import Ragged
from tilltape.llm.sampling import balanced_sample
from tilltape.llm.tasks import broadcast_model, iter_slices, text_udf
from tilltape.llm.words import normalize_letters

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes of related languages. An unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
}

SAMPLE_ROWS = 1000

# Minimum per-language sample quota for a classifier, regardless of how many languages share a class.
_MIN_QUOTA = 8

_FEATURE_BITS = 16
_NGRAM_SIZES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 17

# Penalty for margin violations (C) and maximum number of solver epochs.
_SVM_COST = 1.0
_EPOCHS = 12

# Log-odds in favor of a class for a text that lies exactly on its margin.
_MARGIN_SCALE = 4.0

LanguageGroup = tuple[str, ...]


def has_letter(text_column: str) -> Column:
    return col(text_column).rlike(r"\p{L}")


def extract_features(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's feature indices and values: square roots of n-gram frequencies, giving unit L2 norm."""
    normalized = normalize_letters(texts)
    byte_windows = np.ndarray(
        len(normalized.values),
        "<u4",
        np.append(normalized.values, np.zeros(4, np.uint8)),
        strides=(1,),
    )
    row_bits = normalized.spread(
        np.arange(len(normalized), dtype=np.uint32) << _FEATURE_BITS
    )
    keys = []
    for size in _NGRAM_SIZES:
        ngrams = byte_windows << (32 - 8 * size)
        is_valid = ngrams != int.from_bytes(b" " * size) << (32 - 8 * size)
        for offset in range(1, size):
            is_valid[np.maximum(normalized.ends - offset, normalized.starts)] = False
        keys.append(
            (
                row_bits
                | ((ngrams ^ (ngrams >> 15)) * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS)
            )[is_valid]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    counts_by_text = Ragged(
        counts,
        np.searchsorted(unique_keys, np.arange(len(normalized) + 1) << _FEATURE_BITS),
    )
    values = np.sqrt(
        counts / counts_by_text.spread(counts_by_text.sums()), dtype=np.float32
    )
    return counts_by_text.holding(
        unique_keys.astype(np.uint16)
    ), counts_by_text.holding(values)


def fit_svm(examples: pa.Table) -> np.ndarray:
    """Fit linear SVM weights to ``text`` and ``sign`` using dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by("lot")
    texts = examples["text"].combine_chunks()
    labels = examples["sign"].to_pylist()
    rows = [
        row
        for chunk in iter_slices(texts, _SLICE_BYTES)
        for row in zip(*extract_features(texts[chunk]))
    ]
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            dual = min(
                max(duals[i] + 1 - labels[i] * (weights.take(features) @ values), 0.0),
                _SVM_COST,
            )
            if dual != duals[i]:
                weights[features] += (dual - duals[i]) * labels[i] * values
                duals[i] = dual
    return weights.astype(np.float32)


class LanguageModel:
    """Hierarchical classifier holding the language ``families`` and the SVM weights for each trained class pair."""

    def __init__(
        self,
        families: Sequence[LanguageGroup],
        svm_weights: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray],
    ):
        self.families = families
        self.machines = svm_weights
        self._family_machines = [
            svm_weights[pair] for pair in _one_vs_rest_pairs(families)
        ]

    def predict(self, texts: pa.Array) -> pa.Array:
        features, values = extract_features(texts)
        contains_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            family_ids, family_scores = self._likeliest_family(features, values)
            for family_id in np.unique(family_ids[contains_letter]):
                members, rows = self.families[family_id], np.flatnonzero(
                    contains_letter & (family_ids == family_id)
                )
                best_idx, score = self._contest(
                    [(member,) for member in members],
                    features.take(rows),
                    values.take(rows),
                )
                languages[rows], scores[rows] = (
                    np.array(members, object)[best_idx],
                    family_scores[rows] * score,
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _likeliest_family(
        self, features: Ragged, values: Ragged
    ) -> tuple[np.ndarray, ...]:
        """For each text, return the index and probability of the family with the largest one-vs-rest margin."""
        margins = np.zeros((len(self.families), len(features)))
        for family_id, weights in enumerate(self._family_machines):
            margins[family_id] = _compute_margins(weights, features, values)
        # Each SVM targets 1 for its family and -1 for the rest, so half the difference is the pairwise margin.
        # A text on that margin has the same odds against all other families combined, regardless of their number.
        log_odds_scale = _MARGIN_SCALE + np.log(max(len(self.families) - 1, 1))
        odds = np.exp(log_odds_scale * (margins - margins.max(axis=0)) / 2)
        return margins.argmax(axis=0), 1 / odds.sum(axis=0)

    def _contest(
        self, classes: Sequence[LanguageGroup], features: Ragged, values: Ragged
    ) -> tuple[np.ndarray, ...]:
        """For each text, return the index and probability of the class with the largest minimum one-vs-one margin."""
        margins = np.full((len(classes), len(classes), len(features)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margins[i, j] = _compute_margins(
                self.machines[classes[i], classes[j]], features, values
            )
            margins[j, i] = -margins[i, j]
        best_idx = margins.min(axis=1).argmax(axis=0)
        odds_against = np.exp(
            -_MARGIN_SCALE * margins[best_idx, :, np.arange(len(features))]
        ).sum(axis=1)
        return best_idx, 1 / (1 + odds_against)


def _compute_margins(
    weights: np.ndarray, features: Ragged, values: Ragged
) -> np.ndarray:
    return features.holding(weights.take(features.values) * values.values).sums()


def _one_vs_rest_pairs(
    families: Sequence[LanguageGroup],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    """Return the (family, other languages) class pairs for the first stage. A single family needs none."""
    languages = [language for members in families for language in members]
    pairs = [
        (members, tuple(other for other in languages if other not in members))
        for members in families
    ]
    return pairs if len(families) > 1 else []


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_rows: int = SAMPLE_ROWS,
    max_languages: int | None = None,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, fitting each SVM in its own task.

    All languages are included by default. At most ``sample_rows`` full texts are sampled per language. Each SVM uses
    about that many per class, subject to a minimum quota per language, and adds 256 KiB to the model. Set
    ``max_languages`` to train on only the most frequent languages; a warning is logged if that limit is reached. Rows
    with no language or no letters are excluded, and duplicate rows count once.
    """
    raw_sample, totals = balanced_sample(
        labelled.select(col("lang").alias("label"), "text"), sample_rows, max_languages
    )
    if len(totals) == max_languages:
        logger.warning(
            "any language beyond the %d most frequent is not learned; see max_languages",
            max_languages,
        )
    sample = raw_sample.where(has_letter("text"))
    family_by_language = {
        language: (family,)
        for family, members in families.items()
        for language in members
    }
    languages_by_family = defaultdict(tuple)
    for (language,) in sorted(sample.select("label").distinct().collect()):
        languages_by_family[family_by_language.get(language, language)] += (language,)
    observed_families = list(languages_by_family.values())
    one_vs_one_pairs = [
        ((left,), (right,))
        for members in observed_families
        for left, right in combinations(members, 2)
    ]
    pairs = _one_vs_rest_pairs(observed_families) + one_vs_one_pairs
    return LanguageModel(
        observed_families,
        dict(zip(pairs, _fit_svms(sample, pairs, sample_rows))) if pairs else {},
    )


def _fit_svms(
    sample: DataFrame,
    pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    rows_per_class: int,
) -> list[np.ndarray]:
    def fit_pair(examples: pa.Table) -> pa.Table:
        return pa.table(
            {"duel": examples["duel"][:1], "weights": [fit_svm(examples).tobytes()]}
        )

    def get_quota(group: LanguageGroup) -> int:
        return max(-(-rows_per_class // len(group)), _MIN_QUOTA)

    def join_specs(specs: list[dict], on: Column | str) -> DataFrame:
        return sample.join(
            broadcast(sample.sparkSession.createDataFrame(pa.Table.from_pylist(specs))),
            on,
        )

    # Define each "rest" class by the languages it excludes, to avoid a quadratic number of sampling specs.
    languages = {language for pair in pairs for group in pair for language in group}
    label_specs = []
    rest_specs = []
    for pair_id, (positives, negatives) in enumerate(pairs):
        label_specs += [
            {
                "duel": pair_id,
                "label": language,
                "sign": 1,
                "quota": get_quota(positives),
            }
            for language in positives
        ]
        negative_spec = {"duel": pair_id, "sign": -1, "quota": get_quota(negatives)}
        if len(positives) + len(negatives) == len(languages):
            rest_specs.append({**negative_spec, "left_out": positives})
        else:
            label_specs += [
                {**negative_spec, "label": language} for language in negatives
            ]
    assigned = join_specs(label_specs, "label")
    if rest_specs:
        is_rest_example = (col("place") < col("quota")) & ~array_contains(
            "left_out", col("label")
        )
        assigned = assigned.unionByName(
            join_specs(rest_specs, is_rest_example).drop("left_out")
        )
    # An explicit partition count stops Spark from coalescing these small but compute-heavy groups into one task.
    examples = assigned.where(col("place") < col("quota")).repartition(
        4 * len(pairs), "duel"
    )
    weights = dict(
        examples.groupBy("duel")
        .applyInArrow(fit_pair, "duel long, weights binary")
        .collect()
    )
    return [
        np.frombuffer(weights.get(pair_id, bytes(4 << _FEATURE_BITS)), np.float32)
        for pair_id in range(len(pairs))
    ]


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text. Requires no shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model had no training data.
    Ties are broken by language code order. Every row is classified, including duplicates, and empty input yields empty
    output. The two columns overwrite any with the same names; other columns are preserved.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    pred_col = unique_column_name(documents, "guess")
    schema = "lang_pred string, score double"
    prediction = text_udf(
        lambda texts: model_broadcast.value.predict(texts),
        text_column,
        schema,
        _SLICE_BYTES,
    )
    classified = documents.withColumn(pred_col, prediction)
    return classified.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)
