"""Tests for the language and toxicity classifiers, evaluated on held-out data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples
from tilltape.llm import toxicity
from tilltape.llm.language import identify_languages, train_language_model
from tilltape.llm.queries import document_languages, read_corpus_table, toxicity_scores
from tilltape.llm.ragged import Ragged
from tilltape.llm.sampling import balanced_sample
from tilltape.llm.toxicity import Ftrl, score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "es": "la de os ar ción ñe",
    "pt": "la de os ar ção nhe",
    "it": "la de os ar zion gne",
    "da": "sk en er og kø ej",
    "no": "sk en er og kjø ei",
    "el": "κα το ος μα ει ν",
}


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    label = (
        when(col("id") < 5, "rare")
        .when(col("id") == 5, "single")
        .when(col("id") > 500, "hot")
    )
    df = spark.range(5000).withColumn("label", label)
    sample, totals = balanced_sample(df, 40, max_labels=2)
    assert totals == {"hot": 4499, "rare": 5} and collect_tuples(
        sample.groupBy("label").count()
    ) == [("hot", 40), ("rare", 5)]
    assert collect_tuples(
        balanced_sample(df.repartition(2), 40, max_labels=2)[0]
    ) == collect_tuples(sample)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(60)
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, "la de", None)]
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + rows[:9] + invalid_rows),
        "label",
        "lot",
        "place",
        "sign",
    )
    return train_language_model(documents, sample_rows=40)


def test_classifiers_separate_families_then_languages_within_a_family(language_model):
    assert language_model.families == [("da", "no"), ("el",), ("es", "it", "pt")]
    assert len(language_model.machines) == 3 + 1 + 3
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    predicted = language_model.predict(
        pa.array(
            [generate_text(rng, 25, SYLLABLES[lang]).upper() for lang in languages]
        )
    )
    assert predicted.field("lang_pred").to_pylist() == languages
    assert min(predicted.field("score").to_pylist()) > 0.5


def test_learns_many_unrelated_languages_with_one_classifier_each(spark):
    rng = random.Random(3)
    syllables = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"]
    syllables_by_lang = {
        f"x{i:02}": " ".join(rng.sample(syllables, 8)) for i in range(40)
    }
    rows = [
        (None, generate_text(rng, 30, lang_syllables), lang)
        for lang, lang_syllables in syllables_by_lang.items()
        for _ in range(12)
    ]
    model = train_language_model(table(spark, DOCUMENT_SCHEMA, rows), sample_rows=12)
    assert len(model.machines) == len(syllables_by_lang)
    predicted = model.predict(
        pa.array(
            [
                generate_text(rng, 25, lang_syllables)
                for lang_syllables in syllables_by_lang.values()
            ]
        )
    )
    assert predicted.field("lang_pred").to_pylist() == list(syllables_by_lang)
    assert (
        min(predicted.field("score").to_pylist())
        > 0.5
        > model.predict(pa.array(["κα το ος"]))[0]["score"].as_py()
    )


def test_accuracy_does_not_degrade_with_hundreds_of_languages(spark):
    # Synthetic languages, each with three unique letters.
    rng = random.Random(4)
    alphabet = [
        chr(code_point) for code_point in rng.sample(range(0x4E00, 0x9FA0), 3 * 410)
    ]
    letters_by_lang = {f"x{i:03}": " ".join(alphabet[i::410]) for i in range(410)}
    rows = [
        (None, generate_text(rng, 20, letters), lang)
        for lang, letters in letters_by_lang.items()
        for _ in range(3)
    ]
    model = train_language_model(table(spark, DOCUMENT_SCHEMA, rows))
    predicted = model.predict(
        pa.array(
            [generate_text(rng, 20, letters) for letters in letters_by_lang.values()]
        )
    ).to_pylist()
    num_correct = sum(
        prediction["lang_pred"] == lang
        for prediction, lang in zip(predicted, letters_by_lang)
    )
    assert (
        num_correct,
        sum(prediction["score"] >= 0.5 for prediction in predicted),
    ) == (410, 410)


def test_single_family_trains_only_pairwise_classifiers(spark):
    model = train_language_model(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(1, "ción", "es"), (2, "zion", "it"), (3, "ção", "pt")],
        )
    )
    assert len(model.machines) == 3
    assert model.predict(pa.array(["ción", "zion", "ção"])).field(
        "lang_pred"
    ).to_pylist() == ["es", "it", "pt"]


def test_logs_when_max_languages_is_reached(spark, caplog):
    documents = table(
        spark, DOCUMENT_SCHEMA, [(1, "la", "es"), (2, "de", "es"), (3, "og", "da")]
    )
    assert train_language_model(documents, max_languages=1).families == [("es",)]
    assert "max_languages" in caplog.text


def test_language_prediction_uses_full_text_and_is_independent_of_batching(
    language_model,
):
    rng = random.Random(2)
    texts = pa.array(
        [
            f"{generate_text(rng, 3000, SYLLABLES['da'])} {generate_text(rng, 30_000, SYLLABLES['pt'])}",
            "ñ",
            None,
            "ei",
        ]
    )
    batch_predictions = language_model.predict(texts).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "pt"
    assert batch_predictions == [
        language_model.predict(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]


def test_edge_case_texts_get_known_or_undetermined_language(spark, language_model):
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, enumerate(EDGE_CASE_TEXTS)),
        "guess",
        "score",
        "lang_pred",
    )
    actual = collect_tuples(
        identify_languages(documents, language_model),
        "doc_id",
        "lang_pred",
        "score",
        "guess",
    )
    assert actual[:4] == [(doc_id, "und", 0, "guess") for doc_id in range(4)]
    assert len(actual) == len(EDGE_CASE_TEXTS) and all(
        lang in SYLLABLES and 0 < score <= 1 for _, lang, score, _ in actual[4:]
    )
    assert identify_languages(documents.limit(0), language_model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "la", "es")], ("es", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(table(spark, DOCUMENT_SCHEMA, rows))
    assert tuple(model.predict(pa.array(["og"]))[0].as_py().values()) == expected


def test_ftrl_zeroes_uninformative_weights_and_learns_rare_features_faster():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=600).tolist()
    features = [[0] * label + [rng.integers(1, 300)] for label in labels]
    optimizer = Ftrl(passes=1)
    state = np.zeros((2, 301))
    optimizer.learn(state, np.ones(301), Ragged.of_lists(pa.array(features)), labels)
    weights = optimizer.weights(state)
    assert weights[0] > 3 and np.count_nonzero(weights[1:300]) < 10
    rare_weight, frequent_weight = optimizer.weights(
        np.array([[-5.0, -5.0], [1.0, 100.0]])
    )
    assert rare_weight > 5 * frequent_weight


def generate_labelled_comments(rng: random.Random, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs with a synthetic toxic unigram, bigram and skip-gram. Reversed word pairs are non-toxic."""
    phrases = [
        ("Grobnik!", 1),
        ("fig bud", 1),
        ("wug {} zap", 1),
        ("bud fig", 0),
        ("zap {} wug", 0),
        ("", 0),
    ]
    sampled = rng.choices(phrases, k=count)
    return [
        (
            f"{generate_text(rng, 9)} {phrase.format(generate_text(rng, 1))} {generate_text(rng, 9)}",
            label,
        )
        for phrase, label in sampled
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts, labels = (
        list(enumerate(column))
        for column in zip(*generate_labelled_comments(random.Random(0), 1500))
    )
    documents = table(
        spark, DOCUMENT_SCHEMA, [*texts, *texts[:5], (2000, None), (None, "x")]
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*labels, *labels[:5], (2000, 0), (2001, 1), (None, 1), (3, None)],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_SHARD_ROWS", 500)
        tables = with_conflicting_columns(
            documents, "label", "toxic"
        ), with_conflicting_columns(labels_df, "text")
        return train_toxicity_model(*tables, sample_rows=600)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(toxicity_model):
    texts, labels = zip(*generate_labelled_comments(random.Random(1), 300))
    assert [
        score >= 0.5 for score in toxicity_model.score(pa.array(texts)).to_pylist()
    ] == list(labels)
    assert len(toxicity_model.weights) < 60


def test_scores_edge_case_texts_and_detects_toxic_word_at_end_of_long_text(
    spark, toxicity_model
):
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(random.Random(2), 60_000)} “GROBNIK”"]
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts)), "score", "predicted", "other"
    )
    scored = collect_tuples(
        score_toxicity(documents, toxicity_model),
        "doc_id",
        "predicted",
        "score",
        "other",
    )
    assert [row[1] for row in scored] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert all(0 < row[2] < 1 for row in scored) and scored[0][2] == scored[1][2]
    at_threshold = score_toxicity(
        documents.where("doc_id = 0"), toxicity_model, threshold=scored[0][2]
    )
    assert collect_tuples(at_threshold, "predicted") == [(1,)]
    assert score_toxicity(documents.limit(0), toxicity_model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_toxicity_scores_are_zero_without_examples_of_both_classes(spark, labels):
    model = train_toxicity_model(
        table(spark, DOCUMENT_SCHEMA, [(1, "la")]), table(spark, LABEL_SCHEMA, labels)
    )
    assert model.score(pa.array(["la", None])).to_pylist() == [0, 0]


@pytest.mark.parametrize(
    ("query", "truth", "guess", "answer", "least"),
    [
        (document_languages, "documents", "lang_pred", "lang", 0.97),
        (toxicity_scores, "labels", "predicted", "toxic", 0.95),
    ],
)
def test_queries_meet_minimum_held_out_accuracy(
    spark, medium_data, query, truth, guess, answer, least
):
    labels = dict(
        collect_tuples(read_corpus_table(spark, medium_data, truth), "doc_id", answer)
    )
    rows = collect_dicts(query(spark, medium_data))
    assert len(rows) == 1000 and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    is_correct = [
        row[guess] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= least * len(is_correct) > 0
