"""End-to-end tests for the corpus pipeline on documents with injected data quality issues."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples
from tilltape.llm.frames import stored

LABEL_SCHEMA = "doc_id long, toxic int"
LANGUAGE_SYLLABLES = {"en": "th er ing on st ea", "fr": "eau oi que é ai ch"}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)

    def make_document(doc_id: int, suffix: str = "") -> tuple:
        lang = "en" if doc_id % 3 else "fr"
        return (
            doc_id,
            generate_text(rng, 120, LANGUAGE_SYLLABLES[lang]) + suffix,
            lang,
            ["a", "a", "a", "b", None][doc_id % 5],
        )

    clean = [make_document(doc_id) for doc_id in range(150)]
    # The toxic word is synthetic.
    toxic = [make_document(doc_id, " grobnik") for doc_id in range(200, 260)]
    unidentifiable = [
        (300, None, "en", "a"),
        (301, "", None, None),
        (302, "12 34", "fr", "b"),
    ]
    duplicates = [
        (400, *clean[1][1:]),
        (401, clean[2][1].upper() + " on", "en", "b"),
        clean[4],
    ]
    labels = [(row[0], int(row in toxic)) for row in clean[:100] + toxic[:45]]
    table(spark, LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
    input_df = table(
        spark, DOCUMENT_SCHEMA, clean + toxic + unidentifiable + duplicates
    )
    docs = with_conflicting_columns(input_df, "score", "document", "row", "tokens")

    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        outputs.append(collect_dicts(docs))
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in outputs]
    assert id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + unidentifiable + duplicates, clean + duplicates, clean)
    ]

    words_per_source = Counter(
        row["source"] for row in outputs[3] for _ in split_words(row["text"])
    )
    assert words_per_source == {"a": 3000, "b": 6000, None: 9000}
    assert all(
        (row["n_chars"], row["score"]) == (len(row["text"]), "score")
        for row in outputs[3]
    )
    assert id_counts[4] == id_counts[3] and all(
        len(row["ids"]) == 4 * row["n_tokens"] > 0 for row in outputs[4]
    )


def test_edge_case_texts_without_metadata_are_kept_once_if_they_have_letters(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
    ]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, LABEL_SCHEMA, [(None, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    output_ids = collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")

    assert output_ids == [
        (doc_id,) for doc_id in (None, *range(4, len(EDGE_CASE_TEXTS)))
    ]


def test_empty_input_produces_empty_result(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
