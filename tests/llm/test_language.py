from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bestiary.llm.language import (
    _score_words,
    _WordBatch,
    fit_language_model,
    identify_languages,
    viterbi,
)
from bestiary.llm.queries import document_languages
from tests.builders import rows
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8 + ["aa"])
    ]
    return fit_language_model(
        documents(
            spark,
            [*training_rows, (90, None, "aa"), (91, "text", None), (92, "123", "dd")],
        )
    )


def test_viterbi_finds_highest_scoring_path():
    counts = np.array([5, 0, 1, 7, 3])
    scores = np.random.default_rng(0).normal(size=(counts.sum(), 3)) * 2
    paths = np.split(viterbi(scores, counts, 1.5), np.cumsum(counts)[:-1])
    for doc_scores, path in zip(np.split(scores, np.cumsum(counts)[:-1]), paths):

        def score_path(labels) -> float:
            return sum(
                row[label] for row, label in zip(doc_scores, labels)
            ) - 1.5 * sum(a != b for a, b in pairwise(labels))

        assert score_path(path) == pytest.approx(
            max(map(score_path, product(range(3), repeat=len(doc_scores))))
        )


def test_spans_and_predictions_match_brute_force(spark, model):
    rng = np.random.default_rng(1)
    texts = [
        [generate_text(10 * n + i, 1, rng.choice([*SYLLABLES])) for i in range(6)]
        for n in range(40)
    ]
    result_df = identify_languages(
        documents(spark, enumerate(map(" ".join, texts))), model, penalty=4.3
    )
    for words, (_, *actual) in zip(
        texts, rows(result_df, "doc_id", "spans.lang", "lang_pred"), strict=True
    ):
        scores = [
            _score_words(_WordBatch(pa.array([word])), model)[0] for word in words
        ]

        def score_path(labels: tuple) -> float:
            switches = sum(a != b for a, b in pairwise(labels))
            return (
                model.priors[labels[0]]
                + sum(row[label] for row, label in zip(scores, labels))
                - 4.3 * switches
            )

        def get_spans_and_prediction(labels: tuple) -> list:
            word_langs = [model.languages[label] for label in labels]
            letter_counts = Counter(
                lang for word, lang in zip(words, word_langs) for _ in word
            )
            return [
                [lang for lang, _ in groupby(word_langs)],
                max(sorted(letter_counts), key=letter_counts.get),
            ]

        # Adjacent words with the same top-scoring language share a label. Several paths can tie for the best score.
        merged_indices = [
            i for i in range(5) if scores[i].argmax() == scores[i + 1].argmax()
        ]
        paths = [
            path
            for path in product(range(3), repeat=6)
            if all(path[i] == path[i + 1] for i in merged_indices)
        ]
        best_score = max(map(score_path, paths))
        assert actual in [
            get_spans_and_prediction(path)
            for path in paths
            if score_path(path) > best_score - 1e-4
        ]


def test_letter_count_ties_are_broken_alphabetically(spark, model):
    (row,) = identify_languages(
        documents(spark, [(1, "каро " * 10 + "ther " * 10)]), model
    ).collect()
    assert [span.lang for span in row.spans] == ["cc", "aa"] and row.lang_pred == "aa"


def test_creates_span_for_foreign_passage_but_not_single_word(spark, model):
    text_with_foreign_word = (
        f"{generate_text(103, 20)} queñezción {generate_text(104, 20)}"
    )
    parts = (
        generate_text(100, 40),
        generate_text(101, 20, "bb"),
        generate_text(102, 12, "cc"),
        text_with_foreign_word,
    )
    (row,) = identify_languages(
        documents(spark, [(1, "😀 " + " ".join(parts), "bb")]), model
    ).collect()
    assert [span.lang for span in row.spans] == ["aa", "bb", "cc", "aa"]
    assert row.text[row.spans[2].start : row.spans[2].end] == parts[2]
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.8


def test_handles_edge_case_documents(spark, model):
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²"),
        (4, "日本語の文"),
        (5, generate_text(5, 300_000, "bb")),
    ]
    records += [(None, "КАРО")] * 2
    df = documents(spark, records, clashing=["score", "fields", "spans"])
    assert rows(
        identify_languages(df, model),
        "doc_id",
        "lang_pred",
        F.round("score", 1),
        "fields",
    ) == [
        *[(None, "cc", 1.0, "own")] * 2,
        *[(doc_id, "und", 0.0, "own") for doc_id in (1, 2, 3)],
        (4, "aa", 0.0, "own"),
        (5, "bb", 1.0, "own"),
    ]
    assert model.languages == ["aa", "bb", "cc"]
    assert identify_languages(df.limit(0), model).count() == 0
    assert rows(
        identify_languages(df.where("doc_id = 4"), fit_language_model(df.limit(0))),
        "lang_pred",
    ) == [("und",)]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    accuracy, count = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "count(*)")
        .first()
    )
    assert accuracy >= 0.97 and count > 200
