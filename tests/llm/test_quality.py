import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bestiary.llm.quality import (
    _TextBatch,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from bestiary.llm.queries import document_quality
from tests.builders import rows
from tests.llm.corpus import documents, generate_text


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    good_acc = np.array([0.99, 0.9, 0.98, 0.99, 0.97, 0.99] * 2)
    bad_acc = np.array([0.35, 0.4, 0.2, 0.3, 0.38, 0.1] * 2)
    is_good = rng.random((200_000, 1)) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 12)) < np.where(is_good, good_acc, bad_acc))
        == is_good,
        1,
        -1,
    )
    votes[rng.random(len(votes)) < 0.3, 0] = 0
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(
        good_acc, abs=0.01
    ) and model.on_bad == pytest.approx(bad_acc, abs=0.02)


@pytest.mark.parametrize(
    "kinds", [[[0.9] * 8], [[0.9] * 4 + [0.05] * 4, [0.05] * 5 + [0.9] * 3]]
)
def test_label_model_recovers_high_accuracies_and_low_quality_classes(kinds):
    rng = np.random.default_rng(0)
    reject_probs = np.array([[0.02] * 8, *kinds])
    priors = [0.7, 0.3] if len(kinds) == 1 else [0.7, 0.25, 0.05]
    votes = np.where(
        rng.random((100_000, 8))
        < reject_probs[rng.choice(len(priors), 100_000, p=priors)],
        -1,
        1,
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    order = np.argsort(-model.shares)
    assert model.shares[order] == pytest.approx(priors, abs=0.01)
    assert model.objects[order] == pytest.approx(reject_probs, abs=0.02)
    for row in votes[:50]:
        joint = [
            prior * np.where(row < 0, probs, 1 - probs).prod()
            for prior, probs in zip(model.shares, model.objects)
        ]
        assert model.posterior(row[None]) == pytest.approx(joint[0] / sum(joint))


def test_repetition_votes_match_python_reference(sample_dir):
    def expected_vote(repeats: int, total: int, threshold: float) -> int:
        margin = threshold * total - repeats
        return (
            0
            if abs(margin) <= math.sqrt(total * threshold * (1 - threshold))
            else 1 if margin > 0 else -1
        )

    texts = [
        *pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist(),
        "",
        "a",
        "a A a",
    ]
    for text, actual in zip(texts, _TextBatch(pa.array(texts)).votes().tolist()):
        words = text.encode().lower().split()
        trigrams = list(zip(words, words[1:], words[2:]))
        n = len(words)
        assert actual[4:7] == [
            expected_vote(max(Counter(words).values(), default=1) - 1, n, 0.25),
            expected_vote(n - len(set(words)), n, 1 - 1.2 * (n + 2) ** -0.3),
            expected_vote(len(trigrams) - len(set(trigrams)), n, 0.6),
        ]
        assert _TextBatch(pa.array([text])).votes().tolist() == [actual]


def test_rejects_junk_with_few_words_and_threshold_is_inclusive(spark, sample_dir):
    model = fit_quality_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    df = documents(
        spark, enumerate(["#" * 5_000, "$$$ ### @@@", "a" * 5_000, "Short and fine."])
    )
    scored = rows(score_quality(df, model), "doc_id", "keep", "quality_score")
    assert [keep for _, keep, _ in scored] == [False, False, False, True]
    assert (
        score_quality(df.where("doc_id = 1"), model, threshold=scored[1][2])
        .first()
        .keep
    )
    assert score_quality(df.limit(0), model).collect() == []


def test_scorer_agrees_with_held_out_labels(spark, sample_dir):
    labeled_df = document_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_scores_edge_case_documents(spark):
    junk = [(100 + n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(12)]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(4, 200_000)),
        *[(None, "Short and fine.")] * 2,
    ]
    df = documents(
        spark,
        [*junk, *edge_cases, *((200 + n, generate_text(n, 80)) for n in range(60))],
        clashing=["keep", "votes"],
    )
    scored = rows(score_quality(df, fit_quality_model(df)), "doc_id", "keep", "votes")
    assert [doc_id for doc_id, keep, _ in scored if not keep] == [
        1,
        2,
        3,
        *range(100, 112),
    ] and len(scored) == 78
    untrained = fit_quality_model(df.limit(0))
    assert rows(
        score_quality(df.where("doc_id = 100"), untrained), "quality_score"
    ) == [(pytest.approx(0.75),)]
