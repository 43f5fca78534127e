from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bestiary.llm.mixing import (
    FlattenedTarget,
    fit_mixture,
    flatten_weights_within_parent,
    classify_topic,
    rake,
    sample_mixture,
    word_count,
)
from bestiary.llm.queries import source_mixture
from bestiary.session import create_small_df
from tests.builders import rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus where one source holds a third of the rows and language correlates with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN concat('s', id % 4) END AS source",
        "CASE WHEN id % 7 < 4 - id % 3 THEN 'aa' ELSE 'bb' END AS lang",
        "concat('t', id % 5 div 3) AS topic",
        "10 + id % 11 AS n_tokens",
    )


def shares(df, column: str, weight) -> dict:
    token_totals = dict(
        df.groupBy(column).agg(F.sum(F.col("n_tokens") * weight)).collect()
    )
    return {
        value: total / sum(token_totals.values())
        for value, total in token_totals.items()
    }


def test_raking_matches_marginals_and_preserves_odds_ratio():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    available = np.array([900.0, 100, 300, 200])
    rates, error = rake(
        cells, available, [np.array([100.0, 100]), np.array([120.0, 80])]
    )
    assert error <= 1e-3 and (rates * available).reshape(2, 2).sum(0) == pytest.approx(
        [120, 80], rel=2e-3
    )
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_sampling_meets_source_language_and_topic_targets(corpus):
    targets = {
        "source": {"hot": 1, "s1": 2, "s2": 1},
        "lang": {"aa": 0.5, "bb": 0.5},
        "topic": FlattenedTarget(0),
    }
    mixture_df = sample_mixture(corpus, fit_mixture(corpus, targets, 0.15)).cache()
    expected_shares = {
        "source": {"hot": 0.25, "s1": 0.5, "s2": 0.25, "s0": 0, "s3": 0, None: 0},
        "lang": {"aa": 0.5, "bb": 0.5},
        "topic": {"t0": 0.5, "t1": 0.5},
    }
    for column, expected in expected_shares.items():
        assert shares(mixture_df, column, F.col("probability")) == pytest.approx(
            expected, abs=1e-3
        )
        assert shares(
            mixture_df, column, F.col("sampled").cast("int")
        ) == pytest.approx(expected, abs=0.02)
    assert mixture_df.selectExpr("sum(n_tokens * probability) / sum(n_tokens)").first()[
        0
    ] == pytest.approx(0.15, abs=1e-3)


def test_undersized_source_is_fully_sampled_and_small_sources_are_pooled(corpus):
    mixture_df = sample_mixture(
        corpus, fit_mixture(corpus, {"source": FlattenedTarget(0)}, 0.5)
    )
    assert mixture_df.where("source IS NULL").agg(F.min("probability")).first()[
        0
    ] == pytest.approx(1, abs=2e-3)
    pooled_df = sample_mixture(
        corpus, fit_mixture(corpus, {"source": FlattenedTarget(0, values=1)}, 0.2)
    )
    assert shares(pooled_df, "source", F.col("probability"))["hot"] == pytest.approx(
        0.5, abs=1e-3
    )


@pytest.mark.parametrize("options", [{}, {"local_bytes": 0}])
def test_long_tail_sources_are_weighted_individually(spark, options):
    df = spark.range(1500).selectExpr(
        "id AS doc_id",
        "CASE WHEN id >= 1000 THEN 'hot' WHEN id > 0 THEN concat('s', id) END AS source",
        "10 AS n_tokens",
    )
    mixture_df = sample_mixture(
        df, fit_mixture(df, {"source": FlattenedTarget()}, 0.5, **options)
    )
    tail_prob = 750 / (500**0.7 + 1000)
    expected = [tail_prob] * 1000 + [tail_prob * 500**0.7 / 500] * 500
    assert [
        prob for _, prob in rows(mixture_df, "doc_id", "probability")
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "targets, token_share",
    [
        (
            {
                "source": FlattenedTarget(),
                "lang": {"aa": 1, "bb": 1, "absent": 1},
                "topic": FlattenedTarget(0),
            },
            0.2,
        ),
        ({"source": FlattenedTarget(0)}, 0.5),
        ({"source": {"hot": 1, "s1": 2}}, 0.9),
    ],
)
def test_distributed_raking_matches_in_memory_raking(
    corpus, many_tasks, targets, token_share
):
    local_fit = fit_mixture(corpus, targets, token_share)
    distributed_fit = fit_mixture(corpus, targets, token_share, local_bytes=0)
    expected, actual = (
        dict(rows(sample_mixture(corpus, fit), "doc_id", "probability"))
        for fit in (local_fit, distributed_fit)
    )
    assert actual == pytest.approx(
        expected, rel=1e-9
    ) and distributed_fit.miss == pytest.approx(local_fit.miss, abs=1e-9)


def test_probabilities_match_per_document_raking(corpus):
    subset_df = corpus.where("doc_id < 600 AND source IS NOT NULL")
    targets = {
        "lang": {"aa": 0.4, "bb": 0.6},
        "topic": {"t0": 0.7, "t1": 0.3},
        "source": {"hot": 0.6, "s1": 0.4},
    }
    records = subset_df.orderBy("doc_id").collect()
    probs, token_budget = [1.0] * len(records), 0.1 * sum(
        row.n_tokens for row in records
    )
    for column, target_shares in [*targets.items()] * 100:
        token_totals = Counter()
        for row, prob in zip(records, probs):
            token_totals[row[column]] += prob * row.n_tokens
        factors = {
            value: share * token_budget / token_totals[value]
            for value, share in target_shares.items()
        }
        probs = [
            prob * factors.get(row[column], 0) for row, prob in zip(records, probs)
        ]
    actual = rows(
        sample_mixture(subset_df, fit_mixture(subset_df, targets, 0.1)),
        "doc_id",
        "probability",
    )
    assert [prob for _, prob in actual] == pytest.approx(probs, rel=2e-3)


def test_topic_weights_are_flattened_within_each_language(spark):
    cells = [("aa", 0, 900), ("aa", 1, 1_600), ("bb", 2, 100), ("bb", None, 0)]
    df = create_small_df(spark, cells, "lang string, topic int, n_tokens long")
    assert flatten_weights_within_parent(df, "topic", "lang", 0.5) == pytest.approx(
        {"0": 150 / 7, "1": 200 / 7, "2": 10}
    )


def test_sample_corpus_meets_targets_and_reports_fit_error(spark, sample_dir):
    mixture_df = source_mixture(spark, sample_dir)
    token_share, error = mixture_df.selectExpr(
        "sum(n_tokens * probability) / sum(n_tokens)", "max(miss)"
    ).first()
    assert token_share == pytest.approx(0.5, abs=0.01) and error < 0.02
    assert max(shares(mixture_df, "topic", F.lit(1)).values()) < 0.6


def test_handles_edge_case_rows(spark):
    values = [
        (1, None, None),
        (None, "a", 5),
        (None, "a", 5),
        (2, "a", -1),
        (3, None, 10),
    ]
    df = create_small_df(spark, values, "doc_id long, source string, n_tokens long")
    df = df.withColumns(
        {name: F.lit("own") for name in ("cell", "rate", "n", "probability")}
    )
    mixture_df = sample_mixture(df, fit_mixture(df, {"source": FlattenedTarget()}, 1.0))
    assert (
        rows(mixture_df, "probability", "sampled", "cell", "rate")
        == [(1.0, True, "own", "own")] * 5
    )
    empty_fit = fit_mixture(df.limit(0), {"source": FlattenedTarget()}, 0.5)
    assert rows(sample_mixture(df, empty_fit), "sampled") == [(False,)] * 5


def test_classifies_topics_and_counts_words(spark):
    df = create_small_df(
        spark,
        [(None,), ("",), ("a | b License",), ("x " * 10**6 + "me@host",)],
        "text string",
    )
    assert rows(df, word_count("text"), classify_topic("text")) == [
        (0, "general"),
        (0, "general"),
        (4, "legal"),
        (10**6 + 1, "contact"),
    ]
