from random import Random

import numpy as np
from tokenizers import Tokenizer

from bestiary.llm.tokens import read_tokenizer
from bestiary.llm.topics import (
    NUM_BUCKETS,
    fit_topics,
    fit_and_assign_topics,
    with_tokens_and_topic,
)
from tests.builders import rows
from tests.llm.corpus import documents

STOP_WORDS = "the of and a to in is it".split()
TOPIC_VOCABULARIES = [
    "oven flour butter bake salt sugar",
    "planet orbit star comet moon rocket",
    "goal match team coach ball",
]


def generate_topic_text(topic: int, seed: int, num_words: int = 80) -> str:
    return " ".join(
        Random(seed).choices(
            [*STOP_WORDS, *STOP_WORDS, *TOPIC_VOCABULARIES[topic].split()], k=num_words
        )
    )


def test_clusters_do_not_mix_ground_truth_topics(spark):
    df = documents(spark, [(n, generate_topic_text(n % 3, n)) for n in range(300)])
    assignments = rows(
        with_tokens_and_topic(df, fit_topics(df, sample_documents=100)),
        "doc_id",
        "topic",
    )
    pairs = {(topic, doc_id % 3) for doc_id, topic in assignments}
    assert len(pairs) == len(dict(pairs)) >= 3


def test_token_counts_and_topics_match_python_reference_on_edge_cases(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    weights = np.random.default_rng(0).integers(0, 9, (NUM_BUCKETS, 3))
    # Give the last topic the same weights as the first to exercise tie-breaking.
    weights = np.column_stack((weights, weights[:, 0]))
    texts = [
        None,
        "",
        " ",
        generate_topic_text(0, 0, 200_000),
        *[generate_topic_text(1, 1)] * 2,
        *(generate_topic_text(n % 3, n, 9) for n in range(20)),
        "",
    ]
    df = documents(spark, enumerate(texts), clashing=["topic", "fields"])
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "").ids, int)
        expected.append(
            (
                doc_id,
                len(ids),
                weights[ids % NUM_BUCKETS].sum(0).argmax() if text else None,
                "own",
            )
        )
    assert (
        rows(
            with_tokens_and_topic(df, weights), "doc_id", "n_tokens", "topic", "fields"
        )
        == expected
    )
    assert with_tokens_and_topic(df.limit(0), fit_topics(df.limit(0))).collect() == []


def test_idf_and_centroids_use_all_distinct_texts(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = [generate_topic_text(n % 3, n) for n in range(300)]
    tf = np.array(
        [
            np.bincount(
                np.array(tokenizer.encode(text).ids) % NUM_BUCKETS,
                minlength=NUM_BUCKETS,
            )
            for text in texts
        ]
    )
    idf = np.log((len(texts) + 2) / ((tf > 0).sum(0) + 1))
    tfidf_sum = (tf * idf / np.linalg.norm(tf * idf, axis=1, keepdims=True)).sum(0)
    df = documents(spark, enumerate([*texts, *texts[:50], None, ""]))
    weights = fit_topics(df, topics=1, sample_documents=10)
    assert np.allclose(
        weights[:, 0], tfidf_sum / np.linalg.norm(tfidf_sum) * idf, atol=1e-5
    )


def test_fit_and_assign_topics_matches_separate_steps(spark):
    df = documents(
        spark,
        enumerate(
            [
                None,
                "",
                " a" * (1 << 20),
                *(generate_topic_text(n % 3, n) for n in range(90)),
            ]
        ),
    )
    expected_df = with_tokens_and_topic(df, fit_topics(df, topics=3))
    columns = ("doc_id", "n_tokens", "topic")
    assert rows(fit_and_assign_topics(df, topics=3), *columns) == rows(
        expected_df, *columns
    )
