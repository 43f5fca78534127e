import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.queries import benchmark_matches
from bestiary.llm.search import search
from bestiary.llm.sharing import SharedSumDag, mine_shared_sets
from bestiary.plans import load_plan_sql
from bestiary.session import create_small_df
from tests.builders import rows
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_top_k(texts: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in texts if terms(text)
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    results = []

    def bm25_score(tf: Counter, query_terms: list[bytes]) -> int:
        norm = 25 + 75 * tf.total() * num_docs // total_terms
        idfs = (
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in query_terms
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
            for idf, term in zip(idfs, query_terms)
        )

    for item_id, text in set(items):
        scored = sorted(
            (-bm25_score(tf, terms(text)), doc_id is None, doc_id)
            for doc_id, tf in term_freqs
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 7), st.integers(1, 2)), min_size=1, max_size=12
    )
)
def test_dag_matches_matrix_product(sums):
    values = np.random.default_rng(0).integers(0, 10**12, (8, 5)) * (
        np.arange(40).reshape(8, 5) % 3 > 0
    )
    dag = SharedSumDag([list(coeffs.items()) for coeffs in sums], 8)
    coeffs = np.array([[coeffs.get(term, 0) for term in range(8)] for coeffs in sums])
    assert (
        dag.evaluate(*values.nonzero(), values[values > 0], 5) == coeffs @ values
    ).all()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sets(st.integers(0, 9)), max_size=10))
def test_reduced_sums_share_at_most_one_operand(sums):
    _, reduced = mine_shared_sets(sums, 10)
    assert all(
        len(set(left) & set(right)) < 2 for left, right in combinations(reduced, 2)
    )


def test_shared_sets_can_be_nested():
    shared, reduced = mine_shared_sets([{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, {6}], 7)
    assert shared == [[0, 1], [2, 7]] and [
        sorted(operands) for operands in reduced
    ] == [[3, 8], [4, 8], [5, 7], [6]]


def test_sharing_eliminates_most_additions_for_frequent_terms(sample_dir):
    items = [
        set(terms(text))
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    item_freqs = Counter(term for item in items for term in item).most_common()
    term_ids = {term: term_id for term_id, (term, _) in enumerate(item_freqs)}
    dag = SharedSumDag(
        [[(term_ids[term], 1) for term in item] for item in items], len(term_ids)
    )
    assert 2 * dag.fan_out[:5].sum() < sum(count for _, count in item_freqs[:5])


@pytest.mark.parametrize("block_terms", [1 << 16, 150])
def test_ranking_matches_brute_force(spark, many_tasks, block_terms):
    rng, duplicate = Random(0), generate_text(1, 30)
    edge_cases = [
        None,
        "",
        " .;",
        "É é_É THE-the\0k K",
        "only",
        generate_text(2, 150_000),
        *[duplicate] * 40,
    ]
    texts = list(
        zip(
            rng.sample(range(-200, 200), 150),
            [*edge_cases, *(generate_text(n, 5 + n) for n in range(104))],
        )
    )
    texts += [(None, "only"), (900, "twice here"), (900, "twice here")]
    queries = [
        None,
        "",
        "nowhere",
        "only",
        "twice",
        "é É the K",
        duplicate,
        f"{duplicate} {duplicate} th",
        generate_text(3, 900),
    ]
    items = [
        *enumerate([*queries, *(generate_text(n, 12) for n in range(12))]),
        (3, "only"),
        (3, "here"),
        (None, "only"),
    ]
    docs_df = documents(
        spark, texts, clashing=["item", "score", "terms", "counts", "norm"]
    )
    actual = rows(
        search(docs_df, create_small_df(spark, items, ITEMS_SCHEMA), 7, block_terms)
    )
    assert Counter(actual) == Counter(reference_top_k(texts, items, 7))


def test_empty_documents_or_items_return_no_rows(spark):
    docs_df = documents(spark, [(1, "word")])
    items_df = create_small_df(spark, [(1, "word")], ITEMS_SCHEMA)
    for result_df in (
        search(docs_df.limit(0), items_df),
        search(docs_df, items_df.limit(0)),
    ):
        assert (
            result_df.schema.simpleString()
            == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
        )
        assert result_df.count() == 0


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            benchmark_matches(spark, sample_dir),
            load_plan_sql(benchmark_matches),
            sample_dir,
        )
        > 0
    )
