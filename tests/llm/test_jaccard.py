from itertools import combinations
from random import Random

from bestiary.llm.components import find_roots
from bestiary.llm.jaccard import drop_near_duplicates, jaccard_components
from bestiary.session import create_small_df
from tests.builders import rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_connected_components,
    generate_text,
)


def brute_force_clusters(records: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in records:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = set(zip(*(words[n:] for n in range(5)))) or (
            {tuple(words)} if words else set()
        )
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b])
        > 0
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def test_components_match_brute_force(spark, many_tasks):
    rng = Random(0)
    article = generate_text(1, 150)
    boilerplate = generate_text(2, 70)
    words = [f"w{n}" for n in range(400)]
    texts = [None, None, "", " \n", "one", "ONE", "one two", "é", "É", *[article] * 20]
    # Add a cluster near the threshold, a long chain, shared boilerplate, and pairs at and just below the threshold.
    texts += [apply_random_edits(article, n, n % 5) for n in range(120)]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [f"{boilerplate} {generate_text(n, n % 14)}" for n in range(50)]
    texts += [
        " ".join(generate_text(seed, 104).split()[:size])
        for seed, size in ((70, 104), (70, 84), (71, 104), (71, 83))
    ]
    texts += [
        generate_text(3, 200_000),
        apply_random_edits(generate_text(3, 200_000), 0, 900),
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = jaccard_components(
        documents(spark, records, clashing=["size", "digest", "node"]), tile_rows=16
    )
    assert rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(records)


def test_keeps_one_document_per_component(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    records = [
        (3, text),
        (3, text),
        (3, other_text),
        (4, apply_random_edits(text, 0, 1)),
        (None, text),
        (7, None),
        (8, None),
        (9, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, records, clashing=["key", "copies"])
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        *sorted([(3, text), (3, other_text)]),
        (7, None),
        (8, None),
    ]
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "key",
        "copies",
    ]
    assert jaccard_components(documents(spark, [])).count() == 0


def test_finds_roots_of_path_and_star_graphs(spark, many_tasks):
    path = Random(0).sample(range(1_000), 1_000)
    edges = [
        *zip(path, path[1:]),
        *((9_999, n) for n in range(2_000, 3_000)),
        (5_000, 5_000),
    ]
    roots_df = find_roots(
        create_small_df(spark, edges, "a long, b long").repartition(5)
    )
    assert rows(roots_df) == [
        *((n, 0) for n in range(1, 1_000)),
        *((n, 2_000) for n in (*range(2_001, 3_000), 9_999)),
    ]
