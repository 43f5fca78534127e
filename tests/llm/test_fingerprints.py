import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bestiary.llm import fingerprints as fp
from bestiary.llm.shingles import shingle_sets
from bestiary.session import create_small_df
from tests.builders import rows
from tests.llm.corpus import documents


def make_shingle_text(start: int, stop: int) -> str:
    """Build a text with `stop - start` distinct shingles. Overlapping ranges share shingles."""
    return " ".join(f"w{n}" for n in range(start, stop + 4))


def estimates(spark, a: str | None, b: str | None) -> tuple:
    pair_df = (
        create_small_df(spark, [(a, b)], "a string, b string")
        .select(fp.sketch("a"), fp.sketch("b"))
        .toDF("a", "b")
    )
    metrics = (
        fp.estimate_jaccard(pair_df.a, pair_df.b),
        fp.estimate_containment(pair_df.a, pair_df.b),
        fp.estimate_distinct_shingles(pair_df.a),
    )
    return tuple(pair_df.select(*metrics).first())


def test_shingle_counts_match_distinct_word_ngrams():
    texts = [
        "",
        " \t",
        "a",
        "A  b\vc",
        "a b c d e",
        "a b c d e a b c d e f",
        "É é x y z w v",
    ]
    texts += ["x" * 99 + " y", "a\0 a"]
    words = [text.encode().lower().split() for text in texts]
    ngram_sets = [
        set(zip(*(w[n:] for n in range(5)))) or ({tuple(w)} if w else set())
        for w in words
    ]
    hashes, counts = shingle_sets(pa.array(texts))
    assert counts.tolist() == list(map(len, ngram_sets)) and len(set(hashes)) == len(
        set().union(*ngram_sets)
    )


def test_estimates_are_exact_for_small_sets_and_approximate_for_large_sets(spark):
    assert estimates(spark, make_shingle_text(0, 40), make_shingle_text(30, 100)) == (
        0.1,
        0.25,
        40,
    )
    jaccard, containment, cardinality = estimates(
        spark, make_shingle_text(0, 200_000), make_shingle_text(50_000, 300_000)
    )
    assert (jaccard, containment) == pytest.approx(
        (0.5, 0.75), abs=0.13
    ) and cardinality == pytest.approx(2e5, rel=0.25)
    assert estimates(spark, None, " ") == (1.0, 1.0, 0)


def test_merged_sketches_match_sketch_of_union(spark):
    parts = [
        (1, make_shingle_text(start, start + 50)) for start in range(0, 5_000, 50)
    ] + [(1, None), (None, "few words")] * 2
    merged_df = fp.merge_sketches_by_key(
        fp.fingerprint_documents(
            documents(spark, parts, clashing=["sketch", "branch"])
        ),
        ["doc_id"],
    )
    expected_df = fp.fingerprint_documents(
        documents(
            spark, [(1, make_shingle_text(0, 5_000).upper()), (None, "few  words")]
        )
    )
    assert rows(merged_df) == rows(expected_df, "doc_id", "sketch")
    assert rows(expected_df, F.length(fp.sketch_to_hex(expected_df.sketch))) == [
        (16,),
        (16 * fp.SKETCH_SIZE,),
    ]
    assert fp.merge_sketches_by_key(expected_df.limit(0), ["doc_id"]).count() == 0
