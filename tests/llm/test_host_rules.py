import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bestiary.llm.host_rules import (
    apply_host_verdicts,
    apply_rules,
    fit_priors,
    extract_host,
    classify_hosts,
)
from bestiary.llm.queries import rule_verdicts
from bestiary.plans import load_plan_sql
from bestiary.session import create_small_df
from tests.builders import rows
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, generate_text

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_table_page(seed: int) -> str:
    return generate_text(seed, 80).replace(". ", " || ")


def test_metrics_match_brute_force(spark):
    rng, fragments = Random(0), [*"ab😀#<\n\n\t\r\x0b\x0c\x1c\xa0   ", "a b a ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    half_repeated = " ".join([*["x"] * 25, *map(str, range(25))])
    # The 300,000-word text has enough distinct trigrams to cause hash collisions.
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        half_repeated,
        f"x {half_repeated}",
        " ".join(map(str, range(300_000))),
        "spam " * 200_000,
    ]
    result_df = apply_rules(
        documents(spark, enumerate(texts), clashing=["n_words", "fields", "words"])
    )
    assert rows(result_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert result_df.where("n_repeat_words > 100000").select(
        "fields", "words"
    ).collect() == [("own", "own")]


def test_recovers_prior_despite_one_dominant_host(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 6_000)
    counts = [
        *zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()),
        (10**9, 9 * 10**8),
    ]
    constant_rate_counts = [rng.binomial(size, 0.3) for size, _ in counts]
    hosts_df = create_small_df(
        spark,
        [(*row, count) for row, count in zip(counts, constant_rate_counts)],
        "documents long, k long, same long",
    )
    variable_rate_prior, constant_rate_prior = fit_priors(
        hosts_df, [F.col("k"), F.col("same")]
    )
    assert variable_rate_prior == pytest.approx(
        (0.2, 1 / 11), abs=0.01
    ) and constant_rate_prior == pytest.approx((0.3, 0), abs=0.005)


@pytest.mark.parametrize("counts", [[], [(5, 2)], [(1, 0), (1, 1)], [(4, 0), (9, 0)]])
def test_dispersion_is_zero_when_it_cannot_be_estimated(spark, counts):
    (prior,) = fit_priors(
        create_small_df(spark, counts, "documents long, k long"), [F.col("k")]
    )
    assert prior == pytest.approx((np.mean([k / size for size, k in counts] or [0]), 0))


@pytest.mark.parametrize("broadcast_rows", [500_000, 3])
def test_host_verdict_determines_which_documents_are_kept(
    spark, many_tasks, broadcast_rows
):
    # Number of clean pages and symbol-heavy pages per host.
    hosts = {
        "farm": (6, 60),
        "library": (400, 1),
        "blog": (40, 8),
        "newcomer": (0, 1),
        None: (2, 20),
    }
    hosts |= {f"site{n}": (20 - n % 4, n % 4) for n in range(30)}
    pages = [
        (generate_text(n, 80) if n < n_clean else make_table_page(n), "aa", host)
        for host, (n_clean, n_junk) in hosts.items()
        for n in range(n_clean + n_junk)
    ]
    pages.append(("Too short.", "aa", "library"))
    df = apply_rules(
        documents(
            spark,
            [(i % 700, *page) for i, page in enumerate(pages)],
            ["host_key", "kept"],
        )
    )
    verdicts_df = classify_hosts(df.cache(), "source")
    result_df = apply_host_verdicts(
        df, verdicts_df.where("NOT host <=> 'site0'"), "source", broadcast_rows
    )
    outcomes = Counter(
        rows(result_df, "source", "host_verdict", F.size("failed_rules") > 0, "kept")
    )
    assert outcomes.total() == len(pages) and set(rows(result_df, "host_key")) == {
        ("own",)
    }
    assert {
        key: n for key, n in outcomes.items() if not re.match("site[1-9]", key[0] or "")
    } == {
        ("farm", "rejected", False, False): 6,
        ("farm", "rejected", True, False): 60,
        ("library", "trusted", False, True): 400,
        ("library", "trusted", True, True): 1,
        ("library", "trusted", True, False): 1,
        ("blog", "checked", False, True): 40,
        ("blog", "checked", True, False): 8,
        ("newcomer", "checked", True, False): 1,
        (None, "checked", False, True): 2,
        (None, "checked", True, False): 20,
        ("site0", "checked", False, True): 20,
    }
    mean, dispersion = fit_priors(
        verdicts_df.where("host IS NOT NULL"), [F.col("failures.junk")]
    )[0]
    prior_strength = 1 / dispersion - 1
    for n_docs, n_junk, rate in rows(
        verdicts_df, "documents", "failures.junk", "rates.junk"
    ):
        assert rate == pytest.approx(
            (n_junk + mean * prior_strength) / (n_docs + prior_strength)
        )


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            rule_verdicts(spark, sample_dir), load_plan_sql(rule_verdicts), sample_dir
        )
        > 0
    )


def test_all_host_verdicts_match_reference_sql(spark, tmp_path):
    hosts = {
        "farm": (6, 60),
        "library": (400, 1),
        "blog": (40, 8),
        "newcomer": (0, 1),
        None: (2, 20),
    }
    pages = [(text, "aa", "blog") for text in (None, "", "one line\n" * 40)]
    for host, (n_clean, n_junk) in hosts.items():
        pages += [
            (generate_text(n, 80) if n < n_clean else make_table_page(n), "aa", host)
            for n in range(n_clean + n_junk)
        ]
    documents(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result = rule_verdicts(spark, str(tmp_path)).toArrow()
    assert assert_matches_sql(
        result, load_plan_sql(rule_verdicts), str(tmp_path)
    ) == len(pages)
    assert set(result["host_verdict"].to_pylist()) == {"rejected", "checked", "trusted"}


def test_empty_input_returns_no_rows(spark):
    df = apply_rules(documents(spark, []))
    assert apply_host_verdicts(df, classify_hosts(df, "source"), "source").count() == 0


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org.:8080/a?b",
        "http://me@blog.example.org",
        "not an address",
        None,
    ]
    result_df = create_small_df(spark, enumerate(urls), "key long, url string").select(
        "key", extract_host("url")
    )
    assert [host for _, host in rows(result_df)] == [
        "example.org",
        "blog.example.org",
        None,
        None,
    ]


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result_df = rule_verdicts(spark, sample_dir)
    assert rows(result_df, "doc_id", *METRIC_COLUMNS) == sorted(
        (row["doc_id"], *reference_metrics(row["text"])) for row in records
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    labeled_df = result_df.where("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.where("quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0]
        >= 0.97
    )
    for df in (
        apply_rules(spark.read.parquet(f"{sample_dir}/documents.parquet")),
        result_df,
    ):
        assert not re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
