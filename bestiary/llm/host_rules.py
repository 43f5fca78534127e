"""Document quality rules that adapt to per-host statistics, implemented entirely as DataFrame expressions.

`apply_rules` computes metrics for each document independently. `classify_hosts` counts failures per host and
shrinks the rates towards a beta prior fitted across all hosts, so two bad pages on a small host are weak
evidence and a million are strong evidence. `apply_host_verdicts` joins the verdicts back to the documents:

    rejected   the host is mostly junk, so all its documents are dropped, even those that pass every rule
    checked    documents that fail any rule are dropped
    trusted    junk is rare enough that only the base rules apply, so content such as tables and poems is kept
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import stored, unique_column_name, with_struct_fields
from bestiary.operators.skew import MAX_BROADCAST_ROWS, frequency_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
PHRASE_WORDS = 3

# SQL failure condition for each rule.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
}
# These rules apply even to trusted hosts.
BASE_RULES = ("too_few_words", "repeated_phrases")
# Short pages say nothing about the quality of a host's longer pages, so they do not count as junk.
JUNK_RULES = tuple(name for name in RULES if name != "too_few_words")

REJECTED = "rejected"
CHECKED = "checked"
TRUSTED = "trusted"
REJECT_THRESHOLD = 0.5
TRUST_THRESHOLD = 0.02
_PRIOR_ROUNDS = 3


class BetaPrior(NamedTuple):
    """Beta prior over host failure rates. `dispersion` is 1 / (alpha + beta + 1), or 0 if all rates are equal."""

    mean: float
    dispersion: float

    def shrunk(self, failures: Column, num_documents: Column) -> Column:
        """Return the posterior mean, (failures + alpha) / (num_documents + alpha + beta), finite at zero dispersion."""
        prior_weight = 1 - self.dispersion
        return (failures * self.dispersion + prior_weight * self.mean) / (
            num_documents * self.dispersion + prior_weight
        )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without `www.`, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def apply_rules(documents: DataFrame) -> DataFrame:
    """Add quality metrics for `text`, `failed_rules` (in RULES order) and `base_failed`.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines containing a
    word), `n_dup_lines` (lines that duplicate an earlier one) and `n_repeat_words` (words in any trigram that
    occurs more than once).

    Null text is treated as empty and fails `too_few_words`. Texts are processed in O(n log n) time without
    truncation. A ratio equal to its threshold passes. Duplicate rows are preserved and empty input gives empty
    output. Other columns pass through unless an output column overwrites them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > PHRASE_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Bind words and lines to lambda arguments and pass the result through a generator to evaluate them once.
    # Otherwise the optimizer could re-split the text for every word and every filter.
    metrics = F.zip_with(
        F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
        F.array(lines),
        compute_metrics,
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in RULES.items()))
    )
    metrics_df = with_struct_fields(documents, F.explode_outer(metrics)).withColumn(
        "failed_rules", failed_rules
    )
    return metrics_df.withColumn("base_failed", _fails_any_rule(*BASE_RULES))


def classify_hosts(
    documents: DataFrame,
    host_col: str = "host",
    reject_above: float = REJECT_THRESHOLD,
    trust_below: float = TRUST_THRESHOLD,
) -> DataFrame:
    """Aggregate documents with `failed_rules` into one row per `host`, with a `documents` count and a `verdict`.

    `failures` counts the documents failing each rule, and `failures.junk` those failing any of JUNK_RULES.
    `rates` holds the corresponding rates, shrunk towards the prior. The verdict is based on `rates.junk`, and a
    rate equal to a threshold is `checked`. Documents with a null host share one row, which is always `checked`
    and is excluded from the prior. Counts are aggregated map-side, so a large host shuffles one row per task.
    """
    conditions = {
        **{name: _fails_any_rule(name) for name in RULES},
        "junk": _fails_any_rule(*JUNK_RULES),
    }
    failures = F.struct(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    ).alias("failures")
    hosts = documents.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("documents"), failures
    )
    hosts = stored(hosts, "host-failures")
    counts = [F.col("failures")[name] for name in conditions]
    priors = fit_priors(hosts.where(F.col("host").isNotNull()), counts)
    rates = (
        prior.shrunk(count, F.col("documents")).alias(name)
        for name, count, prior in zip(conditions, counts, priors)
    )
    junk_rate = F.when(F.col("host").isNotNull(), F.col("rates.junk"))
    verdict = (
        F.when(junk_rate > reject_above, REJECTED)
        .when(junk_rate < trust_below, TRUSTED)
        .otherwise(CHECKED)
    )
    return hosts.withColumn("rates", F.struct(*rates)).withColumn("verdict", verdict)


def fit_priors(hosts: DataFrame, failure_counts: Sequence[Column]) -> list[BetaPrior]:
    """Fit a beta prior for each failure count out of `documents`, by weighted method of moments (Kleinman, 1973).

    Sampling variance is subtracted. Hosts start with equal weights and are then reweighted by their precision
    under the previous estimate. Precision saturates with size, so the largest host cannot dominate the prior.
    Each iteration runs one aggregation. Dispersion is zero if it cannot be estimated from the data.
    """
    num_documents, priors = F.col("documents"), [BetaPrior(0.0, 1.0)] * len(
        failure_counts
    )

    def sum_moments(count: Column, prior: BetaPrior) -> Column:
        weight = num_documents / (1 + prior.dispersion * (num_documents - 1))
        rate = count / num_documents
        terms = (
            weight,
            weight**2,
            weight / num_documents,
            weight**2 / num_documents,
            weight * rate,
            weight * rate**2,
        )
        return F.array(*(F.coalesce(F.sum(term), F.lit(0.0)) for term in terms))

    for _ in range(_PRIOR_ROUNDS):
        priors = [
            _prior_from_moments(*totals)
            for totals in hosts.agg(*map(sum_moments, failure_counts, priors)).first()
        ]
    return priors


def apply_host_verdicts(
    documents: DataFrame,
    hosts: DataFrame,
    host_col: str = "host",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add `host_junk_rate`, `host_verdict` and `kept` to documents that have `failed_rules`.

    Hosts missing from `hosts` default to `checked` with a null rate. Documents of the largest hosts are not
    shuffled. Duplicate rows are preserved and empty input gives empty output. Other columns pass through unless
    an output column overwrites them.
    """
    key_col, size_col, result_col = (
        unique_column_name(documents, name)
        for name in ("host_key", "host_size", "host_outcome")
    )
    lookup = hosts.select(
        _host_join_key("host"), "documents", F.struct("rates.junk", "verdict")
    ).toDF(key_col, size_col, result_col)
    joined = frequency_join(
        documents.withColumn(key_col, _host_join_key(host_col)),
        lookup,
        [key_col],
        size_col,
        "left",
        max_broadcast_rows,
    )
    verdict = F.coalesce(F.col(result_col)["verdict"], F.lit(CHECKED))
    is_kept = (
        F.when(verdict == TRUSTED, ~_fails_any_rule(*BASE_RULES))
        .when(verdict == CHECKED, ~_fails_any_rule(*RULES))
        .otherwise(False)
    )
    new_columns = {
        "host_junk_rate": F.col(result_col)["junk"],
        "host_verdict": verdict,
        "kept": is_kept,
    }
    return joined.withColumns(new_columns).drop(key_col, size_col, result_col)


def _fails_any_rule(*rules: str) -> Column:
    return F.arrays_overlap("failed_rules", F.lit(list(rules)))


def _host_join_key(host_col: str) -> Column:
    """Hash a nullable host to a fixed 32-byte join key, so the broadcast row limit also bounds its size in bytes."""
    return F.unhex(F.sha2(F.to_json(F.array(host_col)), 256))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A cheap pass over sorted hashes leaves few n-grams to compare as text."""

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(PHRASE_WORDS)]

    def pack_hash_and_position(position: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(position)).cast("long"), 32) + position

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("phrase"),
            position.alias("place"),
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS), pack_hash_and_position
    )
    candidates = _filter_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    repeated = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda entry: entry["phrase"]
    )
    word_positions = F.transform(
        repeated,
        lambda entry: F.array(
            *(entry["place"] + offset for offset in range(PHRASE_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return F.transform(F.array(F.sort_array(entries)), keep_adjacent_duplicates)[0]


def _prior_from_moments(
    sum_w: float,
    sum_w_sq: float,
    sum_w_over_n: float,
    sum_w_sq_over_n: float,
    sum_w_rate: float,
    sum_w_rate_sq: float,
) -> BetaPrior:
    if not sum_w:
        return BetaPrior(0.0, 0.0)
    mean = sum_w_rate / sum_w
    variance = mean * (1 - mean)
    sampling_variance = variance * (sum_w_over_n - sum_w_sq_over_n / sum_w)
    max_excess_variance = variance * (sum_w - sum_w_sq / sum_w) - sampling_variance
    if max_excess_variance <= 1e-12 * sum_w:
        return BetaPrior(mean, 0.0)
    return BetaPrior(
        mean,
        min(
            max(
                (sum_w_rate_sq - sum_w * mean**2 - sampling_variance)
                / max_excess_variance,
                0.0,
            ),
            1.0,
        ),
    )
