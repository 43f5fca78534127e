"""Detect and mask credentials.

Three regex rules find spans that are always reported. Any other string that could be a credential is
a candidate, which a character-level network scores together with its surrounding context. The scores are
calibrated on held-out findings, and the threshold is lowered until it meets the target recall on them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from bestiary.llm import character_network as network
from bestiary.llm.frames import (
    apply_text_kernel,
    stored,
    text_or_empty,
    unique_column_name,
)
from bestiary.llm.secret_examples import generate_synthetic_findings

# Maps each kind to a regex that captures the secret value, and the minimum length of that value.
BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MODEL_KIND = "model"
KINDS = (*BASE_RULES, MODEL_KIND)
MASK = "[SECRET]"
# Longer findings are scored in full but excluded from training.
MAX_TRAINING_CHARS = 512
# Weight averaging only works while the models stay close, so the first round, where they move the most, is short.
_STEPS_BY_ROUND = (200, 400, 400)
_LOG_ODDS_STEP = 1 / 128

_SECRET_KEYWORDS = "pass|pwd|secret|token|key|auth|credential"
_KEYED_VALUE_PATTERN = re.compile(
    rf"""(?ai)(?:(?:{_SECRET_KEYWORDS})\w{{0,32}}+["']? *+[:=] *+["']?|bearer +)([^\s"']{{6,}})"""
    r"|://[^\s:/@]{1,64}:([^\s/@]{4,256})@"
)
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
# Letters next to digits, or a capital inside a word, distinguish a token from ordinary words and numbers.
_MIXED_CHARS_PATTERN = (
    r"[A-Za-z][+/_.=-]{0,2}[0-9]|[0-9][+/_.=-]{0,2}[A-Za-z]|[a-z][A-Z]"
)
# Every rule match and candidate contains a match of this pattern, which Arrow evaluates many times faster.
_PREFILTER_PATTERN = rf"""{_MIXED_CHARS_PATTERN}|(?i:(?:{_SECRET_KEYWORDS})\w*["']? *[:=]|bearer )|://|AKIA|[0-9a-f]{{24}}"""
# Hostnames, filenames and words with a numeric suffix.
_BENIGN_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]+[0-9]{0,4}|[0-9]{1,4})(?:[./_-](?:[A-Z]?[a-z]+[0-9]{0,4}|[0-9]{1,4}))*"
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters (slope, intercept) and the probability threshold for reporting."""

    weights: network.Weights
    calibration: np.ndarray
    threshold: float

    def probabilities(self, examples: list[network.Example]) -> np.ndarray:
        slope, intercept = self.calibration
        return network.sigmoid(
            slope * network.compute_logits(self.weights, examples) + intercept
        )


def find_rule_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) in code points for each rule's leftmost matches, covering the value or whole match."""
    return [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]


def candidates(
    text: str, rule_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield spans of values after keywords, URL passwords and mixed-character tokens not covered by `rule_spans`."""
    covered_by_rule = bytearray(len(text))
    covered = bytearray(len(text))
    for _, start, end in rule_spans:
        covered_by_rule[start:end] = covered[start:end] = b"\1" * (end - start)
    for match in _KEYED_VALUE_PATTERN.finditer(text):
        start, end = match.span(match.lastindex)
        covered[start:end] = b"\1" * (end - start)
        if any(not covered_by_rule[i] and text[i].isalnum() for i in range(start, end)):
            yield start, end
    for match in _TOKEN_PATTERN.finditer(text):
        if (
            re.search(_MIXED_CHARS_PATTERN, match[0])
            and covered.count(0, *match.span()) >= 12
        ):
            yield match.span()


def label_findings_by_rules(documents: DataFrame) -> DataFrame:
    """Extract weakly labelled findings: rule matches are positives, and benign-looking candidates are negatives."""

    def kernel(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, text in _prefilter_texts(texts):
            rule_spans = find_rule_spans(text)
            findings[row] += [
                (*_build_example(text, start, end), True)
                for _, start, end in rule_spans
            ]
            unlabelled = (
                _build_example(text, start, end)
                for start, end in candidates(text, rule_spans)
            )
            findings[row] += [
                (before, value, after, False)
                for before, value, after in unlabelled
                if _BENIGN_PATTERN.fullmatch(value)
                and not re.search(_SECRET_KEYWORDS + "|bearer|://", before.lower())
            ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return_type = "array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    return documents.select(
        apply_text_kernel(kernel, return_type, "text").alias("found")
    ).select(F.inline("found"))


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    findings_per_shard: int = 4000,
    synthetic_per_class: int = 3000,
) -> SecretModel:
    """Train a model on the `before`, `value`, `after` and `is_secret` columns of `findings`.

    Findings are hash-partitioned into shards of about `findings_per_shard` rows. In each round, one task per shard
    trains the network locally, and the weights are averaged. Each shard is augmented with synthetic credentials and
    hard negatives in its own contexts, so empty input still produces a model. Findings without a value or label are
    ignored, and duplicates are dropped. A quarter of each shard is held out for calibration. The threshold is 0.5,
    lowered if needed to reach `min_recall` on all held-out secrets.
    """
    valid_findings = findings.where(
        F.length("value").between(1, MAX_TRAINING_CHARS)
    ).select(
        F.right(text_or_empty("before"), F.lit(network.CONTEXT_CHARS)).alias("before"),
        text_or_empty("value").alias("value"),
        F.left(text_or_empty("after"), F.lit(network.CONTEXT_CHARS)).alias("after"),
        "is_secret",
    )
    distinct_findings = stored(
        valid_findings.where(F.col("is_secret").isNotNull()).distinct(),
        "secret-findings",
    )
    n_shards = distinct_findings.count() // findings_per_shard + 1
    sharded = distinct_findings.withColumn(
        "shard", F.pmod(F.xxhash64(*distinct_findings.columns), F.lit(n_shards))
    )
    # Add a placeholder row per shard so that empty shards are trained too.
    sharded = sharded.unionByName(
        findings.sparkSession.range(n_shards).toDF("shard"), allowMissingColumns=True
    )
    shards = sharded.repartition(n_shards, "shard").groupBy("shard")

    weights = network.init_weights(np.random.default_rng(0))
    for round_idx, steps in enumerate(_STEPS_BY_ROUND):
        weights = _run_averaging_round(
            shards, synthetic_per_class, weights, steps, round_idx
        )
    log_odds, labels, counts = _validation_log_odds_histogram(
        shards, synthetic_per_class, weights
    )
    slope, intercept = calibration = _fit_platt_scaling(log_odds, labels, counts)
    probabilities = network.sigmoid(slope * log_odds + intercept)
    positive_counts = counts * labels
    order = np.argsort(probabilities)
    threshold_idx = np.searchsorted(
        np.cumsum(positive_counts[order]),
        (1 - min_recall) * (positive_counts.sum() - 1),
        "right",
    )
    return SecretModel(
        weights, calibration, min(0.5, float(probabilities[order[threshold_idx]]))
    )


def scan_secrets(
    documents: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Add `secrets`: the kind, start, end and probability of each span in `text`, sorted by start and then kind.

    Offsets are in code points and ends are exclusive; spans of different kinds may overlap. Null or empty text
    has no spans. Texts are never truncated, duplicate rows are preserved, and empty input produces empty output.
    Other columns are preserved, except that an existing `secrets` column is replaced. The span of an assignment
    covers its value or, with `whole_matches`, starts at its keyword.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, probability: double>>"
    )
    spans = apply_text_kernel(
        lambda texts: pa.array(
            _find_secret_spans(texts, model, whole_matches), pa.list_(_SPAN_TYPE)
        ),
        return_type,
        "text",
    )
    return documents.withColumn("secrets", spans)


def mask_secrets(
    documents: DataFrame, model: SecretModel, mask: str = MASK
) -> DataFrame:
    """Replace each group of overlapping spans in `text` with `mask`. Null text stays null; see `scan_secrets`."""

    def kernel(texts: pa.Array) -> pa.Array:
        results: list[str | None] = []
        for text, spans in zip(texts, _find_secret_spans(texts, model)):
            original = text.as_py() if spans else ""
            parts = []
            cursor = 0
            for _, start, end, _ in spans:
                if start >= cursor:
                    parts += [original[cursor:start], mask]
                cursor = max(cursor, end)
            results.append("".join(parts) + original[cursor:] if spans else None)
        return pa.array(results, pa.string())

    # Only modified texts are sent back from the Python worker.
    masked_column = unique_column_name(documents, "changed")
    scanned = documents.withColumn(
        masked_column, apply_text_kernel(kernel, "string", "text")
    )
    return scanned.withColumn("text", F.coalesce(masked_column, "text")).drop(
        masked_column
    )


def _build_shard_examples(
    shard: pa.Table, synthetic_per_class: int, held_out: bool
) -> tuple[list, np.ndarray]:
    """Return the examples and labels of a shard's held-out quarter or training split, independent of row order."""
    shard_id = shard["shard"][0].as_py()
    columns = (shard[field.name].to_pylist() for field in _FINDING_TYPE)
    rows = sorted(row for row in zip(*columns) if row[3] is not None)
    contexts = [
        (before, after) for before, _, after, is_secret in rows if not is_secret
    ]
    # Put hard negatives in the contexts of both classes too, or the model would treat a nearby number as a signal.
    distractors = generate_synthetic_findings(
        contexts, len(contexts) // 2 + 1, -1 - shard_id
    )
    contexts += [
        (f"{value} {after[1:4]}", value + after)
        for _, value, after, is_secret in [*distractors]
        if not is_secret
    ]
    rows += generate_synthetic_findings(contexts, synthetic_per_class, shard_id)
    validation_idx, train_idx = np.split(
        np.random.default_rng(shard_id).permutation(len(rows)), [len(rows) // 4]
    )
    rows = [rows[i] for i in (validation_idx if held_out else train_idx)]
    return [row[:3] for row in rows], np.array([row[3] for row in rows], float)


def _run_averaging_round(
    shards: GroupedData,
    synthetic_per_class: int,
    initial_weights: network.Weights,
    steps: int,
    seed: int,
) -> network.Weights:
    """Train each shard from the same initial weights and average the results, weighted by example count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        examples, labels = _build_shard_examples(
            shard, synthetic_per_class, held_out=False
        )
        trained_weights = network.train(examples, labels, steps, seed, initial_weights)
        flat_weights = np.concatenate(
            [trained_weights[name].ravel() for name in initial_weights]
        ).astype(float)
        return pa.table(
            {
                "place": np.arange(len(flat_weights)),
                "weight": flat_weights,
                "examples": np.full(len(flat_weights), len(labels)),
            }
        )

    shard_weights = shards.applyInArrow(
        train_shard, "place long, weight double, examples long"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("examples")) / F.sum("examples")
    flat_weights = (
        shard_weights.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )
    parts = np.split(
        flat_weights.astype(np.float32),
        np.cumsum([value.size for value in initial_weights.values()])[:-1],
    )
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(initial_weights.items(), parts)
    }


def _validation_log_odds_histogram(
    shards: GroupedData, synthetic_per_class: int, weights: network.Weights
) -> np.ndarray:
    """Return a histogram of the log odds of all held-out examples as (lower bin edges, labels, counts)."""

    def score_shard(shard: pa.Table) -> pa.Table:
        examples, labels = _build_shard_examples(
            shard, synthetic_per_class, held_out=True
        )
        bin_edges = (
            np.floor(
                network.compute_logits(weights, examples).astype(float) / _LOG_ODDS_STEP
            )
            * _LOG_ODDS_STEP
        )
        return pa.table({"edge": bin_edges, "label": labels})

    bins = (
        shards.applyInArrow(score_shard, "edge double, label double")
        .groupBy("edge", "label")
        .count()
    )
    return np.array(sorted(bins.collect()), float).T


def _find_secret_spans(
    texts: pa.Array, model: SecretModel, whole_matches: bool = False
) -> list[list[tuple[str, int, int, float]]]:
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    locations, examples = [], []
    for row, text in _prefilter_texts(texts):
        rule_spans = find_rule_spans(text)
        spans_by_row[row] += [
            (*span, 1.0)
            for span in (find_rule_spans(text, True) if whole_matches else rule_spans)
        ]
        for start, end in candidates(text, rule_spans):
            locations.append((row, start, end))
            examples.append(_build_example(text, start, end))
    for (row, start, end), probability in zip(
        locations, model.probabilities(examples).tolist()
    ):
        if probability >= model.threshold:
            spans_by_row[row].append((MODEL_KIND, start, end, probability))
    return [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in spans_by_row
    ]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _build_example(text: str, start: int, end: int) -> network.Example:
    return (
        text[max(start - network.CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + network.CONTEXT_CHARS],
    )


def _fit_platt_scaling(
    log_odds: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a count-weighted logistic regression on the log odds. Label smoothing keeps it finite on separable data."""
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack((log_odds, np.ones(len(labels))))
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = network.sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (counts * probabilities * (1 - probabilities))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, features.T @ (counts * (probabilities - targets))
        )
    return coefficients
