"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates each one's
accuracy on good text and on each low-quality class from their agreement alone (after Dawid and Skene, 1979). The
posterior labels then train a linear scorer over hashed features, which also covers text where the heuristics abstain.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    counts_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    mix64,
    parent_indices,
    run_starts,
    runs,
    iter_slices,
)
from bestiary.llm.character_network import sigmoid
from bestiary.llm.frames import apply_text_kernel, text_or_empty, uniform
from bestiary.llm.shingles import hash_words, find_word_spans

LABELLERS = (
    "few_symbols",
    "plain_words",
    "mostly_letters",
    "not_shouting",
    "no_dominant_word",
    "varied_words",
    "varied_phrases",
    "varied_lines",
    "word_length",
)
GOOD, ABSTAIN, BAD = 1, 0, -1
NUM_BUCKETS = 1 << 18
# Approximate size of the training text per task.
SHARD_BYTES = 6 << 20

_SYMBOL, _SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION = range(6)
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[[*range(97, 123), *range(128, 256)]] = _LOWER
_BYTE_CLASSES[65:91], _BYTE_CLASSES[48:58] = _UPPER, _DIGIT
_BYTE_CLASSES[list(b".,;:?'\"()-")] = _PUNCTUATION


@dataclass(frozen=True)
class LabelModel:
    """A latent class model of labeller votes, in which class 0 is the good class.

    `shares` holds the class priors and `objects` the probability that each labeller votes BAD on each class.
    Each labeller detects only some low-quality classes, so a majority of GOOD votes does not imply a good document.
    """

    shares: np.ndarray
    objects: np.ndarray

    @property
    def good_share(self) -> float:
        return self.shares[0]

    @property
    def on_good(self) -> np.ndarray:
        """Each labeller's accuracy on good documents."""
        return 1 - self.objects[0]

    @property
    def on_bad(self) -> np.ndarray:
        """Each labeller's accuracy across all low-quality classes, weighted by class prior."""
        return np.average(self.objects[1:], axis=0, weights=self.shares[1:])

    def joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each row of votes and each class, conditional on the abstentions."""
        log_likelihoods = (votes == BAD) @ np.log(self.objects).T + (
            votes == GOOD
        ) @ np.log1p(-self.objects).T
        return self.shares * np.exp(log_likelihoods)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        joint = self.joint(votes)
        return joint[:, 0] / joint.sum(1)


@dataclass(frozen=True)
class QualityModel:
    """The label model and the scorer's weights: one per hash bucket, followed by the bias."""

    labels: LabelModel
    weights: np.ndarray


class _TextBatch:
    """A batch of texts split into words, used to compute both labeller votes and scorer features."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._borders = to_bytes_and_offsets(texts)
        self._classes = _BYTE_CLASSES.take(self._data)
        self._again = self._data == np.roll(self._data, 1)
        self._again[self._borders[:-1][np.diff(self._borders) > 0]] = False
        # Treat the third and later consecutive occurrences of a letter as symbols, since they are decorative.
        repeat_idx = np.flatnonzero(self._again[1:] & self._again[:-1]) + 1
        self._classes[
            repeat_idx[np.isin(self._classes[repeat_idx], (_LOWER, _UPPER))]
        ] = _SYMBOL
        self._starts, self._ends = find_word_spans(self._data, self._borders)
        self._words = hash_words(self._data, self._starts, self._ends)
        self.counts = np.diff(np.searchsorted(self._starts, self._borders))
        self._text = parent_indices(self.counts)

    def votes(self) -> np.ndarray:
        """Return a texts-by-labellers vote matrix. Each labeller thresholds a defect rate over bytes or words."""
        n_bytes = np.diff(self._borders)
        n_words = self.counts
        symbols, upper, lower = (
            self._per_word(self._classes == byte_class)
            for byte_class in (_SYMBOL, _UPPER, _LOWER)
        )
        n_letters = self._sum(upper + lower)
        n_word_bytes = self._sum(self._ends - self._starts)
        gaps, word_freqs = _compute_repeat_stats(self._words, self._text)
        max_word_freq = np.zeros(len(n_bytes))
        np.maximum.at(max_word_freq, self._text, word_freqs)
        trigrams = mix64(
            self._words
            + mix64(np.roll(self._words, -1) + mix64(np.roll(self._words, -2)))
        )
        is_complete = (
            np.arange(len(trigrams)) + 2
            < counts_to_offsets(self.counts)[self._text + 1]
        )
        repeated_trigrams = (
            _compute_repeat_stats(trigrams[is_complete], self._text[is_complete])[0] > 0
        )
        return np.column_stack(
            [
                _vote_by_threshold(self._sum(symbols), n_word_bytes, 0.08),
                _vote_by_threshold(
                    self._sum((symbols > 0) | (upper + lower == 0)), n_words, 0.3
                ),
                _vote_by_threshold(n_bytes - n_letters, n_bytes, 0.27),
                _vote_by_threshold(self._sum(upper), n_letters, 0.4),
                _vote_by_threshold(max_word_freq - 1, n_words, 0.25),
                _vote_by_threshold(
                    self._sum(gaps > 0), n_words, 1 - 1.2 * (n_words + 2.0) ** -0.3
                ),
                _vote_by_threshold(
                    np.bincount(
                        self._text[is_complete], repeated_trigrams, len(n_bytes)
                    ),
                    n_words,
                    0.6,
                ),
                _vote_by_threshold(self._repeated_line_bytes(), n_bytes, 0.45),
                np.minimum(
                    _vote_by_threshold(n_words, n_word_bytes, 1 / 2.5),
                    _vote_by_threshold(
                        n_word_bytes - n_words, n_word_bytes, 1 - 1 / 14
                    ),
                ),
            ]
        )

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text index, bucket, value) arrays, with values normalised by text length."""
        return tuple(
            map(np.concatenate, zip(self._word_features(), self._character_features()))
        )

    def _character_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute byte class frequencies, counting bytes that repeat the previous byte separately."""
        text_lengths = np.diff(self._borders)
        histogram = np.bincount(
            np.repeat(16 * np.arange(len(text_lengths)), text_lengths)
            + (2 * self._classes + self._again)
        )
        text_idx, feature_ids = np.divmod(np.flatnonzero(histogram), 16)
        return (
            text_idx,
            _hash_to_buckets(feature_ids.astype(np.uint64), 4),
            histogram[histogram > 0] / text_lengths[text_idx],
        )

    def _word_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each word's features: its hash, shape, shape bigram and distance to its previous occurrence."""
        penultimate = np.maximum(self._ends - 2, self._starts)
        shape = sum(
            self._classes[positions].astype(np.uint64) * np.uint64(6**n)
            for n, positions in enumerate((self._starts, penultimate, self._ends - 1))
        )
        prev_shape = np.roll(shape, 1) + np.uint64(1)
        prev_shape[run_starts(self._text)] = 0
        recency = np.ceil(
            np.log2(_compute_repeat_stats(self._words, self._text)[0] + 1)
        ).astype(np.uint64)
        feature_groups = (
            self._words,
            shape,
            shape + np.uint64(256) * prev_shape,
            recency,
        )
        buckets = np.concatenate(
            [
                _hash_to_buckets(values, namespace)
                for namespace, values in enumerate(feature_groups)
            ]
        )
        return (
            np.tile(self._text, len(feature_groups)),
            buckets,
            np.tile(1 / self.counts[self._text], len(feature_groups)),
        )

    def _per_word(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, self._starts, dtype=np.int32)

    def _sum(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self._text, per_word, len(self.counts))

    def _repeated_line_bytes(self) -> np.ndarray:
        starts, ends = runs(self._data != 0x0A, self._borders)
        word_start, word_end = np.searchsorted(self._starts, (starts, ends))
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self._words)))
        text_idx = np.searchsorted(self._borders, starts, "right") - 1
        is_duplicate = (
            _compute_repeat_stats(
                prefix_sums[word_end] - prefix_sums[word_start], text_idx
            )[0]
            > 0
        )
        return np.bincount(text_idx, is_duplicate * (ends - starts), len(self.counts))


def _vote_by_threshold(
    n_defects: np.ndarray, n_total: np.ndarray, max_rate: float | np.ndarray
) -> np.ndarray:
    """Vote BAD if the defect rate is above `max_rate` and GOOD if below, but ABSTAIN within one standard error."""
    margin = max_rate * n_total - n_defects
    return (
        np.sign(margin)
        * (margin**2 > n_total * max_rate * (1 - max_rate))
        * (n_total > 0)
    ).astype(np.int8)


def _hash_to_buckets(values: np.ndarray, namespace: int) -> np.ndarray:
    return mix64(values + np.uint64(namespace << 32)).view(np.int64) & NUM_BUCKETS - 1


def _compute_repeat_stats(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's distance to its previous occurrence (0 if none) and its frequency, both within its text."""
    index_bits = np.uint64(len(hashes).bit_length())
    keys = np.sort(
        mix64(hashes + text_idx.astype(np.uint64)) >> index_bits << index_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (keys ^ keys >> index_bits << index_bits).view(np.int64)
    group_starts = run_starts(keys >> index_bits)
    gaps = np.empty_like(positions)
    freqs = np.empty_like(positions)
    group_sizes = np.diff(group_starts, append=len(keys))
    gaps[positions] = np.diff(positions, prepend=0)
    gaps[positions[group_starts]] = 0
    freqs[positions] = np.repeat(group_sizes, group_sizes)
    return gaps, freqs


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns.

    Patterns with two or more BAD votes are initialised as low quality. The worst-fitting of these then seeds a
    new class, repeating while the log-likelihood gain exceeds the BIC penalty (Schwarz, 1978) and every
    low-quality class still averages more than one BAD vote.
    """
    likely_bad = (votes == BAD).sum(1) >= 2
    model, responsibilities, log_lik = _run_em(
        votes, counts, np.column_stack((~likely_bad, likely_bad)), max_iter
    )
    bic_penalty = (votes.shape[1] + 1) * math.log(counts.sum() + 1) / 2
    abstain_groups = np.unique(votes == ABSTAIN, axis=0, return_inverse=True)[1]
    saturated_log_lik = counts * np.log(
        counts / np.bincount(abstain_groups, counts)[abstain_groups]
    )
    while likely_bad.any():
        responsibilities = np.pad(responsibilities, ((0, 0), (0, 1)))
        worst_idx = np.argmax(
            np.where(likely_bad, saturated_log_lik - log_lik, -np.inf)
        )
        responsibilities[worst_idx] = np.arange(responsibilities.shape[1]) == len(
            model.shares
        )
        candidate, responsibilities, candidate_log_lik = _run_em(
            votes, counts, responsibilities, max_iter
        )
        if (
            candidate_log_lik.sum() - log_lik.sum() <= bic_penalty
            or candidate.objects[1:].sum(1).min() <= 1
        ):
            break
        model, log_lik = candidate, candidate_log_lik
    return model


def _run_em(
    votes: np.ndarray, counts: np.ndarray, responsibilities: np.ndarray, max_iter: int
) -> tuple[LabelModel, np.ndarray, np.ndarray]:
    """Run EM from initial responsibilities. Return the model, updated responsibilities and per-row log-likelihoods."""
    # Pseudocounts keep the estimates inside (0, 1) and anchor the good class at index 0.
    is_good = np.arange(responsibilities.shape[1]) == 0
    for _ in range(max_iter):
        expected_counts = counts * responsibilities.T
        class_sizes = expected_counts.sum(1) + np.where(is_good, 3, 1)
        bad_vote_rates = (expected_counts @ (votes == BAD) + 1) / (
            expected_counts @ (votes != ABSTAIN) + np.where(is_good, 10, 2)[:, None]
        )
        model = LabelModel(class_sizes / class_sizes.sum(), bad_vote_rates)
        joint = model.joint(votes)
        responsibilities, previous = (
            joint / joint.sum(1, keepdims=True),
            responsibilities,
        )
        if np.abs(responsibilities - previous).max(initial=0) < 1e-6:
            break
    return model, responsibilities, counts * np.log(joint.sum(1))


def fit_quality_model(documents: DataFrame, sample_size: int = 8000) -> QualityModel:
    """Fit the label model on all of `text`, then train the scorer on a hash sample of about `sample_size` documents.

    Each task fits a scorer on its shard of the sample and the weights are averaged, so only the distinct
    vote patterns and the weights are collected to the driver. Null text is treated as empty. If there are no
    words to train on, the scorer predicts the prior for every text.
    """

    def compute_votes(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _TextBatch(texts).votes().ravel(), np.full(len(texts), len(LABELLERS))
        )

    texts_df = documents.select(text_or_empty("text").alias("text"))
    votes_df = texts_df.select(
        apply_text_kernel(compute_votes, "array<tinyint>", "text").alias("votes"),
        F.octet_length("text").alias("n"),
    )
    vote_patterns = sorted(
        votes_df.groupBy("votes").agg(F.count("*"), F.sum("n")).collect()
    )
    counts = np.array([row[1] for row in vote_patterns], float)
    label_model = fit_label_model(
        np.array([row[0] for row in vote_patterns]).reshape(-1, len(LABELLERS)), counts
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = (
            _TextBatch(batch["text"][row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        weights, n_texts = _fit_scorer(text_batches, label_model)
        nonzero_idx = np.flatnonzero(weights)
        yield pa.record_batch(
            {
                "bucket": nonzero_idx,
                "total": weights[nonzero_idx] * n_texts,
                "n": np.full(len(nonzero_idx), n_texts),
            }
        )

    sample_fraction = min(1.0, sample_size / max(counts.sum(), 1))
    n_shards = max(
        1,
        math.ceil(sample_fraction * sum(row[2] for row in vote_patterns) / SHARD_BYTES),
    )
    # Deduplicate so identical texts count once, which also stops a large duplicate group from skewing one shard.
    sample_df = (
        texts_df.where(uniform("text") < sample_fraction)
        .distinct()
        .repartitionById(n_shards, F.hash("text"))
    )
    shard_weights_df = sample_df.sortWithinPartitions("text").mapInArrow(
        train_partition, "bucket long, total double, n long"
    )
    bucket_sums = (
        shard_weights_df.groupBy("bucket")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .toArrow()
    )
    weights = np.zeros(NUM_BUCKETS + 1)
    if bucket_sums.num_rows:
        weights[bucket_sums["bucket"].to_numpy()] = (
            bucket_sums["total"].to_numpy() / bucket_sums["n"].to_numpy().max()
        )
    weights[NUM_BUCKETS] += math.log(
        label_model.good_share / (1 - label_model.good_share)
    )
    return QualityModel(label_model, weights)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score`, the probability that `text` is good, and `keep`, true if the score is at least `threshold`.

    Null texts and texts without words score 0. Texts are never truncated, and identical texts get the same score.
    Empty input gives empty output. Existing `quality_score` and `keep` columns are overwritten; others are preserved.
    """
    weights_broadcast = documents.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        text_batch = _TextBatch(texts)
        text_idx, buckets, values = text_batch.features()
        log_odds = (
            np.bincount(text_idx, weights_broadcast.value[buckets] * values, len(texts))
            + weights_broadcast.value[NUM_BUCKETS]
        )
        return pa.array(sigmoid(log_odds) * (text_batch.counts > 0))

    scored_df = documents.withColumn(
        "quality_score", apply_text_kernel(score_batch, "double", "text")
    )
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def _fit_scorer(
    text_batches: Iterable[_TextBatch], label_model: LabelModel, n_steps: int = 120
) -> tuple[np.ndarray, int]:
    """Fit a logistic regression to the posterior labels with AdaGrad, using the prior log-odds as an offset."""
    sparse_features, posteriors, n_texts = [], [], 0
    for text_batch in text_batches:
        text_idx, buckets, values = text_batch.features()
        keys, inverse = np.unique(
            (text_idx + n_texts) * NUM_BUCKETS + buckets, return_inverse=True
        )
        sparse_features.append(
            (keys // NUM_BUCKETS, keys % NUM_BUCKETS, np.bincount(inverse, values))
        )
        posteriors.append(label_model.posterior(text_batch.votes()))
        n_texts += len(text_batch.counts)
    weights = np.zeros(NUM_BUCKETS + 1)
    grad_sq_sum = np.zeros(NUM_BUCKETS + 1)
    if n_texts:
        (text_idx, buckets, values), targets = map(
            np.concatenate, zip(*sparse_features)
        ), np.concatenate(posteriors)
        prior_log_odds = math.log(label_model.good_share / (1 - label_model.good_share))
        for _ in range(n_steps):
            log_odds = (
                np.bincount(text_idx, weights[buckets] * values, n_texts)
                + weights[NUM_BUCKETS]
                + prior_log_odds
            )
            error = (sigmoid(log_odds) - targets) / n_texts
            gradient = np.append(
                np.bincount(buckets, error[text_idx] * values, NUM_BUCKETS),
                error.sum() / 10,
            )
            grad_sq_sum += gradient**2
            weights -= gradient / (np.sqrt(grad_sq_sum) + 3e-3)
    return weights, n_texts
