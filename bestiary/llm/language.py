"""Language identification for mixed-language text.

Each word's script restricts the candidate languages, which are then scored on the word's character
n-grams. Viterbi decoding with a language-switch penalty labels the spans, so that a quotation gets its
own language while an isolated name does not.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    mix64,
    parent_indices,
    ranges,
    release_freed_memory,
    run_starts,
    runs,
    iter_slices,
    span_hashes,
)
from bestiary.llm.frames import (
    apply_text_kernel,
    text_or_empty,
    uniform,
    with_struct_fields,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
# Model size grows with the number of languages, so this caps the collected and broadcast data at 128 MB.
MAX_LANGUAGES = 256
NUM_BUCKETS = 1 << 17
NGRAM_ORDERS = 4
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01

# The first code point of each Unicode range, and the script of its letters.
SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0700, "other"),
    (0x0750, "arabic"),
    (0x0780, "other"),
    (0x0900, "devanagari"),
    (0x0980, "bengali"),
    (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"),
    (0x0B00, "oriya"),
    (0x0B80, "tamil"),
    (0x0C00, "telugu"),
    (0x0C80, "kannada"),
    (0x0D00, "malayalam"),
    (0x0D80, "sinhala"),
    (0x0E00, "thai"),
    (0x0E80, "lao"),
    (0x0F00, "tibetan"),
    (0x1000, "myanmar"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "ethiopic"),
    (0x13A0, "other"),
    (0x1780, "khmer"),
    (0x1800, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
)
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES], np.uint32)
_RANGE_SCRIPTS = np.array(
    [SCRIPTS.index(script) for _, script in SCRIPT_RANGES], np.int8
)

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, script masks and log probabilities of hashed n-grams."""

    languages: list[str]
    priors: np.ndarray
    scripts: np.ndarray
    ngrams: np.ndarray


class _WordBatch:
    """A batch of texts split into words (single-script letter runs). Features are computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        lowercased = pc.utf8_lower(texts)
        self.borders = counts_to_offsets(pc.utf8_length(lowercased).to_numpy())
        code_points = np.frombuffer(
            "".join(lowercased.to_pylist()).encode("utf-32-le"), "<u4"
        )
        boundaries = self.borders
        if code_points.max(initial=0) >= _RANGE_STARTS[1]:
            boundaries = np.concatenate(
                (boundaries, run_starts(_lookup_scripts(code_points)))
            )
        self.starts, self.ends = runs(
            np.char.isalpha(code_points.view("<U1")), boundaries
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.borders))
        self.kinds, self._hashes = pd.factorize(
            span_hashes(code_points, self.starts, self.ends)
        )
        occurrence_idx = np.empty(len(self._hashes), np.int64)
        occurrence_idx[self.kinds] = np.arange(len(self.kinds))
        starts = self.starts[occurrence_idx]
        self.sizes = (self.ends - self.starts)[occurrence_idx]
        self.scripts = _lookup_scripts(code_points[starts])
        # Concatenate the distinct words, each preceded by a zero that marks the word boundary.
        self.places = counts_to_offsets(self.sizes + 1)
        self._spelt = np.zeros(self.places[-1] + NGRAM_ORDERS, np.uint64)
        self._spelt[ranges(self.places[:-1] + 1, self.sizes)] = code_points[
            ranges(starts, self.sizes)
        ]

    def features(self) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hash bucket at every position, or NUM_BUCKETS where there is no n-gram."""
        size = self.places[-1]
        rolling_hash = np.zeros(size, np.uint64)
        within_word = np.ones(size, bool)
        for shift in range(NGRAM_ORDERS):
            rolling_hash = (
                rolling_hash + self._spelt[shift : shift + size] + np.uint64(1)
            ) * np.uint64(0x9E3779B97F4A7C15)
            if shift > 1:
                within_word &= self._spelt[shift - 1 : shift - 1 + size] != 0
            buckets = np.where(
                within_word,
                (rolling_hash >> np.uint64(40)).view(np.int64) % NUM_BUCKETS,
                NUM_BUCKETS,
            )
            if not shift:
                # The boundary unigram carries no signal, so use its position for a whole-word feature.
                buckets[self.places[:-1]] = mix64(self._hashes) % np.uint64(NUM_BUCKETS)
            yield buckets


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    return _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, code_points, "right") - 1]


def fit_language_model(
    training_df: DataFrame, documents_per_language: int = 20_000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using a hash sample of about `documents_per_language` texts per language.

    Rows with a null in either column, or labelled `und`, are ignored. If no rows remain, the model has
    no languages. Raises ValueError if there are more than MAX_LANGUAGES distinct labels.
    """
    training_df = training_df.select("lang", "text").where(
        F.col("lang") != UNDETERMINED
    )
    docs_by_language = dict(
        sorted(training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(docs_by_language) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} distinct languages")
    languages = list(docs_by_language)

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for batch in batches:
            for lang_idx in pc.unique(batch["number"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["number"], lang_idx))
                feature_counts = np.zeros(NUM_BUCKETS + 1 + len(SCRIPTS))
                for chunk in iter_slices(texts):
                    words = _WordBatch(texts[chunk])
                    word_counts = np.bincount(words.kinds, minlength=len(words.sizes))
                    for buckets in words.features():
                        feature_counts += np.bincount(
                            buckets,
                            np.repeat(word_counts, words.sizes + 1),
                            len(feature_counts),
                        )
                    feature_counts[NUM_BUCKETS + 1 :] += np.bincount(
                        words.scripts, word_counts * words.sizes, len(SCRIPTS)
                    )
                slots = np.flatnonzero(feature_counts)
                yield pa.record_batch(
                    {
                        "number": np.full(len(slots), lang_idx),
                        "slot": slots,
                        "n": feature_counts[slots],
                    }
                )

    counts = np.zeros((NUM_BUCKETS + 1 + len(SCRIPTS), len(languages)), np.float32)
    if languages:
        lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        fractions = F.lit(
            [
                documents_per_language / docs_by_language[language]
                for language in languages
            ]
        )
        sample = training_df.where(
            uniform("text") < F.get(fractions, lang_idx.cast("int"))
        )
        texts = sample.select(
            lang_idx.alias("number"), text_or_empty("text").alias("text")
        )
        grouped = texts.mapInArrow(
            count_features, "number long, slot long, n double"
        ).groupBy("number", "slot")
        totals = grouped.agg(F.sum("n").alias("n")).toArrow()
        counts[totals["slot"].to_numpy(), totals["number"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    has_data = counts[NUM_BUCKETS + 1 :].sum(0) > 0
    ngram_counts = counts[: NUM_BUCKETS + 1, has_data]
    letter_counts = counts[NUM_BUCKETS + 1 :, has_data]
    fractions = ngram_counts / ngram_counts[:NUM_BUCKETS].sum(0)
    # Smooth towards the cross-language mean so that a low-resource language does not win on every unseen n-gram.
    log_probs = np.log(
        0.99 * fractions
        + 0.01 * fractions.sum(1, keepdims=True) / max(has_data.sum(), 1)
        + 1e-9
    )
    log_probs[NUM_BUCKETS] = 0
    doc_counts = np.array(list(docs_by_language.values()), float)[has_data]
    return LanguageModel(
        [language for language, is_trained in zip(languages, has_data) if is_trained],
        np.log(doc_counts / doc_counts.sum()),
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(0),
        np.ascontiguousarray(log_probs, np.float32),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `spans` (start and end in code points, plus language), `lang_pred` and `score`, based only on `text`.

    `lang_pred` is the language whose spans cover the most letters, with ties broken by name. `score` is its
    fraction of the letters multiplied by the prediction confidence. A text in a script that no language uses
    gets the most common language with score 0. Null texts, texts without letters, and all texts when the model
    has no languages get `und`, score 0 and no spans. Texts are never truncated, duplicate rows are preserved,
    and empty input gives empty output. Other columns are kept unless they share a name with an output column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    # Each slice needs one score per word and language, so use smaller slices when there are more languages.
    slice_bytes = (32 << 20) // max(len(model.languages), 16)
    predictions = apply_text_kernel(
        lambda texts: _predict_languages(
            texts, LanguageModel(**broadcast_model.value), penalty
        ),
        _RESULT_SCHEMA,
        "text",
        slice_bytes,
    )
    return with_struct_fields(documents, predictions)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best label for each row of `scores`, decoding consecutive sequences of `lengths` rows as a batch."""
    order = np.argsort(-lengths, kind="stable")
    starts = counts_to_offsets(lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(lengths), scores.shape[1]))
    keeps_state = np.empty(scores.shape, bool)
    best_prev_state = np.empty(len(scores), np.int64)
    for step, n in enumerate(active_counts):
        rows = starts[:n] + step
        prev_scores = path_scores[:n]
        switch_scores = prev_scores.max(1, keepdims=True) - penalty
        keeps_state[rows], best_prev_state[rows] = (
            prev_scores >= switch_scores,
            prev_scores.argmax(1),
        )
        path_scores[:n] = np.maximum(prev_scores, switch_scores) + scores[rows]
    state = path_scores.argmax(1)
    labels = np.empty(len(scores), np.int64)
    for step, n in reversed(list(enumerate(active_counts))):
        rows = starts[:n] + step
        labels[rows] = state[:n]
        state[:n] = np.where(
            keeps_state[rows, state[:n]], state[:n], best_prev_state[rows]
        )
    return labels


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return the log odds of each language for each distinct word, relative to the word's best candidate."""
    position_scores = sum(
        model.ngrams.take(buckets, axis=0) for buckets in words.features()
    )
    # Scale down because overlapping n-grams count the same evidence more than once.
    scores = np.add.reduceat(position_scores, words.places[:-1]) / (NGRAM_ORDERS / 2)
    is_candidate = model.scripts[words.scripts]
    scores = np.where(is_candidate, scores, -1e30)
    # Clip the scores so that a single foreign word does not outweigh the switch penalty.
    return np.maximum(
        scores - scores.max(1, keepdims=True), -4.0 - words.sizes[:, None]
    ).astype(np.float32)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    words = _WordBatch(texts)
    n_texts = len(texts)
    n_languages = len(model.languages)
    languages = pa.array([*model.languages, UNDETERMINED])
    predicted = np.full(n_texts, n_languages)
    score = np.zeros(n_texts)
    starts = ends = labels = span_text_idx = np.zeros(0, np.int64)
    if n_languages and len(words.starts):
        word_scores, text_idx = _score_words(words, model), parent_indices(words.counts)
        # Group adjacent words with the same top language, which makes the Viterbi path several times shorter.
        group_starts = run_starts(text_idx, word_scores.argmax(1)[words.kinds])
        scores, text_idx = (
            np.add.reduceat(word_scores.take(words.kinds, axis=0), group_starts),
            text_idx[group_starts],
        )
        scores[run_starts(text_idx)] += model.priors
        path = viterbi(scores, np.bincount(text_idx, minlength=n_texts), penalty)

        letter_counts = np.add.reduceat(words.sizes[words.kinds], group_starts)
        known_script_letters = np.add.reduceat(
            (words.sizes * model.scripts.any(1)[words.scripts])[words.kinds],
            group_starts,
        )
        letters_by_language = np.bincount(
            text_idx * n_languages + path, letter_counts, n_texts * n_languages
        ).reshape(n_texts, -1)
        predicted = np.where(
            words.counts > 0, letters_by_language.argmax(1), n_languages
        )
        is_predicted = path == predicted[text_idx]
        logits = np.stack(
            [
                np.bincount(text_idx, column * is_predicted, n_texts)
                for column in scores.T
            ],
            axis=1,
        )
        odds = np.exp(logits - logits.max(1, keepdims=True))
        confidence = odds[
            np.arange(n_texts), np.minimum(predicted, n_languages - 1)
        ] / odds.sum(1)
        score = (
            confidence
            * np.bincount(text_idx, known_script_letters * is_predicted, n_texts)
            / np.maximum(letters_by_language.sum(1), 1)
        )

        span_starts = run_starts(text_idx, path)
        span_text_idx = text_idx[span_starts]
        labels = path[span_starts]
        starts = words.starts[group_starts[span_starts]] - words.borders[span_text_idx]
        ends = (
            words.ends[np.append(group_starts[span_starts][1:], len(words.ends)) - 1]
            - words.borders[span_text_idx]
        )
    spans = pa.StructArray.from_arrays(
        [starts, ends, languages.take(labels)], ["start", "end", "lang"]
    )
    columns = [
        languages.take(predicted),
        score,
        to_list_array(spans, np.bincount(span_text_idx, minlength=n_texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])
