"""A small character-level CNN that classifies a string given its surrounding context."""

from collections.abc import Sequence

import numpy as np

from bestiary.llm.arrays import counts_to_offsets, run_starts

CONTEXT_CHARS = 24

_ALPHABET_SIZE = 129
_EMBEDDING, _WIDTH, _FILTERS = 12, 5, 24
_PADDING = _WIDTH // 2
# Each example has five segments: margin, left context, string, right context, margin.
_NUM_SEGMENTS = 5
_BLOCK_CHARS = 1 << 16
_BATCH_SIZE = 48

Example = tuple[str, str, str]
Weights = dict[str, np.ndarray]


def init_weights(rng: np.random.Generator) -> Weights:
    weights = {
        "embedding": rng.normal(0, 0.3, (_ALPHABET_SIZE, _EMBEDDING)),
        "filters": rng.normal(0, 0.15, (_WIDTH * _EMBEDDING, _FILTERS)),
        "bias": np.zeros(_FILTERS),
        "output": np.zeros(6 * _FILTERS + 2),
    }
    # Initialize each character class (digits, uppercase, lowercase) similarly so learning generalizes within it.
    for char_class in (range(48, 58), range(65, 91), range(97, 123)):
        weights["embedding"][char_class] += rng.normal(0, 1, _EMBEDDING)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def train(
    examples: Sequence[Example],
    labels: np.ndarray,
    steps: int = 800,
    seed: int = 0,
    initial_weights: Weights | None = None,
) -> Weights:
    """Train on (before, string, after) examples with Adam, from scratch or from `initial_weights`.

    Examples are reshuffled every epoch. `steps` is increased if needed to complete at least one epoch.
    """
    rng = np.random.default_rng(seed)
    weights = {
        name: value.copy()
        for name, value in (initial_weights or init_weights(rng)).items()
    }
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    # Allow one extra step because the learning rate is zero on the last one.
    steps = max(steps, len(examples) // _BATCH_SIZE + 2)
    order = np.concatenate(
        [
            rng.permutation(len(examples))
            for _ in range(steps * _BATCH_SIZE // len(examples) + 1)
        ]
    )
    for step in range(1, steps + 1):
        batch_indices = order[(step - 1) * _BATCH_SIZE : step * _BATCH_SIZE]
        learning_rate = (
            0.01
            * min(1, 2 - 2 * step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, [examples[i] for i in batch_indices], labels[batch_indices]
        ).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            weights[name] -= (
                learning_rate
                * first_moment[name]
                / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return weights


def compute_logits(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    """Return the logit of each example. Long strings are processed in blocks and never truncated."""
    codes, sizes = _encode_examples(examples)
    offsets = counts_to_offsets(sizes)
    maxima, sums = (np.zeros((len(sizes), _FILTERS), np.float32) for _ in range(2))
    for start in range(0, offsets[-1], _BLOCK_CHARS):
        hidden = _hidden(
            weights,
            _embed_windows(weights, codes[start : start + _BLOCK_CHARS + 2 * _PADDING]),
        )
        segment_ids = (
            np.searchsorted(offsets, np.arange(start, start + len(hidden)), "right") - 1
        )
        starts = run_starts(segment_ids)
        maxima[segment_ids[starts]] = np.maximum(
            maxima[segment_ids[starts]], np.maximum.reduceat(hidden, starts)
        )
        sums[segment_ids[starts]] += np.add.reduceat(hidden, starts)
    return _pool_features(maxima, sums, sizes) @ weights["output"]


def compute_gradients(
    weights: Weights, examples: Sequence[Example], labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean cross-entropy loss with respect to each weight."""
    codes, sizes = _encode_examples(examples)
    starts = counts_to_offsets(sizes)[:-1]
    windows = _embed_windows(weights, codes)
    hidden = _hidden(weights, windows)
    maxima = np.maximum.reduceat(hidden, starts)
    pooled = _pool_features(maxima, np.add.reduceat(hidden, starts), sizes)
    grad_logits = ((sigmoid(pooled @ weights["output"]) - labels) / len(labels)).astype(
        np.float32
    )

    grad_pooled = np.zeros((2, len(labels), _NUM_SEGMENTS, _FILTERS), np.float32)
    grad_pooled[:, :, 1:-1] = grad_logits[:, None, None] * weights["output"][
        :-2
    ].reshape(2, 1, 3, _FILTERS)
    grad_max, grad_mean = grad_pooled.reshape(2, -1, _FILTERS)
    max_mask = (hidden == np.repeat(maxima, sizes, axis=0)).astype(np.float32)
    grad_hidden = max_mask * np.repeat(
        grad_max / np.add.reduceat(max_mask, starts), sizes, axis=0
    )
    grad_hidden += np.repeat(
        grad_mean / sizes[:, None].astype(np.float32), sizes, axis=0
    )
    grad_hidden *= hidden > 0
    grad_windows = (grad_hidden @ weights["filters"].T).reshape(-1, _WIDTH, _EMBEDDING)
    grad_chars = np.zeros((len(codes), _EMBEDDING), np.float32)
    for shift in range(_WIDTH):
        grad_chars[shift : shift + len(hidden)] += grad_windows[:, shift]
    return {
        "embedding": np.stack(
            [np.bincount(codes, column, _ALPHABET_SIZE) for column in grad_chars.T],
            axis=1,
        ),
        "filters": windows.T @ grad_hidden,
        "bias": grad_hidden.sum(0),
        "output": grad_logits @ pooled,
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _encode_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated character codes and the segment sizes. All non-ASCII characters share one code."""
    text = "".join(
        before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\n")
        + string
        + after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\n")
        for before, string, after in examples
    )
    codes = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), _ALPHABET_SIZE - 1
    ).astype(np.uint8)
    sizes = np.tile(
        [_PADDING, CONTEXT_CHARS - _PADDING, 0, CONTEXT_CHARS - _PADDING, _PADDING],
        (len(examples), 1),
    )
    sizes[:, 2] = [len(string) for _, string, _ in examples]
    return np.pad(codes, _PADDING), sizes.ravel()


def _embed_windows(weights: Weights, codes: np.ndarray) -> np.ndarray:
    embedded = weights["embedding"][codes]
    return np.hstack(
        [embedded[shift : len(codes) - _WIDTH + 1 + shift] for shift in range(_WIDTH)]
    )


def _hidden(weights: Weights, windows: np.ndarray) -> np.ndarray:
    return np.maximum(windows @ weights["filters"] + weights["bias"], 0)


def _pool_features(
    maxima: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return max- and mean-pooled features for the string and both contexts, plus its log length and a bias term."""
    pools = (
        pool.reshape(-1, _NUM_SEGMENTS, _FILTERS)[:, 1:-1]
        for pool in (maxima, sums / sizes[:, None])
    )
    log_length = np.log(np.minimum(sizes[2::_NUM_SEGMENTS, None], 256) / 16)
    return np.hstack(
        [
            *(pool.reshape(-1, 3 * _FILTERS) for pool in pools),
            log_length,
            np.ones_like(log_length),
        ]
    )
