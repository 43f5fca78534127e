"""NumPy views of Arrow batches, and hash functions shared by the kernels."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Kernels process this many bytes of text at a time, which bounds their memory use regardless of batch size.
SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_hash_base_powers: list[np.ndarray] = []


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the n + 1 offsets of a string or binary array without nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def as_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a batch of about `target_bytes` each, without splitting any text."""
    offsets = to_bytes_and_offsets(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + target_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_freed_memory() -> None:
    """Release freed memory held by the Arrow and libc allocators to the OS, as neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets of consecutive runs with the given lengths."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + count - 1`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the given element offsets."""
    offsets_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group spans batches. Yield each batch with its group offsets."""

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.concat_batches(parts)
        return batch, np.append(
            run_starts(*(batch[key].to_numpy() for key in keys)), batch.num_rows
        )

    buffered: list[pa.RecordBatch] = []
    for batch in (batch for batch in batches if batch.num_rows):
        last_group_start = run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        continues_group = buffered and all(
            buffered[-1][key][-1] == batch[key][-1] for key in keys
        )
        if not continues_group and (buffered or last_group_start):
            yield concat_with_offsets([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield concat_with_offsets(buffered)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each `values[start:end]` in a single pass over the values."""
    if not _hash_base_powers or len(_hash_base_powers[0]) <= len(values):
        size = max(len(values), min(2 * len(values), SLICE_BYTES)) + 1
        _hash_base_powers[:] = [
            np.full(size, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        ]
    powers, inverse_powers = _hash_base_powers
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
