"""Align the tokens of two tokenizers, A and B, to transfer labels or scores between their vocabularies.

Both tokenise the full text. An anchor is a byte offset at which both start a token with a space, so they are
known to agree there. Anchors split the two id sequences into windows of about one word. A window's alignment
depends only on its token ids, so it is computed once and cached with those ids as the key.
"""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    as_list,
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    parent_indices,
)
from bestiary.llm.frames import (
    apply_text_kernel,
    stored,
    unique_column_name,
    with_struct_fields,
)
from bestiary.llm.tokens import (
    ByteLevelEncoder,
    SentencePieceEncoder,
    read_piece_model,
    read_tokenizer,
    remove_special_tokens,
)
from bestiary.operators.skew import MAX_BROADCAST_ROWS, frequency_join

# Maximum entries in a worker's window cache and in each tokenizer's word cache; about 200 bytes per entry.
WINDOW_CACHE_SIZE = 300_000
_SLICE_BYTES = 1 << 19
_RESULT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, uses: int>>"


def align_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Add the alignment of `text` between A, a byte-level tokenizer file, and B, a SentencePiece model.

    B prepends a space to the text, so A's input gets one too. Special token strings are treated as plain text.
    Token boundaries shared by both sides split the tokens into `groups`, formatted as `a1,a2|b1;a3|b2,b3`.
    A link is an A token and a B token that overlap by at least one byte; `links` lists each pair of ids with its
    count in `uses`. `n_a`, `n_b`, `n_groups` and `n_links` count tokens, groups and links.

    A text that is null, empty, or does not round-trip through both tokenizers has no tokens. Texts are never
    truncated. Duplicate rows are preserved, empty input gives empty output, and other columns pass through unless
    they share a name with an output column. No shuffle is required.
    """
    models = remove_special_tokens(read_tokenizer(tokenizer_path)), read_piece_model(
        piece_model_path
    )
    broadcast = documents.sparkSession.sparkContext.broadcast({"files": models})

    def align(texts: pa.Array) -> pa.Array:
        # Store the aligner on the broadcast value so that a worker's window cache is reused across tasks.
        if "aligner" not in broadcast.value:
            broadcast.value["aligner"] = Aligner(*broadcast.value["files"])
        return broadcast.value["aligner"].align(texts)

    return with_struct_fields(
        documents, apply_text_kernel(align, _RESULT_SCHEMA, "text", _SLICE_BYTES)
    )


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return the `count` of each id pair `a`, `b` over all `links`, flagged `best` if it is the highest for that `b`.

    The best pairs map B's vocabulary to A's. The number of pairs per id is bounded by the other vocabulary's size.
    """
    counts = (
        aligned.select(F.inline("links"))
        .groupBy("a", "b")
        .agg(F.sum("uses").alias("count"))
    )
    return stored(
        counts.withColumn("best", F.expr("count = max(count) OVER (PARTITION BY b)")),
        "token-pairs",
    )


def with_link_counts(
    aligned: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add `count_sum`, the summed corpus-wide counts of a row's links, and `n_best`, the number of its `best` links.

    Pairs that tie for an id's highest count are all best. Rows without links get zeros, and duplicate rows are
    counted separately. `aligned` is materialized once, so drop unneeded columns first.
    """
    row_id_col, totals_col = (
        unique_column_name(aligned, name) for name in ("row", "totals")
    )
    rows = stored(
        aligned.withColumn(row_id_col, F.monotonically_increasing_id()), "alignments"
    )
    links = rows.select(row_id_col, F.inline("links"))
    links_with_counts = frequency_join(
        links,
        count_token_pairs(rows),
        ["a", "b"],
        "count",
        broadcast_rows=broadcast_rows,
    )
    sum_terms = {
        "n_best": F.when(F.col("best"), F.col("uses")),
        "count_sum": F.col("count") * F.col("uses"),
    }
    totals = links_with_counts.groupBy(row_id_col).agg(
        F.struct(*(F.sum(term).alias(name) for name, term in sum_terms.items())).alias(
            totals_col
        )
    )
    new_columns = {
        name: F.coalesce(F.col(totals_col)[name], F.lit(0)) for name in sum_terms
    }
    return (
        rows.join(totals, row_id_col, "left")
        .withColumns(new_columns)
        .drop(row_id_col, totals_col)
    )


class _Vocabulary:
    """Lookup from token id to token bytes."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(token) for token in tokens])
        self.spaced = np.array([token.startswith(b" ") for token in tokens])


class _Tokens(NamedTuple):
    """One tokenizer's concatenated ids for a batch of texts or windows, with the token count of each."""

    vocabulary: _Vocabulary
    ids: np.ndarray
    counts: np.ndarray

    def spelling(self) -> pa.Array:
        data, offsets = to_bytes_and_offsets(self.vocabulary.tokens.take(self.ids))
        return to_binary_array(data, offsets[counts_to_offsets(self.counts)])

    def borders(self) -> np.ndarray:
        """Return the start byte offset of each token, followed by the end offset of the last."""
        return counts_to_offsets(self.vocabulary.sizes.take(self.ids))

    def packed(self) -> pa.Array:
        return to_binary_array(self.ids, counts_to_offsets(self.counts))

    def take(self, indices: np.ndarray) -> "_Tokens":
        return _Tokens(
            self.vocabulary,
            to_bytes_and_offsets(self.packed().take(indices))[0].view("<u4"),
            self.counts[indices],
        )


class Aligner:
    """Aligns texts window by window. Caches the first windows seen without eviction, as frequent ones appear early."""

    def __init__(
        self,
        tokenizer_json: str,
        piece_model: bytes,
        remembered: int = WINDOW_CACHE_SIZE,
    ) -> None:
        self._encoders = ByteLevelEncoder(
            tokenizer_json, remembered
        ), SentencePieceEncoder(piece_model, remembered)
        self._vocabularies = [
            _Vocabulary(encoder.token_bytes()) for encoder in self._encoders
        ]
        self._remembered = remembered
        self._rows: dict[bytes, int] = {}
        self._memo = _align_windows(
            *(
                _Tokens(vocab, np.zeros(0, "<u4"), np.zeros(0, int))
                for vocab in self._vocabularies
            )
        )
        self.windows_aligned = 0

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return the `align_tokens` output fields for each text."""
        prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        sides = [
            _Tokens(vocab, *encoder.encode(prefixed))
            for vocab, encoder in zip(self._vocabularies, self._encoders)
        ]
        round_trips = [
            pc.equal(side.spelling(), prefixed).to_numpy(zero_copy_only=False)
            for side in sides
        ]
        is_valid = (
            round_trips[0] & round_trips[1] & (pc.binary_length(texts).to_numpy() > 0)
        )
        a, b, anchors = _split_at_anchors(
            *(side.take(np.flatnonzero(is_valid)) for side in sides)
        )
        windows = self._look_up(a, b)

        text_offsets = counts_to_offsets(
            pc.binary_length(prefixed).to_numpy() * is_valid
        )
        window_offsets = np.searchsorted(anchors, text_offsets)
        n_groups, n_links = (
            np.diff(counts_to_offsets(sizes.to_numpy())[window_offsets])
            for sizes in (windows["n_groups"], windows["links"].value_lengths())
        )
        fields = {
            "n_a": sides[0].counts * is_valid,
            "n_b": sides[1].counts * is_valid,
            "n_groups": n_groups,
            "n_links": n_links,
            "groups": pc.binary_join(
                to_list_array(windows["groups"], np.diff(window_offsets)), ";"
            ),
            "links": self._tallied(windows["links"].flatten().to_numpy(), n_links),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _look_up(self, a: _Tokens, b: _Tokens) -> pa.RecordBatch:
        """Return the alignment of each window, computing only the cache misses."""
        encoded = pc.binary_join_element_wise(
            a.packed(), b.packed(), b"\xff" * 4
        ).dictionary_encode()
        keys = as_list(encoded.dictionary)
        key_indices = encoded.indices.to_numpy()
        cache_rows = np.fromiter(
            map(self._rows.get, keys, repeat(-1)), np.int64, len(keys)
        )
        hits = np.flatnonzero(cache_rows >= 0)
        misses = np.flatnonzero(cache_rows < 0)
        key_to_window = np.empty(len(keys), np.int64)
        key_to_window[key_indices] = np.arange(len(key_indices))
        computed = _align_windows(
            a.take(key_to_window[misses]), b.take(key_to_window[misses])
        )
        self.windows_aligned += len(misses)
        alignments = pa.concat_batches([self._memo.take(cache_rows[hits]), computed])
        if free_slots := self._remembered - len(self._rows):
            self._rows.update(
                (keys[i], row)
                for row, i in enumerate(misses[:free_slots].tolist(), len(self._rows))
            )
            self._memo = pa.concat_batches([self._memo, computed[:free_slots]])
        key_to_row = np.empty(len(keys), np.int64)
        key_to_row[np.concatenate((hits, misses))] = np.arange(len(keys))
        return alignments.take(key_to_row[key_indices])

    def _tallied(self, pairs: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Return each text's distinct id pairs with their occurrence counts."""
        vocab_size_a, vocab_size_b = (len(vocab.sizes) for vocab in self._vocabularies)
        keys, uses = np.unique(
            parent_indices(counts) * (vocab_size_a * vocab_size_b) + pairs,
            return_counts=True,
        )
        text_indices, pairs = np.divmod(keys, vocab_size_a * vocab_size_b)
        columns = [
            values.astype(np.int32)
            for values in (*np.divmod(pairs, vocab_size_b), uses)
        ]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["a", "b", "uses"]),
            np.bincount(text_indices, minlength=len(counts)),
        )


def _split_at_anchors(a: _Tokens, b: _Tokens) -> tuple[_Tokens, _Tokens, np.ndarray]:
    """Return both sides split at anchors instead of text boundaries, and the anchors. Every text starts with one."""
    word_starts = [
        np.flatnonzero(side.vocabulary.spaced.take(side.ids)) for side in (a, b)
    ]
    anchors, *anchor_indices = np.intersect1d(
        a.borders()[word_starts[0]],
        b.borders()[word_starts[1]],
        True,
        return_indices=True,
    )
    a, b = (
        side._replace(counts=np.diff(starts[indices], append=len(side.ids)))
        for side, starts, indices in zip((a, b), word_starts, anchor_indices)
    )
    return a, b, anchors


def _align_windows(a: _Tokens, b: _Tokens) -> pa.RecordBatch:
    """Return each window's `n_groups`, `groups` as a string, and `links` with each id pair packed into one integer."""
    offsets_a, offsets_b = a.borders(), b.borders()
    window_offsets = offsets_a[counts_to_offsets(a.counts)]
    shared_offsets, *group_starts = np.intersect1d(
        offsets_a, offsets_b, True, return_indices=True
    )
    group_strings = (
        pc.binary_join(
            to_list_array(pa.array(side.ids).cast(pa.string()), np.diff(starts)), ","
        )
        for side, starts in zip((a, b), group_starts)
    )
    n_groups = np.diff(np.searchsorted(shared_offsets, window_offsets))
    # Each span between consecutive token boundaries from either side belongs to exactly one pair of tokens.
    merged_offsets = np.sort(
        np.concatenate((offsets_a, np.delete(offsets_b, group_starts[1])))
    )
    indices_a, indices_b = (
        np.searchsorted(offsets, merged_offsets[1:]) - 1
        for offsets in (offsets_a, offsets_b)
    )
    pairs = (
        a.ids[indices_a].astype(np.int64) * len(b.vocabulary.sizes) + b.ids[indices_b]
    )
    return pa.record_batch(
        {
            "n_groups": n_groups,
            "groups": pc.binary_join(
                to_list_array(
                    pc.binary_join_element_wise(*group_strings, "|"), n_groups
                ),
                ";",
            ),
            "links": to_list_array(
                pairs, np.diff(np.searchsorted(merged_offsets, window_offsets))
            ),
        }
    )
