"""Encode whole texts as token ids, using a byte-level BPE file from the `tokenizers` library or a SentencePiece model."""

import json
import os
from abc import ABC, abstractmethod
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bestiary.llm.arrays import (
    as_list,
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    ranges,
    release_freed_memory,
    iter_slices,
)
from bestiary.llm.known_words import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"
# Maximum number of words cached per worker, at about 55 bytes each.
WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 2048
# Encoding allocates arrays about thirty times the size of the text.
_BYTES_PER_BATCH = 1 << 18
_IS_PRINTABLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `byte_bpe_50k.json` in TOKENIZER_DIR."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model, defaulting to `piece_bpe_32k.model` in TOKENIZER_DIR."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    ).read_bytes()


def remove_special_tokens(definition: str) -> str:
    """Remove the special tokens from a tokenizer definition, so that their strings are encoded as plain text."""
    config = json.loads(definition)
    return json.dumps(
        {
            **config,
            "added_tokens": [
                token for token in config["added_tokens"] if not token["special"]
            ],
        }
    )


class _CachedWordEncoder(ABC):
    """Base encoder that splits texts at guaranteed token boundaries and caches the ids of the first `remembered` words."""

    def __init__(self, remembered: int) -> None:
        self._known = WordCache(remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        chunks = [
            self._encode(texts[row_slice])
            for row_slice in iter_slices(texts, _BYTES_PER_BATCH)
        ] or [self._encode(texts)]
        ids, counts = map(np.concatenate, zip(*chunks))
        return ids, counts

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, starts, sizes = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        sizes = sizes[word_indices]
        return ids[ranges(starts[word_indices], sizes)], np.diff(
            counts_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]
        )

    @abstractmethod
    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all text and word boundaries in ascending order."""

    @abstractmethod
    def _ids(self, words: list[bytes]) -> list[list[int]]:
        """Encode each word with the underlying tokenizer."""

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids of distinct words, with each word's start offset and token count."""
        cache_indices = self._known.find(words)
        hits = np.flatnonzero(cache_indices >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        chunks = [self._known.ids_of(cache_indices[hits])]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            uncached_words = words.take(misses[start : start + _WORDS_PER_CALL])
            id_lists = self._ids(as_list(uncached_words))
            chunks.append(
                (
                    np.fromiter(chain.from_iterable(id_lists), "<u4"),
                    np.fromiter(map(len, id_lists), np.int64),
                )
            )
            self._known.add(uncached_words, *chunks[-1])
        ids, sizes = map(np.concatenate, zip(*chunks))
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate((hits, misses))] = np.arange(len(words))
        return ids, counts_to_offsets(sizes)[inverse_order], sizes[inverse_order]


class ByteLevelEncoder(_CachedWordEncoder):
    """Produce the same ids as the underlying tokenizer, caching the result for each word.

    A byte-level tokenizer never merges a letter with what follows the word, or a printable character with the
    whitespace after it, so texts can safely be split there. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str, remembered: int = WORD_CACHE_SIZE) -> None:
        super().__init__(remembered)
        # A task has one core. By default the tokenizer starts a thread per machine core, each with its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Parsing the definition uses more memory than the resulting tokenizer.
        release_freed_memory()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", ())
        can_split_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(
                token["rstrip"] or token["single_word"] for token in added_tokens
            )
            and all(
                token["content"].split() == [token["content"]] for token in added_tokens
            )
        )
        self._safe = (
            _build_token_boundary_table(
                [token["content"].encode() for token in added_tokens]
            )
            if can_split_words
            else None
        )

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token id in a byte-level vocabulary."""
        # Printable bytes map to themselves. The rest map, in order, to code points starting at 256.
        printable = {
            chr(byte): byte for byte in range(0x21, 0x100) if chr(byte).isprintable()
        }
        non_printable = (byte for byte in range(0x100) if chr(byte) not in printable)
        char_to_byte = printable | {
            chr(code): byte for code, byte in enumerate(non_printable, 0x100)
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [bytes(map(char_to_byte.__getitem__, token)) for token in tokens]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._safe is not None and len(data) > 2:
            byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
            is_boundary[1:-1] = self._safe.take(byte_pairs)
            # A space after a multi-byte character (which may itself be whitespace) starts a token if a letter follows.
            spaces = np.flatnonzero((byte_pairs[:-1] & 0x80FF) == 0x8020) + 1
            is_boundary[spaces] |= (
                (data[spaces + 1] | 0x20) - np.uint8(ord("a")) < 26
            ) & ~np.isin(spaces + 1, text_offsets)
            # A newline between printable characters is always a separate token.
            newlines = np.flatnonzero(data[1:-1] == 0x0A) + 1
            is_boundary[newlines + 1] |= (
                _IS_PRINTABLE[data[newlines - 1]] & _IS_PRINTABLE[data[newlines + 1]]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, words: list[bytes]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            [word.decode() for word in words], False, False
        )
        return [encoding.ids for encoding in encodings]


class SentencePieceEncoder(_CachedWordEncoder):
    """Produce a SentencePiece model's ids. Each text must already include the leading space that the model prepends.

    Results are cached per word, unless the model has pieces that span multiple words.
    """

    def __init__(self, model: bytes, remembered: int = WORD_CACHE_SIZE) -> None:
        super().__init__(remembered)
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._by_word = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._pieces
        )

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token id: its piece with spaces restored, or the byte HH for `<0xHH>`."""
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            # Split only before the first space of a run. A literal SPACE_MARKER counts as a space.
            is_boundary[1:-1] = (
                (data[1:] == 0x20)
                & (data[:-1] != 0x20)
                & (data[:-1] != SPACE_MARKER.encode()[-1])
            )
            # Do not split off a trailing space: the model returns no ids for a word that is only its leading space.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, words: list[bytes]) -> list[list[int]]:
        return self._model.encode([word[1:].decode() for word in words], num_threads=1)


def _build_token_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of whether each byte pair is guaranteed to have a token boundary between its bytes."""
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    is_space = np.array([bytes([byte]).isspace() for byte in range(256)])
    is_boundary = np.outer(_IS_PRINTABLE, is_space) | np.outer(
        is_letter, _IS_PRINTABLE & ~is_letter
    )
    for token in added_tokens:
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary.ravel()
