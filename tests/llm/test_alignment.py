import hashlib
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bestiary.llm.alignment import (
    Aligner,
    align_tokens,
    count_token_pairs,
    with_link_counts,
)
from bestiary.llm.queries import token_alignments
from bestiary.llm.tokens import (
    SentencePieceEncoder,
    read_piece_model,
    read_tokenizer,
    remove_special_tokens,
)
from tests.builders import make_dataframe, rows
from tests.llm.corpus import documents, generate_text

FILES = remove_special_tokens(read_tokenizer()), read_piece_model()
A = Tokenizer.from_str(read_tokenizer())
B = SentencePieceProcessor(model_proto=read_piece_model())
A.encode_special_tokens = True
# Use a tiny window cache to exercise both cache hits and misses.
ALIGNER = Aligner(*FILES, remembered=40)
PIECES = SentencePieceEncoder(FILES[1])
TEXT_FRAGMENTS = [
    *"ab Z9.,'!\n\t\r\0éÁ\xa0▁語😀",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "tokenisation",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


def reference_alignment(text: str | None) -> tuple[int, int, list[str], Counter]:
    """Compute a text's token counts, alignment groups and links byte by byte, without windowing."""
    ids_a = A.encode(f" {text}", add_special_tokens=False).ids
    ids_b = B.encode(text or "")
    pieces = [B.id_to_piece(piece_id).replace("▁", " ") for piece_id in ids_b]
    piece_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return 0, 0, [], Counter()
    # A byte-level token has one character per byte.
    tokens_a = [A.id_to_token(token_id) for token_id in ids_a]
    byte_to_a, byte_to_b = (
        [index for index, token in enumerate(side) for _ in token]
        for side in (tokens_a, piece_bytes)
    )
    links = sorted(set(zip(byte_to_a, byte_to_b)))
    groups = []
    for pos_a, pos_b in links:
        if not groups or (pos_a not in groups[-1][0] and pos_b not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][pos_a], groups[-1][1][pos_b] = str(ids_a[pos_a]), str(
            ids_b[pos_b]
        )
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return (
        len(ids_a),
        len(ids_b),
        serialized_groups,
        Counter((ids_a[pos_a], ids_b[pos_b]) for pos_a, pos_b in links),
    )


def reference_alignment_stats(texts: list[tuple]) -> list[tuple]:
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in texts]
    pair_counts, max_counts = Counter(), Counter()
    for *_, links in aligned:
        pair_counts.update(links)
    for (_, b), count in pair_counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            doc_id,
            n_a,
            n_b,
            len(groups),
            links.total(),
            sum(
                uses
                for pair, uses in links.items()
                if pair_counts[pair] == max_counts[pair[1]]
            ),
            sum(uses * pair_counts[pair] for pair, uses in links.items()),
            ";".join(groups),
        )
        for doc_id, n_a, n_b, groups, links in aligned
    ]


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_per_word_encoding_matches_sentencepiece(texts):
    ids, counts = PIECES.encode(pa.array([f" {text}" for text in texts]))
    expected = B.encode(texts, num_threads=1)
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [
        len(token_ids) for token_ids in expected
    ]


@settings(deadline=None, max_examples=700)
@given(TEXTS)
def test_windowed_alignment_matches_full_text_alignment(texts):
    for text, actual in zip(texts, ALIGNER.align(pa.array(texts)).to_pylist()):
        n_a, n_b, groups, links = reference_alignment(text)
        expected_links = [
            {"a": a, "b": b, "uses": uses} for (a, b), uses in sorted(links.items())
        ]
        assert list(actual.values()) == [
            n_a,
            n_b,
            len(groups),
            links.total(),
            ";".join(groups),
            expected_links,
        ]


def test_repeated_windows_are_aligned_once():
    aligner = Aligner(*FILES)
    aligner.align(pa.array(["one two one two", "two one"]))
    aligner.align(pa.array(["two three one"]))
    assert aligner.windows_aligned == 3


@pytest.mark.parametrize("broadcast_rows", [500_000, 20])
def test_edge_case_documents_match_reference(spark, many_tasks, broadcast_rows):
    texts = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a▁b"),
        (5, generate_text(1, 100_000)),
        (6, "x" * 3_000),
    ]
    texts += [
        (None, "<s> <|endoftext|>"),
        *[(7, generate_text(2, 40, "cc"))] * 2,
        (7, generate_text(3, 40, "bb")),
    ]
    aligned = align_tokens(
        documents(
            spark, texts, clashing=["row", "totals", "count", "a", "n_a", "links"]
        )
    )
    scored = with_link_counts(aligned, broadcast_rows)
    actual = rows(
        scored,
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    assert Counter(actual) == Counter(reference_alignment_stats(texts))
    assert set(rows(scored, "row", "totals", "count", "a")) == {("own",) * 4}


def test_empty_input_returns_no_rows(spark):
    assert with_link_counts(align_tokens(documents(spark, []))).count() == 0


def test_tied_pairs_are_all_marked_best(spark):
    links = [
        {"links": [{"a": a, "b": 9, "uses": uses}]}
        for a, uses in [(1, 2), (2, 1), (2, 1), (3, 1)]
    ]
    pair_counts = count_token_pairs(
        make_dataframe(spark, links, "links array<struct<a: int, b: int, uses: int>>")
    )
    assert rows(pair_counts) == [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False)]


def test_sample_data_matches_reference(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in reference_alignment_stats(texts)
    ]
    assert rows(token_alignments(spark, sample_dir)) == sorted(expected)
