import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bestiary.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from bestiary.llm.queries import packed_pieces
from bestiary.llm.tokens import ByteLevelEncoder, read_tokenizer
from tests.llm.corpus import documents, generate_text

TOKENIZER = Tokenizer.from_str(read_tokenizer())
ENCODER = ByteLevelEncoder(read_tokenizer())
TEXT_FRAGMENTS = [
    *"ab Z9.,'!|<>\n\n\t\r\x1c\0é  \u0085語😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    token_ids, counts = ENCODER.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])] == [
        ids_of(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "It's a  Test.\nof words"
    assert ByteLevelEncoder(tokenizer_json).encode(pa.array([text]))[
        0
    ].tolist() == ids_of(text, Tokenizer.from_str(tokenizer_json))


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_packer_matches_list_based_best_fit(open_bins):
    rng = Random(open_bins)
    packer = BestFitPacker(20, open_bins)
    free_capacities = []
    n_opened = 0
    for length in (rng.randint(1, 20) for _ in range(2_000)):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        n_opened += best_fit == 20
        if best_fit < 20:
            free_capacities.remove(best_fit)
        if best_fit > length:
            if len(free_capacities) == open_bins:
                free_capacities.remove(min(free_capacities))
            free_capacities.append(best_fit - length)
        assert (packer.place(length)[1], packer.opened) == (20 - best_fit, n_opened)


def test_edge_case_documents_round_trip_through_packing(spark, many_tasks):
    records = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, generate_text(1, 30_000)),
        (None, "x"),
        (6, "y"),
        (6, "y"),
    ]
    df = documents(spark, records, clashing=["piece", "length", "offset"])
    packed_df = pack_chunks(
        tokenize_and_chunk(df, capacity=16), capacity=16, open_bins=4
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.piece == 0 or row.length == 16
        actual[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert actual == {
        doc_id: [*ids_of(text), 0] * (2 if doc_id == 6 else 1)
        for doc_id, text in records
    }
    assert max(map(len, sequences.values())) == 16
    assert pack_chunks(tokenize_and_chunk(df.limit(0))).count() == 0


def test_sample_is_packed_efficiently_with_correct_token_ids(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4") for row in records
    }
    sequence_lengths = defaultdict(int)
    for row in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length].tobytes()
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1
    )
