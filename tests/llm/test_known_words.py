import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.known_words import MAX_WORD_LENGTH, WordCache


class CollidingHasher(WordCache):
    """WordCache that forces collisions by hashing every word to the last slot."""

    def _first_slots(self, words):
        return np.full(len(words), len(self._numbers) - 1)


WORDS = st.binary(max_size=2) | st.binary(
    min_size=MAX_WORD_LENGTH, max_size=MAX_WORD_LENGTH + 1
)
TOKEN_IDS = st.lists(st.integers(0, 2**32 - 1), max_size=3) | st.just(
    [7] * (MAX_WORD_LENGTH + 1)
)


@pytest.mark.parametrize("kind", [WordCache, CollidingHasher])
@settings(max_examples=60, deadline=None)
@given(
    entries=st.dictionaries(WORDS, TOKEN_IDS, max_size=20),
    capacity=st.integers(0, 12),
    step=st.integers(1, 7),
)
def test_caches_token_ids_only_for_short_words_up_to_capacity(
    kind, entries, capacity, step
):
    cache, words = kind(capacity), list(entries)
    for batch in (words[start : start + step] for start in range(0, len(words), step)):
        token_ids = np.array(
            [token_id for word in batch for token_id in entries[word]], "<u4"
        )
        cache.add(
            pa.array(batch, pa.binary()),
            token_ids,
            np.array([len(entries[word]) for word in batch]),
        )
    expected = [
        word for word in words if max(len(word), len(entries[word])) <= MAX_WORD_LENGTH
    ][:capacity]
    lookup_words = [*words, b"never added"]
    indices = cache.find(pa.array(lookup_words, pa.binary()))
    assert [
        word for word, index in zip(lookup_words, indices) if index >= 0
    ] == expected
    token_ids, token_counts = cache.ids_of(indices[indices >= 0])
    assert token_ids.tolist() == [
        token_id for word in expected for token_id in entries[word]
    ]
    assert token_counts.tolist() == [len(entries[word]) for word in expected]
