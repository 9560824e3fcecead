import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pedalcast.llm.arrays import first_occurrence_indices, sliding_window_reduce
from pedalcast.llm.words import WordIndex

BYTE_FRAGMENTS = st.sampled_from(
    [
        b"a",
        b"b",
        b"\x00",
        b" ",
        b"\n",
        b"\x0b",
        b"\x1c",
        "é".encode(),
        b"a" * 7,
        b"a" * 38,
    ]
)
TEXTS = st.lists(
    st.lists(BYTE_FRAGMENTS, max_size=20).map(b"".join), min_size=1, max_size=6
)


def get_first_occurrence_indices(values: list) -> list[int]:
    return [values.index(value) for value in values]


@given(TEXTS, st.integers(1, 5))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    windows = [
        tokens[start : start + width]
        for tokens in map(bytes.split, texts)
        for start in range(len(tokens) - width + 1)
    ]
    word_index = WordIndex(texts)
    assert word_index.counts.tolist() == [len(text.split()) for text in texts]
    assert first_occurrence_indices(
        word_index.window_hashes(width)
    ).tolist() == get_first_occurrence_indices(windows)


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_window_minimum_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_reduce(np.array(values), width, np.minimum).tolist() == expected
    )
