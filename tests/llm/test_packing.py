import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pedalcast.llm.packing import assemble_sequences, pack_pieces
from pedalcast.llm.packing_plan import group_lengths_linearly, plan_packing
from pedalcast.llm.queries import TOKENIZER_FILENAME
from pedalcast.llm.tokenizing import (
    TokenEncoder,
    split_into_token_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import to_multiset, documents, generate_text, with_edge_case_rows

TEXT_FRAGMENTS = [
    "A",
    "b",
    "'s",
    "^",
    "^^",
    "1",
    ".",
    " ",
    "\n",
    " ",
    "́",
    "é",
    "Σ",
    "\x00",
    "\x1c",
    "<|endoftext|>",
]


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Assert that the (sequence, offset, length) placements fill each sequence from 0 without gaps or overflow.

    Return the number of sequences used.
    """
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] <= capacity - length
        end_offsets[sequence] += length
    return len(end_offsets)


def count_planned_sequences(
    lengths: list[int], capacity: int, n_groups: int, large_share: float
) -> int:
    placements = [
        (entry.first + sequence, entry.offset + slot * entry.length, entry.length)
        for entry in plan_packing(Counter(lengths), capacity, n_groups, large_share)
        for sequence in range(entry.sequences)
        for slot in range(entry.each)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    return validate_and_count_sequences(placements, capacity)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=200),
    st.integers(1, 12),
    st.sampled_from([0.1, 1 / 3, 1]),
)
def test_plan_assigns_every_piece(lengths, n_groups, large_share):
    assert count_planned_sequences(lengths, 40, n_groups, large_share) <= len(lengths)


def test_configuration_packing_outperforms_best_fit_on_adversarial_input():
    lengths = [51, 27, 26, 23, 23] * 600
    assert (
        count_planned_sequences(lengths, 100, 5, 0.2),
        count_planned_sequences(lengths, 100, 5, 1),
    ) == (900, 1100)


def test_linear_grouping_builds_equal_groups_and_rounds_lengths_up():
    groups = group_lengths_linearly({9: 1, 8: 3, 7: 1, 5: 4}, groups=3)
    expected = {9: [(9, 1), (8, 2)], 8: [(8, 1), (7, 1), (5, 1)], 5: [(5, 3)]}
    assert {size: list(group) for size, group in groups.items()} == expected


def test_plan_size_does_not_scale_with_piece_count():
    histogram = {length: 10**13 // (20 + length) for length in range(1, 513)}
    plan = plan_packing(histogram, 512, 128, 1 / 3)
    assert len(plan) < 5_000
    assert (
        max(entry.first + entry.sequences for entry in plan)
        < 1.3 * sum(length * count for length, count in histogram.items()) / 512
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_ids(name, by_word):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(9)
    encoder = TokenEncoder(tokenizer)
    assert encoder.by_word == by_word
    for _ in range(200):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3)
        ]
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_packing_is_lossless_and_near_optimal(spark):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    texts = [generate_text(rng, rng.randrange(12)) for _ in range(400)] + [
        "same length"
    ] * 300
    rows = with_edge_case_rows(
        list(enumerate([*texts, "a " * 63, "a " * 64, generate_text(rng, 20_000)]))
    )
    pieces_df = split_into_token_pieces(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER_FILENAME), 64, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()

    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(
        [
            (*p[:3], *sequences[p.sequence_id][p.offset : p.offset + p.length])
            for p in placements
        ]
    ) == to_multiset(expected)
    min_sequences = math.ceil(sum(len(ids) for _, ids in encoded_docs) / 64)
    assert (
        validate_and_count_sequences(
            [(p.sequence_id, p.offset, p.length) for p in placements], 64
        )
        <= min_sequences + 2
    )
    assert to_multiset(
        pack_pieces(pieces_df.repartition(5), 64).drop("ids")
    ) == to_multiset(packed_df.drop("ids"))


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_token_pieces(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME), 64, 1
            ),
            64,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            documents(
                spark, [(1, 0, None), (2, 0, 65)], "doc_id long, piece int, length long"
            ),
            64,
        )
