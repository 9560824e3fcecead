import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from pedalcast.llm.exact_dedup import HashIndex, drop_duplicates, mark_duplicates
from tests.llm.corpus import (
    to_multiset,
    documents,
    lowercase_ascii,
    verify_and_strip_extra_columns,
    generate_text,
    with_edge_case_rows,
)

RNG = random.Random(1)
LONG_TEXT = generate_text(RNG, 100_000)
SAMPLE_TEXTS = (
    [generate_text(RNG, 3, 6) for _ in range(300)]
    + ["A hot Text", "a HOT text"] * 150
    + ["É", "é", "a  b", "a b"]
)
ROWS = (
    with_edge_case_rows(list(enumerate(SAMPLE_TEXTS)))
    + [(None, "only without an id")] * 2
)


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    return [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in ids_by_text.items()
        for rank, doc_id in enumerate(doc_ids)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"key": lambda text: xxhash64(length(text) % 3)}],
    ids=["", "colliding"],
)
def test_groups_by_byte_equality_despite_hash_collisions(spark, options):
    assert to_multiset(
        mark_duplicates(documents(spark, ROWS), **options)
    ) == to_multiset(brute_force_exact_dedup(ROWS))


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    rows = [
        *ROWS,
        (1000, LONG_TEXT),
        (1001, LONG_TEXT.upper()),
        (1002, f"{LONG_TEXT}."),
    ]
    docs = documents(spark, rows)
    deduplicated_rows = verify_and_strip_extra_columns(drop_duplicates(docs), docs)
    assert set(deduplicated_rows) <= set(rows)
    assert to_multiset([row[:1] for row in deduplicated_rows]) == to_multiset(
        [row[:1] for row in brute_force_exact_dedup(rows) if row[3]]
    )


def test_splits_only_overflowing_buckets_and_distributes_hot_key_across_owners(spark):
    index = HashIndex.build(documents(spark, ROWS))
    directory = index.directory.collect()
    assert sorted(entry.slot for entry in directory) == list(range(2**index.depth))
    assert (
        min(entry.local_depth for entry in directory)
        < index.depth
        == max(entry.local_depth for entry in directory)
    )
    assert all(
        entry.slot - entry.bucket == entry.slot % 2 ** (index.depth - entry.local_depth)
        for entry in directory
    )
    assert index.nodes.filter("group_size = 300").select("owner").distinct().count() > 4


def test_handles_empty_input(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []
