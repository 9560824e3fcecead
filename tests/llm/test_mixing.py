import random
from collections import Counter

import pytest

from pedalcast.llm.mixing import Mix, weights_by_source
from tests.llm.corpus import (
    to_multiset,
    documents,
    verify_and_strip_extra_columns,
    with_edge_case_rows,
    words,
)

SCHEMA = "doc_id long, text string, source string"
RNG = random.Random(8)
SOURCES = (
    ["hot"] * 6_000 + ["Z", "a", "é", "\U0001f6b2", "￮", None] * 400 + ["tiny"] * 3
)
ROWS = with_edge_case_rows(
    [
        (doc_id, "w " * RNG.randrange(30), source)
        for doc_id, source in enumerate(SOURCES)
    ]
)
ROWS += [(10_000, None, "silent"), (10_001, "long " * 20_000, "one")]


def targets(rows: list[tuple], share: float) -> dict:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    weights = {
        source: rank % 3 + 1
        for rank, source in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    capped_targets = {}
    while True:
        words_per_weight = (
            share * source_sizes.total() - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return Mix.fit(documents(spark, ROWS, SCHEMA), shares=(0.3, 1.0))


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_allocation_error_per_source_matches_hash_sorted_baseline(mix, share):
    allocation = mix.allocation(share).collect()
    hash_sorted_rows = sorted(mix.sizes.collect(), key=lambda row: row.hash)
    assert to_multiset([row[:3] for row in allocation]) == to_multiset(
        [(doc_id, source, len(words(text))) for doc_id, text, source in ROWS]
    )
    for source, target in targets(ROWS, share).items():
        source_rows = [row for row in allocation if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert max(row.copies for row in source_rows) <= 3
        size_by_hash = Counter()
        for row in hash_sorted_rows:
            size_by_hash[row.hash] += row.size * (row.source == source)
        running_total = closest_total = 0
        for size in list(size_by_hash.values()) * 3:
            running_total += size
            closest_total = min(
                closest_total, running_total, key=lambda total: abs(total - target)
            )
        assert abs(
            sum(row.size * row.copies for row in source_rows) - target
        ) == pytest.approx(abs(closest_total - target), abs=1e-6)


def test_smaller_mix_is_subset_of_larger_and_fit_is_deterministic(spark, mix):
    docs_df = documents(spark, ROWS, SCHEMA)
    small_mix, large_mix = (
        to_multiset(verify_and_strip_extra_columns(mix.apply(docs_df, share), docs_df))
        for share in (0.3, 1.0)
    )
    assert small_mix < large_mix
    assert large_mix.total() == sum(row.copies for row in mix.allocation().collect())
    assert to_multiset(
        Mix.fit(documents(spark, ROWS[::-1], SCHEMA).repartition(7)).allocation()
    ) == to_multiset(mix.allocation())


@pytest.mark.parametrize(
    ("others", "expected"),
    [(0, {"a": 100, None: 300}), (4, {"a": 50, None: 150, "unnamed": 200})],
)
def test_applies_weights_by_source_name(spark, others, expected):
    rows = [
        (doc_id, "two words", source)
        for doc_id, source in enumerate(["a", "b", None, "unnamed"] * 100)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    mixed_df = Mix.fit(
        docs_df, weights_by_source({"a": 1, "b": 0, None: 3, "absent": 9}, others)
    ).apply(docs_df)
    assert dict(mixed_df.groupBy("source").count().collect()) == expected


@pytest.mark.parametrize("weight", [-1, float("inf"), float("nan")])
def test_rejects_invalid_weight(weight):
    with pytest.raises(ValueError, match="weight"):
        weights_by_source({"a": weight})


def test_handles_empty_input(spark):
    assert Mix.fit(documents(spark, [], SCHEMA)).allocation().collect() == []
