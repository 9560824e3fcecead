import random
from itertools import combinations, product

import numpy as np
import pytest

from pedalcast.llm import jaccard_join
from pedalcast.llm.components import find_connected_components
from pedalcast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from pedalcast.llm.rtree import RTree
from pedalcast.runtime import create_report_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    lowercase_ascii,
    verify_and_strip_extra_columns,
    generate_text,
    with_edge_case_rows,
    words,
)


def build_corpus() -> list[tuple]:
    """Build a corpus that covers the main near-duplicate cases.

    It contains unique texts, a large near-duplicate group, a chain of successive edits, a shared passage,
    exact duplicates and very short texts.
    """
    rng = random.Random(4)
    hot_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [generate_text(rng, rng.randrange(5, 90)) for _ in range(40)]
        + edit_chain
        + [long_text, apply_random_edits(rng, long_text, 200)]
    )
    texts += [
        apply_random_edits(rng, hot_text, rng.randrange(4)) for _ in range(90)
    ] + [hot_text.upper()] * 20
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(25))}" for _ in range(30)
    ]
    texts += [generate_text(rng, rng.randrange(1, 9), 2) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(lowercase_ascii(text))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def roots(edges: list[tuple]) -> dict[int, int]:
    root_by_node = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if root_by_node[edge[0]] != root_by_node[edge[1]]
    ]:
        for left, right in unmerged_edges:
            root_by_node[left] = root_by_node[right] = min(
                root_by_node[left], root_by_node[right]
            )
    return root_by_node


def brute_force_jaccard_join(
    rows: list[tuple], settings: JoinSettings
) -> tuple[list[tuple], set[tuple]]:
    doc_ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], settings.width) for row in rows]
    valid_indices = [
        i for i in range(len(rows)) if doc_ids[i] is not None and shingle_sets[i]
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(valid_indices, 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    similar_pairs = {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= settings.percent * union
    }
    root_by_id = roots([(doc_ids[a], doc_ids[b]) for a, b in similar_pairs])
    canonical_ids = {
        i: min(doc_ids[j] for j in valid_indices if shingle_sets[j] == shingle_sets[i])
        for i in valid_indices
    }
    groups = [
        (
            doc_ids[i],
            len(shingle_sets[i]),
            root_by_id.get(doc_ids[i], doc_ids[i]),
            canonical_ids.get(i, doc_ids[i]),
            sum(i in pair for pair in similar_pairs),
        )
        for i in range(len(rows))
    ]
    return groups, {
        (*sorted((canonical_ids[a], canonical_ids[b])), jaccard)
        for (a, b), jaccard in similar_pairs.items()
        if jaccard < 1
    }


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(3, 90), JoinSettings(5, 80, subtree_sets=9)],
    ids=["whole", "cut"],
)
def test_groups_and_link_counts_match_brute_force(spark, settings):
    rows = with_edge_case_rows(build_corpus())
    docs, (expected, _) = documents(spark, rows), brute_force_jaccard_join(
        rows, settings
    )
    assert to_multiset(
        find_near_duplicate_groups(docs, settings, count_links=True)
    ) == to_multiset(expected)
    assert to_multiset(find_near_duplicate_groups(docs, settings)) == to_multiset(
        [row[:-1] for row in expected]
    )


def test_connects_large_near_duplicate_group_without_joining_all_subtrees(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_links = jaccard_join._links
    link_dfs = []
    text = generate_text(rng, 150)
    rows = [(i, f"{text} {i}") for i in range(2_000)]

    def links_spy(*args):
        link_dfs.append(original_links(*args))
        return link_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    assert (
        drop_near_duplicates(
            documents(spark, rows), JoinSettings(subtree_sets=20)
        ).count()
        == 1
    )
    assert sum(
        row.linked_rows for links in link_dfs for row in links.collect()
    ) < 100 * len(rows)


def test_similar_pairs_are_unique_and_threshold_is_inclusive(spark):
    settings = JoinSettings(2, 50, subtree_sets=20)
    rows = [*build_corpus(), (900, "p q r"), (901, "p q r s t")]
    expected = brute_force_jaccard_join(rows, settings)[1]
    assert (900, 901, 0.5) in expected
    assert to_multiset(
        find_similar_pairs(documents(spark, rows), settings)
    ) == to_multiset(list(expected))


def test_drop_near_duplicates_keeps_smallest_id_per_group(spark):
    text = generate_text(random.Random(5), 100)
    rows = [
        (3, text),
        (1, f"{text} more"),
        (2, text),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs = documents(spark, rows)
    assert to_multiset(
        verify_and_strip_extra_columns(drop_near_duplicates(docs), docs)
    ) == to_multiset([rows[1], *rows[3:]])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("count", "other_count"), [(300, None), (1, None), (200, 9), (1, 70)]
)
def test_rtree_join_returns_exactly_the_pairs_whose_jaccard_bound_meets_threshold(
    count, other_count
):
    rng = np.random.default_rng(count)
    points, other_points = (
        rng.poisson(rng.uniform(1, 9, (size, 1)), (size, 6))
        for size in (count, other_count or 0)
    )
    tree = RTree(points)
    pairs = (
        product(range(count), range(other_count))
        if other_count
        else combinations(range(count), 2)
    )
    other_tree, other_points = (
        (RTree(other_points), other_points) if other_count else (tree, points)
    )
    bounds = {
        (a, b): (
            sum(map(min, points[a], other_points[b])),
            sum(map(max, points[a], other_points[b])),
        )
        for a, b in pairs
    }
    expected = [
        pair for pair, (overlap, union) in bounds.items() if 10 * overlap >= 7 * union
    ]
    actual = [
        pair if other_count else tuple(sorted(pair))
        for batch in tree.join(other_tree, 70)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == expected


def test_finds_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
    ]
    expected = [(node, root) for node, root in roots(edges).items() if node != root]
    assert to_multiset(
        find_connected_components(create_report_df(spark, edges, "a long, b long"))
    ) == to_multiset(expected)
