"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

Shingles are hashed into groups, and each set's per-group counts form a point. R-trees over these points generate
candidate pairs whose overlap upper bound (the sum of coordinate-wise minima) can meet the threshold. Candidates are
then verified against the actual sets. A pair that meets the threshold is called a link.

A single tree over the whole corpus cannot be distributed, and its bounding boxes overlap so much that a join visits
a constant fraction of all pairs. The points are therefore partitioned into many small trees, using steps that
provably preserve every link:

1. Deduplication: documents with identical sets form an equivalence class with one representative.
2. Pruning: at threshold t, at most ``n - ceil(t * n)`` of a set's n shingles can be missing from a matching set. A
   set known to have more shingles than that which occur in no other set cannot match and is not indexed.
3. Prefix filtering: with shingles sorted by ascending frequency, two linked sets share one of their first
   ``n - ceil(t * n) + 1``. Each shingle is assigned to the tree of the first set that contains it, and each set is
   added to the trees of its prefix shingles. Near-duplicates are thus co-located in a few trees, while common
   passages generate no candidates.

A tree that is too large for one task is split into subtrees, and each task joins one pair of them. When only the
connected components are needed, such a tree is first joined with a subtree-sized sample of its sets, and then only
with the sets still outside its largest component. The cost of a large near-duplicate group is thus linear in its size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pedalcast.llm.arrays import (
    first_occurrence_indices,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    sorted_distinct,
    to_list_array,
    to_struct_array,
)
from pedalcast.llm.cluster import (
    BUCKET_ENTRIES,
    hint_shuffle_hash_join,
    wrap_rows_in_struct,
    doc_id,
    map_texts,
    pack_by_key,
    reduce_buckets,
    store,
    get_task_count,
    make_text_udf,
    text_column,
    iter_text_slices,
)
from pedalcast.llm.components import find_connected_components
from pedalcast.llm.rtree import RTree
from pedalcast.llm.words import WordIndex

_SHARED_OWNER = 0
_COMBINE_SLICE_BYTES = 16 << 20
_LINKS_SCHEMA = pa.schema(
    [
        ("class_key", pa.int64()),
        ("doc_id", pa.int64()),
        ("nearby_id", pa.int64()),
        ("linked_rows", pa.int64()),
        ("partner_ids", pa.list_(pa.int64())),
        ("similarities", pa.list_(pa.float64())),
    ]
)


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Sets of ``width``-word shingles are linked if their similarity is at least ``percent``.

    The other settings affect performance only: ``groups`` is the dimension of the count vectors, and a subtree
    holds at most roughly ``subtree_sets`` sets or ``subtree_shingles`` shingles.
    """

    width: int = 5
    percent: int = 80
    groups: int = 64
    subtree_sets: int = 400
    subtree_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = False
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, class_id and, with ``count_links``, n_links for each input row.

    A document's set holds the distinct 64-bit shingle hashes of its full, ASCII-lowercased text; a text with fewer
    words than the shingle width yields one shingle. ``class_id`` is the smallest doc_id with an identical set,
    ``component_id`` is the smallest doc_id in the connected component, and ``n_links`` is the number of other rows
    linked directly. The threshold is inclusive.

    A null or wordless text has an empty set and no links. A row with a null id also has no links, and its
    ``class_id`` and ``component_id`` are null. Rows with the same id share a component. Empty input returns no rows.
    """
    members, sets, entries = _build_index(docs, settings)
    links = (
        _links(sets, entries, settings)
        if count_links
        else _find_spanning_links(sets, entries, settings)
    )
    labelled = members.join(_assign_components(members, links), "doc_id", "left")
    columns = [
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(class_id, doc_id) AS class_id",
    ]
    if count_links:
        link_counts = links.groupBy("class_key").agg(
            F.sum("linked_rows").alias("linked_rows")
        )
        labelled = labelled.join(store(link_counts), "class_key", "left")
        columns.append("coalesce(copies - 1, 0) + coalesce(linked_rows, 0) AS n_links")
    return labelled.selectExpr("doc_id", *columns)


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each linked pair of distinct sets once, as left_id and right_id (both class ids) and jaccard."""
    _, sets, entries = _build_index(docs, settings)
    links = _links(sets, entries, settings, with_pairs=True)
    return links.selectExpr(
        "doc_id", "inline(arrays_zip(partner_ids, similarities))"
    ).selectExpr(
        "least(doc_id, partner_ids) AS left_id",
        "greatest(doc_id, partner_ids) AS right_id",
        "similarities AS jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows whose doc_id is null or the smallest in their component, preserving all columns."""
    members, sets, entries = _build_index(docs, settings)
    duplicates = _assign_components(
        members, _find_spanning_links(sets, entries, settings)
    )
    return (
        wrap_rows_in_struct(docs, doc_id())
        .join(hint_shuffle_hash_join(duplicates), "doc_id", "left_anti")
        .select("row.*")
    )


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordIndex([text.lower() for text in texts])
    sets = np.split(
        words.window_hashes(width), np.cumsum(words.window_counts(width))[:-1]
    )
    for short_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        word_hashes = words.hashes[
            words.bounds[short_idx] : words.bounds[short_idx + 1]
        ]
        sets[short_idx] = np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
    return [sorted_distinct(shingles) for shingles in sets]


def _build_index(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's class membership, the shingle sets of the candidate classes, and their tree entries."""
    texts = docs.select(doc_id(), text_column())
    summarise = partial(_summarise_shingle_sets, width=settings.width)
    digest_udf = make_text_udf(
        docs.sparkSession, summarise, "digest binary, n_shingles long"
    )
    summaries = store(
        texts.select("doc_id", digest_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    classes = store(
        summaries.where(is_comparable)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
        .withColumn("class_key", monotonically_increasing_id())
    )
    members = summaries.where(is_comparable).join(classes, ["digest", "n_shingles"])
    members = members.unionByName(
        summaries.where(~is_comparable), allowMissingColumns=True
    )

    candidates = store(_prune_unmatchable_classes(texts, classes, settings))
    schema = "digest binary, n_shingles long, shingles array<long>"
    shingles_udf = make_text_udf(
        docs.sparkSession, partial(summarise, with_shingles=True), schema
    )
    sets = store(
        texts.join(
            hint_shuffle_hash_join(candidates.selectExpr("class_id AS doc_id")),
            "doc_id",
            "left_semi",
        )
        .select(shingles_udf("text").alias("set"))
        .select("set.digest", "set.shingles")
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
    )
    return (
        members,
        sets,
        _assign_prefix_trees(sets, settings).selectExpr(
            "*", "explode(trees) AS tree", "true AS seeks"
        ),
    )


def _assign_components(members: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select("doc_id", "nearby_id").union(
        members.where("copies > 1").select("doc_id", "class_id")
    )
    return find_connected_components(edges).withColumnRenamed("node", "doc_id")


def _summarise_shingle_sets(
    texts: list[bytes], width: int, with_shingles: bool = False
) -> pa.Array:
    sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    extra_fields = (
        {"shingles": to_list_array(np.concatenate(sets).view(np.int64), sizes)}
        if with_shingles
        else {}
    )
    digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
    return to_struct_array(digest=digests, n_shingles=sizes, **extra_fields)


def _max_unmatched_shingles(percent: int) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return expr(f"n_shingles * {100 - percent} div 100")


def _prune_unmatchable_classes(
    texts: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Drop the classes that provably have too many unique shingles to match any other class.

    Counting only a fixed fraction of the hash range gives a lower bound while shuffling much less data.
    """
    sample_fraction = min(1.0, 1.25 * (1 - settings.percent / 100) + 0.07)
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = get_task_count(
        texts.sparkSession, sample_fraction * total_shingles, BUCKET_ENTRIES
    )
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def emit_shingle_owners(_: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
        samples, owner_ids = [], []
        for _, text_slice in iter_text_slices(batch["text"]):
            for shingles in compute_shingle_sets(text_slice, settings.width):
                samples.append(shingles[shingles <= max_hash])
                owner_ids.append(
                    int.from_bytes(xxhash.xxh3_128_digest(shingles)[:8]) >> 1
                )
        keys, owners = _find_unique_owners(
            np.concatenate(samples),
            np.repeat(owner_ids, [len(sample) for sample in samples]),
        )
        return pack_by_key(num_buckets, keys, holder=owners)

    def count_unique_shingles(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        owners, counts = np.unique(
            _find_unique_owners(keys, owners)[1], return_counts=True
        )
        return pack_by_key(
            num_buckets, owners.view(np.uint64), private=counts.astype(np.int32)
        )

    def sum_by_owner(owners: np.ndarray, counts: np.ndarray) -> dict:
        distinct_owners, inverse = np.unique(owners, return_inverse=True)
        return {
            "holder": distinct_owners,
            "private": np.bincount(inverse, counts).astype(np.int64),
        }

    shingle_owners = map_texts(
        texts.select("text"),
        emit_shingle_owners,
        "bucket int, key array<long>, holder array<long>",
        _COMBINE_SLICE_BYTES,
    )
    partial_counts = reduce_buckets(
        shingle_owners,
        num_buckets,
        count_unique_shingles,
        "bucket int, key array<long>, private array<int>",
    )
    unique_counts = reduce_buckets(
        partial_counts, num_buckets, sum_by_owner, "holder long, private long"
    ).where(col("holder") != _SHARED_OWNER)
    owner_id = expr(
        "cast(conv(hex(substr(digest, 1, 8)), 16, 10) AS decimal(20)) div 2"
    )
    with_counts = classes.withColumn("holder", owner_id).join(
        unique_counts, "holder", "left"
    )
    return with_counts.where(
        coalesce("private", lit(0)) <= _max_unmatched_shingles(settings.percent)
    ).select(*classes.columns)


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key with its sole owner, or ``_SHARED_OWNER``. Partial results can be combined again."""
    first_indices = first_occurrence_indices(keys)
    resolved_owners = owners.copy()
    resolved_owners[first_indices[owners != owners[first_indices]]] = _SHARED_OWNER
    is_first = first_indices == np.arange(len(keys))
    return keys[is_first], resolved_owners[is_first]


def _assign_prefix_trees(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each class that passes the prefix filter, with the ``trees`` its prefix shingles are assigned to."""
    postings = sets.select(
        "class_key", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("class_key").alias("tree")
    )
    shared_postings = postings.join(
        store(shingle_stats.where("frequency > 1")), "shingle"
    )
    runs = shared_postings.groupBy("class_key", "n_shingles", "frequency", "tree")
    frequency_window = Window.partitionBy("class_key").orderBy(
        desc("frequency"), desc("tree")
    )
    rarer_count = col("n_shingles") - F.sum("count").over(frequency_window)
    prefix_runs = (
        runs.count()
        .withColumn("rarer", rarer_count)
        .where(col("rarer") <= _max_unmatched_shingles(settings.percent))
    )
    return store(
        prefix_runs.groupBy("class_key", "n_shingles").agg(
            sort_array(collect_set("tree")).alias("trees")
        )
    )


def _subtree_count(settings: JoinSettings, condition: Column) -> Column:
    num_sets = count_if(condition)
    num_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
    return ceil(
        greatest(
            num_sets / settings.subtree_sets, num_shingles / settings.subtree_shingles
        )
    )


def _find_spanning_links(
    sets: DataFrame, entries: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return enough links to preserve the connected components, skipping only pairs known to be connected."""
    tree_sizes = store(
        entries.groupBy("tree").agg(_subtree_count(settings, lit(True)).alias("parts"))
    )
    sized_entries = entries.join(tree_sizes, "tree")
    is_probe = pmod(xxhash64("tree", "class_key"), col("parts")) == 0
    links = _links(sets, sized_entries.withColumn("seeks", is_probe), settings)
    large_tree_entries = sized_entries.where("parts > 1")
    if tree_sizes.where("parts > 1").isEmpty():
        return links
    roots = find_connected_components(
        links.select("doc_id", "nearby_id")
    ).withColumnRenamed("node", "doc_id")
    class_components = links.join(roots, "doc_id", "left").selectExpr(
        "class_key", "coalesce(root, doc_id) AS component"
    )
    labelled = store(
        large_tree_entries.join(class_components.distinct(), "class_key", "left")
    )
    component_sizes = (
        labelled.dropna(subset="component").groupBy("tree", "component").count()
    )
    largest_components = component_sizes.groupBy("tree").agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    is_outside_largest = expr("(component = main) IS NOT TRUE")
    second_pass_entries = store(
        labelled.join(store(largest_components), "tree", "left").withColumn(
            "seeks", is_outside_largest
        )
    )
    return (
        links
        if second_pass_entries.where("seeks").isEmpty()
        else links.union(_links(sets, second_pass_entries, settings))
    )


def _links(
    sets: DataFrame,
    entries: DataFrame,
    settings: JoinSettings,
    with_pairs: bool = False,
) -> DataFrame:
    """Return the links within each tree that involve at least one probe (``seeks``), as ``_LINKS_SCHEMA`` rows.

    Probes are assigned to a tree's first subtrees. Each pair of subtrees to join (a tile) is collected into one row.
    """
    is_probe = col("seeks")
    class_hash = xxhash64("class_key")
    tree_stats = entries.groupBy("tree").agg(
        count("*").alias("points"),
        _subtree_count(settings, is_probe).alias("seeking"),
        _subtree_count(settings, ~is_probe).alias("resting"),
    )
    subtree = when(is_probe, pmod(class_hash, col("seeking"))).otherwise(
        col("seeking") + pmod(class_hash, col("resting"))
    )
    other_subtrees_expr = (
        "explode(sequence(0, if(seeks, seeking + resting, seeking) - 1)) AS other"
    )
    tile_assignments = (
        entries.join(store(tree_stats.where("points > 1 AND seeking > 0")), "tree")
        .withColumns(
            {
                "subtree": subtree,
                "earlier_trees": expr("filter(trees, earlier -> earlier < tree)"),
            }
        )
        .selectExpr(
            "class_key", "tree", "subtree", "earlier_trees", other_subtrees_expr
        )
        .withColumns(
            {"low": least("subtree", "other"), "high": greatest("subtree", "other")}
        )
    )
    tile_keys = ["tree", "low", "high"]
    tile_members = collect_list(
        struct(
            "class_key", "class_id", "copies", "subtree", "earlier_trees", "shingles"
        )
    )
    tiles = (
        tile_assignments.join(sets, "class_key")
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(tile_members.alias("members"))
    )

    def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for low, high, members in zip(
                batch["low"].to_pylist(), batch["high"].to_pylist(), batch["members"]
            ):
                rows += _compute_tile_links(
                    members.values, low, high, settings, with_pairs
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_LINKS_SCHEMA))
            )

    return store(tiles.mapInArrow(join_tiles, from_arrow_schema(_LINKS_SCHEMA)))


def _compute_tile_links(
    members: pa.StructArray,
    low: int,
    high: int,
    settings: JoinSettings,
    with_pairs: bool,
) -> list[tuple]:
    """Return a ``_LINKS_SCHEMA`` row per linked member. ``nearby_id`` is the smallest id reachable within the tile."""
    shingles, sizes = flatten_list_array(members.field("shingles"))
    left, right = _find_candidate_pairs(
        shingles, sizes, members.field("subtree").to_numpy(), low, high, settings
    )
    is_first_shared_tree = (
        _intersection_sizes(
            *flatten_list_array(members.field("earlier_trees")), left, right
        )
        == 0
    )
    left = left[is_first_shared_tree]
    right = right[is_first_shared_tree]
    overlaps = _intersection_sizes(shingles, sizes, left, right)
    unions = sizes[left] + sizes[right] - overlaps
    is_linked = 100 * overlaps >= settings.percent * unions
    left = left[is_linked]
    right = right[is_linked]
    similarities = (overlaps / unions)[is_linked]

    keys, ids, copies = (
        members.field(name).to_numpy() for name in ("class_key", "class_id", "copies")
    )
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    linked_rows = np.zeros_like(copies)
    min_ids = ids.copy()
    np.add.at(linked_rows, src, copies[dst])
    while (min_ids[left] != min_ids[right]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    rows = []
    for member in np.flatnonzero(linked_rows):
        pair_slice = (
            slice(*np.searchsorted(left, [member, member + 1]))
            if with_pairs
            else slice(0)
        )
        matches = (ids[right[pair_slice]], similarities[pair_slice])
        rows.append(
            (keys[member], ids[member], min_ids[member], linked_rows[member], *matches)
        )
    return rows


def _find_candidate_pairs(
    shingles: np.ndarray,
    sizes: np.ndarray,
    subtrees: np.ndarray,
    low: int,
    high: int,
    settings: JoinSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs from the R-tree join of two subtrees, sorted by left index."""
    flat_indices = (
        lengths_to_segment_ids(sizes) * settings.groups + shingles % settings.groups
    )
    points = (
        np.bincount(flat_indices, minlength=len(sizes) * settings.groups)
        .astype(np.int32)
        .reshape(len(sizes), -1)
    )
    low_indices = np.flatnonzero(subtrees == low)
    high_indices = np.flatnonzero(subtrees == high)
    encoded_pairs = [np.zeros(0, np.int64)]
    if len(low_indices) and len(high_indices):
        low_tree = RTree(points[low_indices])
        high_tree = low_tree if low == high else RTree(points[high_indices])
        encoded_pairs += [
            low_indices[left] * len(sizes) + high_indices[right]
            for left, right in low_tree.join(high_tree, settings.percent)
        ]
    return np.divmod(np.sort(np.concatenate(encoded_pairs)), len(sizes))


def _intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets. Pairs must be sorted by ``left``."""
    overlaps = np.zeros(len(left), np.int64)
    if not len(left) or not len(values):
        return overlaps
    codes = first_occurrence_indices(values)
    offsets = lengths_to_offsets(sizes)
    in_left_set = np.zeros(len(values), bool)
    starts = find_run_starts(left).tolist()
    for start, stop in zip(starts, [*starts[1:], len(left)]):
        left_codes = codes[offsets[left[start]] : offsets[left[start] + 1]]
        right_indices = right[start:stop]
        in_left_set[left_codes] = True
        cumulative_hits = lengths_to_offsets(
            in_left_set[
                codes[concat_ranges(offsets[right_indices], sizes[right_indices])]
            ]
        )
        overlaps[start:stop] = np.diff(
            cumulative_hits[lengths_to_offsets(sizes[right_indices])]
        )
        in_left_set[left_codes] = False
    return overlaps
