"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing against earlier documents.

Documents are split into blocks that overlap by ``window - 1`` words, so every window is contained in a block.
Each block is greedily factorized against reference blocks found through an index: at each position, the next
factor is the longest word sequence that occurs in a reference. Factors at least one window long are duplicate spans.
A duplicate window can also straddle two factors, so windows that cross a factor boundary are checked as well.

The index has two levels, neither of which produces false negatives:

1. Identical windows share an anchor: their short word n-gram with the minimum hash. A block that shares no anchor
   with another document is filtered out, so it is neither parsed nor used as a reference.
2. In the remaining blocks, each window that also occurs in an earlier document is mapped to a block containing it.

Both levels resolve duplicates map-side first, so a passage that occurs in many documents is shuffled to its bucket
only once per batch of texts. Hashes are only used to select references; factorization compares the actual words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, flatten, inline, xxhash64

from pedalcast.llm.arrays import (
    first_occurrence_indices,
    hash_pair,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    sliding_window_reduce,
    to_struct_array,
)
from pedalcast.llm.cluster import (
    BUCKET_ENTRIES,
    hint_shuffle_hash_join,
    wrap_rows_in_struct,
    doc_id,
    map_texts,
    pack,
    pack_by_key,
    reduce_buckets,
    store,
    get_task_count,
    total_text_bytes,
    make_text_udf,
    text_column,
    iter_text_slices,
)
from pedalcast.llm.words import WordIndex

_BYTES_PER_WORD = 6
_INDEX_SLICE_BYTES = 4 << 20
_BLOCK_PAIR_FIELDS = {
    "doc_id": "long",
    "block": "int",
    "reference_id": "long",
    "reference_block": "int",
}
_BLOCKS_TYPE = pa.list_(pa.struct([("block", pa.int32()), ("text", pa.binary())]))
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Parallel arrays of index keys, doc_ids and block numbers for a batch of texts.
_IndexEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PassageSettings:
    """``window`` is the minimum duplicate length in words. ``block_windows`` affects performance, not results."""

    window: int = 50
    block_windows: int = 256

    @property
    def anchor(self) -> int:
        return max(1, 2 * self.window // 5)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller doc_id, keeping all rows.

    Adds or replaces ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word offsets, end exclusive).
    Words are compared without normalization, across the full input texts. Texts without duplicates, including
    nulls, are unchanged; otherwise each span is removed along with its trailing whitespace. Rows with the same id
    are not deduplicated against each other, so duplicate rows get the same result. Rows with a null id are neither
    modified nor used as references. Empty input returns no rows.
    """
    spans = _find_duplicate_spans(
        docs.select(doc_id(), text_column()).filter("doc_id IS NOT NULL"), settings
    )
    added_columns = ["n_words", "n_removed", "removed_spans"]
    rows = wrap_rows_in_struct(
        docs.drop(*added_columns), doc_id(), _text_version_hash()
    ).join(hint_shuffle_hash_join(spans), ["doc_id", "version"], "left")
    result_schema = "text binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    removal_result = make_text_udf(docs.sparkSession, _remove_spans, result_schema)(
        text_column("row.text"), "spans"
    )
    text = coalesce(col("cut.text").cast("string"), col("row.text"))
    rewritten = rows.select("row", removal_result.alias("cut")).withColumn(
        "row", col("row").withField("text", text)
    )
    return rewritten.select("row.*", *(f"cut.{name}" for name in added_columns))


def find_repeated_spans(
    block: bytes, references: list[bytes], window: int
) -> Iterator[tuple[int, int]]:
    """Yield word spans covering exactly the windows of ``block`` found in a reference. Expects single-spaced text."""
    dictionary = b" %b " % b" \n ".join(references)
    target = b" %b " % block
    space_offsets = [0, *accumulate(len(word) + 1 for word in block.split())]
    word_count = len(space_offsets) - 1

    def in_dictionary(start: int, end: int) -> bool:
        return target[space_offsets[start] : space_offsets[end] + 1] in dictionary

    def find_factor_end(start: int) -> int:
        end, stride = start, 1
        while end + stride <= word_count and in_dictionary(start, end + stride):
            end, stride = end + stride, 2 * stride
        while stride := stride // 2:
            if end + stride <= word_count and in_dictionary(start, end + stride):
                end += stride
        return end

    previous_start = start = 0
    while start < word_count:
        end = find_factor_end(start)
        # Factors are maximal, so a matching window that starts inside the previous factor must end inside this one.
        for window_start in range(
            max(previous_start, start - window) + 1, min(start, end - window + 1)
        ):
            if in_dictionary(window_start, window_start + window):
                yield window_start, window_start + window
        if end - start >= window:
            yield start, end
        previous_start, start = start, max(end, start + 1)


def _text_version_hash() -> Column:
    """Hash the text to distinguish different texts that share a doc_id."""
    return xxhash64(text_column()).alias("version")


def _find_duplicate_spans(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return doc_id, version and the possibly overlapping duplicate ``spans`` for each text that has any."""
    spark = texts.sparkSession
    words_per_anchor = (settings.window - settings.anchor) / 2 + 1
    anchor_pairs = _find_reference_blocks(
        texts,
        partial(_build_anchor_entries, settings=settings),
        words_per_anchor,
        own_blocks=True,
    )
    paired_blocks = anchor_pairs.selectExpr(
        "stack(2, doc_id, block, reference_id, reference_block) AS (doc_id, block)"
    )
    candidates = store(
        paired_blocks.groupBy("doc_id").agg(collect_set("block").alias("blocks"))
    )

    blocks_schema = "array<struct<block: int, text: binary>>"
    extract_blocks_udf = make_text_udf(
        spark, partial(_extract_blocks, settings=settings), blocks_schema
    )
    blocks = texts.join(hint_shuffle_hash_join(candidates), "doc_id").withColumn(
        "blocks", extract_blocks_udf("text", "blocks")
    )
    blocks = store(
        blocks.select("doc_id", _text_version_hash(), "blocks").select(
            "doc_id", "version", inline("blocks")
        )
    )

    references = (
        store(
            _find_reference_blocks(
                blocks, partial(_build_window_entries, settings=settings), 1
            )
        )
        .join(
            blocks.toDF("reference_id", "version", "reference_block", "text"),
            ["reference_id", "reference_block"],
        )
        .repartition("doc_id", "block")
        .groupBy("doc_id", "block")
        .agg(collect_set("text").alias("references"))
    )
    match_spans_udf = make_text_udf(
        spark,
        partial(_match_block_spans, settings=settings),
        "array<struct<start: long, end: long>>",
    )
    block_spans = blocks.join(references, ["doc_id", "block"]).withColumn(
        "spans", match_spans_udf("text", "block", "references")
    )
    return store(
        block_spans.groupBy("doc_id", "version").agg(
            flatten(collect_set("spans")).alias("spans")
        )
    )


def _build_anchor_entries(
    texts: list[bytes], rows: pa.RecordBatch, settings: PassageSettings
) -> _IndexEntries:
    words = WordIndex(texts)
    min_hashes = sliding_window_reduce(
        sliding_window_reduce(words.hashes, settings.anchor),
        settings.window - settings.anchor + 1,
        np.minimum,
    )
    anchors = min_hashes[words.window_starts(settings.window)]
    counts = words.window_counts(settings.window)
    text_indices = lengths_to_segment_ids(counts)
    blocks = concat_ranges(np.zeros_like(counts), counts) // settings.block_windows
    run_starts = find_run_starts(anchors, text_indices, blocks)
    # Minimum hashes are skewed toward low values, so rehash them to distribute the keys evenly.
    keys = hash_pair(anchors[run_starts], np.uint64(0))
    return (
        keys,
        rows["doc_id"].to_numpy()[text_indices[run_starts]],
        blocks[run_starts].astype(np.int32),
    )


def _build_window_entries(
    texts: list[bytes], rows: pa.RecordBatch, settings: PassageSettings
) -> _IndexEntries:
    words = WordIndex(texts)
    text_indices = lengths_to_segment_ids(words.window_counts(settings.window))
    return (
        words.window_hashes(settings.window),
        rows["doc_id"].to_numpy()[text_indices],
        rows["block"].to_numpy()[text_indices],
    )


def _find_reference_blocks(
    df: DataFrame,
    build_entries: Callable[..., _IndexEntries],
    words_per_entry: float,
    own_blocks: bool = False,
) -> DataFrame:
    """For each entry whose key also occurs in an earlier document, pair its block with a block of that document.

    With ``own_blocks``, also match the earliest document's other blocks that contain the shared key.
    """
    num_buckets = get_task_count(
        df.sparkSession,
        total_text_bytes(df) / _BYTES_PER_WORD / words_per_entry,
        BUCKET_ENTRIES,
    )

    def index_batch(_: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        slice_entries = [
            build_entries(texts, rows[row_slice])
            for row_slice, texts in iter_text_slices(rows["text"])
        ]
        keys, doc_ids, blocks = _sort_by_document(
            *map(np.concatenate, zip(*slice_entries))
        )
        first, later, earlier = _match_entries(keys, doc_ids, blocks, own_blocks=False)
        # A match resolved map-side is shuffled as two entries under a key specific to that match.
        match_keys = hash_pair(
            hash_pair(keys[later], doc_ids[later].view(np.uint64)),
            blocks[later].astype(np.uint64),
        )
        unresolved = np.flatnonzero(
            (doc_ids == doc_ids[first])
            & ((first == np.arange(len(doc_ids))) | (blocks != blocks[first]))
        )
        if own_blocks:
            # Also emit one later entry per key, so the reducer can tell that the key is shared.
            other_doc_entries = np.flatnonzero(doc_ids != doc_ids[first])
            unresolved = np.append(
                unresolved,
                other_doc_entries[
                    np.unique(first[other_doc_entries], return_index=True)[1]
                ],
            )
        output_indices = np.concatenate([unresolved, later, earlier])
        output_keys = np.concatenate([keys[unresolved], match_keys, match_keys])
        return pack_by_key(
            num_buckets,
            output_keys,
            doc_id=doc_ids[output_indices],
            block=blocks[output_indices],
        )

    def match_bucket(*columns: np.ndarray) -> pa.RecordBatch:
        keys, doc_ids, blocks = _sort_by_document(*columns)
        _, later, earlier = _match_entries(keys, doc_ids, blocks, own_blocks)
        pairs = dict(
            zip(
                _BLOCK_PAIR_FIELDS,
                (doc_ids[later], blocks[later], doc_ids[earlier], blocks[earlier]),
            )
        )
        return pack(
            num_buckets,
            hash_pair(doc_ids[later].view(np.uint64), blocks[later].astype(np.uint64)),
            **pairs,
        )

    entries_schema = "bucket int, key array<long>, doc_id array<long>, block array<int>"
    pairs_schema = ", ".join(
        [
            "bucket int",
            *(
                f"{name} array<{data_type}>"
                for name, data_type in _BLOCK_PAIR_FIELDS.items()
            ),
        ]
    )
    matches = reduce_buckets(
        map_texts(df, index_batch, entries_schema, _INDEX_SLICE_BYTES),
        num_buckets,
        match_bucket,
        pairs_schema,
    )
    return reduce_buckets(
        matches,
        num_buckets,
        _deduplicate_pairs,
        ", ".join(map(" ".join, _BLOCK_PAIR_FIELDS.items())),
    )


def _deduplicate_pairs(*columns: np.ndarray) -> dict:
    """Deduplicate block pairs, since blocks that share several keys are matched in several buckets."""
    order = np.lexsort(columns)
    distinct = order[find_run_starts(*(values[order] for values in columns))]
    return {name: values[distinct] for name, values in zip(_BLOCK_PAIR_FIELDS, columns)}


def _sort_by_document(
    keys: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> _IndexEntries:
    """Sort entries by doc_id, breaking ties by block so that a retried task selects the same references."""
    order = np.lexsort((blocks, doc_ids))
    return keys[order], doc_ids[order], blocks[order]


def _match_entries(
    keys: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray, own_blocks: bool
) -> tuple[np.ndarray, ...]:
    """Return each entry's first-occurrence index and the (later, earlier) indices of matching entries.

    Consecutive matches between the same two blocks are collapsed into one.
    """
    first = first_occurrence_indices(keys)
    is_later = doc_ids != doc_ids[first]
    if own_blocks:
        is_later |= (np.bincount(first, is_later)[first] > 0) & (
            blocks != blocks[first]
        )
    later = np.flatnonzero(is_later)
    later = later[
        find_run_starts(
            doc_ids[later], blocks[later], doc_ids[first[later]], blocks[first[later]]
        )
    ]
    return first, later, first[later]


def _extract_blocks(
    texts: list[bytes], wanted: pa.Array, settings: PassageSettings
) -> pa.Array:
    stride = settings.block_windows
    overlap = settings.window - 1
    blocks = [
        [
            (block, b" ".join(words[block * stride : (block + 1) * stride + overlap]))
            for block in block_indices
        ]
        for words, block_indices in zip(map(bytes.split, texts), wanted.to_pylist())
    ]
    return pa.array(blocks, _BLOCKS_TYPE)


def _match_block_spans(
    texts: list[bytes],
    blocks: pa.Array,
    references: pa.Array,
    settings: PassageSettings,
) -> pa.Array:
    spans_per_block = []
    for text, block, block_references in zip(
        texts, blocks.to_pylist(), references.to_pylist()
    ):
        spans, offset = (
            _merge_spans(find_repeated_spans(text, block_references, settings.window)),
            block * settings.block_windows,
        )
        spans_per_block.append([(start + offset, end + offset) for start, end in spans])
    return pa.array(spans_per_block, _SPANS_TYPE)


def _merge_spans(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), along with word counts and the merged spans."""
    words = WordIndex(texts)
    removed_spans = [
        _merge_spans((span["start"], span["end"]) for span in raw_spans or [])
        for raw_spans in spans.to_pylist()
    ]
    rewritten = [None] * len(texts)
    for text_index, text_spans in enumerate(removed_spans):
        if text_spans:
            starts = (
                words.starts[words.bounds[text_index] : words.bounds[text_index + 1]]
                - words.text_starts[text_index]
            )
            boundaries = [
                0,
                *np.append(starts, len(texts[text_index]))[
                    np.ravel(text_spans)
                ].tolist(),
                None,
            ]
            rewritten[text_index] = b"".join(
                texts[text_index][start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
    return to_struct_array(
        text=pa.array(rewritten, pa.binary()),
        n_words=words.counts,
        n_removed=np.array(
            [
                sum(end - start for start, end in text_spans)
                for text_spans in removed_spans
            ],
            np.int64,
        ),
        removed_spans=pa.array(removed_spans, _SPANS_TYPE),
    )
