"""Training data cached on the executors, and the distributed passes that boosting runs over it.

Rows are packed into blocks once. After that, tasks only return aggregates, whose size scales with the trees rather
than the row count.
"""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate, batched
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from pedalcast.models.binning import Thresholds, binned_batches, feature_families
from pedalcast.models.blocks import (
    BLOCK_ROWS,
    GRADIENT_SCALE,
    BLOCKS_PER_GROUP,
    RowBlock,
    NodeBatch,
    NodeRoutes,
    histograms,
    narrowed,
    picked,
    unpack_counts_and_sums,
)
from pedalcast.models.leaf_medians import (
    MedianPosition,
    add_bands,
    add_values,
    count_bands,
    count_values,
)
from pedalcast.models.trees import ROOT_NODE_ID, Shape
from pedalcast.schema import present
from pedalcast.shipping import ship_package

# Above this many tasks, partial histograms are merged in a shuffle before being collected to the driver.
MAX_FETCHED_TASKS = 16
# Checkpoint scores at this interval to truncate the lineage and limit recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 8

ROOT_BATCH = NodeBatch({}, [ROOT_NODE_ID])


class Histogram(NamedTuple):
    """Sparse histogram of training row counts and gradient sums for each (node, cell) set in the ``filled`` bitmap."""

    filled: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, packed_stats: np.ndarray) -> Self:
        is_filled = packed_stats != 0
        return cls(
            np.packbits(is_filled),
            *map(
                narrowed,
                unpack_counts_and_sums(picked(packed_stats, np.flatnonzero(is_filled))),
            ),
        )

    @classmethod
    def total(cls, *parts: Self) -> Self:
        counts, sums = cls.added(parts)
        indices = np.flatnonzero(is_filled := counts > 0)
        return cls(
            np.packbits(is_filled), narrowed(counts[indices]), narrowed(sums[indices])
        )

    @staticmethod
    def added(parts: Sequence["Histogram"]) -> np.ndarray:
        """Merge partial histograms into a dense array of row counts and gradient sums for every (node, cell)."""
        totals = np.zeros((2, 8 * len(parts[0].filled)), np.int64)
        for part in parts:
            indices = np.flatnonzero(np.unpackbits(part.filled).view(bool))
            np.add.at(totals[0], indices, part.rows.astype(np.int64))
            np.add.at(totals[1], indices, part.sums.astype(np.int64))
        return totals


class TreeTotals(NamedTuple):
    """Total row count per leaf, and the training (``fitted``) and validation (``held``) error sums after adding a tree.

    Errors are computed on predictions clipped at zero.
    """

    leaf_rows: np.ndarray
    fitted_rows: int
    fitted_squares: float
    held_rows: int
    held_errors: float
    held_squares: float


class TrainingMatrix:
    """Cached training data with a running score for each row. Use it as a context manager.

    ``df`` must contain ``demand``, ``held`` and the raw or binned features. Its partitioning is preserved.
    """

    def __init__(self, df: DataFrame, thresholds: Thresholds, score: float):
        ship_package(df.sparkSession)
        self.starts = compute_cell_offsets(thresholds)
        input_df = df.select(
            "demand",
            "held",
            *present([*thresholds, *feature_families(thresholds)], df.columns),
        )
        blocks_df = input_df.mapInArrow(
            partial(_serialize_blocks, thresholds, score), "block binary"
        )
        self._blocks = blocks_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._cached = self._blocks
        self._steps = 0
        self._root_by_loss = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def histograms(
        self, batches: Sequence[NodeBatch], loss: str
    ) -> Iterator[np.ndarray]:
        """Return the training row counts and gradient sums by cell for each node in ``batches``, in order."""
        if batches == [ROOT_BATCH] and loss in self._root_by_loss:
            by_batch = [[self._root_by_loss[loss]]]
        else:
            by_batch = self._parts(
                partial(_build_gradient_histograms, self.starts, batches, loss),
                Histogram.total,
                len(batches),
            )
        return self._by_node(batches, by_batch)

    def _by_node(
        self, batches: Sequence[NodeBatch], by_batch: Sequence[Sequence[Histogram]]
    ) -> Iterator[np.ndarray]:
        for batch, parts in zip(batches, by_batch):
            num_nodes = len(batch.nodes)
            num_cells = self.starts[-1] + 1
            yield from Histogram.added(parts)[:, : num_nodes * num_cells].reshape(
                2, num_nodes, num_cells
            ).swapaxes(0, 1)

    def median_residuals(self, shapes: Sequence[Shape]) -> list[list[float]]:
        """Return the exact median residual of the training rows for each tree and leaf."""
        band_counts = self._parts(partial(count_bands, shapes), add_bands, len(shapes))
        positions = [MedianPosition.of(add_bands(*parts)) for parts in band_counts]
        value_counts = self._parts(
            partial(count_values, shapes, positions), add_values, len(shapes)
        )
        return [
            (pos.medians(add_values(*parts)) / GRADIENT_SCALE).tolist()
            for pos, parts in zip(positions, value_counts)
        ]

    def add_trees(
        self, shapes: Sequence[Shape], values: Sequence[Sequence[float]], loss: str
    ) -> list[TreeTotals]:
        """Add each tree's leaf values to the row scores in order, and build the next root histogram in the same pass."""
        scored_rdd = self._blocks.mapPartitions(
            partial(_add_trees_to_blocks, self.starts, shapes, values)
        )
        scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._steps += 1
        if self._steps % CHECKPOINT_INTERVAL == 1:
            scored_rdd.checkpoint()
        totals, root_hist = scored_rdd.map(
            partial(_compute_totals_and_root_histogram, loss)
        ).reduce(_merge_totals_and_histograms)
        self._root_by_loss = {loss: root_hist}
        self._cached.unpersist()
        self._cached, self._blocks = scored_rdd, scored_rdd.map(itemgetter(0))
        return totals

    def _parts(self, count: Callable, merge: Callable, num_keys: int) -> list[list]:
        """Run ``count`` on each partition and collect the partial aggregates by key, for the caller to ``merge``."""
        partials_rdd = self._blocks.mapPartitions(count)
        if partials_rdd.getNumPartitions() > MAX_FETCHED_TASKS:
            partials_rdd = partials_rdd.reduceByKey(merge, num_keys)
        parts_by_key = [[] for _ in range(num_keys)]
        for key, part in partials_rdd.collect():
            parts_by_key[key].append(part)
        return parts_by_key


def compute_cell_offsets(thresholds: Thresholds) -> list[int]:
    return list(
        accumulate(
            (len(cut_points) + 1 for cut_points in thresholds.values()), initial=0
        )
    )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], thresholds: Thresholds, score: float, size: int
) -> Iterator[RowBlock]:
    """Yield blocks of up to ``size`` rows from batches with ``demand``, ``held`` and raw or binned features."""
    feature_ids = {name: idx for idx, name in enumerate(thresholds)}
    families = {
        family: [feature_ids[name] for name in names]
        for family, names in feature_families(thresholds).items()
    }
    for table in _iter_block_tables(binned_batches(thresholds, batches), size):
        yield RowBlock.of(table, compute_cell_offsets(thresholds), families, score)


def _serialize_blocks(
    thresholds: Thresholds, score: float, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for block in iter_row_blocks(batches, thresholds, score, BLOCK_ROWS):
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _iter_block_tables(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


@cache
def _freeze_gc() -> None:
    """Exclude loaded modules from the garbage collection that follows every task. Runs once per worker.

    Traversing them takes about as long as building one level's histograms, and boosting runs hundreds of such tasks
    per worker.
    """
    gc.collect()
    gc.freeze()


def _build_gradient_histograms(
    starts: list[int],
    batches: Sequence[NodeBatch],
    loss: str,
    blocks: Iterable[RowBlock],
) -> Iterator:
    _freeze_gc()
    routes = [NodeRoutes.of(*batch, starts) for batch in batches]
    totals = []
    for group in batched((block for block in blocks if block.fitted), BLOCKS_PER_GROUP):
        group_hists = map(Histogram.of, histograms(group, routes, loss))
        totals = list(
            map(Histogram.total, totals, group_hists) if totals else group_hists
        )
    return enumerate(totals)


def _add_trees_to_blocks(
    starts: list[int],
    shapes: Sequence[Shape],
    values: Sequence,
    blocks: Iterable[RowBlock],
) -> Iterator:
    return map(
        partial(
            _add_tree_scores,
            [NodeRoutes.to_leaves(shape, starts) for shape in shapes],
            values,
        ),
        blocks,
    )


def _add_tree_scores(
    trees: Sequence[Sequence[NodeRoutes]], values: Sequence, block: RowBlock
) -> tuple[RowBlock, list[TreeTotals]]:
    score = block.score.copy()
    demand = block.demand.astype(np.float64)
    totals = []
    errors = np.empty_like(score)
    train_errors, val_errors = np.split(errors, [block.fitted])
    for leaves, leaf_values in zip(block.routed(trees), values):
        score += np.asarray(leaf_values).take(leaves, out=errors, mode="wrap")
        np.subtract(score.clip(0, np.inf, out=errors), demand, out=errors)
        val_abs_error = np.abs(val_errors).sum()
        np.square(errors, out=errors)
        error_stats = (
            len(train_errors),
            train_errors.sum(),
            len(val_errors),
            val_abs_error,
            val_errors.sum(),
        )
        totals.append(
            TreeTotals(np.bincount(leaves, minlength=len(leaf_values)), *error_stats)
        )
    return block._replace(score=score), totals


def _compute_totals_and_root_histogram(
    loss: str, scored: tuple[RowBlock, list[TreeTotals]]
) -> tuple[list[TreeTotals], Histogram]:
    block, totals = scored
    (root_hist,) = histograms([block], [NodeRoutes.of(*ROOT_BATCH, block.starts)], loss)
    return totals, Histogram.of(root_hist)


def _merge_totals_and_histograms(
    *parts: tuple[list[TreeTotals], Histogram]
) -> tuple[list[TreeTotals], Histogram]:
    totals, root_hists = zip(*parts)
    return [
        TreeTotals(*map(sum, zip(*tree_totals))) for tree_totals in zip(*totals)
    ], Histogram.total(*root_hists)
