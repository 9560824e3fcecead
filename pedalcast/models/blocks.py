"""Bounded-size blocks of binned training rows, and the histogram aggregation that tasks run on them.

Station and city-hour features repeat across rows, so a block dictionary-encodes each feature family and pre-aggregates
its rows per distinct combination before updating the per-feature histograms. How features are grouped into families
affects only performance, never the counts. The counts are also the same whether rows are aggregated individually or,
when they fill a ``Grid``, with matrix operations.

The bins of all features share one flat index of *cells*: feature f has the cells from ``starts[f]`` up to
``starts[f + 1]``. One extra cell at the end holds the total over all rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, batched
from operator import iadd, iand
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from pedalcast.models.grids import Grid
from pedalcast.models.trees import ROOT_NODE_ID, Shape

BLOCK_ROWS = 1 << 18
GRADIENT_SCALE = 1024
# Number of nodes that rows are routed to at once, using one bit of a bitmask per node.
BATCH_NODES = 64
# Coalesce batches until they reach this many nodes, since matrix multiplication is inefficient with few nodes.
MAX_NODES_PER_PASS = 128
# Number of blocks aggregated into one histogram.
BLOCKS_PER_GROUP = 8
# A tally packs a row count (low bits) and a gradient sum (high bits) into one integer, so one addition updates both.
_COUNT_BITS = (BLOCKS_PER_GROUP * BLOCK_ROWS).bit_length()
_BIT_MASKS = 1 << np.arange(8, dtype=np.uint8)


class NodeBatch(NamedTuple):
    """A batch of nodes at the same depth of the tree defined by ``splits``."""

    splits: Mapping[int, tuple[int, int]]
    nodes: Sequence[int]


class FeatureFamily(NamedTuple):
    """A dictionary-encoded group of features whose values repeat together across rows.

    Attributes:
        codes: the index of each row's combination of bins.
        cells: the cell index for each feature and combination.
        counted: ``cells`` without the lowest bins (and thus without unset indicators), which can be derived from
            the totals. Padded with cell 0.
    """

    codes: np.ndarray
    cells: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, cell_offsets: np.ndarray) -> Self:
        num_rows, num_features = bins.shape
        encoded = pa.Array.from_buffers(
            pa.binary(num_features), num_rows, [None, pa.py_buffer(bins)]
        ).dictionary_encode()
        distinct_bins = np.ascontiguousarray(_to_byte_matrix(encoded.dictionary).T)
        cells = distinct_bins + cell_offsets[:, None]
        counted_cells = np.sort(np.where(distinct_bins > 0, cells, 0), axis=0)
        return cls(
            *map(
                narrowed,
                (
                    encoded.indices.to_numpy(),
                    cells,
                    counted_cells[counted_cells.any(axis=1)],
                ),
            )
        )


class NodeRoutes(NamedTuple):
    """Routing bitmasks for up to ``BATCH_NODES`` nodes. Bit k of ``reachable[cell]`` is set if the cell can reach node k."""

    nodes: int
    reachable: np.ndarray

    @classmethod
    def of(
        cls,
        splits: Mapping[int, tuple[int, int]],
        nodes: Sequence[int],
        cell_offsets: Sequence[int],
    ) -> Self:
        subtree_masks = defaultdict(int)
        full_mask = (1 << len(nodes)) - 1
        for bit_index, node in enumerate(nodes):
            while node > ROOT_NODE_ID:
                subtree_masks[node] |= 1 << bit_index
                node //= 2
        reachable = np.full(cell_offsets[-1], full_mask, np.min_scalar_type(full_mask))
        for node, subtree_mask in subtree_masks.items():
            feature, split_bin = splits[node // 2]
            start, end = cell_offsets[feature : feature + 2]
            sibling_cells = (
                slice(start, start + split_bin + 1)
                if node % 2
                else slice(start + split_bin + 1, end)
            )
            reachable[sibling_cells] &= full_mask ^ subtree_mask
        return cls(len(nodes), reachable)

    @classmethod
    def to_leaves(cls, structure: Shape, cell_offsets: Sequence[int]) -> list[Self]:
        return [
            cls.of(structure.splits, nodes, cell_offsets)
            for nodes in batched(structure.leaves, BATCH_NODES)
        ]

    def words(self, family: FeatureFamily) -> np.ndarray:
        """Return the bitmask of reachable nodes for each combination in ``family``."""
        return np.bitwise_and.reduce(picked(self.reachable, family.cells))

    def mask(self, family: FeatureFamily) -> np.ndarray:
        """Unpack ``words`` into a boolean matrix of shape (nodes, combinations)."""
        mask_bytes = (
            self.words(family)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T[: (self.nodes + 7) // 8]
            .copy()
        )
        return (mask_bytes[:, None] & _BIT_MASKS[:, None]).reshape(
            -1, mask_bytes.shape[1]
        )[: self.nodes] != 0


class RowBlock(NamedTuple):
    """Up to ``BLOCK_ROWS`` rows with their current ``score``: ``fitted`` training rows, followed by the holdout rows."""

    starts: Sequence[int]
    families: Sequence[FeatureFamily]
    grid: Grid | None
    fitted: int
    demand: np.ndarray
    score: np.ndarray

    @classmethod
    def of(
        cls,
        table: pa.Table,
        cell_offsets: Sequence[int],
        families: Mapping[str, Sequence[int]],
        initial_score: float,
    ) -> Self:
        """Build a block from a table with ``demand``, ``held`` and the bin columns that ``families`` maps to feature indices."""
        demand = table["demand"].to_numpy()
        is_holdout = table["held"].to_numpy()
        encoded_families = []
        for name, feature_indices in families.items():
            bins = _to_byte_matrix(
                table[name].cast(pa.binary(len(feature_indices))).combine_chunks()
            )
            encoded_families.append(
                FeatureFamily.of(bins, np.take(cell_offsets, feature_indices))
            )
        if len(encoded_families) == 1:
            encoded_families.append(
                FeatureFamily(
                    np.zeros(len(table), np.int8), *np.zeros((2, 0, 1), np.int8)
                )
            )
        grid = (
            Grid.of(*(family.codes.astype(np.intp) for family in encoded_families))
            if len(encoded_families) == 2
            else None
        )
        order = np.argsort(is_holdout, kind="stable")
        num_train_rows = int(np.count_nonzero(~is_holdout))
        reordered_families = [
            family._replace(codes=family.codes[order]) for family in encoded_families
        ]
        return cls(
            cell_offsets,
            reordered_families,
            grid,
            num_train_rows,
            narrowed(demand[order]),
            np.full(len(order), initial_score),
        )

    def residuals(self) -> np.ndarray:
        """Return the training residuals (demand minus score) as fixed-point integers scaled by ``GRADIENT_SCALE``."""
        residuals = self.demand[: self.fitted] - self.score[: self.fitted]
        residuals *= GRADIENT_SCALE
        return np.rint(residuals, out=residuals).astype(np.int64)

    def tallier(self, loss: str) -> Callable[[Sequence[NodeRoutes]], Iterator[tuple]]:
        """Return a function that aggregates training row counts and gradients into (family, nodes, codes, tallies)."""
        tallies = self.residuals() if loss == "squared" else np.sign(self.residuals())
        tallies <<= _COUNT_BITS
        tallies += 1
        codes = [family.codes[: self.fitted] for family in self.families]
        if (
            self.grid
            and (grid_tallies := self.grid.laid_out(self.grid.places(*codes), tallies))
            is not None
        ):
            return lambda batches: self.grid.sums(grid_tallies, self._masks(batches))
        return partial(
            self._row_tallies,
            [family_codes.astype(np.intp) for family_codes in codes],
            tallies,
        )

    def leaves(self, structures: Iterable[Shape]) -> Iterator[np.ndarray]:
        """For each tree, yield every row's leaf as an index into the tree's ``leaves``."""
        return self.routed(
            NodeRoutes.to_leaves(structure, self.starts) for structure in structures
        )

    def routed(
        self, routes_per_tree: Iterable[Sequence[NodeRoutes]]
    ) -> Iterator[np.ndarray]:
        """Yield the same leaf indices as ``leaves`` from precomputed routes."""
        codes = [family.codes.astype(np.intp) for family in self.families]
        if not self.grid:
            yield from (
                self._row_leaves(codes, leaf_routes) for leaf_routes in routes_per_tree
            )
            return
        grid_indices = self.grid.places(*codes)
        for leaf_routes in routes_per_tree:
            yield picked(
                self.grid.leaves(self._masks(leaf_routes)), grid_indices
            ).astype(np.intp)

    def _masks(self, batches: Sequence[NodeRoutes]) -> list[np.ndarray]:
        return [
            np.vstack([routes.mask(family) for routes in batches])
            for family in self.families
        ]

    def _row_tallies(
        self,
        codes: Sequence[np.ndarray],
        tallies: np.ndarray,
        batches: Sequence[NodeRoutes],
    ) -> Iterator:
        for routes, node_offset in zip(
            batches, accumulate((routes.nodes for routes in batches), initial=0)
        ):
            node_masks = self._reached(routes, codes)
            active_rows = np.flatnonzero(node_masks != 0)
            node_indices = np.bitwise_count(picked(node_masks, active_rows) - 1).astype(
                np.intp
            )
            active_tallies = picked(tallies, active_rows)
            for family_index, (family, family_codes) in enumerate(
                zip(self.families, codes)
            ):
                num_combinations = family.cells.shape[1]
                nodes, *aggregated = _preaggregate_rows(
                    node_indices,
                    picked(family_codes, active_rows),
                    active_tallies,
                    routes.nodes,
                    num_combinations,
                )
                yield family_index, nodes + node_offset, *aggregated

    def _row_leaves(
        self, codes: Sequence[np.ndarray], leaf_routes: Sequence[NodeRoutes]
    ) -> np.ndarray:
        leaf_indices = np.zeros(
            len(self.score), np.min_scalar_type((len(leaf_routes) + 1) * BATCH_NODES)
        )
        for batch_index, routes in enumerate(leaf_routes):
            node_indices = np.bitwise_count(self._reached(routes, codes) - 1).astype(
                leaf_indices.dtype
            )
            leaf_indices += (node_indices + batch_index * BATCH_NODES) * (
                node_indices < routes.nodes
            )
        return leaf_indices.astype(np.intp)

    def _reached(self, routes: NodeRoutes, codes: Sequence[np.ndarray]) -> np.ndarray:
        """Return a bitmask per row, with bit k set if the row reaches the k-th node."""
        return reduce(iand, map(picked, map(routes.words, self.families), codes))


def histograms(
    blocks: Sequence[RowBlock], batches: Iterable[NodeRoutes], loss: str
) -> Iterator[np.ndarray]:
    """Yield a node-by-cell histogram per batch over up to ``BLOCKS_PER_GROUP`` blocks, with each feature's lowest bin zeroed."""
    aggregators = [block.tallier(loss) for block in blocks]
    cell_offsets = blocks[0].starts
    cells_per_node = cell_offsets[-1] + 1
    for batch_group in _coalesce_batches(batches):
        end_offsets = list(
            accumulate(routes.nodes * cells_per_node for routes in batch_group)
        )
        histogram = np.zeros(end_offsets[-1], np.int64)
        for block, aggregate in zip(blocks, aggregators):
            for family_index, nodes, codes, tallies in aggregate(batch_group):
                node_offsets = nodes * cells_per_node
                for cells in block.families[family_index].counted.astype(np.intp):
                    np.add.at(
                        histogram, iadd(picked(cells, codes), node_offsets), tallies
                    )
                if family_index == 1:
                    np.add.at(histogram, node_offsets + (cells_per_node - 1), tallies)
        histogram.reshape(-1, cells_per_node)[:, cell_offsets[:-1]] = 0
        yield from np.split(histogram, end_offsets[:-1])


def _coalesce_batches(batches: Iterable[NodeRoutes]) -> Iterator[list[NodeRoutes]]:
    batch_group = []
    for routes in batches:
        batch_group.append(routes)
        if sum(batch.nodes for batch in batch_group) >= MAX_NODES_PER_PASS:
            yield batch_group
            batch_group = []
    if batch_group:
        yield batch_group


def unpack_counts_and_sums(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``tallies`` into row counts and gradient sums."""
    return tallies & ((1 << _COUNT_BITS) - 1), tallies >> _COUNT_BITS


def picked(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``values[positions]`` without bounds checks, which is twice as fast. Positions must be in range."""
    return values.take(positions, mode="wrap")


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits. Other dtypes are returned unchanged."""
    if numbers.dtype.kind != "i":
        return numbers
    return numbers.astype(
        np.min_scalar_type(min(numbers.min(initial=0), -numbers.max(initial=0) - 1))
    )


def _to_byte_matrix(values: pa.FixedSizeBinaryArray) -> np.ndarray:
    width = values.type.byte_width
    return np.frombuffer(
        values.buffers()[1], np.uint8, len(values) * width, values.offset * width
    ).reshape(-1, width)


def _preaggregate_rows(
    node_indices: np.ndarray,
    codes: np.ndarray,
    tallies: np.ndarray,
    num_nodes: int,
    num_combinations: int,
) -> tuple:
    """Sum the tallies by node and combination, unless there are too few rows to justify the overhead."""
    if num_nodes * num_combinations > 16 * len(node_indices):
        return node_indices, codes, tallies
    sums = np.zeros(num_nodes * num_combinations, np.int64)
    keys = node_indices * num_combinations
    keys += codes
    np.add.at(sums, keys, tallies)
    nonzero_keys = np.flatnonzero(sums != 0)
    nonzero_nodes = nonzero_keys // num_combinations
    return (
        nonzero_nodes,
        nonzero_keys - nonzero_nodes * num_combinations,
        picked(sums, nonzero_keys),
    )
