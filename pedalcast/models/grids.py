"""Dense matrix layout of a block's rows, indexed by city-hour and station.

Each split tests either a city-hour feature or a station feature, so a node's rows are the cross product of a subset of
city-hours and a subset of stations. Matrix multiplication can therefore aggregate or route rows for many nodes at once,
without scanning the rows for each tree. All operands are integer-valued and small enough that floating-point sums are
exact in any order.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

# Above this many grid cells per input row, scanning the rows directly is cheaper.
MAX_GRID_CELLS_PER_ROW = 6
MIN_TILE_CELLS = 1 << 13
MAX_EXACT_SUM = 2**52


class Tile(NamedTuple):
    """A submatrix spanning the row codes (``down``) of one feature family and column codes (``across``) of the other.

    ``places`` is the tile's slice of the flattened grid.
    """

    down: slice
    across: slice
    places: slice

    def within(self, values: np.ndarray) -> np.ndarray:
        return values[self.places].reshape(self.down.stop - self.down.start, -1)

    def reached(
        self, masks: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes that overlap this tile, with their row and column masks sliced to the tile."""
        row_mask = masks[0][:, self.down]
        col_mask = masks[1][:, self.across]
        nodes = np.flatnonzero(row_mask.any(axis=1) & col_mask.any(axis=1))
        return nodes, row_mask[nodes], col_mask[nodes]


class Grid(NamedTuple):
    """Tiles covering all input rows, roughly one per city. The code pair (i, j) maps to cell ``offsets[i] + j``.

    A *code* identifies a combination of feature values within a family. A *mask* is a boolean matrix, indexed by node
    and code, that indicates whether the code satisfies the node's split conditions.
    """

    tiles: Sequence[Tile]
    offsets: np.ndarray

    @classmethod
    def of(cls, row_codes: np.ndarray, col_codes: np.ndarray) -> Self | None:
        """Build a grid from codes assigned in order of first appearance. Return None if it would be too sparse."""
        min_col = np.full(row_codes.max() + 1, col_codes.max())
        max_col = np.zeros(row_codes.max() + 1, col_codes.dtype)
        np.minimum.at(min_col, row_codes, col_codes)
        np.maximum.at(max_col, row_codes, col_codes)
        suffix_min = np.minimum.accumulate(min_col[::-1])[::-1]
        prefix_max = np.maximum.accumulate(max_col)
        corners = [(0, 0)]
        for boundary in (np.flatnonzero(prefix_max[:-1] < suffix_min[1:]) + 1).tolist():
            if (boundary - corners[-1][0]) * (
                int(suffix_min[boundary]) - corners[-1][1]
            ) >= MIN_TILE_CELLS:
                corners.append((boundary, int(suffix_min[boundary])))

        tiles, offsets, num_cells = [], [], 0
        for (top, left), (bottom, right) in pairwise(
            [*corners, (len(min_col), int(prefix_max[-1]) + 1)]
        ):
            end = num_cells + (bottom - top) * (right - left)
            tiles.append(
                Tile(slice(top, bottom), slice(left, right), slice(num_cells, end))
            )
            offsets.append(np.arange(num_cells, end, right - left) - left)
            num_cells = end
        return (
            cls(tiles, np.concatenate(offsets))
            if num_cells <= MAX_GRID_CELLS_PER_ROW * len(row_codes)
            else None
        )

    def places(self, row_codes: np.ndarray, col_codes: np.ndarray) -> np.ndarray:
        cell_indices = self.offsets.take(row_codes)
        cell_indices += col_codes
        return cell_indices

    def laid_out(
        self, cell_indices: np.ndarray, packed_stats: np.ndarray
    ) -> np.ndarray | None:
        """Sum the per-row ``packed_stats`` by cell. Return None if they are too large to sum exactly in float64."""
        weights = packed_stats.astype(np.float64)
        if np.abs(weights).sum() > MAX_EXACT_SUM and not self._lines_are_exact(
            cell_indices, np.abs(weights)
        ):
            return None
        return np.bincount(cell_indices, weights, self.tiles[-1].places.stop)

    def sums(
        self, cell_totals: np.ndarray, masks: Sequence[np.ndarray]
    ) -> Iterator[tuple]:
        """Aggregate the output of ``laid_out`` by node and code, yielding (family, nodes, codes, sums) per tile."""
        for tile in self.tiles:
            nodes, row_mask, col_mask = tile.reached(masks)
            axes = (row_mask, tile.down, col_mask, tile.within(cell_totals).T), (
                col_mask,
                tile.across,
                row_mask,
                tile.within(cell_totals),
            )
            for family, (mask, codes, other_mask, matrix) in enumerate(axes):
                flat_idx = np.flatnonzero(mask)
                sums = (
                    (other_mask.astype(np.float64) @ matrix)
                    .take(flat_idx)
                    .astype(np.int64)
                )
                node_idx = flat_idx // mask.shape[1]
                yield family, nodes.take(node_idx), flat_idx - node_idx * mask.shape[
                    1
                ] + codes.start, sums

    def leaves(self, masks: Sequence[np.ndarray]) -> np.ndarray:
        """Return the leaf index of each cell, given the ``masks`` of all leaves in a tree."""
        leaf_by_cell = np.empty(self.tiles[-1].places.stop, np.float32)
        for tile in self.tiles:
            leaves, row_mask, col_mask = tile.reached(masks)
            np.matmul(
                row_mask.T.astype(np.float32),
                col_mask * leaves[:, None].astype(np.float32),
                out=tile.within(leaf_by_cell),
            )
        return leaf_by_cell

    def _lines_are_exact(
        self, cell_indices: np.ndarray, magnitudes: np.ndarray
    ) -> bool:
        by_cell = np.bincount(cell_indices, magnitudes, self.tiles[-1].places.stop)
        return all(
            tile.within(by_cell).sum(axis).max() <= MAX_EXACT_SUM
            for tile in self.tiles
            for axis in (0, 1)
        )
