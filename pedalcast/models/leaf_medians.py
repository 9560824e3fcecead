"""Exact median residual per leaf, computed in two passes whose output size scales with the trees, not the row count.

The first pass builds a histogram of each leaf's residuals over log-spaced buckets (bands), which locates the bands
containing the two middle ranks. The second pass counts individual values within those bands only.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from pedalcast.models.blocks import RowBlock, narrowed, picked
from pedalcast.models.trees import Shape

_BAND_MAGNITUDES = np.unique(np.geomspace(1, 2**32, 160).astype(np.int64))
_BAND_ENDS = np.concatenate([-_BAND_MAGNITUDES[::-1], [0], _BAND_MAGNITUDES])
_NUM_BANDS = len(_BAND_ENDS) + 1
_VALUE_COUNTS_SCHEMA = pa.schema(dict.fromkeys(["leaf", "value", "rows"], pa.int64()))


class MedianPosition(NamedTuple):
    """For each leaf of a tree, the ``bands`` containing its two middle rows and their ``ranks`` within those bands."""

    bands: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, band_counts: np.ndarray) -> Self:
        cum_counts = np.cumsum(band_counts, axis=1)
        ranks = np.stack([(cum_counts[:, -1] + 1) // 2, cum_counts[:, -1] // 2 + 1])
        bands = np.count_nonzero(cum_counts < ranks[:, :, None], axis=2)
        return cls(
            bands,
            ranks - (cum_counts - band_counts)[np.arange(len(band_counts)), bands[0]],
        )

    def medians(self, value_counts: pa.Table) -> np.ndarray:
        """Return each leaf's median, in quantized gradient units, from the ``value_counts`` of its median bands."""
        leaves, values, counts = map(
            np.asarray,
            value_counts.sort_by(
                [("leaf", "ascending"), ("value", "ascending")]
            ).columns,
        )
        cum_counts = np.cumsum(counts)
        leaf_offsets = (cum_counts - counts)[
            np.flatnonzero(np.diff(leaves, prepend=-1))
        ]
        return values[np.searchsorted(cum_counts, leaf_offsets + self.ranks)].mean(
            axis=0
        )


def count_bands(
    shapes: Sequence[Shape], blocks: Iterable[RowBlock]
) -> Iterator[tuple[int, np.ndarray]]:
    """Count training rows by leaf and band for each tree."""
    totals = [np.zeros((len(shape.leaves), _NUM_BANDS), np.int64) for shape in shapes]
    for block in blocks:
        bands = np.searchsorted(_BAND_ENDS, block.residuals())
        for total, leaves in zip(totals, block.leaves(shapes)):
            total += np.bincount(
                leaves[: block.fitted] * _NUM_BANDS + bands, minlength=total.size
            ).reshape(total.shape)
    return enumerate(map(narrowed, totals))


def add_bands(*parts: np.ndarray) -> np.ndarray:
    return np.sum(parts, axis=0, dtype=np.int64)


def count_values(
    shapes: Sequence[Shape],
    middles: Sequence[MedianPosition],
    blocks: Iterable[RowBlock],
) -> Iterator[tuple[int, pa.Table]]:
    """Count training rows by leaf and residual value for each tree, restricted to each leaf's median bands."""
    totals = [_VALUE_COUNTS_SCHEMA.empty_table()] * len(shapes)
    for block in blocks:
        residuals = block.residuals()
        bands = np.searchsorted(_BAND_ENDS, residuals)
        for tree_idx, leaves in enumerate(block.leaves(shapes)):
            low, high = (
                picked(band_by_leaf, leaves[: block.fitted])
                for band_by_leaf in middles[tree_idx].bands
            )
            row_idx = np.flatnonzero((low <= bands) & (bands <= high))
            counts = pa.table(
                [leaves[row_idx], residuals[row_idx], np.ones_like(row_idx)],
                schema=_VALUE_COUNTS_SCHEMA,
            )
            totals[tree_idx] = add_values(totals[tree_idx], counts)
    return enumerate(totals)


def add_values(*parts: pa.Table) -> pa.Table:
    merged = (
        pa.concat_tables(parts)
        .group_by(["leaf", "value"], use_threads=False)
        .aggregate([("rows", "sum")])
    )
    return merged.rename_columns({"rows_sum": "rows"}).select(
        _VALUE_COUNTS_SCHEMA.names
    )
