"""Matrix-based aggregation and routing of a block exactly match the row-wise results."""

import numpy as np
import pyarrow as pa
import pytest

from pedalcast.models import blocks, matrix
from pedalcast.models.binning import binned_batches
from pedalcast.models.blocks import RowBlock, NodeBatch, NodeRoutes
from pedalcast.models.trees import Shape

THRESHOLDS = dict.fromkeys(["temperature_2m", "park_area_500m"], np.arange(239) + 0.5)
BIN_OFFSETS = [0, 240, 480]
TREE_SHAPE = Shape.of({1: (0, 150), 2: (1, 30), 3: (1, 200), 5: (0, 9), 11: (1, 130)})


def build_block(temperatures, park_areas, scale=1) -> RowBlock:
    rng = np.random.default_rng(0)
    labels = {
        "demand": rng.integers(0, 9, len(park_areas)) * scale,
        "held": rng.random(len(park_areas)) < 0.1,
    }
    batch = pa.record_batch(
        {"temperature_2m": temperatures, "park_area_500m": park_areas, **labels}
    )
    binned = pa.Table.from_batches(binned_batches(THRESHOLDS, [batch]))
    return RowBlock.of(
        binned, BIN_OFFSETS, {"city_hour_bins": [0], "station_bins": [1]}, 3.7
    )


def build_two_city_block(scale=1) -> RowBlock:
    """Build a block of two cities, each 120 hours by 120 stations, with missing and duplicate station-hours."""
    city, hour, station = np.indices((2, 120, 120)).reshape(3, -1)
    repeats = np.where(hour == 0, 1, (hour * station) % 3)
    return build_block(
        *(np.repeat(120 * city + index, repeats) for index in (hour, station)), scale
    )


def counted(block: RowBlock) -> np.ndarray:
    batches = [
        NodeRoutes.of(TREE_SHAPE.splits, nodes, BIN_OFFSETS)
        for nodes in ([1], [2], [4, 5, 7], [22, 23])
    ]
    return np.concatenate(
        [*blocks.histograms([block], batches, "squared"), *block.leaves([TREE_SHAPE])]
    )


def test_grid_computes_histograms_and_leaves_without_row_wise_traversal(monkeypatch):
    block = build_two_city_block()
    expected = counted(block._replace(grid=None))
    monkeypatch.delattr(RowBlock, "_reached")
    assert len(block.grid.tiles) == 2
    assert np.array_equal(counted(block), expected)


@pytest.mark.parametrize("scale", [1_000, 10_000])
def test_histograms_stay_exact_when_gradients_exceed_double_precision(scale):
    block = build_two_city_block(scale)
    assert np.array_equal(counted(block), counted(block._replace(grid=None)))


def test_sparse_block_has_no_grid():
    assert (
        build_block(*np.random.default_rng(0).integers(0, 240, (2, 2000))).grid is None
    )


def test_task_sums_histograms_across_block_groups():
    block = build_two_city_block()
    num_blocks = 2 * blocks.BLOCKS_PER_GROUP + 1

    def sum_histograms(copies: int) -> np.ndarray:
        ((_, partial_histogram),) = matrix._build_gradient_histograms(
            BIN_OFFSETS,
            [NodeBatch(TREE_SHAPE.splits, [4, 7])],
            "squared",
            [block] * copies,
        )
        return matrix.Histogram.added([partial_histogram])

    assert np.array_equal(sum_histograms(num_blocks), num_blocks * sum_histograms(1))


def test_task_with_only_validation_rows_emits_no_histograms():
    validation_block = build_two_city_block()._replace(fitted=0)
    assert not list(
        matrix._build_gradient_histograms(
            BIN_OFFSETS,
            [NodeBatch(TREE_SHAPE.splits, [4, 7])],
            "squared",
            [validation_block],
        )
    )
