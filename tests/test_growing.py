"""Trees that are grown from the tasks' histograms are those of an exact search over all rows."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from pedalcast import BoostingSettings
from pedalcast.models import growing, matrix
from pedalcast.models.binning import compute_bin_thresholds
from pedalcast.models.blocks import BLOCK_ROWS
from pedalcast.models.boosting import feature_vector, fit_boosters
from pedalcast.models.growing import grow_trees
from pedalcast.models.trees import Shape

COLUMNS = ["hour", "temperature_2m", "park_area_500m", "demand_day_before"]
SINGLE_TREE_SETTINGS = BoostingSettings(
    learning_rate=1, max_rounds=1, max_depth=8, max_leaves=256, patience=None
)


def generate_station_hours(spark, count: int):
    rows = spark.range(count, numPartitions=2).selectExpr(
        "'A' AS city",
        "string(id % 101) AS start_station_id",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, int(id div 101)) AS hour_ts",
        "int(id div 101 % 24) AS hour",
        "double(pmod(xxhash64(id div 101), 30)) AS temperature_2m",
        "double(id % 101 % 40) AS park_area_500m",
        "pmod(xxhash64(id), 4) AS demand_day_before",
        "pmod(xxhash64(id, 1), 5000) AS noise",
    )
    demand = "bigint(9 * hour * park_area_500m + 70 * temperature_2m * demand_day_before + noise) AS demand"
    return rows.selectExpr("* EXCEPT (noise)", demand)


@pytest.fixture(scope="module")
def rows(spark):
    return generate_station_hours(spark, 9000)


def test_a_tree_without_a_leaf_budget_forecasts_what_mllibs_does(rows):
    (booster,) = fit_boosters(rows, [(COLUMNS, SINGLE_TREE_SETTINGS)])
    examples = booster.predict(rows, "own").withColumn(
        "features", feature_vector(COLUMNS)
    )
    tree = DecisionTreeRegressor(
        labelCol="demand", maxDepth=8, minInstancesPerNode=20, maxBins=255
    ).fit(examples)
    assert (
        tree.transform(examples).selectExpr("max(abs(own - prediction))").first()[0]
        < 1e-3
    )


def test_pruning_while_growing_keeps_the_splits_that_pruning_a_full_tree_does(
    rows, monkeypatch
):
    limits = {"loss": "squared", "max_depth": 7, "min_leaf_rows": 20}
    thresholds = compute_bin_thresholds(rows, COLUMNS, 255)
    with matrix.TrainingMatrix(
        rows.withColumn("held", lit(False)), thresholds, 0.0
    ) as training:
        (full,) = grow_trees(training, 1, 0, max_leaves=128, **limits)
        # The second tree's histograms go through a shuffle, as those of many tasks do.
        monkeypatch.setattr(matrix, "MAX_FETCHED_TASKS", 1)
        (small,) = grow_trees(training, 1, 0, max_leaves=12, **limits)
    assert len(small.splits) == 11
    assert small.splits == Shape.of(full.splits).pruned(full.rows, full.sums, 12).splits


def test_the_root_is_counted_once_and_then_only_the_smaller_side_of_each_split(
    rows, monkeypatch
):
    histograms = matrix.TrainingMatrix.histograms
    counted = []

    def recorded(training, batches, loss):
        counted.append([node for batch in batches for node in batch.nodes])
        return histograms(training, batches, loss)

    monkeypatch.setattr(matrix.TrainingMatrix, "histograms", recorded)
    thresholds = compute_bin_thresholds(rows, COLUMNS, 255)
    with matrix.TrainingMatrix(
        rows.withColumn("held", lit(False)), thresholds, 0.0
    ) as training:
        trees = grow_trees(
            training, 3, 0, loss="squared", max_depth=2, max_leaves=4, min_leaf_rows=20
        )
    assert counted == [
        [1],
        [2 if tree.rows[2] <= tree.rows[3] else 3 for tree in trees],
    ]
    assert [sum(tree.rows[leaf] for leaf in range(4, 8)) for tree in trees] == [
        9000
    ] * 3


def test_a_leaf_for_absolute_error_is_the_exact_median_over_all_blocks(spark):
    rows = generate_station_hours(spark, 2 * BLOCK_ROWS + 999)
    (booster,) = fit_boosters(
        rows, [(COLUMNS, replace(SINGLE_TREE_SETTINGS, loss="absolute", max_depth=2))]
    )
    leaves = (
        booster.predict(rows)
        .select("prediction", "demand")
        .toArrow()
        .to_pandas()
        .groupby("prediction")
        .demand
    )
    assert np.array_equal(leaves.median(), leaves.median().index)
    assert sorted(leaves.count()) == sorted(
        node.node_rows for node in booster.nodes.where("node_id >= 4").collect()
    )


def test_more_rounds_write_no_more_tables(rows, monkeypatch):
    write, tables = DataFrameWriter.parquet, []

    def counted(writer, *args, **options):
        tables[-1] += 1
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    for rounds in 1, 3:
        tables.append(0)
        assert (
            fit_boosters(
                rows,
                [
                    (
                        COLUMNS,
                        replace(SINGLE_TREE_SETTINGS, max_rounds=rounds, max_depth=1),
                    )
                ],
            )[0].rounds
            == rounds
        )
    assert tables[0] == tables[1]


def test_fits_take_turns_to_search_but_not_to_pass_over_their_rows(rows, monkeypatch):
    locked = set()

    def watched(step):
        def run(*args):
            locked.add((step.__name__, growing._split_search_lock.locked()))
            return step(*args)

        return run

    monkeypatch.setattr(growing, "_best_splits", watched(growing._best_splits))
    monkeypatch.setattr(
        matrix.TrainingMatrix, "_parts", watched(matrix.TrainingMatrix._parts)
    )
    fit_boosters(rows, [(COLUMNS, replace(SINGLE_TREE_SETTINGS, max_depth=3))])
    assert locked == {("_best_splits", True), ("_parts", False)}


def test_a_level_is_searched_without_a_copy_of_its_empty_cells():
    starts = list(range(0, 40_001, 200))
    histogram = np.zeros((2, 40_001), np.int64)
    histogram[:, [205, 209, -1]] = [[30, 50, 100], [-60, 500, 400]]
    tracemalloc.start()
    found = list(
        growing._best_splits([histogram] * 32, np.ones((32, 200), bool), starts, 20)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(split, list(totals)) for split, totals in found] == [
        ((1, 5), [[100, 400], [50, -100], [50, 500]])
    ] * 32
    assert peak < 8 * histogram.nbytes


def test_adding_trees_counts_the_next_root_in_the_same_pass(rows, monkeypatch):
    thresholds = compute_bin_thresholds(rows, COLUMNS, 255)
    with matrix.TrainingMatrix(
        rows.selectExpr("*", "demand % 9 = 0 AS held"), thresholds, 0.0
    ) as training:
        training.add_trees([Shape.of({1: (0, 11)})], [[100.0, 9000.0]], "squared")
        expected, _ = training.histograms([matrix.ROOT_BATCH] * 2, "squared")
        monkeypatch.setattr(training, "_parts", None)
        assert np.array_equal(
            *training.histograms([matrix.ROOT_BATCH], "squared"), expected
        )
