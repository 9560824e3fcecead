"""Distributed histogram-based gradient-boosted regression trees on station-hour features.

The boosting loop is implemented here because MLlib's supports neither a leaf limit nor early stopping with patience,
and its forests re-bin and re-cache all rows for every fit. Each step grows several trees on the current gradients of
all training rows, sharing the same passes over the data. Each tree keeps its most useful leaves and counts as one
round. Growing trees together, with per-split feature subsampling to make them differ, saves most of the passes needed
to grow them one at a time.

Training is deterministic given the data and settings. Holdout rows are selected by a hash of their keys, bins come
from exact quantiles, and gradients are fixed-point, so their sums are exact in any order.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import count
from typing import NamedTuple, Self

from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pmod, xxhash64

from pedalcast.functions.metrics import clip_to_non_negative
from pedalcast.models.binning import (
    MAX_FEATURE_VALUE,
    Thresholds,
    bin_thresholds_from_counts,
)
from pedalcast.models.blocks import GRADIENT_SCALE
from pedalcast.models.examples import Features, make_examples, get_min_task_rows
from pedalcast.models.growing import grow_trees
from pedalcast.models.matrix import TrainingMatrix, TreeTotals
from pedalcast.models.scoring import CompiledTrees, sum_tree_predictions
from pedalcast.models.trees import NODE_SCHEMA, Node, Shape, to_mllib_model
from pedalcast.runtime import run_concurrently, materialize, create_report_df, union_all
from pedalcast.schema import STATION_HOUR_KEYS
from pedalcast.shipping import ship_package
from pedalcast.sources.store import TableStore

HISTOGRAM_BINS = 255
HOLDOUT_MODULUS = 10

# All trees in a step fit the same residuals, so their combined learning rate must stay well below 1.
MAX_STEP_RATE = 0.5


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Attributes:
        loss: 'squared' or 'absolute' error.
        learning_rate: the fraction of the residual error that each round corrects.
        patience: stop early after this many consecutive rounds without improvement on a 10% holdout set.
            If None, train on all rows for the full ``max_rounds``.
        trees_per_step: the maximum number of trees grown from the same gradients; 1 is classical boosting.
    """

    loss: str = "squared"
    learning_rate: float = 0.05
    max_rounds: int = 1000
    max_depth: int = 10
    max_leaves: int = 127
    min_leaf_rows: int = 20
    seed: int = 42
    patience: int | None = 10
    trees_per_step: int = 10

    def __post_init__(self):
        if self.loss not in ("squared", "absolute"):
            raise ValueError(
                f"The loss must be 'squared' or 'absolute', not '{self.loss}'."
            )
        if self.max_rounds < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(
                "Boosting needs at least one round and a learning rate above 0 and at most 1."
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        with TableStore(spark, folder).commit() as commit:
            commit.notes["settings"] = asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = TableStore(spark, folder).snapshot().notes
        if "settings" not in metadata:
            raise FileNotFoundError(f"No boosting settings are saved in {folder}.")
        return cls(**metadata["settings"])


DEFAULT_SETTINGS = BoostingSettings()


class RoundErrors(NamedTuple):
    """Error metrics of the non-negative predictions after a round. Holdout metrics are None without holdout rows."""

    train_rmse: float
    held_mae: float | None
    held_rmse: float | None


@dataclass(frozen=True)
class Booster:
    """A fitted tree ensemble, stored as a table of ``nodes``, and its input feature columns."""

    nodes: DataFrame
    columns: Sequence[str]
    settings: BoostingSettings
    history: Sequence[RoundErrors]
    loaded_trees: GBTRegressionModel | None = None

    @cached_property
    def trees(self) -> GBTRegressionModel:
        """The ensemble as an MLlib model, built lazily unless one was already loaded."""
        return self.loaded_trees or to_mllib_model(
            self.nodes, self.columns, self.rounds
        )

    @property
    def rounds(self) -> int:
        return len(self.history)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a column with the non-negative prediction for each row."""
        return self.predict_vectors(
            df.withColumn("features", feature_vector(self.columns)), output_col
        )

    def predict_vectors(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Replace the ``features`` vector column with the non-negative prediction."""
        scored_df = self.trees.transform(df, {self.trees.predictionCol: output_col})
        return scored_df.withColumn(
            output_col, clip_to_non_negative(col(output_col))
        ).drop("features")

    def predict_in_blocks(self, df: DataFrame) -> DataFrame:
        """Predict in Python workers. Much faster than ``predict`` on large inputs, and equal up to rounding."""
        return df.withColumn(
            "prediction",
            clip_to_non_negative(
                sum_tree_predictions(self._routed_trees, self.columns)
            ),
        )

    @cached_property
    def _routed_trees(self) -> Broadcast:
        spark = self.nodes.sparkSession
        ship_package(spark)
        nodes = map(Node, *self.nodes.toArrow().to_pydict().values())
        return spark.sparkContext.broadcast(CompiledTrees.of(nodes, self.columns))


def feature_array(columns: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'least(double({name}), {MAX_FEATURE_VALUE}D)' for name in columns)})"
    )


def feature_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(feature_array(columns))


def is_holdout_row(settings: BoostingSettings) -> Column:
    """Return a predicate for the 10% of panel rows held out of training for early stopping."""
    if settings.patience is None:
        return lit(False)
    return (
        pmod(xxhash64(lit(settings.seed), *STATION_HOUR_KEYS), lit(HOLDOUT_MODULUS))
        == 0
    )


def fit_boosters(
    features: Features,
    variants: Sequence[tuple[Sequence[str], BoostingSettings]],
    *,
    beside: int = 0,
) -> list[Booster]:
    """Concurrently fit one booster per (feature columns, settings) variant to the demand of the same rows.

    Variants with the same columns share their bins, and those with the same training rows and loss share an initial score.
    ``beside`` is the number of other fits running concurrently. It only affects task sizing, never the fitted models.
    """
    examples = make_examples(features)
    feature_names = sorted({name for columns, _ in variants for name in columns})
    spark = examples.rows.sparkSession
    settings_by_key = {
        _initial_score_key(settings): settings for _, settings in variants
    }
    thresholds, *initial_scores = run_concurrently(
        spark,
        lambda: bin_thresholds_from_counts(
            examples.value_counts(feature_names), feature_names, HISTOGRAM_BINS
        ),
        *(
            partial(
                _best_constant,
                examples.rows.filter(~is_holdout_row(settings)),
                settings,
            )
            for settings in settings_by_key.values()
        ),
    )
    initial_score_by_key = dict(zip(settings_by_key, initial_scores))
    thresholds_by_columns = {
        tuple(columns): {name: thresholds[name] for name in columns}
        for columns, _ in variants
    }
    binning_jobs = (
        partial(
            examples.binned, subset, get_min_task_rows(len(variants) + beside, subset)
        )
        for subset in thresholds_by_columns.values()
    )
    binned_dfs = dict(
        zip(thresholds_by_columns, run_concurrently(spark, *binning_jobs))
    )

    def fit_variant(columns: tuple[str, ...], settings: BoostingSettings) -> Booster:
        eval_metric = "held_rmse" if settings.loss == "squared" else "held_mae"
        df = binned_dfs[columns].withColumn("held", is_holdout_row(settings))
        return _boost_with_early_stopping(
            df,
            thresholds_by_columns[columns],
            initial_score_by_key[_initial_score_key(settings)],
            settings,
            eval_metric,
        )

    return run_concurrently(
        spark,
        *(
            partial(fit_variant, tuple(columns), settings)
            for columns, settings in variants
        ),
    )


def fit_with_eval_set(
    train_set: Features,
    eval_set: Features,
    columns: Sequence[str],
    settings: BoostingSettings,
) -> Booster:
    """Fit on all of ``train_set`` with early stopping on the MAE of ``eval_set``. For learning curves, not for serving."""
    train_examples = make_examples(train_set)
    spark = train_examples.rows.sparkSession
    eval_examples, thresholds, initial_score = run_concurrently(
        spark,
        lambda: make_examples(eval_set),
        lambda: bin_thresholds_from_counts(
            train_examples.value_counts(list(columns)), columns, HISTOGRAM_BINS
        ),
        lambda: _best_constant(train_examples.rows, settings),
    )
    binned_dfs = run_concurrently(
        spark,
        *(
            partial(examples.binned, thresholds, get_min_task_rows(1))
            for examples in (train_examples, eval_examples)
        ),
    )
    combined_df = union_all(
        df.withColumn("held", lit(is_holdout))
        for df, is_holdout in zip(binned_dfs, (False, True))
    )
    return _boost_with_early_stopping(
        combined_df, thresholds, initial_score, settings, "held_mae"
    )


def _initial_score_key(settings: BoostingSettings) -> tuple:
    """Return the settings that determine the initial score: the loss and the holdout split."""
    return settings.loss, settings.seed, settings.patience is None


def _best_constant(fitted: DataFrame, settings: BoostingSettings) -> float:
    (initial_score,) = fitted.agg(
        avg("demand") if settings.loss == "squared" else F.median("demand")
    ).first()
    if initial_score is None:
        raise ValueError("There are no rows to train on.")
    return initial_score


def _boost_with_early_stopping(
    df: DataFrame,
    thresholds: Thresholds,
    start: float,
    settings: BoostingSettings,
    eval_metric: str,
) -> Booster:
    """Boost from the initial score ``start``, with early stopping on ``eval_metric``, a field of ``RoundErrors``."""
    nodes = []
    history = []
    best_error = math.inf
    best_round = 1
    with closing(_iter_boosting_rounds(df, thresholds, start, settings)) as rounds:
        for tree_nodes, metrics in rounds:
            nodes += tree_nodes
            history.append(metrics)
            if (
                error := getattr(metrics, eval_metric)
            ) is not None and error < best_error:
                best_error, best_round = error, len(history)
            if (
                len(history) == settings.max_rounds
                or len(history) - best_round == settings.patience
            ):
                break
    nodes_df = materialize(
        create_report_df(df.sparkSession, nodes, NODE_SCHEMA).coalesce(1)
    )
    return Booster(nodes_df, list(thresholds), settings, history)


def _iter_boosting_rounds(
    df: DataFrame, thresholds: Thresholds, start: float, settings: BoostingSettings
) -> Iterator[tuple[list[Node], RoundErrors]]:
    """Yield each round's tree nodes and the error metrics after that round."""
    trees_per_step = max(
        1,
        min(
            settings.trees_per_step,
            settings.max_rounds,
            int(MAX_STEP_RATE / settings.learning_rate),
        ),
    )
    with TrainingMatrix(df, thresholds, start) as matrix:
        for completed_rounds in count(0, trees_per_step):
            structures, updates_per_tree = _fit_trees(
                matrix, settings, trees_per_step, settings.seed + completed_rounds
            )
            totals_per_tree = matrix.add_trees(
                structures, updates_per_tree, settings.loss
            )
            for boost_round, structure, updates, totals in zip(
                count(completed_rounds + 1),
                structures,
                updates_per_tree,
                totals_per_tree,
            ):
                leaf_values = {
                    leaf: start + value if boost_round == 1 else value
                    for leaf, value in zip(structure.leaves, updates)
                }
                row_counts = structure.node_totals(
                    dict(enumerate(totals.leaf_rows.tolist()))
                )
                yield _build_tree_nodes(
                    boost_round, structure, leaf_values, row_counts, thresholds
                ), _compute_round_errors(totals)


def _build_tree_nodes(
    boost_round: int,
    structure: Shape,
    leaf_values: dict,
    row_counts: dict,
    thresholds: Thresholds,
) -> list[Node]:
    """Build a tree's nodes, converting its splits from bin indices to raw feature thresholds."""
    feature_thresholds = list(thresholds.items())
    nodes = [
        Node(boost_round, leaf, None, None, value, row_counts[leaf])
        for leaf, value in leaf_values.items()
    ]
    for node_id, (feature_index, split_bin) in structure.splits.items():
        name, upper_bounds = feature_thresholds[feature_index]
        nodes.append(
            Node(
                boost_round,
                node_id,
                name,
                upper_bounds[int(split_bin)],
                None,
                row_counts[node_id],
            )
        )
    return nodes


def _fit_trees(
    matrix: TrainingMatrix, settings: BoostingSettings, num_trees: int, seed: int
) -> tuple[list[Shape], list[list[float]]]:
    """Fit the trees of one boosting step and return their structures and per-leaf score updates."""
    trees = grow_trees(
        matrix,
        num_trees,
        seed,
        loss=settings.loss,
        max_depth=settings.max_depth,
        max_leaves=settings.max_leaves,
        min_leaf_rows=settings.min_leaf_rows,
    )
    structures = [Shape.of(tree.splits) for tree in trees]
    learning_rate = settings.learning_rate
    if settings.loss == "absolute":
        return structures, [
            [learning_rate * median for median in medians]
            for medians in matrix.median_residuals(structures)
        ]
    return structures, [
        [
            learning_rate * (tree.sums[leaf] / GRADIENT_SCALE) / tree.rows[leaf]
            for leaf in structure.leaves
        ]
        for tree, structure in zip(trees, structures)
    ]


def _compute_round_errors(totals: TreeTotals) -> RoundErrors:
    """Compute the error metrics, rounded so that floating-point summation order does not affect them."""
    train_rmse = round(math.sqrt(totals.fitted_squares / totals.fitted_rows), 10)
    if not totals.held_rows:
        return RoundErrors(train_rmse, None, None)
    holdout_mae = totals.held_errors / totals.held_rows
    holdout_rmse = math.sqrt(totals.held_squares / totals.held_rows)
    return RoundErrors(
        train_rmse, round(float(holdout_mae), 10), round(holdout_rmse, 10)
    )
