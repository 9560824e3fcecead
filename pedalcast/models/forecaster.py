"""Demand forecasting model: gradient-boosted trees and their fitted feature state."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from pedalcast.models.boosting import (
    DEFAULT_SETTINGS,
    Booster,
    BoostingSettings,
    RoundErrors,
    fit_boosters,
)
from pedalcast.models.trees import matrix_literal, write_mllib_model
from pedalcast.operators.features import FeatureState
from pedalcast.operators.panel import Panel
from pedalcast.sources.store import TableStore


@dataclass(frozen=True)
class Forecaster:
    """Forecasts rides per station-hour.

    City and station IDs are not used as features, so the model can also score unseen cities and stations.
    Each forecast includes a ``baseline`` for comparison: the city's mean demand at that hour of day.
    """

    state: FeatureState
    booster: Booster

    @classmethod
    def train(
        cls,
        panel: Panel,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        *,
        beside: int = 0,
    ) -> Self:
        """Fit the feature state and the booster on ``panel``.

        ``beside`` is the number of other models being trained concurrently. It only affects training speed.
        """
        state = FeatureState.fit(panel)
        (booster,) = fit_boosters(
            state.panel_features(panel),
            [(state.feature_columns, settings)],
            beside=beside,
        )
        return cls(state, booster)

    def predict(self, df: DataFrame, *, in_blocks: bool = False) -> DataFrame:
        """Return the non-feature columns of each raw input row, plus ``baseline`` and ``prediction``.

        By default, rows are scored one at a time in the JVM. With ``in_blocks``, they are scored in batches by
        Python workers, which is faster for full tables.
        """
        return self.predict_features(self.state.transform(df), in_blocks=in_blocks)

    def predict_panel(self, panel: Panel) -> DataFrame:
        """Return the key columns, ``demand``, ``baseline`` and ``prediction`` for each panel row."""
        return self.predict_features(self.state.transform_panel(panel), in_blocks=True)

    def predict_features(
        self, features_df: DataFrame, *, in_blocks: bool = False
    ) -> DataFrame:
        """Score already transformed rows, replacing their feature columns with ``baseline`` and ``prediction``."""
        predict_fn = (
            self.booster.predict_in_blocks if in_blocks else self.booster.predict
        )
        scored_df = predict_fn(
            features_df.selectExpr("*", "city_hour_mean AS baseline")
        )
        return scored_df.drop(*self.state.feature_columns)

    def tree_table(self) -> DataFrame:
        """Return all tree nodes with readable feature names and the validation RMSE after each boosting round."""
        feature_name_map = map_from_arrays(
            lit(self.state.feature_columns), lit(self.state.feature_names)
        )
        val_rmse = matrix_literal(
            [[errors.held_rmse for errors in self.booster.history]]
        )[0][col("boost_round") - 1]
        return self.booster.nodes.withColumns(
            {"feature": feature_name_map[col("feature")], "held_rmse": val_rmse}
        )

    def save(self, path: str) -> None:
        """Save the trees, feature statistics and feature order in one commit, overwriting any previous version."""
        write_trees = partial(
            write_mllib_model,
            self.booster.nodes,
            self.booster.columns,
            self.booster.rounds,
        )
        with TableStore(self.state.cities.sparkSession, path).commit(
            keep_previous=False
        ) as commit:
            self.state.add_to(commit)
            commit.replace("nodes", self.booster.nodes)
            commit.notes["booster"] = {
                "trees": commit.add_files("trees", write_trees),
                "columns": self.booster.columns,
                "settings": asdict(self.booster.settings),
                "history": self.booster.history,
            }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model without reading any training data."""
        snapshot = TableStore(spark, path).snapshot()
        if "booster" not in snapshot.notes:
            raise FileNotFoundError(f"No model is saved in {path}. Train one first.")
        meta = snapshot.notes["booster"]
        gbt_model = GBTRegressionModel.load(f"{path}/{meta['trees']}")
        settings = BoostingSettings(**meta["settings"])
        history = [RoundErrors(*errors) for errors in meta["history"]]
        booster = Booster(
            snapshot.read("nodes"), meta["columns"], settings, history, gbt_model
        )
        return cls(FeatureState.from_snapshot(snapshot), booster)
