"""A day-ahead model that uses lagged station demand, and therefore forecasts one day at a time."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, floor, lit

from pedalcast.functions.clock import HOURS_PER_DAY, hours_between, wall_clock
from pedalcast.models.boosting import (
    DEFAULT_SETTINGS,
    Booster,
    BoostingSettings,
    fit_boosters,
)
from pedalcast.operators.extra_features import (
    LAG_HOURS,
    cyclical_and_interaction_columns,
    with_lagged_counts,
)
from pedalcast.operators.features import FeatureState
from pedalcast.operators.panel import Panel
from pedalcast.runtime import materialize, new_scratch_folder, union_all, write_table
from pedalcast.schema import STATION_KEYS, STATION_HOUR_KEYS


@dataclass(frozen=True)
class DayAheadForecaster:
    """A forecaster that adds a cyclical hour, a temperature-rain interaction and two demand lags to the standard features."""

    state: FeatureState
    booster: Booster

    @classmethod
    def train(cls, panel: Panel, settings: BoostingSettings = DEFAULT_SETTINGS) -> Self:
        state = FeatureState.fit(panel)
        columns = [
            *state.feature_columns,
            *cyclical_and_interaction_columns(),
            *LAG_HOURS,
        ]
        features = state.panel_features(panel, cyclical_and_interaction_columns())
        (booster,) = fit_boosters(
            replace(features, demand=with_lagged_counts(panel.demand)),
            [(columns, settings)],
        )
        return cls(state, booster)

    def predict_panel(self, panel: Panel, history_df: DataFrame) -> DataFrame:
        """Score each panel row using actual lagged demand. ``history_df`` is the hourly demand before the panel."""
        return self._score(
            _build_features(
                self.state,
                panel,
                with_lagged_counts(history_df.unionByName(panel.demand)),
            )
        )

    def predict_recursively(
        self, panel: Panel, history_df: DataFrame, start: datetime
    ) -> DataFrame:
        """Score a panel that begins at ``start`` using only the earlier demand in ``history_df``.

        Days are scored in order, and a lag that falls on or after ``start`` uses the forecast for that
        hour. Each day is written once and read by at most two later days, so the query plans do not grow.
        """
        spark = history_df.sparkSession
        days_ahead = (
            floor(
                hours_between(wall_clock(start), col("hour_ts")) / HOURS_PER_DAY
            ).cast("int")
            + 1
        )
        features_df = _build_features(
            self.state, panel, union_all([with_lagged_counts(history_df), panel.demand])
        )
        features_df = features_df.withColumns(
            {
                "days_ahead": days_ahead,
                **{name: col(name).cast("double") for name in LAG_HOURS},
            }
        )
        features_df = materialize(features_df, partition_by="days_ahead")

        scratch_dir = new_scratch_folder(spark, "recursive-forecast")
        forecasts_by_day: dict[int, DataFrame] = {}
        for day in sorted(features_df.agg(collect_set("days_ahead")).first()[0]):
            day_df = features_df.filter(f"days_ahead = {day}")
            for lag_col, lag_hours in LAG_HOURS.items():
                source_day = day - lag_hours // HOURS_PER_DAY
                if source_day >= 1:
                    day_df = _with_forecast_as_lag(
                        day_df, lag_col, forecasts_by_day.get(source_day)
                    )
            forecasts_by_day[day] = write_table(
                self._score(day_df), f"{scratch_dir}/days_ahead={day}"
            )

        empty_df = self._score(features_df.filter("false")).withColumn(
            "days_ahead", days_ahead
        )
        return (
            spark.read.schema(empty_df.schema).parquet(scratch_dir)
            if forecasts_by_day
            else empty_df
        )

    def _score(self, features_df: DataFrame) -> DataFrame:
        scored_df = self.booster.predict_in_blocks(features_df)
        return scored_df.selectExpr(
            *STATION_HOUR_KEYS,
            "demand",
            *LAG_HOURS,
            "city_hour_mean AS baseline",
            "prediction",
        )


def _build_features(
    state: FeatureState, panel: Panel, lagged_counts_df: DataFrame
) -> DataFrame:
    return state.transform_panel(
        replace(panel, demand=lagged_counts_df), cyclical_and_interaction_columns()
    )


def _with_forecast_as_lag(
    df: DataFrame, lag_col: str, forecast_df: DataFrame | None
) -> DataFrame:
    """Replace ``lag_col`` with the prediction in ``forecast_df`` for the lagged hour, or 0 if there is none."""
    if forecast_df is None:
        return df.withColumn(lag_col, lit(0.0))
    shifted_hour_expr = f"hour_ts + INTERVAL {LAG_HOURS[lag_col]} HOURS AS hour_ts"
    lagged_df = forecast_df.selectExpr(
        *STATION_KEYS, shifted_hour_expr, f"prediction AS {lag_col}"
    )
    return (
        df.drop(lag_col)
        .join(lagged_df, STATION_HOUR_KEYS, "left")
        .fillna(0.0, [lag_col])
    )
