"""Feature engineering for station-hour rows, shared by training and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from pedalcast.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY
from pedalcast.functions.parsing import parse_numeric_columns
from pedalcast.operators import encoding, statistics
from pedalcast.operators.demand import zero_fill
from pedalcast.operators.medians import medians, value_counts
from pedalcast.operators.panel import Panel
from pedalcast.runtime import run_concurrently, materialize, create_report_df
from pedalcast.schema import (
    AVERAGE_FEATURES,
    CITY_HOUR_KEYS,
    POI_COLUMNS,
    RANGE_CHECKED_COLUMNS,
    STATION_KEYS,
    TIME_FEATURES,
    WEATHER_COLUMNS,
    present,
)
from pedalcast.sources.store import Commit, Snapshot, TableStore


@dataclass(frozen=True)
class PanelFeatures:
    """Panel features at station and city-hour grain, before they are joined into the dense table.

    Attributes:
        stations: one row per station, with its active window and features.
        city_hours: one row per city-hour, with ``panel_rows`` and its features.
        demand: the panel's sparse demand counts.
    """

    stations: DataFrame
    city_hours: DataFrame
    demand: DataFrame

    def rows(self) -> DataFrame:
        return zero_fill(self.stations, self.demand, self.city_hours.drop("panel_rows"))


@dataclass(frozen=True)
class FeatureState:
    """Preprocessing state fitted on the training panel ahead of model training.

    Global statistics have a fixed size and are held on the driver. Per-city statistics stay in a DataFrame.

    Attributes:
        cities: one row per city, with the map columns ``hour_means``, ``weekday_means`` and ``poi_medians``.
        hour_means: global mean demand by hour of day; None for hours with no training rows.
        weekday_means: global mean demand by weekday; None for weekdays with no training rows.
        poi_medians: global medians used to impute point-of-interest (POI) values when a city has no median.
        range_medians: medians used to replace null and out-of-range values.
        holiday_labels: the one-hot encoded holiday labels, in feature order.
        attributes: the weather and POI columns present in the training data.
    """

    cities: DataFrame
    hour_means: Sequence[float | None]
    weekday_means: Sequence[float | None]
    poi_medians: Mapping[str, float]
    range_medians: Mapping[str, float]
    holiday_labels: Sequence[str]
    attributes: Sequence[str]

    @classmethod
    def fit(cls, panel: Panel, *, holidays: bool = True) -> Self:
        """Fit the state on ``panel``. Pass ``holidays=False`` if holiday indicators are not needed."""
        spark = panel.stations.sparkSession
        city_hours_df, imputation_df = run_concurrently(
            spark,
            lambda: panel.stored_city_hours,
            lambda: statistics.compute_imputation_medians(panel.stations),
        )
        stats_df, range_medians, labels = run_concurrently(
            spark,
            lambda: materialize(
                _collect_stats_by_scope(
                    statistics.compute_demand_averages(city_hours_df), imputation_df
                )
            ),
            lambda: statistics.collect_medians_by_feature(
                statistics.range_medians(panel.stations, city_hours_df)
            ),
            lambda: statistics.holiday_labels(city_hours_df) if holidays else (),
        )
        global_stats = (
            stats_df.filter("scope = 'all'")
            .select("hour_means", "weekday_means", "poi_medians")
            .first()
        )
        hour_means, weekday_means, poi_medians = global_stats or ({}, {}, {})
        return cls(
            cities=stats_df.filter("scope = 'city'").drop("scope"),
            hour_means=[hour_means.get(hour) for hour in range(HOURS_PER_DAY)],
            weekday_means=[
                weekday_means.get(weekday) for weekday in range(DAYS_PER_WEEK)
            ],
            poi_medians=poi_medians,
            range_medians=range_medians,
            holiday_labels=labels,
            attributes=present([*WEATHER_COLUMNS, *POI_COLUMNS], panel.attributes),
        )

    @property
    def holiday_columns(self) -> list[str]:
        return encoding.indicator_column_names(self.holiday_labels)

    @property
    def feature_columns(self) -> list[str]:
        """The model input columns produced by ``transform``, in order."""
        return [
            *TIME_FEATURES,
            *self.holiday_columns,
            *AVERAGE_FEATURES,
            *self.attributes,
        ]

    @property
    def feature_names(self) -> list[str]:
        """Display names for ``feature_columns``, with holiday indicators named by label instead of index."""
        return feature_names(self.holiday_labels, self.attributes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``feature_columns`` to ``df``, overwriting raw columns of the same name.

        Rows are transformed independently, none are dropped and features are never null, so ``df`` may be a stream.
        Only a time column is required. Missing weather and POI columns default to 0.
        """
        return self._encode(
            parse_numeric_columns(df, RANGE_CHECKED_COLUMNS), self.feature_columns
        )

    def transform_panel(
        self, panel: Panel, derived_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return the key, demand and feature columns of ``transform(panel.rows())``.

        Each feature depends on either the station or the city-hour, so it is computed once at that
        grain and then joined into the dense table. The same applies to ``derived_columns``, which
        are expressions over the city-hour features.
        """
        dense_df = self.panel_features(panel, derived_columns).rows()
        return dense_df.selectExpr(
            *panel.demand.columns, *self.feature_columns, *(derived_columns or {})
        )

    def panel_features(
        self, panel: Panel, derived_columns: Mapping[str, Column] | None = None
    ) -> PanelFeatures:
        """Compute the features of ``transform_panel`` without expanding them into the dense table."""
        city_hours_df = (
            self.city_hour_features(panel)
            .withColumns(dict(derived_columns or {}))
            .drop("total_demand")
        )
        return PanelFeatures(self.station_features(panel), city_hours_df, panel.demand)

    def station_features(self, panel: Panel) -> DataFrame:
        """Return each station in ``panel`` with its active window and imputed POI features."""
        features = present(POI_COLUMNS, self.attributes)
        imputed_df = encoding.repair_ranges(
            self._look_up_city(panel.stations, {}), self.range_medians
        )
        return encoding.align_features(imputed_df, features).selectExpr(
            *STATION_KEYS, "window_start", "window_end", *features
        )

    def city_hour_features(self, panel: Panel) -> DataFrame:
        """Return each city-hour in ``panel`` with ``panel_rows``, ``total_demand`` and all non-POI features."""
        features = [name for name in self.feature_columns if name not in POI_COLUMNS]
        encoded_df = self._encode(panel.stored_city_hours, features)
        return encoded_df.selectExpr(
            *CITY_HOUR_KEYS, "panel_rows", "total_demand", *features
        )

    def entries(self) -> DataFrame:
        """Return all fitted values and the feature order as (entry, city, item, value) rows."""
        global_entries = {
            "global_hour": dict(enumerate(self.hour_means)),
            "global_weekday": dict(enumerate(self.weekday_means)),
            "global_median": self.poi_medians,
            "range_median": self.range_medians,
            "feature": {
                name: position
                for position, name in enumerate(self.feature_names, start=1)
            },
        }
        global_rows = [
            (entry, "", str(item), float(value))
            for entry, values in global_entries.items()
            for item, value in values.items()
            if value is not None
        ]
        city_entries_df = self.cities.selectExpr(
            "city",
            """stack(3, 'city_hour', cast(hour_means AS map<string, double>),
                'city_weekday', cast(weekday_means AS map<string, double>), 'city_median', poi_medians
            ) AS (entry, items)""",
        ).selectExpr("entry", "city", "explode(items) AS (item, value)")
        schema = "entry string, city string, item string, value double"
        return city_entries_df.unionByName(
            create_report_df(self.cities.sparkSession, global_rows, schema)
        )

    def save(self, path: str) -> None:
        """Save the state to the directory ``path``, overwriting any previously saved state."""
        with TableStore(self.cities.sparkSession, path).commit(
            keep_previous=False
        ) as commit:
            self.add_to(commit)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_snapshot(TableStore(spark, path).snapshot())

    def add_to(self, commit: Commit) -> None:
        commit.replace("cities", self.cities)
        commit.notes["features"] = {
            f.name: getattr(self, f.name) for f in fields(self) if f.name != "cities"
        }

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> Self:
        if "features" not in snapshot.notes:
            raise FileNotFoundError(f"No fitted state is saved in {snapshot.folder}.")
        return cls(cities=snapshot.read("cities"), **snapshot.notes["features"])

    def _encode(self, df: DataFrame, features: list[str]) -> DataFrame:
        mean_exprs = {
            "city_hour_mean": encoding.mean_demand(
                "hour", "_hour_means", self.hour_means
            ),
            "city_weekday_mean": encoding.mean_demand(
                "weekday", "_weekday_means", self.weekday_means
            ),
        }
        return (
            encoding.with_default_columns(df)
            .transform(encoding.with_clock)
            .transform(self._look_up_city, mean_exprs)
            .transform(encoding.repair_ranges, self.range_medians)
            .transform(encoding.one_hot_holidays, self.holiday_labels)
            .transform(encoding.align_features, features)
        )

    def _look_up_city(self, df: DataFrame, mean_exprs: dict[str, Column]) -> DataFrame:
        """Impute null POI values and add the ``mean_exprs`` columns in a single join to the per-city statistics."""
        poi_columns = present(list(self.poi_medians), df.columns)
        lookup_df = self.cities.selectExpr(
            "city AS _city",
            "hour_means AS _hour_means",
            "weekday_means AS _weekday_means",
            *(
                f"try_element_at(poi_medians, '{name}') AS _{name}"
                for name in poi_columns
            ),
        )
        impute_exprs = {
            name: encoding.impute_with_median(name, f"_{name}", self.poi_medians[name])
            for name in poi_columns
        }
        joined_df = df.join(lookup_df, expr("string(city) = _city"), "left")
        return joined_df.withColumns(impute_exprs | mean_exprs).drop(*lookup_df.columns)


def build_features_without_fit(df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    """Clean and encode ``df`` using its own medians and holiday labels; return the result and the labels.

    Null POI values are filled with 0, medians include out-of-range values, and no demand averages are added.
    """
    numeric_df = parse_numeric_columns(
        encoding.with_default_columns(df), RANGE_CHECKED_COLUMNS
    ).fillna(0, present(POI_COLUMNS, df.columns))
    typed_df = materialize(encoding.with_clock(numeric_df))
    feature_medians, labels = run_concurrently(
        df.sparkSession,
        lambda: statistics.collect_medians_by_feature(
            medians(
                value_counts(
                    typed_df, [], present(RANGE_CHECKED_COLUMNS, typed_df.columns)
                ),
                [],
            )
        ),
        lambda: statistics.holiday_labels(typed_df),
    )
    encoded_df = encoding.one_hot_holidays(
        encoding.repair_ranges(typed_df, feature_medians), labels
    )
    return encoding.align_features(encoded_df, TIME_FEATURES), labels


def feature_names(labels: Sequence[str], attributes: Sequence[str]) -> list[str]:
    return [
        *TIME_FEATURES,
        *(f"holiday_{label}" for label in labels),
        *AVERAGE_FEATURES,
        *attributes,
    ]


def _collect_stats_by_scope(
    averages_df: DataFrame, imputation_df: DataFrame
) -> DataFrame:
    """Aggregate the per-city statistics (at most 40 values per city) and the global statistics into map columns."""
    means_df = averages_df.selectExpr(
        "if(startswith(kind, 'city'), 'city', 'all') AS scope",
        "city",
        "kind",
        "slot",
        "mean_demand",
    )

    def collect_map(key_col: str, value_col: str, condition: str, alias: str) -> Column:
        return expr(
            f"map_from_entries(collect_list(struct({key_col}, {value_col})) FILTER (WHERE {condition})) AS {alias}"
        )

    return (
        means_df.unionByName(imputation_df, allowMissingColumns=True)
        .groupBy("scope", "city")
        .agg(
            collect_map("slot", "mean_demand", "endswith(kind, 'hour')", "hour_means"),
            collect_map(
                "slot", "mean_demand", "endswith(kind, 'weekday')", "weekday_means"
            ),
            collect_map(
                "feature", "median_value", "feature IS NOT NULL", "poi_medians"
            ),
        )
    )
