"""Fallback auditing and feature drift checks that compare scoring data with training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from pedalcast.functions.parsing import parse_numeric_columns
from pedalcast.functions.ranges import in_range_sql
from pedalcast.operators.demand import window_hours
from pedalcast.operators.encoding import holiday_label, with_clock
from pedalcast.operators.features import FeatureState
from pedalcast.operators.medians import value_counts
from pedalcast.operators.ordering import with_running_totals
from pedalcast.operators.panel import Panel
from pedalcast.runtime import union_all
from pedalcast.schema import BASE_FEATURES, RANGE_CHECKED_COLUMNS, present

# Round values to this many decimals so that floating-point error from averaging is not reported as drift.
DRIFT_DECIMALS = 6


def audit_fallbacks(state: FeatureState, requests_df: DataFrame) -> DataFrame:
    """Report how often ``state.transform`` uses the input value or each fallback for ``requests_df``.

    Returns (feature, origin, target_rows, row_share). Requests are pre-aggregated by city before the lookup joins.
    """
    origins_df = _count_numeric_origins(state, requests_df).unionByName(
        _count_lookup_origins(state, requests_df)
    )
    counts_df = origins_df.groupBy("feature", "origin").agg(
        F.sum("count").alias("target_rows")
    )
    return counts_df.selectExpr(
        "*", "target_rows / sum(target_rows) OVER (PARTITION BY feature) AS row_share"
    )


def compute_feature_drift(
    state: FeatureState, panel: Panel, requests_df: DataFrame
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between ``panel`` and ``requests_df`` for each base feature.

    Also returns the training range and the number of requests outside it.
    """

    def count_feature_values(df: DataFrame, weight: str, count_col: str) -> DataFrame:
        return value_counts(
            df, [], present(BASE_FEATURES, df.columns), weight
        ).withColumnRenamed("weight", count_col)

    counts_df = union_all(
        [
            count_feature_values(
                state.station_features(panel).withColumn("panel_rows", window_hours()),
                "panel_rows",
                "train",
            ),
            count_feature_values(
                state.city_hour_features(panel), "panel_rows", "train"
            ),
            count_feature_values(state.transform(requests_df), "1", "scoring"),
        ]
    )
    histogram_df = counts_df.groupBy(
        "feature", F.round("value", DRIFT_DECIMALS).alias("step")
    ).agg(
        expr("coalesce(sum(train), 0) AS train"),
        expr("coalesce(sum(scoring), 0) AS scoring"),
        expr("min(value) FILTER (WHERE train > 0) AS lowest"),
        expr("max(value) FILTER (WHERE train > 0) AS highest"),
    )
    cdf_diff_expr = "abs(try_divide(train_so_far, train_total) - try_divide(scoring_so_far, scoring_total))"
    return (
        with_running_totals(histogram_df, ["feature"], ["step"], ["train", "scoring"])
        .groupBy("feature")
        .agg(
            expr(f"max({cdf_diff_expr}) AS ks_distance"),
            expr("min(lowest) AS train_min"),
            expr("max(highest) AS train_max"),
            expr(
                "sum(if(train = 0 AND train_so_far IN (0, train_total), scoring, 0)) AS outside_rows"
            ),
        )
    )


def _count_numeric_origins(state: FeatureState, requests_df: DataFrame) -> DataFrame:
    columns = present(RANGE_CHECKED_COLUMNS, requests_df.columns)
    range_checks = ", ".join(f"'{name}', {in_range_sql(name)}" for name in columns)
    validated_df = parse_numeric_columns(requests_df, columns).selectExpr(
        "city", f"stack({len(columns)}, {range_checks}) AS (feature, valid)"
    )
    counts_df = (
        validated_df.groupBy("city", "feature", "valid")
        .count()
        .join(state.cities, "city", "left")
    )
    is_missing = isnull("valid")
    city_median = expr("try_element_at(poi_medians, feature)")
    has_valid_global_median = col("feature").isin(
        [name for name, median in state.poi_medians.items() if median >= 0]
    )
    origin = (
        when(col("valid"), "kept")
        .when(is_missing & (city_median >= 0), "city_median")
        .when(
            is_missing & city_median.isNull() & has_valid_global_median, "global_median"
        )
        .otherwise("range_median")
    )
    return counts_df.select("feature", origin.alias("origin"), "count")


def _count_lookup_origins(state: FeatureState, requests_df: DataFrame) -> DataFrame:
    is_known_label = (
        holiday_label().isin(list(state.holiday_labels)).alias("known_label")
    )
    counts_df = (
        with_clock(requests_df)
        .groupBy("city", "hour", "weekday", is_known_label)
        .count()
    )
    origin_exprs = [expr("if(known_label, 'known', 'unseen') AS holiday_name")]
    for time_col, global_means in ("hour", state.hour_means), (
        "weekday",
        state.weekday_means,
    ):
        origin_exprs.append(
            when(expr(f"map_contains_key({time_col}_means, {time_col})"), "city_mean")
            .when(
                col(time_col).isin(
                    [i for i, mean in enumerate(global_means) if mean is not None]
                ),
                "global_mean",
            )
            .otherwise("zero")
            .alias(f"city_{time_col}_mean")
        )
    origins_df = counts_df.join(state.cities, "city", "left").select(
        "count", *origin_exprs
    )
    return origins_df.unpivot("count", None, "feature", "origin")
