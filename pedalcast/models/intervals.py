"""90% prediction intervals for the ride count of a station-hour."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, greatest, least, lit, log

from pedalcast.models.trees import matrix_literal
from pedalcast.operators.ordering import with_running_totals
from pedalcast.operators.panel import Panel
from pedalcast.operators.summaries import build_demand_histogram

TAIL_PERCENT = 5

# Quantiles are precomputed for forecasts in this range, in 2% steps. Above it, intervals scale proportionally.
MIN_FORECAST = 1e-3
MAX_FORECAST = 1e3
LEVEL_RATIO = 1.02


@dataclass(frozen=True)
class NegativeBinomialDispersion:
    """Models demand as negative binomial with the forecast m as its mean and variance ``m + dispersion * m * m``."""

    dispersion: float

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Self:
        """Estimate dispersion by the method of moments. ``scored_df`` must contain out-of-sample predictions."""
        excess_var = (
            "sum((pow(demand - prediction, 2) - prediction) / pow(1 + prediction, 2))"
        )
        (dispersion,) = scored_df.selectExpr(
            f"try_divide({excess_var}, sum(pow(prediction / (1 + prediction), 2)))"
        ).first()
        return cls(max(dispersion or 0.0, 0.0))

    def quantiles(self, mean: float) -> list[int]:
        """Return the smallest counts at which the CDF reaches ``TAIL_PERCENT`` and ``100 - TAIL_PERCENT`` percent."""
        alpha = max(self.dispersion, 1e-9)
        # Markov's inequality guarantees that the upper quantile lies within this range.
        counts = np.arange(math.ceil(100 * mean / TAIL_PERCENT))
        log_ratios = np.log(
            mean * (1 + alpha * counts) / ((1 + alpha * mean) * (counts + 1))
        )
        log_pmf = np.cumsum([-math.log1p(alpha * mean) / alpha, *log_ratios])
        return np.searchsorted(
            np.cumsum(np.exp(log_pmf)), [TAIL_PERCENT / 100, 1 - TAIL_PERCENT / 100]
        ).tolist()

    def with_ranges(self, scored_df: DataFrame) -> DataFrame:
        """Add the interval bounds ``lower_rides`` and ``upper_rides`` to a DataFrame with a ``prediction`` column."""
        max_step = math.ceil(math.log(MAX_FORECAST / MIN_FORECAST, LEVEL_RATIO))
        levels = [MIN_FORECAST * LEVEL_RATIO**step for step in range(max_step + 1)]
        step = F.round(
            log(LEVEL_RATIO, greatest(col("prediction") / MIN_FORECAST, lit(1.0)))
        )
        bounds = matrix_literal([self.quantiles(level) for level in levels])[
            least(step, lit(max_step)).cast("int")
        ]
        scale = greatest(col("prediction") / levels[-1], lit(1.0))
        return scored_df.withColumns(
            {
                "lower_rides": floor(bounds[0] * scale),
                "upper_rides": ceil(bounds[1] * scale),
            }
        )


def compute_baseline_intervals(panel: Panel) -> DataFrame:
    """Return (city, hour, baseline_lower, baseline_upper), the empirical 90% demand interval by hour of day."""
    histogram_df = build_demand_histogram(panel).filter("panel_rows > 0")
    cumulative_df = with_running_totals(
        histogram_df, ["city", "hour"], ["demand"], ["panel_rows"]
    )
    return cumulative_df.groupBy("city", "hour").agg(
        *(
            expr(
                f"min(if(100 * panel_rows_so_far >= {percent} * panel_rows_total, demand, NULL)) AS baseline_{bound}"
            )
            for bound, percent in (
                ("lower", TAIL_PERCENT),
                ("upper", 100 - TAIL_PERCENT),
            )
        )
    )


def evaluate_intervals(
    df: DataFrame, lower_col: str, upper_col: str
) -> tuple[float | None, float | None]:
    """Return the coverage and the mean interval score (width plus a penalty for demand outside the interval)."""
    miss_distance = f"greatest({lower_col} - demand, demand - {upper_col}, 0)"
    interval_score = (
        f"{upper_col} - {lower_col} + {100 / TAIL_PERCENT}D * {miss_distance}"
    )
    return tuple(
        df.selectExpr(
            f"avg(int({miss_distance} = 0))", f"avg({interval_score})"
        ).first()
    )
