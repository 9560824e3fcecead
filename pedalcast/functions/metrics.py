"""Forecast error metrics as aggregate expressions, so several forecasts can be evaluated in one pass at any grain."""

from pyspark.sql import Column
from pyspark.sql.functions import covar_pop, expr, greatest, lit, stddev_pop, try_divide


def clip_to_non_negative(forecast: Column) -> Column:
    """Clip a forecast at zero, since ride counts cannot be negative."""
    return greatest(forecast, lit(0.0))


def mae(forecast_col: str, actual_col: str = "demand") -> Column:
    return expr(f"avg(abs({forecast_col} - {actual_col}))")


def rmse(forecast_col: str, actual_col: str = "demand") -> Column:
    return expr(f"sqrt(avg(pow({forecast_col} - {actual_col}, 2)))")


def correlation(forecast_col: str, actual_col: str = "demand") -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``corr`` fails in ANSI mode)."""
    return try_divide(
        covar_pop(forecast_col, actual_col),
        stddev_pop(forecast_col) * stddev_pop(actual_col),
    )
