"""Range checks that reject physically impossible values for weather, station surroundings and the working-day flag."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pedalcast.schema import VALID_RANGES


def sql_double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision. Supports null and infinities."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def in_range_sql(col_name: str) -> str:
    """Build a SQL predicate that checks whether a numeric column is within its valid range."""
    low, high = VALID_RANGES[col_name]
    return (
        f"{col_name} >= {low}D"
        if math.isinf(high)
        else f"({col_name} >= {low}D AND {col_name} <= {high}D)"
    )


def valid_value_or_default(col_name: str, default: float | None = None) -> Column:
    """Return the value of a numeric column if it is non-null and in range, otherwise ``default``."""
    return expr(f"if({in_range_sql(col_name)}, {col_name}, {sql_double(default)})")
