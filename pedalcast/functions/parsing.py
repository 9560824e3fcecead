"""Strict parsers for string columns in ride logs and forecast requests.

Spark's casts are too lenient for this data: ``12d`` casts to a double, which would merge station
``12D`` with station ``12``. Each parser validates its input against a regex first, returns null for
invalid input, and is independent of the session time zone and ANSI mode. Each also has a fast path
for the most common format, which takes a third of the time of the general case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    lit,
    substring,
    substring_index,
    transform,
    when,
    year,
)

from pedalcast.functions.clock import floor_to_hour
from pedalcast.schema import present

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The range of full years representable as nanosecond timestamps. Years outside it are treated as typos.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[ T]\d\d:[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]\d\d:\d\d)?)?"
)
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INFINITY_PATTERN = r"[+-]?(?i:inf(?:inity)?)"
_ONLY_ZEROS_LOOKAHEAD = r"(?=[+-]?[0.]++(?!\d))"
_MAX_19_DIGITS_LOOKAHEAD = r"(?=[+-]?[0.]*+(?:\.?\d){1,19}+[0.]*+(?!\d))"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z")


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return _matches(text, "")


def parse_number(text: Column) -> Column:
    """Parse decimal notation, scientific notation or infinity as a double."""
    numeric_text = when(text.rlike(r"^[-.\d]++\z"), text).when(
        _matches(text, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}"), trim_whitespace(text)
    )
    return numeric_text.try_cast("double")


def parse_hour(text: Column) -> Column:
    """Parse an ISO date or timestamp and truncate it to the hour, ignoring any time zone suffix."""
    is_valid = _matches(text, _TIMESTAMP_PATTERN) & trim_whitespace(text).between(
        str(FIRST_YEAR), str(LAST_YEAR + 1)
    )
    timestamp_text = when(
        text.rlike(r"^20\d\d-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\z"), text
    ).when(is_valid, trim_whitespace(text))
    return substring(timestamp_text, 1, len("YYYY-MM-DD HH")).try_cast("timestamp_ntz")


def normalise_station_id(text: Column) -> Column:
    """Trim an id and format whole numbers as integers, so ``7.0``, ``007`` and ``0.7e1`` all become ``7``.

    Other strings and numbers that overflow 64 bits are only trimmed. A 64-bit integer has at most 19
    significant digits, and ``decimal(38,19)`` represents every such number from 1 upwards exactly.
    """
    trimmed = trim_whitespace(text)
    as_decimal = trimmed.try_cast("decimal(38,19)")
    as_bigint = as_decimal.try_cast("bigint")
    is_integer = (
        _matches(text, _MAX_19_DIGITS_LOOKAHEAD + _DECIMAL_PATTERN)
        & F.abs(trimmed.try_cast("double")).between(1, 1e19)
        & (as_decimal == as_bigint.cast("decimal(38,19)"))
    )
    return (
        when(text.rlike(r"^[1-9]\d{0,17}+(?:\.0*+)?\z"), substring_index(text, ".", 1))
        .when(is_integer, as_bigint.cast("string"))
        .when(_matches(text, _ONLY_ZEROS_LOOKAHEAD + _DECIMAL_PATTERN), "0")
        .otherwise(trimmed)
    )


def parse_hour_column(df: DataFrame, col_name: str) -> Column:
    """Convert a string, date or timestamp column to ``timestamp_ntz`` truncated to the hour, or null if invalid."""
    if dict(df.dtypes)[col_name] == "string":
        return parse_hour(col(col_name))
    timestamp = col(col_name).cast("timestamp_ntz")
    return when(
        year(timestamp).between(FIRST_YEAR, LAST_YEAR), floor_to_hour(timestamp)
    )


def parse_numeric_columns(df: DataFrame, col_names: list[str]) -> DataFrame:
    """Convert the given columns to doubles, skipping any not in ``df``. Malformed values and NaN become null."""
    dtypes = dict(df.dtypes)
    col_names = present(col_names, df.columns)
    string_cols = [name for name in col_names if dtypes[name] == "string"]
    numeric_exprs = {
        name: expr(f"nanvl(double({name}), NULL)")
        for name in col_names
        if name not in string_cols
    }
    if string_cols:
        # Parse all columns in one transform; an expression per column would generate a method too large for the JIT.
        df = df.withColumn("_numbers", transform(array(*string_cols), parse_number))
        numeric_exprs |= {
            name: expr(f"_numbers[{index}]") for index, name in enumerate(string_cols)
        }
    return df.withColumns(numeric_exprs).drop("_numbers")
