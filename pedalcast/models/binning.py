"""Feature binning from exact quantiles of all training rows, so that split candidates do not depend on sampling."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from pedalcast.operators.extra_features import LAG_HOURS
from pedalcast.operators.medians import value_counts
from pedalcast.operators.ordering import with_running_totals
from pedalcast.schema import POI_COLUMNS, present
from pedalcast.shipping import ship_package

# Infinite POI features are valid, but MLlib rejects them. Trees only compare values, so any very large cap works.
MAX_FEATURE_VALUE = 1e300

Thresholds = Mapping[str, Sequence[float]]


def compute_bin_thresholds(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> Thresholds:
    """Return each column's ascending bin upper bounds, except the last. Low-cardinality columns get one bin per value."""
    return bin_thresholds_from_counts(
        value_counts(df, [], list(columns)), columns, max_bins
    )


def bin_thresholds_from_counts(
    counts_df: DataFrame, columns: Sequence[str], max_bins: int
) -> Thresholds:
    """Compute the same thresholds as ``compute_bin_thresholds`` from precomputed ``value_counts``."""
    counts_df = counts_df.withColumn("distinct", lit(1))
    quantile_expr = f"(2 * weight_so_far - weight) * {max_bins} div (2 * weight_total)"
    bins_df = (
        with_running_totals(counts_df, ["feature"], ["value"], ["weight", "distinct"])
        .groupBy(
            "feature",
            expr(
                f"if(distinct_total <= {max_bins}, distinct_so_far, {quantile_expr}) AS bin"
            ),
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    thresholds = {name: [] for name in columns}
    sorted_bins = sorted(bins_df.collect())
    for lower_bin, upper_bin in zip(sorted_bins, sorted_bins[1:]):
        if (
            lower_bin.feature == upper_bin.feature
            and lower_bin.high < MAX_FEATURE_VALUE
        ):
            midpoint = (lower_bin.high + min(upper_bin.low, MAX_FEATURE_VALUE)) / 2
            thresholds[lower_bin.feature].append(
                midpoint if midpoint < upper_bin.low else lower_bin.high
            )
    return thresholds


def feature_families(columns: Iterable[str]) -> dict[str, list[str]]:
    """Group features into families by grain (station, row or city-hour), keyed by the name of their bin column."""
    families = defaultdict(list)
    for name in columns:
        families[
            (
                "station_bins"
                if name in POI_COLUMNS
                else "row_bins" if name in LAG_HOURS else "city_hour_bins"
            )
        ].append(name)
    return dict(families)


def binned(
    df: DataFrame, passthrough_columns: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    """Return ``passthrough_columns`` plus a binary column per feature family in ``df``, with one byte per bin index."""
    feature_columns = present(list(thresholds), df.columns)
    if not feature_columns:
        return df.select(*passthrough_columns)
    ship_package(df.sparkSession)
    bin_fields = [
        StructField(family, BinaryType())
        for family in feature_families(feature_columns)
    ]
    schema = StructType([*df.select(*passthrough_columns).schema, *bin_fields])
    return df.select(*passthrough_columns, *feature_columns).mapInArrow(
        partial(binned_batches, thresholds), schema
    )


def binned_batches(
    thresholds: Thresholds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the columns of each unbinned feature family with a single packed bin column."""
    for batch in batches:
        for family, feature_names in feature_families(
            present(list(thresholds), batch.schema.names)
        ).items():
            bins = np.empty((len(batch), len(feature_names)), np.uint8)
            for i, name in enumerate(feature_names):
                bins[:, i] = np.searchsorted(thresholds[name], batch[name].to_numpy())
            packed_bins = pa.Array.from_buffers(
                pa.binary(len(feature_names)), len(batch), [None, pa.py_buffer(bins)]
            )
            batch = batch.drop_columns(feature_names).append_column(
                family, packed_bins.cast(pa.binary())
            )
        yield batch
