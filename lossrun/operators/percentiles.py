"""Exact, interpolated percentiles for columns of any cardinality.

A percentile lies at position ``fraction * (n - 1)`` of the sorted values. Spark's built-in
``percentile`` holds all distinct values of a group in one task. This module instead builds a
histogram with logarithmic buckets, then reads only the buckets that contain a target position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, lit, log1p, signum, when

from lossrun.functions.logic import all_of, any_of
from lossrun.operators.grouping import group_total, running_total
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small

# Each bucket spans 0.4% of its value, so all monetary amounts fit in under 20,000 buckets.
BUCKETS_PER_LOG_UNIT = 256

Fractions = Mapping[str, float]


def exact_percentiles(
    df: DataFrame, group_columns: Sequence[str], value_column: str, fractions: Fractions
) -> DataFrame:
    """Return ``value_count`` and the named percentiles, as doubles, per group with non-null values."""
    bucketed = df.where(isnotnull(value_column)).select(
        *group_columns, value_column, bucket_index(value_column).alias("_bucket")
    )
    bucket_keys = [*group_columns, "_bucket"]
    percentile_buckets = find_percentile_buckets(
        bucketed.groupBy(*bucket_keys).count(), group_columns, fractions
    )
    aliased_keys = [col(key).alias(f"_wanted_{key}") for key in bucket_keys]
    bucket_lookup = broadcast_if_small(
        materialize(percentile_buckets.select(*aliased_keys, "value_count", "_before"))
    )
    join_condition = all_of(
        col(key).eqNullSafe(col(f"_wanted_{key}")) for key in bucket_keys
    )
    bucket_values = bucketed.join(bucket_lookup, join_condition).withColumn(
        "count", lit(1)
    )
    return compute_percentiles_from_buckets(
        bucket_values, group_columns, value_column, fractions
    )


def bucket_index(value_column: str) -> Column:
    """Return a value's logarithmic bucket index, which is non-decreasing in the value."""
    return floor(
        signum(value_column) * log1p(F.abs(value_column)) * BUCKETS_PER_LOG_UNIT
    )


def find_percentile_buckets(
    histogram: DataFrame, group_columns: Sequence[str], fractions: Fractions
) -> DataFrame:
    """Filter a histogram of ``count`` by group and ``_bucket`` to the buckets the percentiles need.

    Adds the group's ``value_count`` and ``_before``, the number of values in earlier buckets.
    """
    buckets = histogram.withColumns(
        {
            "value_count": group_total("count", group_columns),
            "_before": running_total("count", group_columns, ["_bucket"])
            - col("count"),
        }
    )
    positions = _percentile_positions(fractions).values()
    adjacent_indices = [
        round_fn(position) for position in positions for round_fn in (floor, ceil)
    ]
    return buckets.where(any_of(map(_contains_index, adjacent_indices))).drop("count")


def compute_percentiles_from_buckets(
    bucket_values: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    fractions: Fractions,
) -> DataFrame:
    """Compute percentiles from ``find_percentile_buckets`` joined to all their values and counts."""
    bucket_keys = [*group_columns, "_bucket"]
    grouped = bucket_values.groupBy(
        *bucket_keys, "value_count", "_before", value_column
    )
    value_counts = grouped.agg(F.sum("count").alias("count"))
    offset_in_bucket = running_total("count", bucket_keys, [value_column]) - col(
        "count"
    )
    with_offsets = value_counts.withColumn("_before", col("_before") + offset_in_bucket)
    return with_offsets.groupBy(*group_columns, "value_count").agg(
        *[
            _interpolate(col(value_column), position).alias(name)
            for name, position in _percentile_positions(fractions).items()
        ]
    )


def _percentile_positions(fractions: Fractions) -> dict[str, Column]:
    return {
        name: (col("value_count") - 1) * fraction
        for name, fraction in fractions.items()
    }


def _contains_index(index: Column) -> Column:
    """Return true if the sorted value at ``index`` is one of the row's ``count`` values."""
    return (index >= col("_before")) & (index < col("_before") + col("count"))


def _interpolate(value: Column, position: Column) -> Column:
    lower = F.max(when(_contains_index(floor(position)), value)).cast("double")
    upper = F.max(when(_contains_index(ceil(position)), value)).cast("double")
    return lower + (upper - lower) * (position - floor(position))
