"""Exact row numbering and top-N queries that avoid single-partition sorts and skew from ties."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lossrun.functions import ColumnOrName, column
from lossrun.sources.scratch import materialize


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its total row count."""

    rows: DataFrame
    total: int


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str = "position"
) -> NumberedRows:
    """Add a global row number starting at 1. ``order_by`` must not produce ties.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned on the
    full sort key, so even a heavily skewed value spreads over many tasks, and each partition is
    offset by the row count of those before it. The sorted rows are materialized first: range bounds
    come from sampling, so recomputing them after counting could move rows between partitions.
    """
    helper_columns = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_slot")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, row_count, min_id in partition_stats:
        offsets[partition_id] = total + 1 - min_id
        total += row_count
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), "_range")
    return NumberedRows(
        sorted_df.withColumn(output_column, col("_slot") + offset).drop(
            *helper_columns
        ),
        total,
    )


def percent_rank(rows_before: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the fraction of the other rows that sort earlier, or 0 for a single row."""
    return column(rows_before) / greatest(column(total) - 1, lit(1))


def ceil_percent_of(total: int, percent: int) -> int:
    """Return ``percent`` of ``total``, rounded up. Floating point would round 7% of 100 up to 8."""
    return -(-total * percent // 100)


def first_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_column``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each map task emits at
    most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*order_by)
    )
    return df.withColumn(output_column, row_number).where(col(output_column) <= n)


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the rows ranked ``n`` or better in each group. Ties share a rank and are all kept.

    Tied rows are shuffled to one task. If there can be many, join to ``top_n_distinct_values`` instead.
    """
    rank = F.rank().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn(output_column, rank).where(col(output_column) <= n)


def top_n_distinct_values(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    n: int,
    output_column: str,
) -> DataFrame:
    """Return each group's distinct values ranked ``n`` or better, descending, with their rank."""
    top_rows = first_n_per_group(
        df.select(*group_columns, value_column),
        group_columns,
        [desc(value_column)],
        n,
        output_column,
    )
    return top_rows.groupBy(*group_columns, value_column).agg(
        F.min(output_column).alias(output_column)
    )
