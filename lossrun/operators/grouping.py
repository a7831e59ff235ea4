"""Single-pass aggregation at multiple grouping levels."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from lossrun.config import ALL
from lossrun.functions import ColumnOrName
from lossrun.functions.arithmetic import ratio
from lossrun.functions.logic import map_lookup
from lossrun.functions.text import caption
from lossrun.operators.frames import union_all

# A level is a grouping set: the columns to group by. The empty level is the grand total.
Levels = Sequence[Sequence[str]]


def rollup_levels(keys: Sequence[str]) -> Levels:
    """Return the rollup grouping sets, grand total first, so a level's index equals its depth."""
    return [tuple(keys[:depth]) for depth in range(len(keys) + 1)]


def cube_levels(keys: Sequence[str]) -> Levels:
    """Return the cube grouping sets: every subset of the keys."""
    return [
        level for size in range(len(keys) + 1) for level in combinations(keys, size)
    ]


def get_grouping_keys(levels: Levels) -> list[str]:
    """Return the distinct grouping columns across all levels, in order of first appearance."""
    return list(dict.fromkeys(key for level in levels for key in level))


def is_grouped_by(levels: Levels, keys: Iterable[str]) -> Column:
    """Return a condition matching rows whose ``level`` groups by at least one of ``keys``."""
    key_set = set(keys)
    level_indices = [
        index for index, level in enumerate(levels) if key_set.intersection(level)
    ]
    return col("level").isin(level_indices)


def aggregate_by_level(df: DataFrame, levels: Levels, *aggregates: Column) -> DataFrame:
    """Aggregate at all levels in one pass. ``level`` is each result row's index into ``levels``.

    Keys are converted to captions: null becomes the blank caption, and keys that a level doesn't
    group by get the subtotal caption, ``ALL``.
    """
    keys = get_grouping_keys(levels)
    levels_by_grouping_id: dict[int, list[int]] = {}
    for index, level in enumerate(levels):
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )
        levels_by_grouping_id.setdefault(grouping_id, []).append(index)

    if keys:
        grouping_sets = [
            list(levels[first_index])
            for first_index, *_ in levels_by_grouping_id.values()
        ]
        grouped = df.withColumns({key: caption(key) for key in keys}).groupingSets(
            grouping_sets, *keys
        )
        result_df = grouped.agg(F.grouping_id().alias("level"), *aggregates).fillna(
            ALL, keys
        )
    else:
        result_df = df.agg(lit(0).alias("level"), *aggregates)
    return result_df.withColumn(
        "level", explode(map_lookup(col("level"), levels_by_grouping_id, "array<int>"))
    )


def explode_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row once per level, with ``level`` and keys as in ``aggregate_by_level``.

    Use this when the exploded rows must be joined before they are aggregated.
    """
    keys = get_grouping_keys(levels)
    exploded_df = df.withColumns({key: caption(key) for key in keys}).withColumn(
        "level", explode(lit(list(range(len(levels)))))
    )
    return exploded_df.withColumns(captions_by_level(levels))


def captions_by_level(levels: Levels) -> dict[str, Column]:
    """Map each key to its value if the row's ``level`` groups by it, and to ``ALL`` otherwise."""
    keys = get_grouping_keys(levels)
    return {
        key: when(is_grouped_by(levels, [key]), col(key)).otherwise(ALL) for key in keys
    }


def with_placeholder_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, because grouping sets produce no grand total for empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])


def group_total(value: ColumnOrName, partition_by: Sequence[str] = ()) -> Column:
    """Return the sum of ``value`` over the window partition. Intended for pre-aggregated rows."""
    return F.sum(value).over(Window.partitionBy(*partition_by))


def share_of_total(value: ColumnOrName, partition_by: Sequence[str] = ()) -> Column:
    """Return ``value`` as a fraction of its group's total. Intended for pre-aggregated rows."""
    return ratio(value, group_total(value, partition_by))


def running_total(
    value: ColumnOrName,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> Column:
    """Return the cumulative sum through the current row. Intended for pre-aggregated rows."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
