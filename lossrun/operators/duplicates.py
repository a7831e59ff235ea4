"""Duplicate detection and deduplication for keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from lossrun.functions import ColumnOrName
from lossrun.functions.logic import flag
from lossrun.functions.text import null_to_empty
from lossrun.operators.ranking import first_n_per_group
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import is_small

# Number of most frequent keys to look up with a broadcast join. No remaining key can then account
# for more than 0.1% of the rows.
HOT_KEYS = 1_000


def keep_first(df: DataFrame, key: str, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order_by``."""
    return first_n_per_group(df, [key], order_by, 1, "_copy").drop("_copy")


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest change for each claim, breaking ties by the highest ``message_id``."""
    return keep_first(feed, "claim_id", [desc("changed_at"), desc("message_id")])


def find_duplicate_keys(
    df: DataFrame, key: str = "claim_id", row_id: str = "raw_row_id"
) -> DataFrame:
    """Return the string keys that occur more than once, with ``copies`` and ``first_row_id``.

    Null keys are treated as empty strings. The result is materialized so that its size is known
    when it is joined.
    """
    return materialize(
        df.groupBy(null_to_empty(key).alias(key))
        .agg(count("*").alias("copies"), F.min(row_id).alias("first_row_id"))
        .where(col("copies") > 1)
    )


def with_duplicate_stats(
    df: DataFrame,
    duplicate_keys_df: DataFrame | None = None,
    key: str = "claim_id",
    row_id: str = "raw_row_id",
) -> DataFrame:
    """Add ``copies``, the row count for each key, and ``first_row_id``, the key's lowest row id.

    ``duplicate_keys_df`` is a ``find_duplicate_keys`` result, computed from ``df`` by default.

    A window would send all rows for a key to one task, so duplicate keys are counted with partial
    aggregation instead. If the result is small it is broadcast, and ``df`` isn't shuffled.
    """
    duplicate_keys_df = (
        find_duplicate_keys(df, key, row_id)
        if duplicate_keys_df is None
        else duplicate_keys_df
    )
    stats = struct("copies", "first_row_id").alias("_repeat")
    stats_df = duplicate_keys_df.select(col(key).alias("_key"), stats)
    if is_small(duplicate_keys_df):
        joined_df = df.join(
            broadcast(stats_df), null_to_empty(key) == col("_key"), "left"
        )
    else:
        joined_df = _join_with_skew_handling(df, stats_df, key, row_id)
    return joined_df.select(
        *df.columns,
        coalesce("_repeat.copies", lit(1)).alias("copies"),
        coalesce("_repeat.first_row_id", row_id).alias("first_row_id"),
    )


def _join_with_skew_handling(
    df: DataFrame, stats_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Broadcast-join the hot keys, and spread their rows by row id in the shuffle join."""
    hot_keys_df = (
        stats_df.orderBy(desc("_repeat.copies"), "_key")
        .limit(HOT_KEYS)
        .toDF("_hot_key", "_hot")
    )
    join_key = when(isnull("_hot"), null_to_empty(key)).otherwise(
        col(row_id).cast("string")
    )
    return (
        df.join(broadcast(hot_keys_df), null_to_empty(key) == col("_hot_key"), "left")
        .join(stats_df, join_key == col("_key"), "left")
        .withColumn("_repeat", coalesce("_hot", "_repeat"))
    )


def with_later_duplicate_flag(df: DataFrame, among: Column | None = None) -> DataFrame:
    """Add ``is_later_copy``, true if an extract row with a lower id has the same ``claim_id``.

    ``among`` optionally restricts the comparison to rows matching a condition, which must never
    be null.
    """
    among = lit(True) if among is None else among
    counted_df = with_duplicate_stats(df, find_duplicate_keys(df.where(among)))
    is_later_duplicate = among & (col("raw_row_id") > col("first_row_id"))
    return counted_df.withColumn("is_later_copy", is_later_duplicate).drop(
        "copies", "first_row_id"
    )


def flag_duplicates(
    df: DataFrame, key: str = "claim_id", row_id: str = "raw_row_id"
) -> DataFrame:
    """Add ``duplicate_row_count`` and ``duplicate_flag`` to every row, without dropping any."""
    return with_duplicate_stats(df, key=key, row_id=row_id).select(
        *df.columns,
        col("copies").alias("duplicate_row_count"),
        flag(col("copies") > 1).alias("duplicate_flag"),
    )
