"""Exact distinct counts at multiple grouping levels, using mergeable bitmaps.

Values are hash-partitioned (``_lane``) and dictionary-encoded within each partition. A group's
values then become bits in a few bitmap pages, and a subtotal is the union of its groups' pages.
Pages stay within their partition, so after encoding only counts are shuffled, regardless of the
number of levels.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    dense_rank,
    explode,
    floor,
    lit,
    pmod,
    substring,
    xxhash64,
)

from lossrun.functions.logic import map_lookup
from lossrun.operators.grouping import (
    Levels,
    captions_by_level,
    get_grouping_keys,
    explode_levels,
)

# Spark's bitmaps have 32,768 bits. Smaller pages waste less space on low-cardinality groups.
PAGE_BITS = 2048

# Target number of exploded rows per partition. Each partition is one task, which sorts a copy of
# its rows for every level that is not a subset of another level.
COPIES_PER_LANE = 1_000_000


def count_distinct_by_level(
    rows: DataFrame,
    levels: Levels,
    value_column: str,
    name: str,
    expected_rows: int = 0,
) -> DataFrame:
    """Count distinct values of ``value_column`` at each level, into the output column ``name``.

    ``level`` and the key columns match ``aggregate_by_level``. All rows with the same value go to
    one task, so ``rows`` should be deduplicated to one row per value and finest-grained group.
    Nulls aren't counted, and groups without values are omitted. ``expected_rows`` is an estimate
    that keeps task size constant as the input grows; it never affects the counts.
    """
    keys = get_grouping_keys(levels)
    grouping_sets = [frozenset(level) for level in levels]
    finest_sets = [
        key_set
        for key_set in dict.fromkeys(grouping_sets)
        if not any(key_set < other for other in grouping_sets)
    ]
    levels_by_source: dict[int, list[int]] = {}
    for index, key_set in enumerate(grouping_sets):
        source_index = next(
            i for i, finer_set in enumerate(finest_sets) if key_set <= finer_set
        )
        levels_by_source.setdefault(source_index, []).append(index)

    num_partitions = _get_partition_count(
        rows.sparkSession, expected_rows * len(finest_sets)
    )
    index = (
        dense_rank()
        .over(Window.partitionBy("_lane").orderBy(value_column))
        .cast("long")
        - 1
    )
    encoded_df = (
        rows.dropna(subset=[value_column])
        .select(
            *keys,
            value_column,
            pmod(xxhash64(value_column), lit(num_partitions))
            .cast("int")
            .alias("_lane"),
        )
        .repartitionById(num_partitions, "_lane")
        .withColumn("_number", index)
        .withColumn("_page", floor(col("_number") / PAGE_BITS))
    )
    page_keys = ["_lane", "_page", "level", *keys]
    bitmap = substring(
        bitmap_construct_agg(col("_number") % PAGE_BITS), 1, PAGE_BITS // 8
    )
    pages_df = (
        explode_levels(encoded_df, [sorted(key_set) for key_set in finest_sets])
        .groupBy(*page_keys)
        .agg(bitmap.alias("_bits"))
        .withColumn(
            "level", explode(map_lookup(col("level"), levels_by_source, "array<int>"))
        )
        .withColumns(captions_by_level(levels))
    )
    page_counts_df = pages_df.groupBy(*page_keys).agg(
        bitmap_count(bitmap_or_agg("_bits")).alias(name)
    )
    return page_counts_df.groupBy("level", *keys).agg(F.sum(name).alias(name))


def _get_partition_count(spark: SparkSession, copies: int) -> int:
    """Return the number of partitions for an estimated ``copies`` exploded rows.

    Adaptive query execution would size tasks from the shuffled rows, before they are exploded.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if copies
        else shuffle_partitions
    )
    return max(min_partitions, math.ceil(copies / COPIES_PER_LANE))
