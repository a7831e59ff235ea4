"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution (Gustedt, 2003), so those counts are sampled first. Each
partition permutes its rows and assigns them to shards according to its row of the matrix, and each
shard permutes the rows it receives. There is no global sort, and rows are processed only by
built-in Spark functions.

All randomness comes from seeded hashes, so the result is independent of file layout and task retries.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lossrun.llm.hypergeometric import random_contingency_table
from lossrun.operators.frames import with_columns_no_pushdown
from lossrun.sources.scratch import materialize

ROWS_PER_PARTITION = 100_000
MIN_PARTITIONS = 1024


def shuffle_into_shards(
    rows: DataFrame,
    shards: int = 16,
    seed: int = 0,
    key: str = "doc_id",
    partitions: int | None = None,
) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot``, its zero-based position in that shard.

    Shard sizes differ by at most one row. Rows are first hash-partitioned on ``key`` into
    ``partitions``. Each shard is then permuted in subpartitions (lanes), so neither step gives a
    task more than about ``1 / partitions`` of the rows at once. By default, the number of
    partitions scales with the row count; see ``get_partition_count``.

    Text is never inspected or deduplicated. Rows with a null or duplicate key each get their own
    slot, with ties broken by a hash of their other columns. All columns pass through unless they
    share a name with an added column. Empty input gives empty output.
    """
    if partitions is None:
        partitions = get_partition_count(rows.count())
    if min(shards, partitions) < 1:
        raise ValueError("shards and partitions must be positive")
    lanes_per_shard = math.ceil(partitions / shards)

    def seeded_hash(salt: str, *columns: Column | str) -> Column:
        return xxhash64(lit(seed).cast("long"), lit(salt), *columns)

    partitioned = rows.select(
        pmod(seeded_hash("partition", key), lit(partitions)).alias("partition"),
        seeded_hash("local", key).alias("draw"),
        struct("*").alias("row"),
    )
    partition_sizes = materialize(partitioned.groupBy("partition").count())
    matrix = build_communication_matrix(partition_sizes, partitions, shards, seed)
    last_rank = F.sum("count").over(W.partitionBy("partition").orderBy("shard"))
    runs = matrix.withColumn("end", last_rank)
    lane = pmod(seeded_hash("lane", "partition", "rank"), lit(lanes_per_shard))

    # A row's destination depends only on its partition and rank, so sizing lanes needs no data scan.
    ranks = runs.withColumn("rank", explode(sequence(expr("end - count + 1"), "end")))
    lane_sizes = ranks.groupBy("shard", lane.alias("lane")).count()
    lane_offset = F.sum("count").over(W.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    lane_starts = lane_sizes.select("shard", "lane", lane_offset.alias("lane_start"))

    # Both joins use the partition keys of the adjacent window, so the rows need no extra shuffle.
    partition_window = W.partitionBy("partition").orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    ranked = partitioned.withColumn(
        "rank", row_number().over(partition_window).cast("long")
    )
    assigned = _assign_shards(ranked, runs, shards).withColumn("lane", lane)
    lane_sort_key = seeded_hash("arrival", "partition", "rank")
    lane_window = W.partitionBy("shard", "lane").orderBy(
        lane_sort_key, "partition", "rank"
    )
    slot = col("lane_start") + row_number().over(lane_window) - 1
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned.join(lane_starts.hint("shuffle_hash"), ["shard", "lane"]).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        slot.alias("slot"),
    )


def get_partition_count(count: int) -> int:
    """Return one partition per ``ROWS_PER_PARTITION`` rows, and at least ``MIN_PARTITIONS``.

    The result is independent of the number of shards.
    """
    return max(math.ceil(count / ROWS_PER_PARTITION), MIN_PARTITIONS)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def build_communication_matrix(
    partition_sizes: DataFrame, partitions: int, shards: int, seed: int
) -> DataFrame:
    """Sample the number of rows each partition sends to each ``shard``, omitting zero counts.

    ``partition_sizes`` must be materialized and have columns (partition, count). If the rows do not
    divide evenly, the first shards get one extra row each.
    """
    base_size, remainder = divmod(
        partition_sizes.agg(F.sum("count")).first()[0] or 0, shards
    )
    shard_size = (
        lit(base_size).cast("long") + (col("id") < remainder).cast("long")
    ).alias("count")
    targets = partition_sizes.sparkSession.range(shards).select(
        col("id").alias("target"), shard_size
    )
    sources = partition_sizes.withColumnRenamed("partition", "part")
    cells = random_contingency_table(sources, targets, (partitions, shards), seed)
    return cells.selectExpr("part AS partition", "int(target) AS shard", "count")


def _assign_shards(ranked: DataFrame, runs: DataFrame, shards: int) -> DataFrame:
    """Assign each row a shard by binary search for its rank in its partition's cumulative counts."""
    sorted_runs = sort_array(collect_list(struct("end", "shard"))).alias("runs")
    runs_by_partition = runs.groupBy("partition").agg(
        sorted_runs, lit(0).alias("passed")
    )
    joined = ranked.join(runs_by_partition.hint("shuffle_hash"), "partition")
    run_index = col("passed")
    for step in (1 << bit for bit in reversed(range((shards - 1).bit_length()))):
        is_past_run = get("runs", run_index + step - 1)["end"] < col("rank")
        joined = joined.withColumn(
            "passed", when(is_past_run, run_index + step).otherwise(run_index)
        )
    assigned = with_columns_no_pushdown(
        joined, {"shard": get("runs", run_index)["shard"]}
    )
    return assigned.select(*ranked.columns, "shard")
