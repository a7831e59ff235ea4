"""Read a table as a stream and run streaming queries until all available data is processed.

Every streaming job keeps its checkpoint alongside its outputs. When restarted with the same output
directory, it replays at most the in-flight micro-batch and then continues with new files.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lossrun.session import temporary_settings
from lossrun.sources import files
from lossrun.sources.outputs import Outputs
from lossrun.sources.scratch import discard_materialized, materialize
from lossrun.sources.tables import Tables

# Default files per micro-batch. More are read if their total size is below the byte limit.
FILES_PER_BATCH = 8
BYTES_PER_BATCH = 256 << 20

# Minimum number of micro-batches when grouping small files or splitting a single file.
_MIN_BATCHES = 3

# Maximum rows per part file when splitting a single file.
_ROWS_PER_PART = 1_000_000

# Use RocksDB to keep unbounded state on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The state partition count is fixed once checkpointed, so leave headroom for more cores.
_STATE_PARTITIONS_PER_CORE = 2
_STATE_PARTITIONS_ON_FEW_CORES = 16


def stream_table(
    tables: Tables, name: str, outputs: Outputs, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, ``files_per_batch`` files at a time.

    If ``files_per_batch`` is omitted, micro-batches are sized from the table's size in bytes.

    A directory is read in place, and files added later are picked up. A stream can't split a single
    file across micro-batches, so a single-file table is copied into part files on the first run.
    Later runs raise ``ValueError`` if the source file has changed.
    """
    df, path = tables[name], tables.path(name)
    if not files.is_folder(outputs.spark, path):
        source_metadata = {"stamp": files.stamp(outputs.spark, path)}
        if not outputs.is_complete("parts"):
            outputs.write_note("source", source_metadata)
            rows_per_part = ceil(
                df.count() / (_MIN_BATCHES * (files_per_batch or FILES_PER_BATCH))
            )
            outputs.write_table(
                "parts", df, rows_per_file=min(rows_per_part, _ROWS_PER_PART)
            )
        elif outputs.read_note("source") != source_metadata:
            raise ValueError(
                f"{path} has changed; deliver new rows as further files of a folder"
            )
        path = outputs.path("parts")
    reader = outputs.spark.readStream.schema(df.schema)
    return reader.options(
        **_batch_limit_options(outputs.spark, path, files_per_batch)
    ).parquet(path)


def _batch_limit_options(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> dict[str, int]:
    """Return the reader option that limits micro-batch size.

    Every micro-batch runs roughly the same tasks, each reporting to the driver, regardless of row
    count. Small files are grouped so that this overhead scales with data size, not file count.
    """
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": files_per_batch}
    total_bytes = files.size(spark, folder)
    avg_file_bytes = ceil(total_bytes / max(files.count(spark, folder), 1))
    # Files aren't split, so allow one more per batch or the remainder would need an extra batch.
    batch_bytes = min(total_bytes // _MIN_BATCHES + avg_file_bytes, BYTES_PER_BATCH)
    if batch_bytes > FILES_PER_BATCH * avg_file_bytes:
        return {"maxBytesPerTrigger": batch_bytes}
    return {"maxFilesPerTrigger": FILES_PER_BATCH}


def run_available_batches(
    stream: DataFrame,
    outputs: Outputs,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass each available micro-batch to ``handle_batch``, which must be idempotent, then stop.

    Any output ``mode`` other than append is treated as a stateful aggregation.
    """
    is_stateful = mode != "append"
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(
            _with_materialized_batch(handle_batch) if is_stateful else handle_batch
        )
        .option("checkpointLocation", outputs.path("checkpoint"))
        .trigger(availableNow=True)
    )
    partition_limit = (
        _limit_state_partitions(outputs.spark) if is_stateful else nullcontext()
    )
    with temporary_settings(outputs.spark, STATE_SETTINGS), partition_limit:
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _with_materialized_batch(
    handle_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``handle_batch`` so that it receives a materialized copy of each micro-batch.

    If it shared a query plan with the stateful operator, every task in its aggregations would
    report all state store metrics to the driver again.
    """

    def handle_materialized(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        try:
            handle_batch(materialized_df, batch_id)
        finally:
            discard_materialized(materialized_df)

    return handle_materialized


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Cap shuffle partitions, based on core count, for streams started in this context.

    The session setting is sized for full tables, whereas a micro-batch is only a few files. Each
    batch runs one task per state partition, and each task reports a metric per partition to the
    driver, so the reporting overhead grows quadratically with the partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        _STATE_PARTITIONS_PER_CORE * cores, _STATE_PARTITIONS_ON_FEW_CORES
    )
    spark.conf.set(conf_key, min(int(original_partitions), max_partitions))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)
