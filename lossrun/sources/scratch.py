"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lossrun.session import temporary_settings
from lossrun.sources import files

log = logging.getLogger(__name__)

# Without this setting, Spark keeps a query's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_stage_paths: ContextVar[set[str]] = ContextVar("stage_paths")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder accessible to all executors.

    A checkpoint directory is required, except in local mode, which falls back to a temp folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossrun-"))
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/lossrun"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path for one run of ``job``."""
    folder = f"{get_shared_folder(spark)}/runs/{job}-{uuid4().hex}"
    log.info("The outputs of %s go to %s", job, folder)
    return folder


@cache
def _intermediates_folder(spark: SparkSession) -> str:
    return files.make_session_folder(spark, f"{get_shared_folder(spark)}/intermediates")


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    The table survives executor loss, supports column pruning, and gives Spark accurate size
    statistics for join planning. Upstream shuffle files are cleaned up immediately. The table is
    deleted by ``discard_materialized``, when the enclosing ``run_stage`` ends, or otherwise when
    the application exits.
    """
    spark = df.sparkSession
    path = f"{_intermediates_folder(spark)}/{uuid4().hex}"
    _stage_paths.get(set()).add(path)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=compression
        )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results. They must not be read afterwards."""
    for df in dfs:
        files.remove_temp_folder(df.sparkSession, _materialized_paths.pop(df))


def run_stage(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created.

    Cleanup also runs on failure and does not affect tables created before the stage. Stages can be
    nested, in which case the inner result is retained until the outer stage ends.
    """
    created_paths: set[str] = set()
    outer_paths = _stage_paths.get(set())
    token = _stage_paths.set(created_paths)
    try:
        result = materialize(build())
        created_paths.remove(_materialized_paths[result])
        outer_paths.add(_materialized_paths[result])
        return result
    finally:
        _stage_paths.reset(token)
        for path in created_paths:
            files.remove_temp_folder(spark, path)
