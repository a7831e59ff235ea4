"""Intermediate tables and shuffle files are cleaned up once they are no longer needed."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from lossrun.session import run_concurrently
from lossrun.sources.scratch import discard_materialized, materialize, run_stage


def get_storage_folder(materialized_df) -> Path:
    return Path(urlparse(materialized_df.inputFiles()[0]).path).parent


def test_stage_keeps_only_its_result_and_preexisting_tables(spark):
    input_df = materialize(spark.range(5))
    scratch_dir = get_storage_folder(input_df).parent
    paths_before = set(scratch_dir.iterdir())

    def build():
        discard_materialized(materialize(input_df))
        nested_df = run_stage(spark, lambda: materialize(input_df))
        assert set(scratch_dir.iterdir()) - paths_before == {
            get_storage_folder(nested_df)
        }
        (concurrent_df,) = run_concurrently(spark, lambda: materialize(nested_df))
        return nested_df.union(concurrent_df)

    result_df = run_stage(spark, build)
    assert set(scratch_dir.iterdir()) == paths_before | {get_storage_folder(result_df)}
    assert (input_df.count(), result_df.count()) == (5, 10)


def test_failed_stage_cleans_up_intermediate_tables(spark):
    scratch_dir = get_storage_folder(materialize(spark.range(5))).parent
    paths_before = set(scratch_dir.iterdir())
    failing_expr = when(col("id") < 4, col("id")).otherwise(raise_error("stopped"))
    with pytest.raises(PySparkException, match="stopped"):
        run_stage(
            spark,
            lambda: materialize(spark.range(0, 5, 1, 1)).withColumn("id", failing_expr),
        )
    assert set(scratch_dir.iterdir()) == paths_before


def test_materialize_removes_shuffle_files_and_preserves_config(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    materialize(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 20
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before and spark.conf.getAll == conf_before
