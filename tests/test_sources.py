"""Tests for file I/O, outputs and scratch storage. The malformed cell values are synthetic."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lossrun.plans.extract.delivery import read_inferred_csv
from lossrun.schemas import DATE, INT, MONEY, TEXT, schema_of
from lossrun.session import temporary_settings
from lossrun.sources import files, sizing
from lossrun.sources.csv import read_text_csv, read_typed_csv, write_csv
from lossrun.sources.outputs import Outputs
from lossrun.sources.scratch import discard_materialized, materialize, get_shared_folder
from lossrun.sources.tables import constant_table

EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        " a\t",
        "n/a",
        "null",
        "#x",
        "first",
        "Sörvane",
        "\x02",
        "x" * 100_000,
    ),
    *(
        "a,b",
        '"',
        '""',
        ' "a" ',
        'a"b',
        "\\",
        'a\\"',
        "a\nb",
        "\r",
        "a\r\nb",
        '"\n"',
        "\x00",
    ),
    'a\x00"b',
]


def test_multi_file_csv_round_trip_preserves_all_characters(spark, tmp_path):
    rows = [(cell, cell, cell) for cell in EDGE_CASE_CELLS]
    df = constant_table(spark, rows, schema_of(first=TEXT, middle=TEXT, last=TEXT))
    write_csv(df.repartition(3), str(tmp_path / "cells"))
    loaded_df = read_text_csv(spark, str(tmp_path / "cells"))
    assert sorted(map(tuple, loaded_df.collect())) == sorted(
        (cell or "",) * 3 for cell in EDGE_CASE_CELLS
    )


def test_typed_columns_are_matched_by_header_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        "\N{BYTE ORDER MARK}days,note,day\r\n39.0, a ,2025-01-05\r\nx,,\r\n".encode()
    )
    loaded_df = read_typed_csv(spark, str(path), schema_of(day=DATE, days=INT))
    assert loaded_df.collect() == [(39, " a ", date(2025, 1, 5)), (None, "", None)]
    with pytest.raises(ValueError, match="amount"):
        read_typed_csv(spark, str(path), schema_of(amount=MONEY))


def test_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("note,days\n" + "".join(f'" a,b",{days}\n' for days in range(500)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        loaded_df = read_typed_csv(
            spark, str(path), schema_of(days=INT), line_breaks=False
        )
        partition_ids = dict(loaded_df.select("days", spark_partition_id()).collect())
    assert (
        sorted(partition_ids) == list(range(500))
        and len(set(partition_ids.values())) > 1
    )


def test_mismatched_csv_header_fails_the_read(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_text_csv(spark, str(tmp_path)).collect()


def test_schema_is_inferred_and_overrides_take_precedence(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("count,rate,done,name,paid\n1,1,TRUE,1,5\n,2.5,false,x,6\n")
    loaded_df = read_inferred_csv(spark, str(path), {"paid": "decimal"})
    dtypes = [dtype for _, dtype in loaded_df.dtypes]
    assert dtypes == ["bigint", "double", "boolean", "string", "decimal(18,2)"]
    assert loaded_df.collect()[1] == (None, 2.5, False, "x", Decimal(6))


def test_output_cannot_overwrite_input(spark, tmp_path):
    source = tmp_path / "extract" / "claims.csv"
    source.parent.mkdir()
    source.write_text("a\n1\n")
    with pytest.raises(ValueError, match="overlaps"):
        Outputs(spark, tmp_path, [str(source)]).write_table("extract", spark.range(1))
    assert source.exists()


def test_only_previous_outputs_can_be_overwritten(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    for row_count in (3, 2):
        assert outputs.save_table("own", spark.range(row_count)).count() == row_count
    (tmp_path / "foreign").mkdir()
    with pytest.raises(FileExistsError):
        outputs.write_table("foreign", spark.range(1))
    with pytest.raises(ValueError, match="name of an output"):
        outputs.write_table("own/..", spark.range(1))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    folder = get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        folder in path for path in materialized_df.inputFiles()
    )


def test_only_materialized_tables_can_be_discarded(spark, awkward_star):
    materialized_df = materialize(
        spark.range(3).withColumn("part", col("id") % 2), ["part"]
    )
    paths = materialized_df.inputFiles()
    discard_materialized(materialized_df)
    assert paths and not any(files.exists(spark, path) for path in paths)
    with pytest.raises(KeyError):
        discard_materialized(awkward_star.claims)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work/lossrun"


def test_table_above_size_threshold_gets_no_broadcast_hint(awkward_star, monkeypatch):
    regions_df = awkward_star.tables["dim_region"]
    assert sizing.broadcast_if_small(regions_df) is not regions_df
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10)
    assert sizing.broadcast_if_small(regions_df) is regions_df
    assert (
        awkward_star.claims_with("region").where(col("region") == "Sörvane").count() > 0
    )
