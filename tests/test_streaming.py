"""Streaming jobs match batch results after restarts, replayed batches and late-arriving files."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lossrun import streaming
from lossrun.sources import files
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables
from lossrun.streaming import runner
from tests import awkward_tables
from tests.builders import arrow_table, collect_by_key, message, write_tables
from tests.comparison import assert_meets_specification, written_frames
from tests.physical_plans import plan_of, session_with


def make_table_appender(folder, name: str):
    """Create table ``name`` as a directory and return a function that appends a Parquet file."""
    write_tables(folder, **{name: None})
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir()

    def add_file(rows):
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )

    return add_file


@pytest.mark.parametrize("job", streaming.__all__)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch, job
):
    table_name = "claims_raw" if job == "stream_quarantine" else "claim_feed"
    rows = awkward_tables.build_edge_case_tables(seed=11)[table_name]
    add_file = make_table_appender(tmp_path / "tables", table_name)
    job_args = (spark, str(tmp_path / "tables"), str(tmp_path / "out"), 1)

    def fail_after_second_batch(
        writer, process_batch, foreach_batch=DataStreamWriter.foreachBatch
    ):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the checkpoint")

        return foreach_batch(writer, process_then_fail)

    add_file(rows[0::3])
    add_file(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
        getattr(streaming, job)(*job_args)

    add_file(rows[2::3])
    assert_meets_specification(
        getattr(streaming, job)(*job_args), job, tmp_path / "tables"
    )


def test_claim_alerts_once_and_late_earlier_message_amends_alert(spark, tmp_path):
    add_file = make_table_appender(tmp_path / "tables", "claim_feed")
    for message_ids in ([5], [5, 8], [2]):
        add_file(
            [
                message(message_id, "F1", fraud_risk_score=90)
                for message_id in message_ids
            ]
        )
        alerts_df = streaming.stream_referral_alerts(
            spark, str(tmp_path / "tables"), str(tmp_path / "out")
        )
    assert collect_by_key(alerts_df, "claim_id", "message_id") == {"F1": 2}
    written_df = spark.read.parquet(str(tmp_path / "out" / "alerts"))
    assert collect_by_key(written_df, "message_id", "is_amendment") == {
        5: False,
        2: True,
    }
    assert any((tmp_path / "out" / "checkpoint" / "state").rglob("*.changelog"))


def stored_rows(folder) -> dict:
    """Return the row count of each Parquet file under ``folder``."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in folder.rglob("part-*.snappy.parquet")
    }


def files_added_by_small_batch(spark, folder, job: str, claim_count: int) -> set:
    """Run ``job`` on ``claim_count`` claims, update ten of them and return the new output paths."""
    add_file = make_table_appender(folder / "tables", "claim_feed")
    job_args = (spark, str(folder / "tables"), str(folder / "out"))
    add_file(
        [message(number, f"F{number}", handler_key=1) for number in range(claim_count)]
    )
    getattr(streaming, job)(*job_args)
    paths_before = set((folder / "out").rglob("*"))

    add_file([message(claim_count + n, f"F{n * 90}", handler_key=2) for n in range(10)])
    assert_meets_specification(
        getattr(streaming, job)(*job_args), job, folder / "tables"
    )
    return set((folder / "out").rglob("*")) - paths_before


@pytest.mark.parametrize("stored", [1_000, 10_000])
def test_small_batch_writes_only_changed_claims(spark, tmp_path, stored):
    new_paths = files_added_by_small_batch(
        spark, tmp_path, "stream_claim_upsert", stored
    )
    assert (
        sum(count for path, count in stored_rows(tmp_path).items() if path in new_paths)
        == 10
    )


def test_small_batch_writes_only_changed_exposure_and_claim_state(spark, tmp_path):
    new_paths = files_added_by_small_batch(
        spark, tmp_path, "stream_open_exposure", 2_000
    )
    for name, expected in (("exposure", 2), ("claims", 10)):
        row_counts = stored_rows(tmp_path / "out" / name)
        assert (
            sum(count for path, count in row_counts.items() if path in new_paths)
            == expected
        )


def test_exposure_avoids_python_udfs_and_reduces_hot_key_before_shuffle(
    spark, tmp_path
):
    add_file = make_table_appender(tmp_path, "claim_feed")
    add_file(
        [
            message(n, "busy" if n % 3 == 0 else f"F{n}", handler_key=n % 4)
            for n in range(900)
        ]
    )
    with written_frames() as written_dfs:
        result_df = streaming.stream_open_exposure(spark, str(tmp_path))
    assert_meets_specification(result_df, "stream_open_exposure", tmp_path)
    assert "row_number(), 1, Partial" in plan_of(written_dfs[0])
    assert not any(
        node in plan_of(df) for df in written_dfs for node in ("Python", "Pandas")
    )


def test_run_deletes_compacted_segments(spark, tmp_path):
    add_file = make_table_appender(tmp_path / "tables", "claim_feed")
    for number in range(6):
        add_file([message(number, "F1")])
    streaming.stream_claim_upsert(
        spark, str(tmp_path / "tables"), str(tmp_path / "out"), 1
    )
    assert len(list((tmp_path / "out" / "claims" / "listings").glob("*.json"))) == 6
    assert sum(stored_rows(tmp_path / "out" / "claims").values()) <= 2


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", claim_feed=[message(1, "F1")])
    for _ in range(2):
        assert (
            streaming.stream_claim_upsert(spark, folder, str(tmp_path / "out")).count()
            == 1
        )
    write_tables(tmp_path / "tables", claim_feed=[message(1, "F1"), message(2, "F2")])
    with pytest.raises(ValueError, match="has changed"):
        streaming.stream_claim_upsert(spark, folder, str(tmp_path / "out"))


@pytest.mark.parametrize("job", ["stream_daily_intake", "stream_referral_alerts"])
def test_resent_batch_is_deduplicated_without_python_udfs(
    spark, tmp_path, monkeypatch, job
):
    queries = []

    def start_and_record_query(writer, start=DataStreamWriter.start):
        queries.append(start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record_query)
    add_file = make_table_appender(tmp_path / "tables", "claim_feed")
    rows = [
        message(n, f"F{n % 7}", fraud_risk_score=90) for n in [*range(60), *[3] * 30]
    ]
    add_file(rows)
    add_file(rows)
    result_df = getattr(streaming, job)(
        spark, str(tmp_path / "tables"), str(tmp_path / "out"), 1
    )
    assert_meets_specification(result_df, job, tmp_path / "tables")
    (second_batch_dir,) = (tmp_path / "out").glob("*/batch=1")
    assert sum(stored_rows(second_batch_dir).values()) == 0
    plan = queries[0]._jsq.explainInternal(False)
    assert "partial_count" in plan and "Python" not in plan


def assert_state_partitions_scale_with_cores(spark, folder, job: str) -> None:
    expected_partitions = max(2 * spark.sparkContext.defaultParallelism, 16)
    conf_key = "spark.sql.shuffle.partitions"
    session = session_with(spark.newSession(), {conf_key: str(3 * expected_partitions)})
    add_file = make_table_appender(folder / "tables", "claim_feed")
    add_file([message(n, f"F{n % 7}", fraud_risk_score=90) for n in range(20)])
    result_df = getattr(streaming, job)(
        session, str(folder / "tables"), str(folder / "out")
    )
    assert_meets_specification(result_df, job, folder / "tables")
    assert (
        len(list((folder / "out" / "checkpoint" / "state").glob("0/[0-9]*")))
        == expected_partitions
    )
    assert session.conf.get(conf_key) == str(3 * expected_partitions)


def test_intake_state_partitions_scale_with_cores(spark, tmp_path):
    assert_state_partitions_scale_with_cores(spark, tmp_path, "stream_daily_intake")


def test_alert_state_partitions_scale_with_cores(spark, tmp_path):
    assert_state_partitions_scale_with_cores(spark, tmp_path, "stream_referral_alerts")


def write_one_message_per_file(folder, message_count: int) -> None:
    """Write a feed with one alert-triggering message per file, in descending message ID order."""
    add_file = make_table_appender(folder, "claim_feed")
    for number in reversed(range(message_count)):
        add_file([message(number, f"F{number % 7}", fraud_risk_score=90)])


@pytest.mark.parametrize("job", ["stream_daily_intake", "stream_referral_alerts"])
def test_small_files_are_grouped_into_few_batches(spark, tmp_path, job):
    write_one_message_per_file(tmp_path / "tables", 40)
    result_df = getattr(streaming, job)(
        spark, str(tmp_path / "tables"), str(tmp_path / "out")
    )
    assert_meets_specification(result_df, job, tmp_path / "tables")
    assert len(list((tmp_path / "out").glob("*/batch=*"))) == 3


@pytest.mark.parametrize(
    ("files_per_batch", "files_that_fit", "expected"),
    [(None, 11, [11, 11, 11, 7]), (None, 2, [8] * 5), (8, 11, [8] * 5)],
)
def test_batch_size_follows_byte_or_file_limit(
    spark, tmp_path, monkeypatch, files_per_batch, files_that_fit, expected
):
    write_one_message_per_file(tmp_path / "tables", 40)
    tables = Tables(spark, tmp_path / "tables")
    outputs = Outputs(spark, tmp_path / "out")
    file_bytes = files.size(spark, tables.path("claim_feed")) // 40
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", files_that_fit * file_bytes)
    feed_df = runner.stream_table(tables, "claim_feed", outputs, files_per_batch)
    batch_sizes = []
    runner.run_available_batches(
        feed_df, outputs, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == expected


def test_alert_aggregation_has_no_state_store_lineage_and_removes_temp_files(
    spark, tmp_path
):
    write_one_message_per_file(tmp_path / "tables", 3)
    with written_frames() as written_dfs:
        streaming.stream_referral_alerts(
            spark, str(tmp_path / "tables"), str(tmp_path / "out")
        )
    alerts_df = written_dfs[-1]
    assert (
        "StateStoreRDD" not in alerts_df._jdf.queryExecution().toRdd().toDebugString()
    )
    temp_files = alerts_df.inputFiles()
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
