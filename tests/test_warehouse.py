"""Tests for the data that warehouse jobs write to storage."""

import pytest

from lossrun import plans
from lossrun.operators.star import Star
from lossrun.plans.warehouse.upsert import open_fact_table
from lossrun.sources import files
from lossrun.sources.outputs import Outputs
from tests.builders import collect_by_key, claim, make_df, raw_row, write_tables
from tests.comparison import assert_meets_specification


def test_stale_rankings_are_ignored_after_fact_table_changes(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", fact_claims=[claim(1)])
    output_dir = str(tmp_path / "star")
    plans.star_schema_publish(spark, folder, output_dir)
    assert Star.open(spark, output_dir).ranking("review_queue").count() == 1
    new_claims_df = make_df(spark, "fact_claims", [claim(2), claim(3)])
    fact_path = Star.open(spark, output_dir).release.path("fact_claims")
    new_claims_df.write.parquet(f"{fact_path}/loss_month=2025-03", mode="append")
    assert Star.open(spark, output_dir).ranking("review_queue") is None


def test_publish_cannot_overwrite_source_tables(spark, tmp_path):
    folder = write_tables(tmp_path, fact_claims=[claim(1)])
    with pytest.raises(ValueError, match="overlaps"):
        plans.star_schema_publish(spark, folder, folder)
    assert Star.open(spark, folder).claims.count() == 1


def test_upsert_recovers_from_interruption_without_rewriting_existing_files(
    spark, tmp_path, monkeypatch
):
    existing_claims = [
        claim(1, loss_date="2024-01-05"),
        claim(2, loss_date="2024-06-05", handler_key=2),
    ]
    extract = [raw_row(2, handler_key=""), raw_row(3), raw_row(4, claim_amount="0")]
    filler_claims = [claim(number) for number in range(100, 3_000)]
    folder = write_tables(
        tmp_path / "tables",
        fact_claims=existing_claims + filler_claims,
        claims_raw=extract,
    )
    exclude_filler = "claim_id < 'C0100'"
    output_dir = str(tmp_path / "out")
    fact_table = open_fact_table(Outputs(spark, output_dir))

    def fail_on_second_commit(spark, path, content, commit=files.commit_note):
        if fact_table.version() == 1:
            raise InterruptedError
        commit(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "commit_note", fail_on_second_commit)
        plans.fact_upsert(spark, folder, output_dir)
    assert collect_by_key(
        fact_table.read().where(exclude_filler), "claim_id", "handler_key"
    ) == {"C0001": 1, "C0002": 2}
    (initial_segment,) = fact_table.segments()

    expected = {
        "C0001": ("kept", 1),
        "C0002": ("updated", None),
        "C0003": ("inserted", 1),
    }
    for _ in range(2):
        merged_df = plans.fact_upsert(spark, folder, output_dir)
        assert (
            collect_by_key(
                merged_df.where(exclude_filler),
                "claim_id",
                "merge_action",
                "handler_key",
            )
            == expected
        )
    assert (
        fact_table.segments()[0] == initial_segment
        and merged_df.count() == len(filler_claims) + 3
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert collect_by_key(quarantined_df, "raw_row_id", "failed_rules") == {
        4: "invalid_amount"
    }


def test_quarantine_and_merge_actions_are_tracked_per_extract(spark, tmp_path):
    existing_claims = [claim(1), claim(2)]
    output_dir = str(tmp_path / "out")
    first_extract = [raw_row(1), raw_row(3), raw_row(8, claim_amount="0")]
    second_extract = [raw_row(2), raw_row(4), raw_row(9, claim_amount="")]
    folders = [
        write_tables(tmp_path / name, fact_claims=existing_claims, claims_raw=rows)
        for name, rows in (("first", first_extract), ("second", second_extract))
    ]
    for folder in (*folders, folders[1]):
        merged_df = plans.fact_upsert(spark, folder, output_dir)
    expected_actions = {
        "C0001": "kept",
        "C0002": "updated",
        "C0003": "kept",
        "C0004": "inserted",
    }
    assert collect_by_key(merged_df, "claim_id", "merge_action") == expected_actions
    assert set(
        collect_by_key(
            spark.read.parquet(f"{output_dir}/quarantine"), "raw_row_id", "load"
        )
    ) == {8, 9}


def test_replaying_older_load_does_not_overwrite_newer_data(spark, tmp_path):
    first_load, second_load = (
        write_tables(tmp_path / key, claims_raw=[raw_row(1, handler_key=key)])
        for key in "23"
    )
    for folder in (first_load, second_load, first_load):
        merged_df = plans.fact_upsert(spark, folder, str(tmp_path / "out"))
    assert collect_by_key(merged_df, "claim_id", "handler_key") == {"C0001": 3}
    assert open_fact_table(Outputs(spark, tmp_path / "out")).version() == 3


def test_manifest_can_be_committed_only_once(spark, tmp_path):
    path = str(tmp_path / "00000001.json")
    files.commit_note(spark, path, {"writer": 1})
    with pytest.raises(FileExistsError):
        files.commit_note(spark, path, {"writer": 2})
    assert files.read_note(spark, path) == {"writer": 1}


def test_accepted_and_quarantined_rows_are_written_to_separate_partitions(
    spark, tmp_path
):
    rows = [
        raw_row(1),
        *[
            raw_row(n, claim_amount=amount)
            for n, amount in enumerate(["", "abc", "0"], 2)
        ],
    ]
    plans.quarantine_split(
        spark, write_tables(tmp_path, claims_raw=rows), str(tmp_path / "out")
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/rows/validation_outcome={outcome}")
        for outcome in ("ACCEPT", "QUARANTINE")
    )
    assert collect_by_key(accepted_df, "raw_row_id", "supplier") == {1: "Towing 1"}
    assert collect_by_key(quarantined_df, "raw_row_id", "amount_rule") == dict.fromkeys(
        [2, 3, 4], "FAIL"
    )
