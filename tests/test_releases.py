"""Releases commit atomically, are queryable from new SQL sessions and accept incremental loads."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, isnull, rand

from lossrun import plans
from lossrun.cli import main
from lossrun.operators.star import Star
from lossrun.plans.warehouse import incremental, layout, publishing
from lossrun.plans.warehouse.publishing import publish_star
from lossrun.plans.warehouse.refresh import Refresh
from lossrun.plans.warehouse.sql_access import CATALOG_SCRIPT_NAME, create_sql_session
from lossrun.sources import files, sizing
from lossrun.sources.outputs import Outputs
from lossrun.sources.releases import Release, Releases
from tests.builders import (
    collect_by_key,
    claim,
    correction,
    raw_row,
    make_star,
    write_tables,
)
from tests.comparison import written_frames
from tests.physical_plans import plan_of, session_with
from tests.test_deliveries import read_csv_rows, read_json_rows

# A standalone Spark application that needs only the catalog script's path to run a query.
NEW_SESSION_SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
for statement in open(sys.argv[1], encoding="utf-8").read().split(";")[:-1]:
    spark.sql(statement)
print(*spark.sql(sys.argv[2]).first())
"""


def issue(number: int, claim_id: str) -> dict:
    return {
        "issue_id": f"DQ-{number:05d}",
        "claim_id": claim_id,
        "issue_type": "Whitespace",
    }


def make_star_of_size(spark, size: int) -> Star:
    """Build a star with ``size`` claims and issues, so row counts expose a mix of two releases."""
    claims = [claim(number, fraud_risk_score=number) for number in range(size)]
    return make_star(spark, claims, [issue(number, "C0000") for number in range(size)])


def distinct_row_counts(star: Star) -> set[int]:
    tables = [
        star.claims,
        star.issues,
        *map(star.ranking, ["risk_ranking", "review_queue"]),
    ]
    return {table.count() for table in tables}


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def snapshot_files(folder: Path) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_failed_write_leaves_previous_release_intact(spark, tmp_path, monkeypatch):
    outputs = Outputs(spark, tmp_path)
    initial_star = publish_star(make_star_of_size(spark, 2), outputs)
    files_before = snapshot_files(tmp_path)

    def write_with_task_failure(release, name, df, *args, write=Release.write):
        failing_df = df.where(isnull(assert_true(rand() < 0, "disk full")))
        write(release, name, failing_df if name == failing_table else df, *args)

    for failing_table in ("fact_claims", "risk_ranking", "dim_region"):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="disk full"
        ):
            patch.setattr(Release, "write", write_with_task_failure)
            publish_star(make_star_of_size(spark, 3), outputs)
        assert snapshot_files(tmp_path) == files_before

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "commit_note", interrupt)
        publish_star(make_star_of_size(spark, 3), outputs)
    assert distinct_row_counts(Star.open(spark, outputs.folder)) == {2}

    publish_star(make_star_of_size(spark, 3), outputs)
    assert (
        distinct_row_counts(Star.open(spark, outputs.folder)),
        distinct_row_counts(initial_star),
    ) == ({3}, {2})
    assert (
        create_sql_session(spark, outputs.folder)
        .table("vw_investigation_priority")
        .count()
        == 3 * 4
    )
    releases = Releases(spark, outputs.folder)
    assert [len(releases.unused_versions(keep)) for keep in (1, 2)] == [2, 1]

    assert main(["releases", "--tables", outputs.folder, "--restore", "1"]) == 0
    assert (
        releases.count(),
        distinct_row_counts(Star.open(spark, outputs.folder)),
    ) == (3, {2})


def test_first_commit_wins_between_concurrent_writers(spark, tmp_path):
    releases = Releases(spark, tmp_path)
    with pytest.raises(FileExistsError), releases.draft() as slow_draft:
        slow_draft.notes["writer"] = "slower"
        with releases.draft() as fast_draft:
            fast_draft.notes["writer"] = "quicker"
    assert (releases.count(), releases.current().notes) == (1, {"writer": "quicker"})


def test_new_application_queries_views_using_only_sql(spark, tmp_path):
    star = publish_star(
        make_star_of_size(spark, 10), Outputs(spark, tmp_path / "the insurer's star")
    )
    query = """SELECT
        (SELECT sum(claims) FROM vw_monthly_claims_performance),
        (SELECT max(team_name) FROM vw_handler_balanced_scorecard),
        (SELECT sum(selected_for_review) FROM vw_investigation_priority)"""
    script = local(star.release.outputs.path(CATALOG_SCRIPT_NAME))
    command = [sys.executable, "-c", NEW_SESSION_SCRIPT, script, query]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.stdout.split() == ["10", "Cedar", "6"], result.stderr


@pytest.fixture
def deliveries(tmp_path) -> list[str]:
    """Write two extracts for the same fact table and return their folders.

    The first moves a claim to another loss month, and the second updates that claim again.
    """
    existing_claims = [
        claim(1, loss_date="2024-01-05"),
        claim(2, loss_date="2024-06-05"),
        claim(4),
    ]
    base_tables = {
        "fact_claims": existing_claims,
        "quality_issues": [issue(7, "C0001")],
    }
    first_rows = [raw_row(2, total_incurred="150", channel=" Agency"), raw_row(3)]
    second_rows = [raw_row(2, total_incurred="900", region="")]
    extracts = [[*first_rows, raw_row(4, claim_amount="0")], second_rows]
    corrections = [
        correction(1, 2, "channel", "Whitespace", "Agency"),
        correction(1, 2, "region", "Missing Region", "Aldermark"),
    ]
    return [
        write_tables(
            tmp_path / f"load{n}",
            claims_raw=rows,
            claim_corrections=[entry],
            **base_tables,
        )
        for n, (rows, entry) in enumerate(zip(extracts, corrections))
    ]


def test_incremental_loads_resume_reuse_unchanged_partitions_and_are_idempotent(
    spark, deliveries, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    release_dir = str(tmp_path / "out" / "release")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_metrics", interrupt)
        plans.incremental_refresh(spark, deliveries[0], output_dir)
    initial_star = Star.open(spark, release_dir)
    assert (initial_star.claims.count(), initial_star.issues.count()) == (3, 1)

    with monkeypatch.context() as patch:
        patch.delattr(Refresh, "run_stage")
        report_df = plans.incremental_refresh(spark, deliveries[0], output_dir)
    count_columns = [
        f"{prefix}_claims"
        for prefix in ("opening", "new", "moved_in", "moved_out", "closing")
    ]
    assert collect_by_key(
        report_df, "loss_month", *count_columns, "closing_incurred", "closing_issues"
    ) == {
        "2024-01": (1, 0, 0, 0, 1, 100, 1),
        "2024-06": (1, 0, 0, 1, 0, 0, 0),
        "2025-03": (1, 1, 1, 0, 3, 350, 1),
    }
    (quarantine_dir,) = Path(output_dir).glob("loads/*/build/held_back")
    assert [row["claim_id"] for row in read_csv_rows(quarantine_dir)] == ["C0004"]

    assert main(["load", "--tables", deliveries[1], "--out", output_dir]) == 0
    files_before = snapshot_files(Path(release_dir))
    rerun_report_df = plans.incremental_refresh(spark, deliveries[0], output_dir)
    assert sorted(rerun_report_df.collect()) == sorted(report_df.collect())
    assert snapshot_files(Path(release_dir)) == files_before

    star = Star.open(spark, release_dir)
    expected_incurred = {"C0001": 100, "C0002": 900, "C0003": 100, "C0004": 100}
    for fact_df in (
        star.claims,
        create_sql_session(spark, release_dir).table("fact_claims"),
    ):
        assert (
            collect_by_key(fact_df, "claim_id", "total_incurred") == expected_incurred
        )
    assert set(collect_by_key(star.issues, "issue_id", "claim_id")) == {
        "DQ-00007",
        "DQ-00008",
        "DQ-00009",
    }
    assert collect_by_key(
        star.ranking("review_queue"), "queue_position", "claim_id"
    ).keys() == {1, 2, 3, 4}
    (metrics,) = read_json_rows(local(star.release.outputs.path("portfolio_metrics")))
    assert (metrics["total_incurred"], metrics["detected_issues"]) == (1200, 3)
    rewritten_partitions = local(star.release.path("fact_claims")).glob("loss_month=*")
    assert [folder.name for folder in rewritten_partitions] == ["loss_month=2025-03"]
    assert Releases(spark, release_dir).unused_versions(keep=1) == []

    diff_path = str(tmp_path / "changes")
    assert (
        main(
            [
                "diff",
                "--tables",
                release_dir,
                "--earlier-release",
                "2",
                "--save",
                diff_path,
            ]
        )
        == 0
    )
    expected_change = ("C0002", "total_incurred", "changed", "150.00", "900.00")
    assert spark.read.parquet(diff_path).collect() == [expected_change]


def test_fact_table_is_rebucketed_when_it_outgrows_its_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "CLAIMS_IN_ONE_BUCKET", 1)
    tables = dict(make_star(spark, [claim(99, loss_date="2024-01-05")]).tables)
    del tables["quality_issues"]
    previous_release = publishing.publish_release(
        Star(tables), Outputs(spark, tmp_path)
    )
    merged = incremental.upsert_into_release(
        previous_release, make_star_of_size(spark, 8), "large"
    )
    fact_table = merged.tables["fact_claims"]
    assert (
        fact_table.layout.buckets == merged.tables["risk_ranking"].layout.buckets == 3
    )
    assert fact_table.partitions == dict.fromkeys(
        ["2024-01", "2025-03"], merged.version
    )
    assert (
        merged.read("fact_claims").count(),
        merged.read("quality_issues").count(),
    ) == (9, 8)


@pytest.mark.parametrize(
    ("is_small", "join"), [(True, "Broadcast"), (False, "Shuffled")]
)
def test_upsert_uses_hash_join_instead_of_sort_merge_join(
    spark, tmp_path, monkeypatch, is_small, join
):
    monkeypatch.setattr(sizing, "is_small", lambda _: is_small)
    session = session_with(
        spark.newSession(), {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    initial_star = make_star(
        session, [claim(1, fraud_risk_score=90), claim(99, fraud_risk_score=90)]
    )
    previous_release = publishing.publish_release(
        initial_star, Outputs(session, tmp_path)
    )
    with written_frames() as written_dfs:
        merged = incremental.upsert_into_release(
            previous_release, make_star_of_size(session, 2), "next"
        )
    (plan,) = [plan for plan in map(plan_of, written_dfs) if "LeftAnti" in plan]
    assert f"{join}HashJoin LeftAnti" in plan and "SortMergeJoin" not in plan
    scores = collect_by_key(merged.read("fact_claims"), "claim_id", "fraud_risk_score")
    assert scores == {"C0000": 0, "C0001": 1, "C0099": 90}
