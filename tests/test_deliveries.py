"""Tests for CSV delivery validation, builds and the staged refresh, using synthetic defects."""

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lossrun.cli import main
from lossrun.operators.defects import RULE_DIMENSIONS
from lossrun.operators.injection import inject_defects, get_valid_claims_as_text
from lossrun.operators.star import Star
from lossrun.operators.vocabulary import load_vocabularies
from lossrun.plans.extract.build import BuildRejected, Gate, build_from_delivery
from lossrun.plans.extract.delivery import Delivery
from lossrun.plans.extract.validation import validate_delivery
from lossrun.plans.warehouse import refresh as refresh_module
from lossrun.plans.warehouse.refresh import STAGES, Refresh, StageNotReady
from lossrun.schemas import TABLE_SCHEMAS
from lossrun.sources.csv import BrokenFile
from lossrun.sources.outputs import Outputs
from tests.builders import collect_by_key, correction, raw_row
from tests.comparison import assert_same_rows

ROWS = [
    raw_row(1, channel=" Agency "),
    raw_row(2, settlement_date="2025-06-01"),
    raw_row(3, claim_id="C0001"),
    raw_row(4, claim_amount="-5"),
]
VALID_ENTRIES = [
    correction(20, 1, "channel", "Whitespace", "Agency"),
    correction(10, 3, "claim_id", "Duplicate Row", "<row removed>"),
]
UNMATCHED_ENTRY = correction(15, 99, "region", "Missing Region", "Fennmoor")


def write_delivery(folder: Path, rows, entries) -> Delivery:
    for name, records in (("claims_raw", rows), ("claim_corrections", entries)):
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, sorted(TABLE_SCHEMAS[name].names))
            writer.writeheader()
            writer.writerows(records)
    return Delivery(
        str(folder / "claims_raw.csv"), str(folder / "claim_corrections.csv")
    )


def read_csv_rows(folder: Path) -> list[dict]:
    texts = [path.read_text(encoding="utf-8") for path in folder.glob("*.csv")]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def read_json_rows(folder: Path) -> list[dict]:
    texts = [path.read_text(encoding="utf-8") for path in folder.glob("*.json")]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def read_verdict(output_dir: Path) -> str:
    return json.loads((output_dir / "verdict.json").read_text())["verdict"]


def test_validation_raises_on_missing_input_file(spark, empty_folder, tmp_path):
    delivery = Delivery(
        write_delivery(tmp_path, ROWS, []).extract, str(tmp_path / "absent.csv")
    )
    with pytest.raises(FileNotFoundError, match="corrections manifest"):
        validate_delivery(spark, delivery, empty_folder, str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("rows", "entries", "file"),
    [
        ([raw_row(1, supplier="two\nlines")], [], "claims_raw"),
        (ROWS, [{**UNMATCHED_ENTRY, "resolution": "two\nlines"}], "claim_corrections"),
    ],
)
def test_multiline_record_raises_when_line_breaks_are_disabled(
    spark, tmp_path, rows, entries, file
):
    delivery = write_delivery(tmp_path, rows, entries)
    assert [table.count() for table in delivery.read(spark)] == [
        len(rows),
        len(entries),
    ]
    with pytest.raises(BrokenFile, match=f"{file}.*line breaks"):
        replace(delivery, line_breaks=False).read(spark)


@pytest.mark.parametrize("row_id", [1, "", "x"])
def test_duplicate_missing_or_invalid_row_id_raises(spark, tmp_path, row_id):
    with pytest.raises(BrokenFile, match="raw_row_id"):
        write_delivery(tmp_path, [*ROWS, raw_row(9, raw_row_id=row_id)], []).read(spark)


def test_refresh_parses_input_files_once(spark, empty_folder, tmp_path):
    delivery = write_delivery(tmp_path, ROWS, VALID_ENTRIES)
    refresh = Refresh.open(spark, empty_folder, str(tmp_path / "out"), delivery)
    refresh.read_delivery()
    for path in delivery.paths:
        Path(path).write_text("")
    refresh.run_stage("validation")
    refresh.run_stage("build")
    assert refresh.ledger().collect() == [("2025-03", 4, 1, 0, 1, 2, 2, 200)]


def test_rerunning_validation_overwrites_issue_log_and_verdict(
    spark, empty_folder, tmp_path
):
    output_dir = tmp_path / "out"
    future_date_entry = correction(5, 2, "settlement_date", "Future Settlement Date")
    delivery = write_delivery(tmp_path, ROWS, [*VALID_ENTRIES, future_date_entry])

    entries = validate_delivery(
        spark, delivery, empty_folder, str(output_dir), as_of=date(2025, 5, 31)
    )
    assert collect_by_key(entries, "correction_id", "issue_id") == {
        5: "DQ-00001",
        10: "DQ-00002",
        20: "DQ-00003",
    }
    assert read_verdict(output_dir) == "PASS"

    entries = validate_delivery(
        spark, delivery, empty_folder, str(output_dir), as_of=date(2025, 6, 1)
    )
    logged = {
        row["issue_id"]: row["corrected_value"]
        for row in read_csv_rows(output_dir / "issue_log")
    }
    assert logged == {"DQ-00001": "<row removed>", "DQ-00002": "Agency"}
    assert (entries.count(), read_verdict(output_dir)) == (3, "FAIL")


def test_lenient_build_reports_quarantined_rows_and_unmatched_corrections(
    spark, empty_folder, tmp_path
):
    output_dir = tmp_path / "out"
    delivery = write_delivery(tmp_path, ROWS, [*VALID_ENTRIES, UNMATCHED_ENTRY])
    original_bytes = Path(delivery.extract).read_bytes()
    build_from_delivery(spark, delivery, empty_folder, str(output_dir))

    fact_rows = sorted(
        (row["claim_id"], row["settlement_date"])
        for row in read_csv_rows(output_dir / "fact_claims")
    )
    assert fact_rows == [("C0001", ""), ("C0002", "2025-06-01")]
    assert [row["failed_rules"] for row in read_csv_rows(output_dir / "held_back")] == [
        "invalid_amount"
    ]
    unmatched = spark.read.parquet(str(output_dir / "corrections_without_target"))
    assert collect_by_key(unmatched, "correction_id", "reason") == {15: "no_row"}
    assert (
        read_verdict(output_dir) == "FAIL"
        and Path(delivery.extract).read_bytes() == original_bytes
    )


@pytest.mark.parametrize(
    ("rows", "entries", "expected_claims", "is_written"),
    [
        (ROWS[:3], VALID_ENTRIES, 2, True),
        (ROWS[:3], VALID_ENTRIES, 3, False),
        (ROWS[:3], [*VALID_ENTRIES, UNMATCHED_ENTRY], None, False),
        (ROWS, VALID_ENTRIES, None, False),
    ],
    ids=["sound", "unexpected count", "missing target", "gate failure"],
)
def test_strict_build_writes_fact_table_only_if_quality_gate_passes(
    spark, empty_folder, tmp_path, rows, entries, expected_claims, is_written
):
    build_args = (
        spark,
        write_delivery(tmp_path, rows, entries),
        empty_folder,
        str(tmp_path / "out"),
    )
    gate = Gate(strict=True, expected_claims=expected_claims)
    if is_written:
        build_from_delivery(*build_args, gate=gate)
    else:
        with pytest.raises(BuildRejected):
            build_from_delivery(*build_args, gate=gate)
    assert (tmp_path / "out" / "fact_claims").exists() == is_written


def test_injected_defects_are_detected_and_corrected_in_csv_round_trip(
    spark, sample_folder, tmp_path
):
    star = Star.open(spark, sample_folder)
    valid_claims = get_valid_claims_as_text(star)
    injected = inject_defects(
        valid_claims, load_vocabularies(star.tables, RULE_DIMENSIONS)
    )
    landing = Outputs(spark, tmp_path / "landing")
    delivery = Delivery(
        landing.write_csv("extract", injected.corrupted),
        landing.write_csv("manifest", injected.manifest),
    )

    validate_delivery(spark, delivery, sample_folder, str(tmp_path / "validation"))
    assert read_verdict(tmp_path / "validation") == "PASS"
    gate = Gate(strict=True, expected_claims=injected.clean_claims)
    fact = build_from_delivery(
        spark, delivery, sample_folder, str(tmp_path / "build"), gate=gate
    )
    original = star.claims.join(valid_claims, "claim_id", "left_semi")
    assert_same_rows(fact.select(*original.columns).collect(), original.collect())


def test_interrupted_refresh_resumes_without_duplicating_rows(
    spark, empty_folder, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    delivery = write_delivery(tmp_path, ROWS, [*VALID_ENTRIES, UNMATCHED_ENTRY])
    refresh = Refresh.open(spark, empty_folder, str(output_dir), delivery)
    with pytest.raises(StageNotReady, match="validation"):
        refresh.run_stage("build")

    def publish_then_interrupt(star, outputs, publish=refresh_module.publish_star):
        publish(star, outputs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh_module, "publish_star", publish_then_interrupt)
        refresh.run()
    assert list(filter(refresh.is_complete, STAGES)) == ["validation", "build"]

    receipt = (output_dir / "build" / "receipt.json").read_text()
    ledger = Refresh.open(spark, empty_folder, str(output_dir), delivery).run()
    assert ledger.collect() == [("2025-03", 4, 1, 0, 1, 2, 2, 200)]
    assert (output_dir / "build" / "receipt.json").read_text() == receipt
    assert (refresh.star().claims.count(), refresh.star().issues.count()) == (2, 2)
    assert len(list((output_dir / "star").glob("versions/00000002-*/dim_*"))) == 10
    assert read_csv_rows(output_dir / "validation" / "missed_entries") == [
        {"correction_id": "15"}
    ]
    (metrics,) = read_json_rows(output_dir / "metrics" / "portfolio_metrics")
    assert (
        metrics["claims"],
        metrics["raw_rows"],
        len(metrics["capacity_scenarios"]),
    ) == (2, 4, 4)
    assert len(read_csv_rows(output_dir / "metrics" / "capacity_scenarios")) == 4
    assert all(
        finding["evidence"]
        for finding in read_json_rows(output_dir / "metrics" / "findings")
    )
    assert read_verdict(output_dir / "checks") == read_verdict(output_dir) == "FAIL"
    for name, dim_df in refresh.star().all_dimensions().items():
        keys = [
            row[dim_df.columns[0]]
            for row in read_csv_rows(output_dir / "star" / "csv" / name)
        ]
        assert sorted(keys) == sorted(str(member[0]) for member in dim_df.collect())
    path_args = ["--extract", delivery.extract, "--corrections", delivery.corrections]
    assert (
        main(
            ["refresh", "--tables", empty_folder, "--out", str(output_dir), *path_args]
        )
        == 1
    )

    new_refresh = Refresh.open(
        spark, empty_folder, str(output_dir), write_delivery(tmp_path, ROWS[:1], [])
    )
    assert not any(map(new_refresh.is_complete, STAGES))


def test_release_publishes_only_when_all_checks_pass(spark, empty_folder, tmp_path):
    output_dir = tmp_path / "out"
    valid_rows = [ROWS[0], *map(raw_row, range(10, 39))]
    for rows, exit_code in ((valid_rows, 0), ([*valid_rows, raw_row(40), ROWS[3]], 1)):
        delivery = write_delivery(tmp_path, rows, VALID_ENTRIES[:1])
        path_args = [
            "--extract",
            delivery.extract,
            "--corrections",
            delivery.corrections,
        ]
        assert (
            main(
                [
                    "release",
                    "--tables",
                    empty_folder,
                    "--out",
                    str(output_dir),
                    *path_args,
                ]
            )
            == exit_code
        )
        released = Star.open(spark, str(output_dir / "release"))
        assert (released.claims.count(), released.issues.count()) == (30, 1)
    report = json.loads((output_dir / "verdict.json").read_text())
    failed_checks = [
        check["check_name"] for check in report["checks"] if check["status"] == "FAIL"
    ]
    assert (report["checks_passed"], failed_checks) == (8, ["held_back_claims"])
