"""Check job results and written outputs against hand-computed values for four synthetic claims."""

import json
import math
from decimal import Decimal

import pytest

from lossrun import plans
from lossrun.plans.audit import release
from lossrun.schemas import DIMENSIONS
from tests.builders import (
    collect_by_key,
    claim,
    correction,
    message,
    raw_row,
    write_tables,
)

COLUMNS = {
    "policy_id": ["P", "P", "P", "Q"],
    "loss_date": ["2025-03-10", "2025-03-20", "2026-03-05", "2023-12-31"],
    "report_date": ["2025-03-12", "2025-03-20", "2026-03-05", "2025-03-25"],
    "assignment_date": ["2025-03-13", "2025-03-22", "2026-03-04", "2025-03-31"],
    "settlement_date": ["2025-04-21", None, None, None],
    "settlement_days": [40, None, None, None],
    "open_claim_age_days": [0, 529, 10, 524],
    "status_key": [2, 1, 6, 1],
    "product_key": [1, 1, 1, 7],
    "region_key": [1, 1, 1, 4],
    "claim_type_key": [1, 2, 2, 1],
    "channel_key": [1, 1, 1, 99],
    "risk_key": [1, 2, 3, 4],
    "claim_amount": [100, 300, 600, 1000],
    "paid_amount": [100, 0, 0, 0],
    "reserve_amount": [0, 300, 600, 1000],
    "total_incurred": [100, 300, 600, 1000],
    "fraud_risk_score": [10, 50, 70, 90],
    "synthetic_fraud_target_flag": [0, 1, 0, 1],
    "fraud_referral_flag": [0, 0, 1, 1],
    "sla_met_flag": [1, 0, 1, 0],
    "complaint_flag": [0, 1, 0, 0],
    "ingestion_batch": ["2025-03", "2025-03", "2026-03", "2026-03"],
}
TABLES = {
    "fact_claims": [
        claim(n + 1, **{k: v[n] for k, v in COLUMNS.items()}) for n in range(4)
    ],
    "quality_issues": [
        {"issue_id": f"I{n}", "claim_id": claim_id, "issue_type": "Whitespace"}
        for n, claim_id in enumerate(["C0001", "C0004", "C0004", "absent"])
    ],
    "claims_raw": [
        raw_row(1, region=""),
        raw_row(2, region=" kvt", region_key="2"),
        raw_row(3, claim_id="C0001"),
        raw_row(4, claim_amount="-5", supplier_key="8"),
    ],
    "claim_corrections": [
        correction(1, 1, "region", "Missing Region", "Fennmoor"),
        correction(2, 3, "claim_id", "Duplicate Row"),
        correction(3, 9, "region", "Missing Region"),
    ],
    "claim_feed": [
        message(1, "F1", "2025-03-10 08:00", claim_status="registered"),
        message(2, "F1", "2025-03-11 08:00", claim_status=" Registered"),
        message(3, "F1", "2025-03-11 09:00", claim_status="Closed"),
        message(4, "F1", "2025-03-11 09:00", claim_status=" "),
        message(
            5,
            "F1",
            "2025-03-12 09:00",
            claim_status="Awaiting docs",
            loss_date="2025-02-01",
        ),
        message(
            6,
            "F2",
            claim_type="theft",
            loss_date="2025-03-01",
            report_date="2025-03-03",
        ),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


def as_floats(rows) -> list[list]:
    return [
        [float(v) if isinstance(v, int | Decimal) else v for v in row] for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "output", "regions"),
    [
        (
            plans.correction_merge,
            "corrected_extract",
            {1: "Fennmoor", 2: " kvt", 4: "Aldermark"},
        ),
        (
            plans.restore_labels,
            "restored_extract",
            {1: "Aldermark", 2: "KirraVale-Tessock", 3: "Aldermark", 4: "Aldermark"},
        ),
        (
            plans.rule_based_repair,
            "rows/kept_as=usable",
            {1: "Aldermark", 2: "KirraVale-Tessock"},
        ),
        (plans.rule_based_repair, "rows/kept_as=duplicate", {3: "Aldermark"}),
        (plans.rule_based_repair, "rows/kept_as=quarantined", {4: "Aldermark"}),
    ],
)
def test_repair_job_writes_expected_rows(spark, folder, tmp_path, job, output, regions):
    job(spark, folder, str(tmp_path))
    assert (
        collect_by_key(
            spark.read.parquet(str(tmp_path / output)), "raw_row_id", "region"
        )
        == regions
    )


def test_feed_tables_are_written_and_overwritten_on_rerun(spark, folder, tmp_path):
    old_folder = write_tables(
        tmp_path / "old", claim_feed=[message(1, "F0", loss_date="2024-01-01")]
    )
    for source in (old_folder, folder):
        plans.feed_to_fact_build(spark, source, str(tmp_path))
        plans.claim_status_history(spark, source, str(tmp_path))
    months = collect_by_key(
        spark.read.parquet(str(tmp_path / "feed_claims")), "claim_id", "loss_month"
    )
    assert months == {"F1": "2025-02", "F2": "2025-03"}
    assert spark.read.parquet(str(tmp_path / "status_history")).count() == 4


def test_lossy_export_fails_reconciliation(spark, folder, tmp_path, monkeypatch):
    def lossy_export(tables, name, outputs):
        return outputs.write_csv(name, tables[name].where("claim_id != 'C0002'"))

    monkeypatch.setattr(release, "export_csv", lossy_export)
    plans.metric_reconciliation(spark, folder, str(tmp_path))
    report = json.loads((tmp_path / "verdict.json").read_text())
    assert report["verdict"] == "FAIL" and "claims" in report["unreconciled"]
    assert "high_risk_claims" not in report["unreconciled"]


def test_slicers_apply_to_all_report_pages(spark, folder, tmp_path):
    slicers = {"year_month": ["2026-03"], "product": ["Private Car"]}
    report_df = plans.report_refresh_all_pages(spark, folder, str(tmp_path), slicers)
    totals_df = (
        report_df.where("breakdown = 'total'").select("measure", "value").distinct()
    )
    expected = {
        "claims": 1,
        "total_incurred": 600,
        "incurred_prior_year": 400,
        "open_claims": 1,
    }
    assert (
        collect_by_key(
            totals_df.where(totals_df.measure.isin(*expected)), "measure", "value"
        )
        == expected
    )


def test_detects_one_orphan_per_foreign_key_with_large_supplier_dimension(
    spark, tmp_path
):
    suppliers = [
        {"supplier_key": key, "supplier": f"Yard {key}"} for key in range(20_000)
    ]
    claims = [
        claim(n, **{dimension.key: 20_000}) for n, dimension in enumerate(DIMENSIONS)
    ]
    claims += [claim(20, supplier_key=19_999), claim(21, supplier_key=None)]
    folder = write_tables(tmp_path, fact_claims=claims, dim_supplier=suppliers)
    assert plans.orphan_keys(spark, folder).count() == 10
    violations_df = plans.star_violations(spark, folder).where(
        "constraint_type = 'foreign_key'"
    )
    expected = {"home_region_key": 0, **{dimension.key: 1 for dimension in DIMENSIONS}}
    assert collect_by_key(violations_df, "column_name", "violations") == expected


def test_standardizes_labels_with_high_cardinality_dimension(spark, tmp_path):
    regions = [{"region_key": key, "region": f"Région {key}"} for key in range(20_000)]
    rows = [raw_row(1, region=" RÉGION 19999"), raw_row(2, region="région 20000")]
    folder = write_tables(tmp_path, claims_raw=rows, dim_region=regions)
    result_df = plans.standardize_labels(spark, folder)
    assert collect_by_key(result_df, "raw_row_id", "region") == {
        1: "Région 19999",
        2: "région 20000",
    }
