"""Tests for corrections, defect rules and repairs on small inputs with synthetic defects."""

import pytest
from pyspark.sql.functions import col

from lossrun.operators.cleaning import screen_extract
from lossrun.operators.constraints import (
    count_violations,
    dimension_constraints,
    fact_constraints,
)
from lossrun.operators.corrections import apply_corrections
from lossrun.operators.defects import CellRule, build_cell_rules, detect_issues
from lossrun.operators.fingerprints import have_same_content
from lossrun.operators.injection import (
    DEFECT_PLAN,
    inject_defects,
    get_valid_claims_as_text,
)
from lossrun.operators.integrity import find_failed_checks, reconcile_financials
from lossrun.operators.labels import restore_labels, standardize_labels
from lossrun.operators.staging import normalize_text, stage_clean
from lossrun.operators.vocabulary import Vocabulary, load_vocabularies
from lossrun.schemas import HANDLER, REGION
from lossrun.sources import sizing
from lossrun.sources.tables import Tables
from tests.builders import (
    VOCABULARIES,
    collect_by_key,
    claim,
    correction,
    make_df,
    raw_row,
    make_star,
    write_tables,
)
from tests.physical_plans import (
    MAX_COMPILED_METHOD_BYTES,
    STATIC_SHUFFLE_JOINS,
    largest_method_bytes,
    session_with,
)


def test_apply_corrections_uses_latest_correction_and_is_idempotent(spark):
    extract = make_df(spark, "claims_raw", [raw_row(1), raw_row(2), raw_row(3)])
    entries = [
        correction(9, 1, "region", "Missing Region", "Fennmoor"),
        correction(4, 1, "region", "Missing Region", "Sörvane"),
        correction(5, 1, "channel", "Whitespace", "<blank>"),
        correction(6, 2, "claim_id", "Duplicate Row", "<row removed>"),
        correction(7, 99, "region", "Missing Region", "Fennmoor"),
        correction(8, 3, "Region", "Missing Region", "Fennmoor"),
    ]
    corrections = make_df(spark, "claim_corrections", entries)
    corrected = apply_corrections(extract, corrections)
    expected = {1: ("Fennmoor", ""), 3: ("Aldermark", "Agency")}
    assert collect_by_key(corrected, "raw_row_id", "region", "channel") == expected
    assert have_same_content(apply_corrections(corrected, corrections), corrected)


def test_quarantined_row_is_not_replaced_by_later_duplicate(spark):
    rows = [
        raw_row(1, claim_amount="0", region=" "),
        raw_row(2, claim_id="C0001"),
        raw_row(3),
    ]
    extract = make_df(spark, "claims_raw", rows)
    corrections = make_df(spark, "claim_corrections", [])
    screened = screen_extract(extract, corrections, VOCABULARIES["claim_type"])
    assert collect_by_key(screened, "raw_row_id", "disposition", "failed_rules") == {
        1: ("held_back", "invalid_amount;blank_region"),
        2: ("other_duplicate", ""),
        3: ("published", ""),
    }


def test_staging_can_skip_control_character_cleanup_and_incurred_check(spark):
    rows = [
        raw_row(1, total_incurred="-1", region=" a\x01 "),
        raw_row(2, claim_id="C0001", region=""),
    ]
    extract = make_df(spark, "claims_raw", rows)
    stripped = normalize_text(extract, strip_only=True)
    assert collect_by_key(stripped, "raw_row_id", "region") == {1: "a\x01", 2: ""}
    assert stage_clean(extract).first().raw_row_id == 2
    assert stage_clean(extract, check_incurred=False).first().raw_row_id == 1


def test_detect_issues_uses_first_matching_rule_and_supports_custom_rules(spark):
    rows = [
        raw_row(1, claim_type="fire"),
        raw_row(2, claim_type="Meteor"),
        raw_row(3, channel="  "),
        raw_row(4, claim_amount="0"),
        raw_row(5, claim_amount="TBC"),
        raw_row(6, policy_id="?"),
    ]
    custom_rule = CellRule(
        "Odd Policy", "policy_id", "Low", lambda cell: ~cell.startswith("P")
    )
    issues = detect_issues(
        make_df(spark, "claims_raw", rows),
        [*build_cell_rules(VOCABULARIES), custom_rule],
    )
    assert collect_by_key(issues, "raw_row_id", "issue_type") == {
        1: "Mixed Capitalization",
        2: "Invalid Claim Type",
        3: "Blank Channel",
        6: "Odd Policy",
    }


def test_standardize_labels_resolves_collisions_to_lowest_key(spark):
    regions = {"region": Vocabulary(REGION, {5: "FENNMOOR", 2: "Fennmoor"})}
    extract = make_df(
        spark, "claims_raw", [raw_row(1, region="FENNMOOR"), raw_row(2, region=" x ")]
    )
    standardized = standardize_labels(extract, regions)
    expected = {1: ("Fennmoor", 0), 2: (" x ", 1)}
    for result in (standardized, standardize_labels(standardized, regions)):
        assert (
            collect_by_key(result, "raw_row_id", "region", "unmatched_labels")
            == expected
        )


def test_only_invalid_labels_with_a_known_key_are_restored(spark):
    rows = [
        raw_row(1, region="", region_key="2.0"),
        raw_row(2, region="Fennmoor", region_key="2"),
        raw_row(3, region="Offshore", region_key="900"),
    ]
    restored = restore_labels(
        make_df(spark, "claims_raw", rows), {"region": VOCABULARIES["region"]}
    )
    expected = {1: "KirraVale-Tessock", 2: "Fennmoor", 3: "Offshore"}
    assert collect_by_key(restored, "raw_row_id", "region") == expected


def test_load_vocabularies_includes_all_dimension_members(awkward_star):
    assert load_vocabularies(awkward_star.tables, [REGION]) == {
        "region": VOCABULARIES["region"]
    }


def test_defect_injection_is_deterministic_per_seed_and_capped_by_claim_count(spark):
    claims = get_valid_claims_as_text(
        make_star(spark, [claim(number) for number in range(8)])
    )

    def collect_injected_defects(df, seed):
        manifest = inject_defects(df, VOCABULARIES, seed=seed).manifest
        return collect_by_key(manifest, "issue_type", "claim_id")

    baseline = collect_injected_defects(claims, seed=1)
    assert set(baseline) == set(list(DEFECT_PLAN)[:8])
    assert len(set(baseline.values())) == 8
    assert (
        collect_injected_defects(claims.repartition(3), seed=1)
        == baseline
        != collect_injected_defects(claims, seed=2)
    )


def test_undersized_sample_is_expanded_and_selects_same_claims(
    awkward_star, monkeypatch
):
    claims = get_valid_claims_as_text(awkward_star)
    expected = collect_by_key(
        inject_defects(claims, VOCABULARIES).manifest, "claim_id", "issue_type"
    )
    monkeypatch.setattr("lossrun.operators.injection.DRAW_MARGIN", 0.04)
    injected = inject_defects(claims, VOCABULARIES)
    assert collect_by_key(injected.manifest, "claim_id", "issue_type") == expected
    assert (
        len(collect_by_key(injected.corrupted, "raw_row_id", "claim_id"))
        == injected.clean_claims + 1
    )


def test_one_cent_difference_violates_constraint_but_passes_both_reconciliations(spark):
    claims = make_df(
        spark, "fact_claims", [claim(1, total_incurred="100.01", ingestion_batch="b")]
    )
    checks = count_violations(claims, fact_constraints()).where(
        "constraint_type = 'check'"
    )
    failed_checks = checks.where("violations > 0")
    assert collect_by_key(failed_checks, "column_name", "violations") == {
        "total_incurred": 1
    }
    assert find_failed_checks(claims).isEmpty()
    assert collect_by_key(
        reconcile_financials(claims), "ingestion_batch", "reconciled"
    ) == {"b": True}


def test_every_row_with_duplicate_key_or_label_counts_as_violation(spark):
    members = [(1, "A"), (1, "B"), (None, "B"), (2, None), (3, None)]
    rows = [
        {"handler_key": key, "handler": label, "team": "T"} for key, label in members
    ]
    report = count_violations(
        make_df(spark, "dim_handler", rows), dimension_constraints(HANDLER)
    )
    violations = collect_by_key(
        report.where(col("violations") > 0), "constraint_type", "violations"
    )
    assert violations == {"primary_key": 3, "unique": 2, "not_null": 2}


@pytest.mark.parametrize("broadcast_bytes", [0, sizing.BROADCAST_BYTES])
def test_screen_extract_stays_within_codegen_method_limit(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    columns = [
        "region",
        "channel",
        "claim_type",
        "claim_amount",
        "report_date",
        "settlement_date",
    ]
    entries = [correction(n, 1, name, "Whitespace") for n, name in enumerate(columns)]
    folder = write_tables(tmp_path, claims_raw=[raw_row(1)], claim_corrections=entries)
    tables = Tables(session_with(spark.newSession(), STATIC_SHUFFLE_JOINS), folder)
    extract = tables["claims_raw"]
    corrections = tables["claim_corrections"]
    screened = screen_extract(extract, corrections, VOCABULARIES["claim_type"])
    assert largest_method_bytes(screened) <= MAX_COMPILED_METHOD_BYTES
