"""Boundary and edge-case tests for the enrichment business rules."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from lossrun.operators import enrichment
from lossrun.operators.lifecycle import with_lifecycle
from tests.builders import VOCABULARIES, collect_by_key, make_df, message


def collect_derived_values(spark, transform, cases: list[dict], *columns: str) -> list:
    feed = make_df(
        spark,
        "claim_feed",
        [message(n, f"F{n:02d}", **case) for n, case in enumerate(cases)],
    )
    return [
        value
        for _, value in sorted(
            collect_by_key(transform(feed), "claim_id", *columns).items()
        )
    ]


def test_severity_band_upper_bounds_are_inclusive(spark):
    cases = [
        {"claim_amount": amount}
        for amount in (25_000, 100_000, 250_000, "250000.01", -1, None)
    ]
    bands = collect_derived_values(
        spark, enrichment.with_severity_band, cases, "severity_band"
    )
    assert bands == ["Low", "Moderate", "High", "Large Loss", "Low", None]


def test_risk_triage_at_each_threshold(spark):
    cases = [{"fraud_risk_score": score} for score in (30, 55, 70, 75, 85, None)]
    cases.append({"fraud_risk_score": 58, "claim_amount": 250_000})
    columns = ("risk_band", "review_priority", "fraud_referral_flag")
    assert collect_derived_values(
        spark, enrichment.with_risk_triage, cases, *columns
    ) == [
        ("Low", "Routine", 0),
        ("Moderate", "Routine", 0),
        ("High", "Monitor", 1),
        ("High", "Priority", 1),
        ("Critical", "Priority", 1),
        (None, None, 0),
        ("High", "Monitor", 1),
    ]


def test_prior_claims_count_is_ordered_by_loss_date_and_capped(spark):
    cases = [{"policy_id": "P", "loss_date": date(2025, 9 - n, 1)} for n in range(9)]
    cases += [{"policy_id": None}, {"policy_id": None}]
    counts = collect_derived_values(
        spark, enrichment.with_prior_claims, cases, "prior_claims_count"
    )
    assert counts == [6, 6, 6, 5, 4, 3, 2, 1, 0, 0, 0]


def test_rejected_and_recent_open_claims_meet_sla(spark):
    def add_sla(feed):
        return enrichment.with_sla(
            enrichment.with_complexity(with_lifecycle(feed, date(2025, 3, 31)))
        )

    cases = [
        {"claim_status": " rejected", "report_date": "2020-01-01"},
        {"claim_status": "Registered", "report_date": "2025-02-24"},
        {"claim_status": None, "report_date": "2025-02-23"},
        {"claim_status": "Registered", "report_date": "2025-06-01"},
        {"claim_status": "Registered"},
    ]
    outcomes = collect_derived_values(
        spark, add_sla, cases, "observed_days", "sla_met_flag"
    )
    assert outcomes == [(0, 1), (35, 1), (36, 0), (0, 1), (None, 0)]


def test_reserve_rounds_half_up_to_nearest_cent(spark):
    def add_reserve(feed):
        return enrichment.with_reserve(enrichment.with_complexity(feed))

    cases = [
        {"claim_amount": 200, "approved_amount": "100.25"},
        {"claim_amount": 200, "approved_amount": 100, "paid_amount": 100},
        {"claim_amount": 250_000, "approved_amount": 100_000, "claim_type": "FIRE"},
        {"claim_amount": 200, "paid_amount": 50, "claim_status": "Closed"},
    ]
    amounts = collect_derived_values(
        spark, add_reserve, cases, "reserve_amount", "total_incurred"
    )
    assert amounts == [(Decimal("102.26"),) * 2, (24, 124), (108_000, 108_000), (0, 50)]


def test_noise_affects_risk_score_but_not_propensity(spark):
    def add_risk_score(feed):
        claims = with_lifecycle(enrichment.with_prior_claims(feed))
        return enrichment.with_risk_score(claims, noise=col("message_id") * 1.75)

    propensity = pytest.approx(1 / (1 + math.exp(3.35)))
    scores = collect_derived_values(
        spark, add_risk_score, [{}, {}], "propensity", "rule_score"
    )
    assert scores == [(propensity, Decimal("14.8")), (propensity, 50)]


def test_dimension_key_lookup_supports_all_seven_labels(spark):
    def add_dimension_keys(feed):
        labelled = feed.withColumns(
            {"handler": lit("desk 3"), "supplier": lit("Nobody")}
        )
        return enrichment.with_dimension_keys(labelled, VOCABULARIES)

    cases = [{"region": "kvt ", "product": "AGRICULTURAL"}]
    columns = ("region_key", "product_key", "handler_key", "supplier_key")
    assert collect_derived_values(spark, add_dimension_keys, cases, *columns) == [
        (2, 7, 3, None)
    ]
