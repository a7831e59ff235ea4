"""Compare the review schedule with a month-by-month reference implementation."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from lossrun import plans
from lossrun.analytics.review_schedule import (
    SPLITS_PER_RANGE,
    RANGES_PER_PASS,
    carryover_schedule,
)
from lossrun.operators.star import Star
from tests.builders import collect_by_key, claim, make_df

COLUMNS = ("claim_id", "review_month", "review_position", "months_waited")


def reference_schedule(claims, percent: int) -> dict:
    def month_index(day):
        return day.year * 12 + day.month - 1

    def priority_key(row):
        values = (row.fraud_risk_score, row.claim_amount)
        return (
            *[Decimal("inf") if value is None else -value for value in values],
            row.claim_id,
        )

    def is_eligible(row, month):
        is_unsettled = row.settlement_date is None or month <= month_index(
            row.settlement_date
        )
        return month_index(row.report_date) == month or (
            month_index(row.report_date) < month and is_unsettled
        )

    queue = sorted(claims, key=priority_key)
    reviewed = {}
    for month, reported_count in sorted(
        Counter(month_index(row.report_date) for row in claims).items()
    ):
        pending = [
            row
            for row in queue
            if is_eligible(row, month) and row.claim_id not in reviewed
        ]
        for position, row in enumerate(
            pending[: math.ceil(Fraction(reported_count * percent, 100))], 1
        ):
            review_month = f"{month // 12}-{month % 12 + 1:02d}"
            reviewed[row.claim_id] = (
                review_month,
                position,
                month - month_index(row.report_date),
            )
    return reviewed


@pytest.mark.parametrize(("percent", "parts"), [(10, 3), (45, 8), (100, 32)])
def test_edge_case_schedule_matches_reference(awkward_star, percent, parts):
    schedule_df = carryover_schedule(awkward_star.claims, percent, parts)
    assert collect_by_key(schedule_df, *COLUMNS) == reference_schedule(
        awkward_star.claims.collect(), percent
    )


@pytest.mark.parametrize("folder", ["training_folder", "empty_folder"])
def test_portfolio_schedule_matches_reference(request, spark, folder):
    folder = request.getfixturevalue(folder)
    expected = reference_schedule(Star.open(spark, folder).claims.collect(), 10)
    assert (
        collect_by_key(plans.review_schedule_carryover(spark, folder), *COLUMNS)
        == expected
    )


def test_unreviewed_claim_carries_over_until_settled(spark):
    rows = [
        claim(1, report_date="2025-01-05", fraud_risk_score=90),
        claim(
            2,
            report_date="2025-01-06",
            fraud_risk_score=80,
            settlement_date="2025-03-31",
        ),
        claim(3, report_date="2025-01-07", fraud_risk_score=70),
        claim(4, report_date="2025-04-01", fraud_risk_score=10),
    ]
    schedule_df = carryover_schedule(make_df(spark, "fact_claims", rows))
    assert collect_by_key(schedule_df, *COLUMNS) == {
        "C0001": ("2025-01", 1, 0),
        "C0003": ("2025-04", 1, 3),
    }


def test_ten_year_schedule_collects_bounded_rows_to_driver(spark, monkeypatch):
    rng, rows = random.Random(5), []
    for number in range(20_000):
        day = date(2016, 1, 1) + timedelta(rng.randrange(3_652))
        dates = {
            "report_date": day,
            "settlement_date": rng.choice([None, day + timedelta(61)]),
        }
        rows.append(claim(number, fraud_risk_score=rng.randint(1, 99), **dates))
    claims_df = make_df(spark, "fact_claims", rows)
    expected = reference_schedule(claims_df.collect(), 10)
    collect_sizes = []

    def collect_and_record_size(df, collect=type(claims_df).collect):
        collect_sizes.append(len(result := collect(df)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(type(claims_df), "collect", collect_and_record_size)
        schedule_df = carryover_schedule(claims_df)
    assert collect_by_key(schedule_df, *COLUMNS) == expected
    assert len({month for month, *_ in expected.values()}) == 120
    assert max(collect_sizes) <= 5 * RANGES_PER_PASS * SPLITS_PER_RANGE
