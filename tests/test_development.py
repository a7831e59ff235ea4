"""Tests for the loss development triangle against hand-calculated values."""

from datetime import date

from lossrun.analytics.development import development_triangle
from lossrun.config import Calendar
from tests.builders import claim, make_star


def test_triangle_accumulates_across_inactive_months_through_last_complete_month(spark):
    def make_claim(number, loss, report, settlement=None, **overrides):
        dates = {
            "loss_date": loss,
            "report_date": report,
            "settlement_date": settlement,
        }
        return claim(
            number,
            **{
                key: month_day and f"2025-{month_day}"
                for key, month_day in dates.items()
            },
            **overrides,
        )

    claims = [
        make_claim(1, "01-31", "01-31", "02-01", paid_amount=70),
        make_claim(2, "01-05", "04-30", "01-20", paid_amount=None, claim_amount=50),
        make_claim(3, "03-10", "05-02"),
        make_claim(4, "04-02", "03-28", claim_amount=None),
        make_claim(5, "05-01", "05-01"),
    ]
    star = make_star(spark, claims, calendar=Calendar(as_of=date(2025, 5, 30)))
    assert sorted(development_triangle(star, by=()).collect()) == [
        ("2025-01", 0, date(2025, 1, 31), 1, 100, 0, 0, 0.0),
        ("2025-01", 1, date(2025, 2, 28), 1, 100, 1, 70, 1.0),
        ("2025-01", 2, date(2025, 3, 31), 1, 100, 1, 70, 1.0),
        ("2025-01", 3, date(2025, 4, 30), 2, 150, 2, 70, 1.0),
        ("2025-03", 0, date(2025, 3, 31), 0, 0, 0, 0, None),
        ("2025-03", 1, date(2025, 4, 30), 0, 0, 0, 0, None),
        ("2025-04", 0, date(2025, 4, 30), 1, 0, 0, 0, 0.0),
    ]
