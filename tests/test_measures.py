"""Test measures under slicers, roles and date roles against a row-by-row reference."""

from calendar import monthrange
from datetime import date, timedelta

import numpy as np
import pytest

from lossrun import plans
from lossrun.analytics import pages
from lossrun.analytics.slicing import decompose, sort_for_display
from lossrun.config import ROLE_REGIONS, Calendar
from lossrun.functions.arithmetic import ratio
from lossrun.functions.dates import DATE_ATTRIBUTES
from lossrun.measures import (
    MEASURES,
    Between,
    Context,
    Measure,
    rollup_levels,
    summarize,
)
from lossrun.measures.catalogue import over
from lossrun.measures.totals import Scope
from lossrun.operators.injection import DEFECT_PLAN
from lossrun.schemas import DIMENSIONS
from lossrun.specifications import load_specification
from tests.builders import collect_by_key, claim, make_star, write_tables
from tests.comparison import (
    assert_meets_specification,
    assert_same_rows,
    connect_duckdb,
    is_close,
)

DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(974)]
DATE_PARTS = {
    "calendar_date": lambda day: day,
    "calendar_year": lambda day: day.year,
    "year_month": lambda day: f"{day:%Y-%m}",
}
HANDLER_ATTRIBUTES = ("handler", "team")
ISSUE_ATTRIBUTES = ("issue_type", "severity")
MESSAGES = ("severity_message", "sla_message", "backlog_message")


def safe_divide(numerator, denominator):
    return (
        float(numerator) / float(denominator)
        if numerator is not None and denominator
        else None
    )


def reference_measures(claims: list[dict]) -> dict:
    """Compute the measures that depend only on the given claims."""

    def non_null(name, rows=claims):
        return [row[name] for row in rows if row[name] is not None]

    def total(name, rows=claims):
        return sum(non_null(name, rows)) if non_null(name, rows) else None

    def mean(name, rows=claims):
        return safe_divide(total(name, rows), len(non_null(name, rows)))

    def quantile(name, q):
        return (
            float(np.quantile(list(map(float, non_null(name))), q))
            if non_null(name)
            else None
        )

    def count_equal(name, value, rows=claims):
        return non_null(name, rows).count(value)

    count = len(claims)
    handler_count = len(set(non_null("handler_key")))
    open_claims = [row for row in claims if row["is_open"]]
    ages = non_null("open_claim_age_days", open_claims)
    backlog_count = sum(age >= 30 for age in ages)
    large_losses = [row for row in claims if (row["claim_amount"] or 0) >= 250_000]
    high_risk_count = sum(key >= 3 for key in non_null("risk_key"))
    queue = [row for row in claims if row["in_queue"]]
    targets, captured = (
        count_equal("synthetic_fraud_target_flag", 1, rows) for rows in (claims, queue)
    )
    quality_failures = count_equal("reopened_flag", 1) + count_equal(
        "complaint_flag", 1
    )
    return {
        "claims": count,
        "open_claims": len(open_claims),
        "settled_claims": count_equal("claim_status", "Settled"),
        "rejected_claims": count_equal("claim_status", "Rejected"),
        "claims_per_policy": safe_divide(count, len(set(non_null("policy_id")))),
        "total_claim_amount": total("claim_amount"),
        "total_approved": total("approved_amount"),
        "total_paid": total("paid_amount"),
        "outstanding_reserve": total("reserve_amount"),
        "total_incurred": total("total_incurred"),
        "average_severity": mean("claim_amount"),
        "median_severity": quantile("claim_amount", 0.5),
        "p90_severity": quantile("claim_amount", 0.9),
        "average_settlement_days": mean("settlement_days"),
        "median_settlement_days": quantile("settlement_days", 0.5),
        "p90_settlement_days": quantile("settlement_days", 0.9),
        "sla_compliance": safe_divide(count_equal("sla_met_flag", 1), count),
        "reopen_rate": safe_divide(count_equal("reopened_flag", 1), count),
        "complaint_rate": safe_divide(count_equal("complaint_flag", 1), count),
        "referral_rate": safe_divide(count_equal("fraud_referral_flag", 1), count),
        "high_risk_claims": high_risk_count,
        "high_risk_share": safe_divide(high_risk_count, count),
        "active_handlers": handler_count,
        "claims_per_handler": safe_divide(count, handler_count),
        "open_per_handler": safe_divide(len(open_claims), handler_count),
        "average_reporting_delay": mean("reporting_delay_days"),
        "average_open_age": mean("open_claim_age_days", open_claims),
        "large_loss_count": len(large_losses),
        "large_loss_exposure": total("total_incurred", large_losses),
        "open_30_plus": backlog_count,
        "open_60_plus": sum(age >= 60 for age in ages),
        "backlog_share": safe_divide(backlog_count, len(open_claims)),
        "awaiting_documents": count_equal("claim_status", "Awaiting Documents"),
        "awaiting_supplier": count_equal("claim_status", "Awaiting Supplier"),
        "under_investigation": count_equal("claim_status", "Under Investigation"),
        "reserve_per_open_claim": safe_divide(
            total("reserve_amount"), len(open_claims)
        ),
        "selected_claims": len(queue),
        "review_workload": len(queue),
        "captured_targets": captured,
        "targets": targets,
        "review_precision": safe_divide(captured, len(queue)),
        "target_recall": safe_divide(captured, targets),
        "non_target_review_rate": safe_divide(len(queue) - captured, len(queue)),
        "base_target_rate": safe_divide(targets, count),
        "lift_vs_random": safe_divide(
            safe_divide(captured, len(queue)), safe_divide(targets, count)
        ),
        "quality": safe_divide(count - quality_failures, count),
    }


class ReferenceEvaluator:
    """Evaluate measures one result row at a time, applying its grouping keys as filters."""

    def __init__(self, folder: str, context: Context):
        self.context = context
        with connect_duckdb(folder) as connection:
            self.claims, issues = (
                connection.sql(statement).to_arrow_table().to_pylist()
                for statement in (
                    load_specification("labelled_claims"),
                    "FROM quality_issues",
                )
            )
        scored = [row for row in self.claims if row["fraud_risk_score"] is not None]
        scored.sort(key=lambda row: (row["fraud_risk_score"], row["claim_id"]))
        queued_ids = {
            row["claim_id"]
            for row in scored[len(scored) * (100 - context.capacities[0]) // 100 :]
        }
        for row in self.claims:
            row["in_queue"] = row["claim_id"] in queued_ids
        claims_by_id = {row["claim_id"]: row for row in self.claims}
        self.issues = [
            {**claims_by_id.get(issue["claim_id"], {}), **issue} for issue in issues
        ]
        self.raw_rows = len(claims_by_id) + sum(
            issue["issue_type"] == "Duplicate Row" for issue in issues
        )

    def value(self, row: dict, name: str):
        day = row.get(self.context.date_column)
        return (day and DATE_PARTS[name](day)) if name in DATE_PARTS else row.get(name)

    def caption(self, row: dict, name: str) -> str:
        return (
            "(Blank)" if self.value(row, name) is None else str(self.value(row, name))
        )

    def fits(self, row: dict, keys: dict, is_active) -> bool:
        def matches_filter(value, allowed):
            if isinstance(allowed, Between):
                return value is not None and allowed.first <= value <= allowed.last
            return value in allowed

        filters = self.context.filters
        return all(
            self.caption(row, name) == keys[name] for name in filter(is_active, keys)
        ) and all(
            matches_filter(self.value(row, name), filters[name])
            for name in filter(is_active, filters)
        )

    def select(self, rows: list[dict], keys: dict, ignored_attributes=()) -> list[dict]:
        regions = ROLE_REGIONS.get(self.context.role)
        visible = [
            row for row in rows if regions is None or row.get("region") in regions
        ]
        return [
            row
            for row in visible
            if self.fits(row, keys, lambda name: name not in ignored_attributes)
        ]

    def measures(self, keys: dict) -> dict:
        current = reference_measures(self.select(self.claims, keys, ISSUE_ATTRIBUTES))
        baseline = reference_measures(
            self.select(self.claims, keys, [*ISSUE_ATTRIBUTES, *HANDLER_ATTRIBUTES])
        )
        index_measures = (
            "claims_per_handler",
            "sla_compliance",
            "quality",
            "average_severity",
        )
        indices = [
            safe_divide(current[name], baseline[name]) for name in index_measures
        ]
        score = np.dot(
            [min(index or 0, 1.5) for index in indices], [0.25, 0.35, 0.25, 0.15]
        )
        return {
            **current,
            **dict(zip(pages.HANDLER_INDICES, [*indices, float(score)])),
            **self.time_measures(keys, current),
            **self.issue_measures(keys),
            "investigation_capacity": self.context.capacities[0] / 100,
            "selected_metric_value": safe_divide(current["total_incurred"], 1),
        }

    def time_measures(self, keys: dict, current: dict) -> dict:
        date_column = self.context.date_column
        all_time_claims = self.select(
            self.claims, keys, [*ISSUE_ATTRIBUTES, *DATE_PARTS]
        )
        in_calendar = [
            row
            for row in all_time_claims
            if row[date_column] and DAYS[0] <= row[date_column] <= DAYS[-1]
        ]
        selected_days = {
            day
            for day in DAYS
            if self.fits({date_column: day}, keys, DATE_PARTS.__contains__)
        }
        period_end = max(selected_days, default=date.min)

        def compute_for_dates(predicate):
            return reference_measures(
                [row for row in in_calendar if predicate(row[date_column])]
            )

        def add_one_year(day):
            return date(
                day.year + 1,
                day.month,
                min(day.day, monthrange(day.year + 1, day.month)[1]),
            )

        def period_to_date(months):
            period_start = date(
                period_end.year, (period_end.month - 1) // months * months + 1, 1
            )
            return compute_for_dates(lambda day: period_start <= day <= period_end)

        def yoy_growth(name):
            quotient = safe_divide(current[name] or 0, prior_year[name])
            return None if quotient is None else quotient - 1

        prior_year = compute_for_dates(lambda day: add_one_year(day) in selected_days)
        rolling_12m = compute_for_dates(
            lambda day: day <= period_end < add_one_year(day)
        )
        sla_rates = (current["sla_compliance"], prior_year["sla_compliance"])
        return {
            "claims_mtd": period_to_date(1)["claims"],
            "claims_qtd": period_to_date(3)["claims"],
            "claims_ytd": period_to_date(12)["claims"],
            "incurred_mtd": period_to_date(1)["total_incurred"],
            "incurred_ytd": period_to_date(12)["total_incurred"],
            "claims_py": prior_year["claims"],
            "incurred_py": prior_year["total_incurred"],
            "severity_py": prior_year["average_severity"],
            "sla_py": prior_year["sla_compliance"],
            "claims_yoy": yoy_growth("claims"),
            "incurred_yoy": yoy_growth("total_incurred"),
            "severity_yoy": yoy_growth("average_severity"),
            "sla_variance_pp": (
                None if None in sla_rates else 100 * (sla_rates[0] - sla_rates[1])
            ),
            "rolling_12m_claims": rolling_12m["claims"],
            "rolling_12m_incurred": rolling_12m["total_incurred"],
        }

    def issue_measures(self, keys: dict) -> dict:
        issues = self.select(self.issues, keys)
        count = [
            row["issue_type"] for row in self.select(self.issues, keys, ["issue_type"])
        ].count
        missing_values = (
            count("Missing Region")
            + count("Missing Claim Amount")
            + count("Blank Channel")
        )
        return {
            "issues": len(issues),
            "invalid_claims": len({row["claim_id"] for row in issues}),
            "raw_rows": self.raw_rows,
            "duplicate_rate": count("Duplicate Row") / self.raw_rows,
            "missing_region_rate": count("Missing Region") / self.raw_rows,
            "invalid_amounts": count("Missing Claim Amount")
            + count("Negative Claim Amount"),
            "invalid_dates": count("Incorrect Date Ordering")
            + count("Future Settlement Date"),
            "completeness": 1 - missing_values / (3 * self.raw_rows),
            "data_quality_score": 1 - len(issues) / self.raw_rows,
        }


@pytest.mark.parametrize(
    ("by", "context"),
    [
        (("calendar_year", "region"), Context()),
        (
            ("year_month", "handler"),
            Context(
                {"year_month": Between("2024-11", "2025-02"), "team": ["Cedar", None]}
            ),
        ),
        (
            ("product", "calendar_date"),
            Context({"calendar_date": Between(date(2025, 2, 27), date(2025, 3, 1))}),
        ),
        (
            ("risk_band", "issue_type"),
            Context(
                {"calendar_year": [2025, 2026], "issue_type": list(DEFECT_PLAN)[2:-1]},
                role="Regional Manager",
                date_role="settlement",
                capacities=[20],
            ),
        ),
        (("severity",), Context({"team": ["Garnet"]})),
        (("product",), Context({"region": ["Aldermark", None], "severity": ["High"]})),
    ],
    ids=[
        *(
            "unfiltered",
            "year turn and team",
            "leap day",
            "role and issue type",
            "issues only",
        ),
        "blank region and issue severity",
    ],
)
def test_all_measures_match_reference_implementation(
    spark, awkward_folder, by, context
):
    result = plans.ad_hoc_measure_query(
        spark, awkward_folder, by=by, context=context
    ).collect()
    reference = ReferenceEvaluator(awkward_folder, context)
    names = [measure.name for measure in MEASURES if measure.name not in MESSAGES]
    for row in result:
        expected = reference.measures({key: row[key] for key in by[: row.depth]})
        for name in names:
            assert is_close(row[name], expected[name]), (name, row[: len(by) + 1])
        assert all(row[name] for name in MESSAGES)

    actual_groups = {tuple(row[key] for key in by[: row.depth]) for row in result}
    claims = reference.select(reference.claims, {}, ISSUE_ATTRIBUTES)
    selected = (
        reference.select(reference.issues, {})
        if set(by) & set(ISSUE_ATTRIBUTES)
        else claims
    )
    leaf_groups = {tuple(reference.caption(row, key) for key in by) for row in selected}
    assert leaf_groups and len(actual_groups) == len(result)
    assert {
        group[:depth] for group in leaf_groups for depth in range(len(by) + 1)
    } <= actual_groups


def test_as_text_applies_report_formatting(spark):
    claims = [
        claim(1, claim_amount=1_234_567.89, paid_amount=-1_500.5, reserve_amount=-0.4),
        claim(2, loss_date="2024-03-10", sla_met_flag=1),
        *[claim(number, loss_date="2024-03-10") for number in range(3, 18)],
    ]
    expected = {
        "claims": "1",
        "total_claim_amount": "R 1,234,568",
        "average_severity": "R 1,234,567.89",
        "total_paid": "-R 1,501",
        "outstanding_reserve": "R 0",
        "claims_yoy": "-93.8%",
        "sla_variance_pp": "-6.3 pp",
        "severity_yoy": "1234467.9%",
        "average_settlement_days": None,
        "sla_message": "▼ SLA compliance -6.3 pp",
    }
    context_2025 = Context({"calendar_year": [2025]})
    formatted_df = summarize(
        make_star(spark, claims), list(expected), context=context_2025, as_text=True
    )
    assert formatted_df.drop("level").first().asDict() == expected


def test_catalogue_has_79_distinct_measures():
    assert (
        len({measure.name for measure in MEASURES})
        == len({measure.title for measure in MEASURES})
        == 79
    )


def test_empty_selection_returns_zero_counts_and_null_ratios(awkward_star):
    measures = [
        "Total Claims",
        "Total Incurred",
        "Non-Target Review Rate",
        "issues",
        *MESSAGES,
    ]
    (row,) = summarize(
        awkward_star, measures, context=Context({"product": []})
    ).collect()
    unavailable = ("Severity comparison unavailable", "SLA comparison unavailable")
    assert row[1:] == (0, None, None, 0, *unavailable, "▲ 30+ day backlog: 0 claims ()")


def test_messages_round_half_up(spark):
    claims_2024 = [
        claim(n, loss_date="2024-03-10", claim_amount=2000, sla_met_flag=1)
        for n in range(2)
    ]
    claims_2025 = [
        claim(
            n,
            claim_amount=2025,
            sla_met_flag=int(n % 16 > 0),
            open_claim_age_days=30 * (n % 16),
        )
        for n in range(16, 1_616)
    ]
    context = Context({"calendar_year": [2025]})
    assert summarize(
        make_star(spark, claims_2024 + claims_2025), MESSAGES, context=context
    ).first()[1:] == (
        "▲ Severity 1.3% YoY",
        "▼ SLA compliance -6.3 pp",
        "▲ 30+ day backlog: 1,500 claims (93.8%)",
    )


def test_prior_year_uses_same_days_when_calendar_ends_mid_month(spark):
    days = ["2024-03-15", "2024-03-16", "2025-03-15"]
    claims = [claim(number, loss_date=day) for number, day in enumerate(days)]
    star = make_star(
        spark, claims, calendar=Calendar(date(2024, 1, 1), date(2025, 3, 15))
    )
    by_month = collect_by_key(
        summarize(star, ["claims_py"], [["year_month"]]), "year_month", "claims_py"
    )
    assert by_month == {"2024-03": 0, "2025-03": 1}


def test_rolling_12m_starts_mid_month_when_calendar_ends_mid_month(spark):
    days = [
        "2024-02-29",
        "2024-03-15",
        "2024-03-16",
        "2025-02-28",
        "2025-03-15",
        "2025-03-16",
    ]
    claims = [claim(number, loss_date=day) for number, day in enumerate(days)]
    star = make_star(
        spark, claims, calendar=Calendar(date(2024, 1, 1), date(2025, 3, 15))
    )
    result = summarize(star, {"rolling": "Rolling 12M Claims"}, [["year_month"]])
    by_month = collect_by_key(result, "year_month", "rolling")
    assert (by_month["2025-01"], by_month["2025-02"], by_month["2025-03"]) == (3, 3, 3)


def test_handler_filter_does_not_affect_baseline(spark):
    star = make_star(
        spark, [claim(number, handler_key=1 if number else 2) for number in range(10)]
    )
    context = Context({"handler": ["Desk 1"]})
    row = summarize(
        star, ["throughput_index", "balanced_score"], context=context
    ).first()
    assert row[1:] == pytest.approx((1.8, 0.25 * 1.5 + 0.25 + 0.15))


def test_supports_custom_measures_and_metric_selection(spark):
    star = make_star(
        spark, [claim(1, paid_amount=25), claim(2, product_key=7, claim_amount=300)]
    )
    paid_share = Measure(
        "paid_share",
        "Paid %",
        lambda resolve: ratio(resolve("paid"), resolve("incurred")),
    )
    assert summarize(star, [paid_share]).first().paid_share == 0.125
    decomposition_df = decompose(star, "Average Severity", ["product"])
    assert collect_by_key(decomposition_df, "product", "metric_value") == {
        "All": 200,
        "Private Car": 100,
        "Agricultural": 300,
    }


def test_summaries_sort_by_label_display_order(spark):
    cases = [
        (3, "2025-04-01"),
        (None, "2025-04-01"),
        (1, "2025-04-01"),
        (1, "2025-02-01"),
    ]
    claims = [
        claim(n, risk_key=key, loss_date=day) for n, (key, day) in enumerate(cases)
    ]
    star = make_star(spark, claims)
    keys = ["risk_band", "month_short"]
    summary = summarize(star, ["claims"], [[], keys])
    assert [row[1:3] for row in sort_for_display(star, summary, keys).collect()] == [
        ("All", "All"),
        ("Low", "Feb"),
        ("Low", "Apr"),
        ("High", "Apr"),
        ("(Blank)", "Apr"),
    ]


@pytest.mark.parametrize(
    "request_for",
    [
        lambda star: summarize(star, ["Total Clams"]),
        lambda star: summarize(star, ["claims"], rollup_levels(["role_name"])),
        lambda star: summarize(
            star, ["selected_metric_value"], context=Context(metric="Mood")
        ),
        lambda star: summarize(
            star, ["selected_claims"], context=Context(capacities=[101])
        ),
        lambda star: summarize(
            star, [Measure("m", "M", over(Scope.PRIOR_YEAR, "p90_severity"))]
        ),
        lambda star: Context(role="Visitor"),
        lambda star: Context({"region": "Aldermark"}),
    ],
    ids=["measure", "role subtotal", "metric", "capacity", "scope", "role", "filter"],
)
def test_invalid_request_raises_value_error(awkward_star, request_for):
    with pytest.raises(ValueError):
        request_for(awkward_star)


def test_refresh_writes_pages_partitioned_by_role(
    spark, awkward_star, awkward_folder, tmp_path
):
    refresh_df = plans.report_refresh_all_pages(spark, awkward_folder, str(tmp_path))
    assert refresh_df.select("page", "role_name").distinct().count() == 16
    for name in pages.PAGES:
        stored_df = spark.read.parquet(str(tmp_path / name / "role_name=Executive"))
        assert_meets_specification(stored_df, f"report_{name}", awkward_folder)
    for name in ("handler_performance", "data_quality"):
        stored_df = spark.read.parquet(
            str(tmp_path / name / "role_name=Regional Manager")
        )
        expected_df = pages.PAGES[name](awkward_star, Context(role="Regional Manager"))
        assert_same_rows(stored_df.collect(), expected_df.collect())


def test_slicers_filter_page_cards_and_charts(awkward_star):
    slicers = {
        "year_month": ["2024-02"],
        "product": ["Private Car"],
        "risk_band": ["High", "Low"],
    }
    page = pages.regional(awkward_star, Context({**slicers, "region": ["Aldermark"]}))
    predicate = "product_key = 1 AND region_key = 1 AND risk_key IN (1, 3)"
    february_df = awkward_star.claims.where("trunc(loss_date, 'MM') = '2024-02-01'")
    expected = february_df.where(predicate).count()
    assert collect_by_key(page, "category", "claims") == {
        "All": expected,
        "Aldermark": expected,
    }


def test_all_declared_attributes_support_grouping_and_filtering(spark):
    overrides = {dim.key: None for dim in DIMENSIONS} | {"loss_date": "2024-12-31"}
    star = make_star(spark, [claim(1, product_key=7), claim(2, **overrides)])
    names = [*(name for dim in DIMENSIONS for name in dim.attributes), *DATE_ATTRIBUTES]
    rows = summarize(star, ["claims"], [names]).orderBy("calendar_date").collect()
    assert [(row.severity_order, row.risk_definition) for row in rows] == [
        ("(Blank)", "(Blank)"),
        ("1", "Up to 30"),
    ]
    context = Context({name: [rows[1][name]] for name in names})
    assert summarize(star, ["claims"], context=context).first().claims == 1


def test_query_can_group_by_role_and_measure_source_column(spark, tmp_path):
    folder = write_tables(tmp_path, fact_claims=[claim(1), claim(2, region_key=4)])
    by = ("total_incurred", "role_name")
    result = plans.ad_hoc_measure_query(spark, folder, ["total_incurred"], by)
    assert sorted(result.select(*by, "total_incurred_measure").collect()) == [
        ("100.00", "Executive", 200),
        ("100.00", "Regional Manager", 100),
        ("All", "Executive", 200),
        ("All", "Regional Manager", 100),
    ]
