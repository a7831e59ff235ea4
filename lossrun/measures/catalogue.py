"""Measure definitions. Each measure is a formula over the aggregated totals of a result row."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import least, lit

from lossrun.functions.arithmetic import growth_rate, cast_money_total, or_zero, ratio
from lossrun.measures.display import (
    AMOUNT,
    AMOUNT_WITH_CENTS,
    COUNT,
    INDEX,
    NUMBER,
    PERCENTAGE_POINTS,
    PERCENT,
    ONE_DECIMAL,
    MULTIPLIER,
    INTEGER,
    DisplayFormat,
)
from lossrun.measures.messages import backlog_message, severity_message, sla_message
from lossrun.measures.totals import ISSUE_TYPE_COUNTS, Scope, Totals

Formula = Callable[[Totals], Column]

# The weight of each handler index in the balanced score, and the cap applied to each index.
BALANCED_WEIGHTS = {
    "throughput_index": 0.25,
    "service_index": 0.35,
    "quality_index": 0.25,
    "complexity_index": 0.15,
}
INDEX_CAP = 1.5

# User-selectable metrics for root-cause analysis, mapped to their measure names.
ANALYSIS_METRICS = {
    "Total Incurred": "total_incurred",
    "Average Severity": "average_severity",
    "Settlement Days": "average_settlement_days",
    "SLA Compliance": "sla_compliance",
    "Fraud Referral Rate": "referral_rate",
}


@dataclass(frozen=True)
class Measure:
    """A measure with output column ``name`` and business name ``title``.

    Text measures need no ``display`` format.
    """

    name: str
    title: str
    formula: Formula
    display: DisplayFormat | None = NUMBER


def find_measure(name_or_title: "str | Measure") -> Measure:
    """Look up a measure by column name or title. A ``Measure`` instance is returned unchanged."""
    if isinstance(name_or_title, Measure):
        return name_or_title
    for measure in MEASURES:
        if name_or_title in (measure.name, measure.title):
            return measure
    raise ValueError(f"Unknown measure {name_or_title!r}")


def _measure_formula(measure_name: str) -> Formula:
    return lambda totals: find_measure(measure_name).formula(totals)


def _total(name: str) -> Formula:
    return lambda totals: totals(name)


def _money_total(name: str) -> Formula:
    return lambda totals: cast_money_total(totals(name))


def _ratio_of_totals(numerator: str, denominator: str) -> Formula:
    return lambda totals: ratio(totals(numerator), totals(denominator))


def _mean(name: str) -> Formula:
    return _ratio_of_totals(name, f"{name}_values")


def _complement(formula: Formula) -> Formula:
    return lambda totals: 1 - formula(totals)


def over(scope: Scope, measure_name: str) -> Formula:
    """Evaluate a measure built from sums and counts over ``scope`` instead of the row's claims."""
    return lambda totals: _measure_formula(measure_name)(totals.over(scope))


def _yoy_growth(measure_name: str) -> Formula:
    return lambda totals: growth_rate(
        _measure_formula(measure_name)(totals),
        over(Scope.PRIOR_YEAR, measure_name)(totals),
    )


def peer_index(formula: Formula) -> Formula:
    """Divide the row's value by the pooled all-handler value, keeping other keys and filters."""
    return lambda totals: ratio(
        formula(totals), formula(totals.over(Scope.ALL_HANDLERS))
    )


def _sla_variance(totals: Totals) -> Column:
    return 100 * (
        _measure_formula("sla_compliance")(totals) - _measure_formula("sla_py")(totals)
    )


def _review_lift(totals: Totals) -> Column:
    return ratio(
        _measure_formula("review_precision")(totals),
        _measure_formula("base_target_rate")(totals),
    )


def _capacity_share(totals: Totals) -> Column:
    capacities = totals.context.capacities
    return ratio(
        lit(capacities[0]) if len(capacities) == 1 else "capacity_pct", lit(100)
    )


def _required_gap_rate(totals: Totals) -> Column:
    num_required_fields = len(ISSUE_TYPE_COUNTS["required_field_gaps"])
    return ratio(
        totals("required_field_gaps"), totals("raw_rows") * num_required_fields
    )


def _problem_free_claim_share(totals: Totals) -> Column:
    return ratio(
        totals("claims") - totals("reopened") - totals("complaints"), totals("claims")
    )


def _balanced_score(totals: Totals) -> Column:
    return sum(
        least(or_zero(_measure_formula(index_name)(totals)), lit(INDEX_CAP)) * weight
        for index_name, weight in BALANCED_WEIGHTS.items()
    )


def _selected_metric(totals: Totals) -> Column:
    metric = totals.context.metric
    if metric not in ANALYSIS_METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from {list(ANALYSIS_METRICS)}"
        )
    return _measure_formula(ANALYSIS_METRICS[metric])(totals).cast("double")


def _message_formula(
    build_message: Callable[..., Column], *measure_names: str
) -> Formula:
    return lambda totals: build_message(
        *[_measure_formula(name)(totals) for name in measure_names]
    )


_VOLUME_MEASURES = (
    Measure("claims", "Total Claims", _total("claims"), COUNT),
    Measure("open_claims", "Open Claims", _total("open_claims"), COUNT),
    Measure("settled_claims", "Settled Claims", _total("settled"), COUNT),
    Measure("rejected_claims", "Rejected Claims", _total("rejected"), COUNT),
    Measure(
        "claims_per_policy",
        "Claims per Policy",
        _ratio_of_totals("claims", "policies"),
        INDEX,
    ),
)

_COST_MEASURES = (
    Measure(
        "total_claim_amount", "Total Claim Amount", _money_total("claimed"), AMOUNT
    ),
    Measure("total_approved", "Total Approved", _money_total("approved"), AMOUNT),
    Measure("total_paid", "Total Paid", _money_total("paid"), AMOUNT),
    Measure(
        "outstanding_reserve", "Outstanding Reserve", _money_total("reserve"), AMOUNT
    ),
    Measure("total_incurred", "Total Incurred", _money_total("incurred"), AMOUNT),
    Measure(
        "average_severity", "Average Severity", _mean("claimed"), AMOUNT_WITH_CENTS
    ),
    Measure("median_severity", "Median Severity", _total("median_amount"), AMOUNT),
    Measure("p90_severity", "P90 Severity", _total("p90_amount"), AMOUNT),
)

_SERVICE_MEASURES = (
    Measure(
        "average_settlement_days",
        "Average Settlement Days",
        _mean("settlement_days"),
        ONE_DECIMAL,
    ),
    Measure(
        "median_settlement_days",
        "Median Settlement Days",
        _total("median_days"),
        INTEGER,
    ),
    Measure(
        "p90_settlement_days",
        "90th Percentile Settlement Days",
        _total("p90_days"),
        INTEGER,
    ),
    Measure(
        "sla_compliance",
        "SLA Compliance %",
        _ratio_of_totals("sla_met", "claims"),
        PERCENT,
    ),
    Measure(
        "reopen_rate", "Reopen Rate %", _ratio_of_totals("reopened", "claims"), PERCENT
    ),
    Measure(
        "complaint_rate",
        "Complaint Rate %",
        _ratio_of_totals("complaints", "claims"),
        PERCENT,
    ),
)

_RISK_MEASURES = (
    Measure(
        "referral_rate",
        "Fraud Referral Rate %",
        _ratio_of_totals("referrals", "claims"),
        PERCENT,
    ),
    Measure("high_risk_claims", "High Risk Claims", _total("high_risk"), COUNT),
    Measure(
        "high_risk_share",
        "High Risk Claims %",
        _ratio_of_totals("high_risk", "claims"),
        PERCENT,
    ),
)

_WORKLOAD_MEASURES = (
    Measure("active_handlers", "Active Handlers", _total("handlers"), COUNT),
    Measure(
        "claims_per_handler",
        "Claims Per Handler",
        _ratio_of_totals("claims", "handlers"),
        ONE_DECIMAL,
    ),
    Measure(
        "open_per_handler",
        "Open Claims Per Handler",
        _ratio_of_totals("open_claims", "handlers"),
        ONE_DECIMAL,
    ),
    Measure(
        "average_reporting_delay",
        "Average Reporting Delay",
        _mean("reporting_delay"),
        ONE_DECIMAL,
    ),
    Measure("average_open_age", "Average Open Age", _mean("open_age"), ONE_DECIMAL),
)

_TIME_MEASURES = (
    Measure("claims_mtd", "Claims MTD", over(Scope.MONTH_TO_DATE, "claims"), COUNT),
    Measure("claims_qtd", "Claims QTD", over(Scope.QUARTER_TO_DATE, "claims"), COUNT),
    Measure("claims_ytd", "Claims YTD", over(Scope.YEAR_TO_DATE, "claims"), COUNT),
    Measure("claims_py", "Claims PY", over(Scope.PRIOR_YEAR, "claims"), COUNT),
    Measure("claims_yoy", "Claims YoY %", _yoy_growth("claims"), PERCENT),
    Measure(
        "incurred_mtd",
        "Incurred MTD",
        over(Scope.MONTH_TO_DATE, "total_incurred"),
        AMOUNT,
    ),
    Measure(
        "incurred_ytd",
        "Incurred YTD",
        over(Scope.YEAR_TO_DATE, "total_incurred"),
        AMOUNT,
    ),
    Measure(
        "incurred_py", "Incurred PY", over(Scope.PRIOR_YEAR, "total_incurred"), AMOUNT
    ),
    Measure("incurred_yoy", "Incurred YoY %", _yoy_growth("total_incurred"), PERCENT),
    Measure(
        "severity_py", "Severity PY", over(Scope.PRIOR_YEAR, "average_severity"), AMOUNT
    ),
    Measure("severity_yoy", "Severity YoY %", _yoy_growth("average_severity"), PERCENT),
    Measure(
        "sla_py", "SLA Compliance PY", over(Scope.PRIOR_YEAR, "sla_compliance"), PERCENT
    ),
    Measure("sla_variance_pp", "SLA Variance vs PY", _sla_variance, PERCENTAGE_POINTS),
    Measure(
        "rolling_12m_claims",
        "Rolling 12M Claims",
        over(Scope.TWELVE_MONTHS, "claims"),
        COUNT,
    ),
    Measure(
        "rolling_12m_incurred",
        "Rolling 12M Incurred",
        over(Scope.TWELVE_MONTHS, "total_incurred"),
        AMOUNT,
    ),
)

_LARGE_LOSS_MEASURES = (
    Measure("large_loss_count", "Large Loss Count", _total("large_losses"), COUNT),
    Measure(
        "large_loss_exposure",
        "Large Loss Exposure",
        _money_total("large_loss_incurred"),
        AMOUNT,
    ),
)

_BACKLOG_MEASURES = (
    Measure("open_30_plus", "30+ Day Open Claims", _total("aged_claims"), COUNT),
    Measure("open_60_plus", "60+ Day Open Claims", _total("overdue_claims"), COUNT),
    Measure(
        "backlog_share",
        "Backlog %",
        _ratio_of_totals("aged_claims", "open_claims"),
        PERCENT,
    ),
    Measure(
        "awaiting_documents",
        "Awaiting Documents Claims",
        _total("awaiting_documents"),
        COUNT,
    ),
    Measure(
        "awaiting_supplier",
        "Awaiting Supplier Claims",
        _total("awaiting_supplier"),
        COUNT,
    ),
    Measure(
        "under_investigation",
        "Under Investigation Claims",
        _total("under_investigation"),
        COUNT,
    ),
    Measure(
        "reserve_per_open_claim",
        "Reserve per Open Claim",
        _ratio_of_totals("reserve", "open_claims"),
        AMOUNT,
    ),
)

_REVIEW_MEASURES = (
    Measure(
        "investigation_capacity", "Investigation Capacity %", _capacity_share, PERCENT
    ),
    Measure("selected_claims", "Claims Selected for Review", _total("selected"), COUNT),
    Measure(
        "captured_targets", "Synthetic Targets Captured", _total("captured"), COUNT
    ),
    Measure("targets", "Synthetic Target Events", _total("targets"), COUNT),
    Measure(
        "review_precision",
        "Review Precision",
        _ratio_of_totals("captured", "selected"),
        PERCENT,
    ),
    Measure(
        "target_recall",
        "Synthetic Target Recall",
        _ratio_of_totals("captured", "targets"),
        PERCENT,
    ),
    Measure(
        "non_target_review_rate",
        "Non-Target Review Rate",
        _complement(_measure_formula("review_precision")),
        PERCENT,
    ),
    Measure(
        "review_workload", "Review Workload", _measure_formula("selected_claims"), COUNT
    ),
    Measure(
        "base_target_rate",
        "Base Synthetic Target Rate",
        _ratio_of_totals("targets", "claims"),
        PERCENT,
    ),
    Measure("lift_vs_random", "Lift vs Random Review", _review_lift, MULTIPLIER),
)

_DATA_QUALITY_MEASURES = (
    Measure("issues", "Detected Data Quality Issues", _total("issues"), COUNT),
    Measure("invalid_claims", "Invalid Row Count", _total("claims_with_issues"), COUNT),
    Measure("raw_rows", "Raw Rows", _total("raw_rows"), COUNT),
    Measure(
        "duplicate_rate",
        "Duplicate Rate",
        _ratio_of_totals("duplicate_issues", "raw_rows"),
        PERCENT,
    ),
    Measure(
        "missing_region_rate",
        "Missing Region %",
        _ratio_of_totals("region_gaps", "raw_rows"),
        PERCENT,
    ),
    Measure("invalid_amounts", "Invalid Amount Count", _total("amount_issues"), COUNT),
    Measure("invalid_dates", "Invalid Date Count", _total("date_issues"), COUNT),
    Measure("completeness", "Completeness %", _complement(_required_gap_rate), PERCENT),
    Measure(
        "data_quality_score",
        "Data Quality Score",
        _complement(_ratio_of_totals("issues", "raw_rows")),
        PERCENT,
    ),
)

_HANDLER_MEASURES = (
    Measure(
        "throughput_index",
        "Handler Throughput Index",
        peer_index(_measure_formula("claims_per_handler")),
        INDEX,
    ),
    Measure(
        "service_index",
        "Handler Service Index",
        peer_index(_measure_formula("sla_compliance")),
        INDEX,
    ),
    Measure(
        "quality_index",
        "Handler Quality Index",
        peer_index(_problem_free_claim_share),
        INDEX,
    ),
    Measure(
        "complexity_index",
        "Handler Complexity Index",
        peer_index(_measure_formula("average_severity")),
        INDEX,
    ),
    Measure("balanced_score", "Balanced Effectiveness Score", _balanced_score, INDEX),
)

_EXECUTIVE_MEASURES = (
    Measure(
        "severity_message",
        "Executive Attention — Severity",
        _message_formula(severity_message, "severity_yoy"),
        None,
    ),
    Measure(
        "sla_message",
        "Executive Attention — SLA",
        _message_formula(sla_message, "sla_variance_pp"),
        None,
    ),
    Measure(
        "backlog_message",
        "Executive Attention — Backlog",
        _message_formula(backlog_message, "open_30_plus", "backlog_share"),
        None,
    ),
    Measure("selected_metric_value", "Selected Metric Value", _selected_metric, NUMBER),
)

MEASURES = (
    *_VOLUME_MEASURES,
    *_COST_MEASURES,
    *_SERVICE_MEASURES,
    *_RISK_MEASURES,
    *_WORKLOAD_MEASURES,
    *_TIME_MEASURES,
    *_LARGE_LOSS_MEASURES,
    *_BACKLOG_MEASURES,
    *_REVIEW_MEASURES,
    *_DATA_QUALITY_MEASURES,
    *_HANDLER_MEASURES,
    *_EXECUTIVE_MEASURES,
)
