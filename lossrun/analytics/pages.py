"""Datasets for the eight report pages.

Each page has one row for its KPI cards (breakdown ``total``) and one row per chart category.
Every page function takes a ``Context`` with the slicer and role filters, and ``within``, extra
grouping keys such as ``role_name`` that apply to the whole page without another fact table scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit

from lossrun.config import ALL, REVIEW_CAPACITIES
from lossrun.functions.arithmetic import growth_rate
from lossrun.functions.logic import explode_records
from lossrun.measures.catalogue import ANALYSIS_METRICS, Measure, over
from lossrun.measures.context import Context
from lossrun.measures.summary import summarize
from lossrun.measures.totals import Scope
from lossrun.operators.star import Star
from lossrun.schemas import REGION
from lossrun.sources.sizing import broadcast_if_small

EXECUTIVE_CARDS = (
    "claims",
    "total_incurred",
    "total_paid",
    "outstanding_reserve",
    "average_severity",
    "average_settlement_days",
    "sla_compliance",
    "high_risk_claims",
)
HANDLER_INDICES = (
    "throughput_index",
    "service_index",
    "quality_index",
    "complexity_index",
    "balanced_score",
)

# Grouping keys for breakdowns that are not named after their grouping column.
_BREAKDOWN_KEYS: Mapping[str, Sequence[str]] = {
    "total": (),
    "month": ("year_month",),
    "product_claim_type": ("product", "claim_type"),
}

# Key columns that can identify a page row, with defaults for pages that lack them.
_ROW_KEYS = {
    "breakdown": None,
    "category": None,
    "series": ALL,
    "metric": None,
    "capacity_pct": None,
}


def _build_page(
    star: Star,
    context: Context | None,
    within: Sequence[str],
    breakdowns: Sequence[str],
    measures: Sequence[str | Measure],
    cells: DataFrame | None = None,
    rows_with: str = "claims",
) -> DataFrame:
    """Aggregate measures overall and by breakdown, keeping rows where ``rows_with`` is positive."""
    breakdown_names = ["total", *breakdowns]
    groupings = [_BREAKDOWN_KEYS.get(name, (name,)) for name in breakdown_names]
    levels = [[*within, *keys] for keys in groupings]
    summary = summarize(star, [*measures, rows_with], levels, context, cells)

    def select_by_level(choices: Sequence[Column]) -> Column:
        return get(array(*choices), "level")

    def key_at(index: int) -> Column:
        return select_by_level(
            [col(keys[index]) if len(keys) > index else lit(ALL) for keys in groupings]
        )

    return summary.where(col(rows_with) > 0).select(
        *within,
        *(["capacity_pct"] if "capacity_pct" in summary.columns else []),
        select_by_level([lit(name) for name in breakdown_names]).alias("breakdown"),
        key_at(0).alias("category"),
        *([key_at(1).alias("series")] if max(map(len, groupings)) > 1 else []),
        *[
            measure if isinstance(measure, str) else measure.name
            for measure in measures
        ],
    )


def executive_overview(
    star: Star,
    context: Context | None = None,
    within: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Summarize volume, cost, service and risk by month, product, region and status."""
    breakdowns = ["month", "product", "region", "claim_status"]
    return _build_page(star, context, within, breakdowns, EXECUTIVE_CARDS, cells)


def claims_operations(
    star: Star,
    context: Context | None = None,
    within: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Summarize settlement times, SLA compliance, open claim ageing and backlogs."""
    breakdowns = ["month", "claim_complexity", "stage_group", "claim_status"]
    measures = [
        "claims",
        "open_claims",
        "open_30_plus",
        "open_60_plus",
        "average_open_age",
        "awaiting_documents",
        "awaiting_supplier",
        "sla_compliance",
        "average_settlement_days",
        "median_settlement_days",
        "p90_settlement_days",
    ]
    return _build_page(star, context, within, breakdowns, measures, cells)


def risk_review(
    star: Star, context: Context | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Summarize risk mix, referrals and review queue performance for each capacity scenario.

    The queue is ranked over the whole portfolio; slicers and roles only filter the result.
    """
    breakdowns = [
        "reporting_delay_days",
        "claim_type",
        "region",
        "risk_band",
        "severity_band",
    ]
    measures = [
        "claims",
        "high_risk_claims",
        "high_risk_share",
        "referral_rate",
        "selected_claims",
        "targets",
        "captured_targets",
        "base_target_rate",
        "review_precision",
        "target_recall",
        "non_target_review_rate",
        "lift_vs_random",
    ]
    scenario_context = replace(context or Context(), capacities=REVIEW_CAPACITIES)
    return _build_page(star, scenario_context, within, breakdowns, measures)


def financial_performance(
    star: Star,
    context: Context | None = None,
    within: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Summarize incurred and paid amounts, reserves, large losses and year-over-year growth."""
    breakdowns = ["month", "claim_type", "product", "region", "severity_band"]
    measures = [
        "total_incurred",
        "total_paid",
        "outstanding_reserve",
        "average_severity",
        "claims_per_policy",
        "large_loss_count",
        "large_loss_exposure",
        "incurred_py",
        "incurred_yoy",
    ]
    page = _build_page(star, context, within, breakdowns, measures, cells)
    return page.withColumnRenamed("incurred_py", "incurred_prior_year")


def regional(
    star: Star,
    context: Context | None = None,
    within: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Summarize volume, cost, service and risk by region, with map coordinates."""
    measures = [
        "claims",
        "total_incurred",
        "average_severity",
        "average_settlement_days",
        "sla_compliance",
        "referral_rate",
        "high_risk_claims",
        "large_loss_exposure",
    ]
    coordinates = star.dimension(REGION).select(
        lit("region").alias("breakdown"),
        col("region").alias("category"),
        "latitude",
        "longitude",
    )
    page = _build_page(star, context, within, ["region"], measures, cells)
    joined = page.join(
        broadcast_if_small(coordinates), ["breakdown", "category"], "left"
    )
    return joined.select(*within, *coordinates.columns, *measures)


def handler_performance(
    star: Star, context: Context | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Benchmark each handler's caseload, service and quality against all handlers."""
    measures = [
        "open_claims",
        "claims_per_handler",
        "open_per_handler",
        "average_severity",
        "average_settlement_days",
        "sla_compliance",
        "reopen_rate",
        "complaint_rate",
        *HANDLER_INDICES,
    ]
    return _build_page(star, context, within, ["handler"], measures)


def root_cause(
    star: Star,
    context: Context | None = None,
    within: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Compare each selectable metric year over year by product, claim type and other drivers."""
    breakdowns = [
        "month",
        "product",
        "region",
        "channel",
        "severity_band",
        "product_claim_type",
    ]
    prior_year_measures = [
        Measure(
            f"prior_{name}", f"{title} a year earlier", over(Scope.PRIOR_YEAR, name)
        )
        for title, name in ANALYSIS_METRICS.items()
    ]
    page = _build_page(
        star,
        context,
        within,
        breakdowns,
        [*ANALYSIS_METRICS.values(), *prior_year_measures],
        cells,
    )
    metrics = explode_records(
        {
            "metric": title,
            "metric_value": col(name).cast("double"),
            "prior_value": col(f"prior_{name}").cast("double"),
        }
        for title, name in ANALYSIS_METRICS.items()
    )
    return page.select("*", metrics).select(
        *within,
        "metric",
        "breakdown",
        "category",
        "series",
        "metric_value",
        "prior_value",
        growth_rate("metric_value", "prior_value").alias("yoy"),
    )


def data_quality(
    star: Star, context: Context | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Summarize issue counts, completeness and the quality score by issue and claim attributes."""
    breakdowns = [
        "issue_type",
        "severity",
        "resolution",
        "ingestion_batch",
        "stage_group",
        "region",
    ]
    measures = [
        "issues",
        "invalid_claims",
        "raw_rows",
        "data_quality_score",
        "duplicate_rate",
        "missing_region_rate",
        "invalid_amounts",
        "invalid_dates",
        "completeness",
    ]
    return _build_page(star, context, within, breakdowns, measures, rows_with="issues")


PAGES = {
    "executive_overview": executive_overview,
    "claims_operations": claims_operations,
    "risk_review": risk_review,
    "financial_performance": financial_performance,
    "regional": regional,
    "handler_performance": handler_performance,
    "root_cause": root_cause,
    "data_quality": data_quality,
}

# Pages that can reuse the pre-aggregated sums in ``cells``, and the grouping keys they need.
# Handler and reporting delay are excluded because their cardinality is too high.
SHARED_AGGREGATE_PAGES = (
    "executive_overview",
    "claims_operations",
    "financial_performance",
    "regional",
    "root_cause",
)
SHARED_KEYS = (
    "year_month",
    "product",
    "region",
    "claim_type",
    "channel",
    "claim_status",
    "stage_group",
    "severity_band",
    "claim_complexity",
)


def unpivot_page(page: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Unpivot a page to one row per measure value, giving all pages the same schema."""
    key_columns = [*within, *[key for key in _ROW_KEYS if key in page.columns]]
    value_columns = [
        col(name).cast("double") for name in page.columns if name not in key_columns
    ]
    key_defaults = {
        key: lit(value) for key, value in _ROW_KEYS.items() if key not in key_columns
    }
    unpivoted = page.select(*key_columns, *value_columns).unpivot(
        key_columns, None, "measure", "value"
    )
    return unpivoted.withColumns(key_defaults).select(
        *within,
        "breakdown",
        "category",
        "series",
        col("metric").cast("string"),
        col("capacity_pct").cast("int"),
        "measure",
        "value",
    )
