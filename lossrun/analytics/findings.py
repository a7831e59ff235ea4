"""The eight management findings.

Six are derived from ``aggregate_by_attribute``, a few dozen aggregates computed in one scan of the
fact table. Each finding is a row of ``subject``, ``figure`` and ``second_figure``, and is omitted
if ``figure`` is null.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    format_number,
    lit,
    min_by,
    percentile,
    printf,
    struct,
    when,
)

from lossrun.analytics.review import capacity_lift
from lossrun.config import DEFAULT_REVIEW_CAPACITY
from lossrun.functions import ColumnOrName, column
from lossrun.functions.arithmetic import or_zero, ratio, sum_where
from lossrun.functions.claims import is_aged, is_high_risk, is_open
from lossrun.functions.dates import in_year_to_date
from lossrun.functions.logic import first_match, map_lookup
from lossrun.operators.frames import alias_columns, union_all
from lossrun.operators.grouping import share_of_total
from lossrun.operators.star import Star
from lossrun.session import run_concurrently
from lossrun.sources.scratch import materialize

MIN_STAGE_CLAIMS = 250

_PROFILE_ATTRIBUTES = ["claim_type", "region", "claim_status"]


def aggregate_by_attribute(star: Star) -> DataFrame:
    """Aggregate claims by ``attribute`` and ``subject``: one row per claim type, region or status."""
    as_of = star.calendar.as_of
    amount = col("claim_amount")
    complaint = col("complaint_flag")
    mean_inputs = {
        "amount_now": when(in_year_to_date("loss_date", as_of), amount),
        "amount_before": when(
            in_year_to_date("loss_date", as_of, years_back=1), amount
        ),
        "sla_met": col("sla_met_flag"),
        "complaint_if_missed": when(col("sla_met_flag") == 0, complaint),
        "complaint_if_met": when(col("sla_met_flag") == 1, complaint),
    }
    aggs = {
        "claims": count("*"),
        "high_risk": count_if(is_high_risk()),
        "open_claims": count_if(is_open()),
        "aged_claims": count_if(is_aged()),
        "incurred": F.sum("total_incurred"),
        "open_reserve": sum_where(is_open(), "reserve_amount"),
        "aged_reserve": sum_where(is_aged(), "reserve_amount"),
        **{name: F.sum(value) for name, value in mean_inputs.items()},
        **{f"{name}_values": count(value) for name, value in mean_inputs.items()},
    }
    return (
        star.sum_by(
            star.claims_with("open_status_flag"),
            _PROFILE_ATTRIBUTES,
            *alias_columns(aggs),
        )
        .unpivot(list(aggs), _PROFILE_ATTRIBUTES, "attribute", "subject")
        .groupBy("attribute", "subject")
        .agg(*[F.sum(name).alias(name) for name in aggs])
    )


def _filter_by_attribute(totals: DataFrame, attribute: str) -> DataFrame:
    return totals.where(col("attribute") == attribute)


def _mean(name: str) -> Column:
    return ratio(name, f"{name}_values")


def _figure_columns(
    primary: ColumnOrName, secondary: ColumnOrName | None = None
) -> list[Column]:
    second_figure = lit(None) if secondary is None else column(secondary)
    return [
        column(primary).cast("double").alias("figure"),
        second_figure.cast("double").alias("second_figure"),
    ]


def select_extreme_segment(segments: DataFrame, lowest: bool = False) -> DataFrame:
    """Return the non-null ``subject`` with the highest or lowest ``figure``; ties sort by label."""
    order = asc("figure") if lowest else desc("figure")
    return (
        segments.dropna(subset=["subject", "figure"]).orderBy(order, "subject").limit(1)
    )


def exposure_leader(totals: DataFrame) -> DataFrame:
    """Return the claim type with the highest incurred cost and its share of the portfolio total."""
    metrics = _figure_columns("incurred", share_of_total("incurred", ["attribute"]))
    return select_extreme_segment(
        _filter_by_attribute(totals, "claim_type").select("subject", *metrics)
    )


def severity_change(totals: DataFrame) -> DataFrame:
    """Return the region with the highest growth in mean claim amount versus prior year to date."""
    metrics = _figure_columns(ratio(_mean("amount_now"), _mean("amount_before")) - 1)
    return select_extreme_segment(
        _filter_by_attribute(totals, "region").select("subject", *metrics)
    )


def aged_reserve(totals: DataFrame) -> DataFrame:
    """Return the aged claims' share of open claims and of open reserves."""
    claim_share = ratio(F.sum("aged_claims"), F.sum("open_claims"))
    reserve_share = ratio(or_zero(F.sum("aged_reserve")), F.sum("open_reserve"))
    return _filter_by_attribute(totals, "claim_status").agg(
        *_figure_columns(claim_share, reserve_share)
    )


def weakest_sla_stage(
    totals: DataFrame, min_claims: int = MIN_STAGE_CLAIMS
) -> DataFrame:
    """Return the status with the lowest SLA compliance and at least ``min_claims`` open claims."""
    stages = _filter_by_attribute(totals, "claim_status").where(
        col("open_claims") >= max(min_claims, 1)
    )
    return select_extreme_segment(
        stages.select("subject", *_figure_columns(_mean("sla_met"))), lowest=True
    )


def risk_hotspot(totals: DataFrame) -> DataFrame:
    """Return the region with the largest share of high-risk claims."""
    metrics = _figure_columns(ratio("high_risk", "claims"))
    return select_extreme_segment(
        _filter_by_attribute(totals, "region").select("subject", *metrics)
    )


def complaints_by_sla(totals: DataFrame) -> DataFrame:
    """Return the complaint rates for claims that missed the SLA and claims that met it."""
    rates = [
        or_zero(ratio(F.sum(name), F.sum(f"{name}_values")))
        for name in ("complaint_if_missed", "complaint_if_met")
    ]
    return _filter_by_attribute(totals, "claim_status").agg(*_figure_columns(*rates))


def settlement_gap(star: Star) -> DataFrame:
    """Return the median settlement days of the slowest and fastest products."""
    histogram = star.claims.groupBy("product_key", "settlement_days").count()
    median = percentile("settlement_days", 0.5, col("count")).alias("median")
    medians = (
        star.describe(histogram, ["product"], "inner")
        .groupBy("product")
        .agg(median)
        .dropna()
    )
    slowest = min_by("product", struct(-col("median"), "product")).alias("subject")
    return medians.agg(slowest, *_figure_columns(F.max("median"), F.min("median")))


def review_lift(scenarios: DataFrame) -> DataFrame:
    """Return the review queue's lift and precision at the default capacity."""
    default_scenario = scenarios.where(col("capacity_pct") == DEFAULT_REVIEW_CAPACITY)
    return default_scenario.select(
        *_figure_columns("lift_vs_random", "review_precision")
    )


def _format_percent(value: Column) -> Column:
    return concat(format_number(100 * value, 1), lit("%"))


def _format_number(value: Column) -> Column:
    return format_number(value, 1)


class _FindingTemplate(NamedTuple):
    """Format strings where ``%1$s`` is the subject and ``%2$s`` and ``%3$s`` are the two figures."""

    title: str
    observation: str
    evidence: str
    business_implication: str
    possible_action: str
    formats: tuple[Callable[[Column], Column], Callable[[Column], Column]] = (
        _format_percent,
        _format_percent,
    )


_FINDING_TEMPLATES = {
    "exposure_leader": _FindingTemplate(
        "%1$s costs the most",
        "No other claim type has as much paid and reserved as %1$s.",
        "Incurred cost is %2$s, which is %3$s of the portfolio.",
        "A bad year for this one cause would move the whole result.",
        "Look at what its largest claims have in common, and who repairs them.",
        (_format_number, _format_percent),
    ),
    "severity_change": _FindingTemplate(
        "Claim size moved most in %1$s",
        "%1$s tops the regions for change in the mean claimed amount.",
        "The mean differs by %2$s from the same part of last year.",
        "Reserves that were set on last year's sizes may be off.",
        "Split the change into claim type mix and size before acting on it.",
    ),
    "aged_reserve": _FindingTemplate(
        "Reserves wait on aged claims",
        "Part of the open book was reported a month or more ago.",
        "Aged claims are %2$s of open claims and hold %3$s of their reserves.",
        "Money stays tied up for as long as these claims stay open.",
        "Start each handler on the aged claims with the largest reserves.",
    ),
    "weakest_sla_stage": _FindingTemplate(
        "Service is weakest in %1$s",
        "Of the larger open queues, %1$s keeps to its targets least often.",
        "%2$s of its claims are within their target.",
        "Time lost in this queue can't be made up by later stages.",
        "Find out what its claims are waiting for before adding staff.",
    ),
    "risk_hotspot": _FindingTemplate(
        "High scores are most common in %1$s",
        "%1$s has the largest share of claims in the two top risk bands.",
        "%2$s of its claims are in those bands.",
        "Its investigators will meet a longer queue than others.",
        "Check the region's review capacity. A score orders review and proves nothing.",
    ),
    "settlement_gap": _FindingTemplate(
        "%1$s settles slowest",
        "A typical claim takes longer to settle in %1$s than in any other product.",
        "Its median is %2$s days, and the fastest product's is %3$s.",
        "One speed target for all products would be unfair to some teams.",
        "Compare teams within a product and complexity.",
        (_format_number, _format_number),
    ),
    "complaints_by_sla": _FindingTemplate(
        "Complaints and service targets",
        "Complaints are counted apart for claims that missed and met their target.",
        "%2$s of late claims drew a complaint, against %3$s of timely ones.",
        "Any gap between the two shows what delay may cost in goodwill.",
        "Tell customers early when a claim will be late. The link need not be causal.",
    ),
    "review_lift": _FindingTemplate(
        "What ranking by score gains",
        "The queue at the usual capacity is compared with as many random reviews.",
        "It finds %2$s times as many targets, at a precision of %3$s.",
        "The lift says how much further the same investigators can reach.",
        "Track needless reviews, and leave each decision to a person.",
        (_format_number, _format_percent),
    ),
}


def build_findings(star: Star, scenarios: DataFrame | None = None) -> DataFrame:
    """Build the findings and their text. Pass ``scenarios`` to reuse a ``capacity_lift`` result."""
    totals, lift_scenarios = run_concurrently(
        star.spark,
        lambda: materialize(aggregate_by_attribute(star)),
        lambda: scenarios or capacity_lift(star.claims, [DEFAULT_REVIEW_CAPACITY]),
    )
    # There is only one row per member of three dimensions, so coalesce to avoid further shuffles.
    totals = totals.coalesce(1)
    findings = {
        "exposure_leader": exposure_leader(totals),
        "severity_change": severity_change(totals),
        "aged_reserve": aged_reserve(totals),
        "weakest_sla_stage": weakest_sla_stage(totals),
        "risk_hotspot": risk_hotspot(totals),
        "settlement_gap": settlement_gap(star),
        "complaints_by_sla": complaints_by_sla(totals),
        "review_lift": review_lift(lift_scenarios),
    }
    combined = union_all(
        df.withColumn("finding", lit(name)) for name, df in findings.items()
    )
    return combined.dropna(subset=["figure"]).select(
        "finding", "subject", "figure", "second_figure", *_render_text_columns()
    )


def _render_text_columns() -> list[Column]:
    """Render the text columns from the templates for each row's finding."""
    finding = col("finding")

    def format_figure(index: int, col_name: str) -> Column:
        formatted = first_match(
            (finding == name, template.formats[index](col(col_name)))
            for name, template in _FINDING_TEMPLATES.items()
        )
        return coalesce(formatted, lit("an unknown part"))

    def lookup_template(field: str) -> Column:
        templates = {
            name: getattr(template, field)
            for name, template in _FINDING_TEMPLATES.items()
        }
        return map_lookup(finding, templates, "string")

    format_args = [
        col("subject"),
        format_figure(0, "figure"),
        format_figure(1, "second_figure"),
    ]
    fields = (
        "title",
        "observation",
        "evidence",
        "business_implication",
        "possible_action",
    )
    return [
        printf(lookup_template(field), *format_args).alias(field) for field in fields
    ]
