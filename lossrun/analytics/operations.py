"""Claims operations metrics: backlog, stage durations, and handler and supplier performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    percentile,
    when,
)

from lossrun.analytics.pages import HANDLER_INDICES
from lossrun.analytics.regions import by_region_and_overall, every_region
from lossrun.config import AGED_DAYS, OVERDUE_DAYS
from lossrun.functions.arithmetic import mean, or_zero, ratio, sum_where
from lossrun.functions.claims import has_status, is_aged, is_open
from lossrun.functions.dates import explode_months, month_start, year_month
from lossrun.functions.text import caption
from lossrun.measures.catalogue import Measure
from lossrun.measures.summary import summarize
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import group_total, running_total
from lossrun.operators.lifecycle import STAGES, stage_days
from lossrun.operators.ranking import top_n_distinct_values
from lossrun.operators.star import Star
from lossrun.schemas import HANDLER, SUPPLIER
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small

_AGED_RESERVE_SHARE = Measure(
    "aged_reserve_share",
    "Aged Share of Open Reserve",
    lambda totals: ratio(or_zero(totals("aged_reserve")), totals("open_reserve")),
)


def backlog_by_team(star: Star) -> DataFrame:
    """Summarize current open claims, their age, queues and reserves by region and handler team."""
    measures = [
        "open_claims",
        "open_30_plus",
        "open_60_plus",
        "average_open_age",
        "backlog_share",
        "awaiting_documents",
        "awaiting_supplier",
        "under_investigation",
        "reserve_per_open_claim",
        _AGED_RESERVE_SHARE,
    ]
    return summarize(star, measures, [["region", "team"]]).drop("level")


def month_end_backlog(star: Star) -> DataFrame:
    """Reconstruct the open and aged claim counts at each month end from the lifecycle dates.

    Claims are pre-aggregated by region, report date and last open month before being exploded to
    one row per month end at which they were open.
    """
    date_range = (star.calendar.start, star.calendar.as_of)
    first_month, last_month = (month_start(lit(day)) for day in date_range)
    close_date = when(
        ~is_open(), coalesce("settlement_date", "decision_date", "report_date")
    )
    open_until = least(add_months(month_start(close_date), -1), last_month).alias(
        "open_until"
    )
    claims = star.claims_with("open_status_flag", how="inner")
    cohorts = claims.groupBy("region_key", "report_date", open_until).count()

    open_from = greatest(month_start("report_date"), first_month)
    age = datediff(last_day("month"), "report_date")
    aggs = {
        "open_claims": F.sum("count"),
        "open_30_plus": sum_where(age >= AGED_DAYS, "count"),
        "open_60_plus": sum_where(age >= OVERDUE_DAYS, "count"),
        "days_open": F.sum(age * col("count")),
    }
    backlog = (
        by_region_and_overall(star, cohorts.where(open_from <= col("open_until")))
        .withColumn("month", explode_months(open_from, col("open_until")))
        .groupBy("region", "month")
        .agg(*alias_columns(aggs))
    )
    month_spine = every_region(star).withColumn(
        "month", explode_months(first_month, last_month)
    )
    return month_spine.join(backlog, ["region", "month"], "left").select(
        "region",
        last_day("month").alias("month_end"),
        *[
            or_zero(name).alias(name)
            for name in ("open_claims", "open_30_plus", "open_60_plus")
        ],
        ratio("days_open", "open_claims").alias("average_open_age"),
    )


def stage_times(claims: DataFrame) -> DataFrame:
    """Summarize the duration of each lifecycle stage by claim complexity.

    Percentiles are computed from a histogram with one row per distinct duration in each group,
    regardless of the number of claims.
    """
    keys = ["claim_complexity", "stage"]
    durations = claims.select(
        caption("claim_complexity").alias("claim_complexity"),
        *[stage_days(stage).alias(stage) for stage in STAGES],
    ).unpivot("claim_complexity", None, "stage", "days")
    histogram = durations.dropna(subset=["days"]).groupBy(*keys, "days").count()
    days, count = col("days"), col("count")
    return histogram.groupBy(*keys).agg(
        F.sum(count).alias("claims"),
        or_zero(sum_where(days < 0, count)).alias("misordered_claims"),
        ratio(F.sum(days * count), F.sum(count)).alias("average_days"),
        percentile(days, 0.5, count).alias("median_days"),
        percentile(days, 0.9, count).alias("p90_days"),
    )


def handler_metrics(star: Star) -> DataFrame:
    """Compute workload, claim value, settlement time and quality metrics for each known handler."""
    metrics = {
        "claims_handled": F.count("*"),
        "open_workload": count_if(is_open()),
        "average_claim_value": mean("claim_amount"),
        "settlement_days": mean("settlement_days"),
        "sla_compliance": mean("sla_met_flag"),
        "reopen_rate": mean("reopened_flag"),
        "complaint_rate": mean("complaint_flag"),
    }
    claims = star.claims_with("open_status_flag", how="inner")
    by_handler = star.sum_by(
        claims, ["handler", "team"], *alias_columns(metrics)
    ).dropna(subset=["handler"])
    name_cols = [col("handler").alias("handler_name"), col("team").alias("team_name")]
    return by_handler.select("handler_key", *name_cols, *metrics)


def compare_handlers_to_peers(star: Star, within: str = "region") -> DataFrame:
    """Compute each handler's indices relative to all handlers in the same ``within`` category."""
    return summarize(star, ["claims", *HANDLER_INDICES], [[within, "handler"]]).drop(
        "level"
    )


def capacity_load(star: Star) -> DataFrame:
    """Compare each handler's monthly assignments with capacity, carrying the excess forward.

    The carryover is floored at 0, so it equals the cumulative excess minus its running minimum
    (including the initial 0).
    """
    month = month_start("assignment_date").alias("month")
    assigned = star.claims.groupBy("handler_key", month).agg(
        F.count("*").alias("assigned_claims")
    )
    handler_months = (
        star.dimension(HANDLER)
        .withColumn("month", explode_months(star.calendar.start, star.calendar.as_of))
        .join(assigned, ["handler_key", "month"], "left")
        .fillna(0, ["assigned_claims"])
    )
    capacity = when(col("monthly_capacity") > 0, col("monthly_capacity"))
    excess = running_total(
        col("assigned_claims") - capacity, ["handler_key"], ["month"]
    )
    running_min = F.min("excess").over(
        Window.partitionBy("handler_key").orderBy("month")
    )
    return handler_months.withColumn("excess", excess).select(
        "handler_key",
        year_month("month").alias("year_month"),
        "assigned_claims",
        "monthly_capacity",
        ratio("assigned_claims", capacity).alias("utilization"),
        (col("excess") - least(running_min, lit(0))).alias("carried_claims"),
    )


def largest_aged_reserves(
    star: Star, count: int = 10, days: int = AGED_DAYS
) -> DataFrame:
    """Return each handler's aged open claims with the largest reserves; ties share a rank.

    Ranks at most ``count`` distinct reserve amounts per handler and joins them back to the claims,
    so a large number of ties does not skew a single task. The aged claims are materialized first,
    so the fact table is scanned only once.
    """
    claims = star.claims_with(
        "handler", "claim_status", "open_status_flag", how="inner"
    )
    output_cols = [
        "claim_id",
        "handler",
        "claim_status",
        "open_claim_age_days",
        "reserve_amount",
    ]
    aged_with_reserve = claims.where(is_aged(days) & isnotnull("reserve_amount"))
    aged = materialize(aged_with_reserve.select("handler_key", *output_cols))
    totals = aged.groupBy("handler_key").agg(
        F.sum("reserve_amount").alias("aged_reserve")
    )
    top_reserves = top_n_distinct_values(
        aged, ["handler_key"], "reserve_amount", count, "reserve_rank"
    )
    rank_lookup = broadcast_if_small(
        top_reserves.join(totals, "handler_key"), star.dimension(HANDLER)
    )
    return aged.join(rank_lookup, ["handler_key", "reserve_amount"]).select(
        *output_cols,
        "reserve_rank",
        ratio("reserve_amount", "aged_reserve").alias("share_of_aged_reserve"),
    )


def supplier_metrics(star: Star) -> DataFrame:
    """Compute each supplier's backlog, settlement time, out-of-region claims and cost index.

    The cost index is relative to all claims with the same product and claim type.
    """
    peer_keys = ["product_key", "claim_type_key"]
    counts = {
        "claims": F.count("*"),
        "awaiting_supplier": count_if(has_status("Awaiting Supplier")),
        "away_claims": count_if(col("region_key") != col("home_region_key")),
    }
    aggs: dict[str, Column] = {
        "days": F.sum("settlement_days"),
        "settled": F.count("settlement_days"),
        "amount": F.sum("claim_amount"),
        "priced": F.count("claim_amount"),
    }
    claims = star.claims_with("claim_status", "home_region_key")
    segment_totals = claims.groupBy("supplier_key", *peer_keys).agg(
        *alias_columns(counts), *alias_columns(aggs)
    )
    peer_mean_amount = ratio(
        group_total("amount", peer_keys), group_total("priced", peer_keys)
    )
    by_supplier = (
        segment_totals.withColumn("expected", col("priced") * peer_mean_amount)
        .groupBy("supplier_key")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            ratio(F.sum("days"), F.sum("settled")).alias("average_settlement_days"),
            ratio(F.sum("amount"), F.sum("expected")).alias("cost_index"),
        )
    )
    suppliers = star.dimension(SUPPLIER).select(
        "supplier_key", "supplier", "supplier_type"
    )
    return suppliers.join(by_supplier, "supplier_key", "left").fillna(0, list(counts))
