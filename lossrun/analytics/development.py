"""Development triangles of cumulative reported and settled claims by loss month."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from lossrun.functions.arithmetic import (
    clip,
    cast_money_total,
    or_zero,
    ratio,
    sum_where,
)
from lossrun.functions.dates import month_index, month_start, year_month
from lossrun.functions.logic import explode_records
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import aggregate_by_level, rollup_levels, running_total
from lossrun.operators.star import Star


def development_triangle(star: Star, by: Sequence[str] = ("product",)) -> DataFrame:
    """Return cumulative reported and settled totals per cohort and month end, up to the as-of date.

    A cohort is a loss month within a ``by`` group or one of its subtotals. A claim counts as
    settled only once it is also reported, and dates before the loss month are clamped to that
    month. A single scan aggregates the claims by reporting and settlement lag in months; all later
    steps use those aggregates.
    """
    loss_month = month_index("loss_date")
    report_lag = clip(month_index("report_date") - loss_month, 0)
    settlement_lag = greatest(report_lag, month_index("settlement_date") - loss_month)
    has_both_dates = isnotnull("report_date") & isnotnull("settlement_date")
    lag_keys = {
        "_cohort": month_start("loss_date"),
        "_reported_at": report_lag,
        "_settled_at": when(has_both_dates, settlement_lag),
    }
    aggs = {
        "_claims": count("*"),
        "_claimed": F.sum("claim_amount"),
        "_paid": F.sum("paid_amount"),
    }
    by_lag = star.sum_by(
        star.claims.withColumns(lag_keys), [*by, *lag_keys], *alias_columns(aggs)
    )

    stage_ages = {
        "lost": 0,
        "reported": col("_reported_at"),
        "settled": col("_settled_at"),
    }
    stage_rows = explode_records(
        {"_stage": name, "_age": age} for name, age in stage_ages.items()
    )
    events = by_lag.select("*", stage_rows)
    is_reported = col("_stage") == "reported"
    is_settled = col("_stage") == "settled"
    delta_aggs = {
        "reported_claims": sum_where(is_reported, "_claims"),
        "reported_amount": sum_where(is_reported, "_claimed"),
        "settled_claims": sum_where(is_settled, "_claims"),
        "settled_paid": sum_where(is_settled, "_paid"),
    }
    levels = [(*level, "_cohort", "_age") for level in rollup_levels(by)]
    deltas = aggregate_by_level(
        events.dropna(subset=["_age"]), levels, *alias_columns(delta_aggs)
    )
    deltas = deltas.withColumns(
        {"_cohort": to_date("_cohort"), "_age": col("_age").cast("int")}
    )

    # Forward-fill the running totals until the next event or the first incomplete month.
    cohort_keys = ["level", *by, "_cohort"]
    next_day = lit(star.calendar.as_of + timedelta(days=1))
    first_incomplete_age = month_index(next_day) - month_index("_cohort")
    next_age = lead("_age").over(Window.partitionBy(*cohort_keys).orderBy("_age"))
    totals = {
        name: or_zero(running_total(name, cohort_keys, ["_age"])) for name in delta_aggs
    }
    cumulative = deltas.withColumns(
        {**totals, "_until": least(next_age, first_incomplete_age)}
    )
    development_month = explode(sequence("_age", col("_until") - 1))
    return (
        cumulative.where(col("_age") < col("_until"))
        .withColumn("development_month", development_month)
        .select(
            *by,
            year_month("_cohort").alias("loss_month"),
            "development_month",
            last_day(add_months("_cohort", "development_month")).alias("cutoff_date"),
            "reported_claims",
            cast_money_total("reported_amount").alias("reported_amount"),
            "settled_claims",
            cast_money_total("settled_paid").alias("settled_paid"),
            ratio("settled_claims", "reported_claims").alias("settled_share"),
        )
    )
