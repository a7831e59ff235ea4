"""Claim cost breakdowns and the drivers of year-over-year change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    when,
    year,
)

from lossrun.config import ALL
from lossrun.functions.arithmetic import (
    mean,
    cast_money_total,
    or_zero,
    ratio,
    sum_where,
)
from lossrun.functions.claims import is_large_loss, is_open
from lossrun.functions.dates import in_year_to_date
from lossrun.functions.text import caption
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import (
    group_total,
    rollup_levels,
    running_total,
    share_of_total,
    explode_levels,
)
from lossrun.operators.percentiles import exact_percentiles
from lossrun.operators.ranking import top_n_per_group
from lossrun.operators.star import Star
from lossrun.schemas import INT, LONG, MONEY_TOTAL, TEXT, schema_of
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import constant_table

DRILL_ATTRIBUTES = ("channel", "claim_type", "product", "region", "severity_band")


def top_segments(star: Star, count: int = 10) -> DataFrame:
    """Return each product's top claim type and region segments by incurred cost.

    Shares are relative to the totals before the top-N filter.
    """
    keys = ("product", "claim_type", "region")
    metrics = {
        "claims": F.count("*"),
        "paid": F.sum("paid_amount"),
        "outstanding_reserve": F.sum("reserve_amount"),
        "total_incurred": F.sum("total_incurred"),
        "average_severity": mean("claim_amount"),
        "large_loss_exposure": or_zero(sum_where(is_large_loss(), "total_incurred")),
    }
    name_cols = [col(key).alias(f"{key}_name") for key in keys]
    aggregated = star.sum_by(star.claims, keys, *alias_columns(metrics)).dropna(
        subset=keys
    )
    segments = aggregated.select(*name_cols, *metrics)
    totals = {
        "product_incurred": cast_money_total(
            group_total("total_incurred", ["product_name"])
        ),
        "portfolio_reserve": cast_money_total(group_total("outstanding_reserve")),
    }
    order = [desc_nulls_last("total_incurred")]
    top = top_n_per_group(
        segments.withColumns(totals), ["product_name"], order, count, "exposure_rank"
    )
    return top.orderBy("product_name", "exposure_rank").select(
        *segments.columns,
        "exposure_rank",
        *totals,
        ratio("total_incurred", "product_incurred").alias("share_of_product_incurred"),
        ratio("outstanding_reserve", "portfolio_reserve").alias(
            "share_of_portfolio_reserve"
        ),
    )


def waterfall(
    star: Star, by: str = "claim_type", amount: str = "total_incurred"
) -> DataFrame:
    """Return the waterfall chart steps of ``amount`` for each loss year, largest category first."""
    with_year = star.claims.withColumn("loss_year", year("loss_date"))
    steps = (
        star.sum_by(with_year, ["loss_year", by], F.sum(amount).alias(amount))
        .groupBy("loss_year", caption(by).alias(by))
        .agg(cast_money_total(or_zero(F.sum(amount))).alias(amount))
    )
    order = [desc(amount), asc(by)]
    end_value = running_total(amount, ["loss_year"], order)
    return steps.select(
        "loss_year",
        by,
        row_number()
        .over(Window.partitionBy("loss_year").orderBy(*order))
        .alias("step"),
        amount,
        cast_money_total(cast_money_total(end_value) - col(amount)).alias(
            "start_value"
        ),
        cast_money_total(end_value).alias("end_value"),
        share_of_total(amount, ["loss_year"]).alias("share_of_year"),
    )


def claim_size_percentiles(
    star: Star, hierarchy: Sequence[str] = ("product", "claim_type")
) -> DataFrame:
    """Compute the exact median and p90 claim amount at each rollup level of ``hierarchy``."""
    amounts = star.claims_with(*hierarchy).select(*hierarchy, "claim_amount")
    percentiles = exact_percentiles(
        explode_levels(amounts, rollup_levels(hierarchy)),
        ["level", *hierarchy],
        "claim_amount",
        {"median_severity": 0.5, "p90_severity": 0.9},
    )
    return percentiles.drop("level").withColumnRenamed("value_count", "claims")


def _year_over_year_claims(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Return current and prior year-to-date claims with display labels and ``is_current``."""
    as_of = star.calendar.as_of
    is_current = in_year_to_date("loss_date", as_of)
    return (
        star.claims_with(*attributes)
        .where(is_current | in_year_to_date("loss_date", as_of, years_back=1))
        .withColumns(
            {"is_current": is_current, **{name: caption(name) for name in attributes}}
        )
    )


def mix_and_size_effects(star: Star) -> DataFrame:
    """Decompose each region's change in mean severity into claim type mix and size effects."""
    periods = {"prior": ~col("is_current"), "current": col("is_current")}
    segment_totals = (
        _year_over_year_claims(star, ["region", "claim_type"])
        .where(isnotnull("claim_amount"))
        .groupBy("region", "claim_type")
        .agg(
            *[
                count_if(in_period).alias(f"claims_{name}")
                for name, in_period in periods.items()
            ],
            *[
                sum_where(in_period, "claim_amount").alias(name)
                for name, in_period in periods.items()
            ],
        )
    )
    severity = {name: ratio(name, f"claims_{name}") for name in periods}
    weight = {name: share_of_total(f"claims_{name}", ["region"]) for name in periods}
    region_severity = {
        name: ratio(
            group_total(name, ["region"]), group_total(f"claims_{name}", ["region"])
        )
        for name in periods
    }
    prior_severity = coalesce(severity["prior"], severity["current"])
    current_severity = coalesce(severity["current"], severity["prior"])
    effects = segment_totals.select(
        "region",
        "claim_type",
        "claims_prior",
        "claims_current",
        severity["prior"].alias("severity_prior"),
        severity["current"].alias("severity_current"),
        ((weight["current"] - weight["prior"]) * prior_severity).alias("mix_effect"),
        (weight["current"] * (current_severity - prior_severity)).alias("size_effect"),
        (ratio(region_severity["current"], region_severity["prior"]) - 1).alias(
            "region_change"
        ),
    )
    # Drop regions with no claims in one of the periods, since their weights are null.
    return effects.dropna(subset=["mix_effect"])


def drill_down_to_largest_increase(
    star: Star, attributes: Sequence[str] = DRILL_ATTRIBUTES
) -> DataFrame:
    """Drill down, one attribute at a time, to the segment with the largest incurred cost increase.

    The fact table is scanned once and pre-aggregated by all attributes. Each step queries that
    aggregate, which has at most one row per combination of dimension values.
    """
    is_current = col("is_current")
    aggs = {
        "claims": F.count("*"),
        "incurred_prior": sum_where(~is_current, "total_incurred"),
        "incurred_current": sum_where(is_current, "total_incurred"),
    }
    aggregated = materialize(
        _year_over_year_claims(star, attributes)
        .groupBy(*attributes)
        .agg(*alias_columns(aggs))
    )
    prior = cast_money_total(or_zero(F.sum("incurred_prior")))
    current = cast_money_total(or_zero(F.sum("incurred_current")))
    metrics = alias_columns(
        {
            "claims": or_zero(F.sum("claims")),
            "incurred_prior": prior,
            "incurred_current": current,
            "incurred_change": cast_money_total(current - prior),
        }
    )

    segment = aggregated
    remaining_attributes = list(attributes)
    steps = []
    while remaining_attributes:
        candidates = segment.unpivot(
            list(aggs), remaining_attributes, "driver", "member_label"
        )
        changes = candidates.groupBy("driver", "member_label").agg(*metrics)
        best = changes.orderBy(
            desc("incurred_change"), "driver", "member_label"
        ).first()
        if best is None:
            break
        steps.append((len(steps) + 1, *best))
        segment = segment.where(col(best["driver"]) == best["member_label"])
        remaining_attributes.remove(best["driver"])

    amount_fields = dict.fromkeys(
        ["incurred_prior", "incurred_current", "incurred_change"], MONEY_TOTAL
    )
    schema = schema_of(
        depth=INT, driver=TEXT, member_label=TEXT, claims=LONG, **amount_fields
    )
    grand_total = aggregated.agg(lit(0), lit(ALL), lit(ALL), *metrics)
    return constant_table(star.spark, steps, schema).union(grand_total)


def policy_histories(star: Star) -> DataFrame:
    """Summarize each policy's claim frequency, cost and gaps between losses.

    Claims are pre-aggregated by policy and day to limit skew: even a fleet policy has at most one
    row per day in its window partition.
    """
    aggs = {
        "claims": F.count("*"),
        "open_claims": count_if(is_open()),
        "large_losses": count_if(is_large_loss()),
        "incurred": F.sum("total_incurred"),
    }
    policy_claims = star.claims_with("open_status_flag").where(isnotnull("policy_id"))
    previous_loss = lag("loss_date").over(
        Window.partitionBy("policy_id").orderBy("loss_date")
    )
    daily_totals = (
        policy_claims.groupBy("policy_id", "loss_date")
        .agg(*alias_columns(aggs))
        .withColumn("gap", datediff("loss_date", previous_loss))
    )
    same_day_gap = when(col("claims") > 1, 0)
    histories = daily_totals.groupBy("policy_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("claims", "open_claims", "large_losses")
        ],
        F.min("loss_date").alias("first_loss_date"),
        F.max("loss_date").alias("last_loss_date"),
        F.min(least("gap", same_day_gap)).alias("shortest_gap_days"),
        F.max(greatest("gap", same_day_gap)).alias("longest_gap_days"),
        cast_money_total(F.sum("incurred")).alias("total_incurred"),
    )
    portfolio_incurred = star.claims.agg(F.sum("total_incurred")).scalar()
    return histories.withColumn(
        "share_of_incurred", ratio("total_incurred", portfolio_incurred)
    )
