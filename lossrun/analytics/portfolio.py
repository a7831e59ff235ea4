"""Single-row summary of portfolio metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    percentile,
    sort_array,
    struct,
)

from lossrun.functions.arithmetic import cast_money_total, or_zero, ratio
from lossrun.functions.claims import has_status, is_high_risk, is_open
from lossrun.operators.corrections import DUPLICATE_ROW
from lossrun.operators.frames import alias_columns
from lossrun.operators.star import Star

_SUM_COLUMNS = ("paid_amount", "reserve_amount", "total_incurred")
_AVG_COLUMNS = (
    "claim_amount",
    "settlement_days",
    "sla_met_flag",
    "fraud_referral_flag",
    "reopened_flag",
    "complaint_flag",
)


def portfolio_snapshot(star: Star, raw_rows: int | None = None) -> DataFrame:
    """Compute volume, cost, service, risk and data quality metrics over the whole fact table.

    Flag-based rates are means of the non-null flags. ``raw_rows`` is the row count of the source
    extract; it defaults to the number of claims plus the number of logged duplicates.
    """
    counts = {
        "claims": count("*"),
        "open_claims": count_if(is_open()),
        "settled_claims": count_if(has_status("Settled")),
        "high_risk_claims": count_if(is_high_risk()),
    }
    # Pre-aggregate by settlement days so exact percentiles need no second scan of the fact table.
    by_settlement_days = (
        star.claims_with("claim_status", "open_status_flag")
        .groupBy(col("settlement_days").alias("days"))
        .agg(
            *alias_columns(counts),
            *[F.sum(name).alias(name) for name in (*_SUM_COLUMNS, *_AVG_COLUMNS)],
            *[count(name).alias(f"{name}_values") for name in _AVG_COLUMNS],
            F.min("loss_date").alias("date_min"),
            F.max("loss_date").alias("date_max"),
        )
    )

    def sum_counts(name: str) -> Column:
        return or_zero(F.sum(name))

    def mean(name: str) -> Column:
        return ratio(F.sum(name), F.sum(f"{name}_values"))

    is_duplicate = col("issue_type") == DUPLICATE_ROW
    issue_count, duplicate_count = star.issues.agg(
        count("*"), count_if(is_duplicate)
    ).first()
    extract_rows = (
        sum_counts("claims") + duplicate_count if raw_rows is None else lit(raw_rows)
    )
    metrics = {
        "as_of_date": lit(star.calendar.as_of),
        "claims": sum_counts("claims"),
        "open_claims": sum_counts("open_claims"),
        "settled_claims": sum_counts("settled_claims"),
        "total_claim_amount": cast_money_total(F.sum("claim_amount")),
        "total_paid": cast_money_total(F.sum("paid_amount")),
        "outstanding_reserve": cast_money_total(F.sum("reserve_amount")),
        "total_incurred": cast_money_total(F.sum("total_incurred")),
        "average_severity": mean("claim_amount"),
        "median_settlement_days": percentile("days", 0.5, col("claims")),
        "average_settlement_days": mean("settlement_days"),
        "p90_settlement_days": percentile("days", 0.9, col("claims")),
        "sla_compliance": mean("sla_met_flag"),
        "high_risk_claims": sum_counts("high_risk_claims"),
        "high_risk_rate": ratio(sum_counts("high_risk_claims"), sum_counts("claims")),
        "fraud_referral_rate": mean("fraud_referral_flag"),
        "reopen_rate": mean("reopened_flag"),
        "complaint_rate": mean("complaint_flag"),
        "raw_rows": extract_rows.cast("long"),
        "detected_issues": lit(issue_count).cast("long"),
        "data_quality_score": 1 - ratio(lit(issue_count), extract_rows),
        "date_min": F.min("date_min"),
        "date_max": F.max("date_max"),
    }
    return by_settlement_days.agg(*alias_columns(metrics))


def with_scenarios(metrics: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Add the small set of review capacity scenarios as an array of structs, sorted ascending."""
    scenario_array = scenarios.agg(sort_array(collect_list(struct("*")))).scalar()
    return metrics.withColumn("capacity_scenarios", scenario_array)
