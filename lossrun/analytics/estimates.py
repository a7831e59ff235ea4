"""Approximate aggregates from sketches whose size is independent of the number of claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

from lossrun.analytics.regions import by_region_and_overall, every_region
from lossrun.functions.arithmetic import ratio
from lossrun.functions.dates import explode_months, in_calendar, month_start, year_month
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import aggregate_by_level, cube_levels
from lossrun.operators.star import Star

SEVERITY_FRACTIONS = {"p50_severity": 0.5, "p90_severity": 0.9, "p99_severity": 0.99}

# KLL rank error at this size is under 0.1% with 99% confidence. Smaller inputs give exact results.
QUANTILE_SKETCH_SIZE = 4_096

# 2^15 registers give a standard error of about 0.6%.
SKETCH_LG_CONFIG_K = 15


def estimated_size_percentiles(
    star: Star, size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Estimate the p50, p90 and p99 claim amount by region and month, with subtotals.

    Builds one KLL sketch per region and month, then merges the sketches for the subtotals.
    """
    keys = ["region", "loss_month"]
    with_month = star.claims.withColumn("month", month_start("loss_date"))
    with_amount = with_month.dropna(subset=["claim_amount"])
    sketch = kll_sketch_agg_double(col("claim_amount").cast("double"), size).alias(
        "sketch"
    )
    monthly = star.sum_by(
        with_amount, ["region", "month"], count("*").alias("claims"), sketch
    )
    merged = aggregate_by_level(
        monthly.withColumn("loss_month", year_month("month")),
        cube_levels(keys),
        F.sum("claims").alias("claims"),
        kll_merge_agg_double("sketch", size).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(fraction))
        for name, fraction in SEVERITY_FRACTIONS.items()
    }
    return merged.select(*keys, "claims", *alias_columns(estimates))


def estimated_policy_counts(star: Star, months: int = 12) -> DataFrame:
    """Count claims and estimate their distinct policies over a trailing window, by region and month.

    Builds one HLL sketch per region and month, then merges it into every window containing it.
    """
    # The sketch ignores empty strings, so hash the id first.
    policy_hash = when(isnotnull("policy_id"), xxhash64("policy_id"))
    monthly = (
        star.claims.where(in_calendar("loss_date", star.calendar))
        .groupBy("region_key", month_start("loss_date").alias("own_month"))
        .agg(
            count("*").alias("claims"),
            hll_sketch_agg(policy_hash, SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    trailing_counts = (
        by_region_and_overall(star, monthly)
        .withColumn(
            "month",
            explode_months(col("own_month"), add_months("own_month", months - 1)),
        )
        .groupBy("region", "month")
        .agg(
            F.sum("claims").alias("claims"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("policies"),
        )
    )
    return (
        every_region(star)
        .withColumn("month", explode_months(star.calendar.start, star.calendar.as_of))
        .join(trailing_counts, ["region", "month"], "left")
        .fillna(0, ["claims", "policies"])
        .select("region", year_month("month").alias("loss_month"), "claims", "policies")
        .withColumn("claims_per_policy", ratio("claims", "policies"))
    )
