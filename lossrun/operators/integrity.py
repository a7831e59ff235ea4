"""Integrity checks for the claims fact table: grain, amounts, dates, keys and reconciliation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from lossrun.config import EXPECTED_ISSUE_PERCENT
from lossrun.functions import ColumnOrName, column
from lossrun.functions.arithmetic import cast_money_total, or_zero, ratio
from lossrun.functions.claims import incurred_difference
from lossrun.functions.logic import any_of, is_not_true, is_true, explode_records
from lossrun.functions.text import blank_to_null, caption
from lossrun.operators.frames import alias_columns
from lossrun.operators.star import Star
from lossrun.schemas import DIMENSIONS
from lossrun.sources.sizing import broadcast_if_small

# Amounts are whole cents, so both tolerances allow a difference of one cent.
SCORECARD_TOLERANCE = Decimal("0.01")
RECONCILIATION_TOLERANCE = Decimal("0.011")

# A recomputed metric may differ from the published one by the greater of these tolerances.
METRIC_ABSOLUTE_TOLERANCE = 0.02
METRIC_RELATIVE_TOLERANCE = 1e-9


def find_failed_checks(claims: DataFrame) -> DataFrame:
    """Run six checks and count the failing rows and distinct claim ids for each one that fails."""
    failure_conditions = {
        "INVALID_AMOUNT": is_not_true(col("claim_amount") > 0),
        "INVALID_REPORT_ORDER": col("report_date") < col("loss_date"),
        "INVALID_SETTLEMENT_ORDER": col("settlement_date") < col("report_date"),
        "INCURRED_MISMATCH": F.abs(incurred_difference()) > SCORECARD_TOLERANCE,
    }
    counts_by_id = claims.groupBy(blank_to_null("claim_id").alias("id")).agg(
        F.count("*").alias("copies"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
    row_count = col("copies")
    failure_counts = {
        "MISSING_CLAIM_ID": when(isnull("id"), row_count),
        **{name: col(name) for name in failure_conditions},
        "DUPLICATE_CLAIM": when(row_count > 1, row_count),
    }
    checks = explode_records(
        {
            "issue_type": name,
            "issue_count": F.sum(count),
            "affected_claims": count_if((count > 0) & isnotnull("id")),
        }
        for name, count in failure_counts.items()
    )
    return (
        counts_by_id.select(checks)
        .where(col("issue_count") > 0)
        .orderBy(desc("issue_count"))
    )


def find_orphans(star: Star) -> DataFrame:
    """Return each orphaned foreign key value, including null, with its claim count and cost.

    Keys are checked with joins, so dimensions can be of any size. If they are small enough to
    broadcast, only the orphaned claims are shuffled.
    """
    claims, orphan_conditions = star.claims, {}
    for dimension in DIMENSIONS:
        key_alias = f"_known_{dimension.key}"
        dimension_keys = (
            star.dimension(dimension)
            .select(col(dimension.key).alias(key_alias))
            .distinct()
        )
        join_condition = col(dimension.key) == col(key_alias)
        claims = claims.join(broadcast_if_small(dimension_keys), join_condition, "left")
        orphan_conditions[dimension.key] = isnull(key_alias)
    key_records = explode_records(
        {"key_column": key, "key_value": caption(key), "is_orphan": condition}
        for key, condition in orphan_conditions.items()
    )
    return (
        claims.where(any_of(orphan_conditions.values()))
        .select("claim_id", "total_incurred", key_records)
        .where("is_orphan")
        .groupBy("key_column", "key_value")
        .agg(
            F.count("*").alias("claims"),
            F.sum("total_incurred").alias("total_incurred"),
            F.min("claim_id").alias("first_claim_id"),
        )
    )


def reconcile_financials(
    claims: DataFrame, tolerance: Decimal = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Reconcile incurred with paid plus reserve per ingestion batch, and report its worst claim."""
    abs_diff = F.abs(incurred_difference())
    batch = caption("ingestion_batch").alias("ingestion_batch")
    batch_totals = claims.groupBy(batch).agg(
        F.count("*").alias("claims"),
        count_if(abs_diff.isNull()).alias("unchecked_claims"),
        count_if(abs_diff > tolerance).alias("mismatched_claims"),
        cast_money_total(F.sum(incurred_difference())).alias("net_difference"),
        cast_money_total(F.max(abs_diff)).alias("largest_difference"),
    )
    # A string aggregation buffer forces a sort aggregate, so run it on mismatched claims only.
    worst_claim_id = min_by("claim_id", struct(-abs_diff, "claim_id")).alias(
        "worst_claim_id"
    )
    worst_claims = claims.where(abs_diff > tolerance).groupBy(batch).agg(worst_claim_id)
    joined = batch_totals.join(worst_claims, "ingestion_batch", "left")
    return joined.withColumn("reconciled", col("mismatched_claims") == 0)


def reconcile_metrics(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare two single-row DataFrames with the same numeric columns, one row per metric."""

    def unpivot_metrics(metrics: DataFrame, value_column: str) -> DataFrame:
        values = metrics.select(*[col(name).cast("double") for name in metrics.columns])
        return values.unpivot([], None, "metric", value_column)

    joined = unpivot_metrics(published, "published").join(
        unpivot_metrics(recomputed, "recomputed"), "metric"
    )
    expected = col("published")
    actual = col("recomputed")
    tolerance = greatest(
        F.abs(expected) * METRIC_RELATIVE_TOLERANCE, lit(METRIC_ABSOLUTE_TOLERANCE)
    )
    is_reconciled = coalesce(
        F.abs(expected - actual) <= tolerance, expected.eqNullSafe(actual)
    )
    return joined.withColumns(
        {"allowed_difference": tolerance, "reconciled": is_reconciled}
    )


def is_issue_rate_in_range(
    issue_count: ColumnOrName, claim_count: ColumnOrName
) -> Column:
    """Return true if there are claims and the issue rate is in the expected range, inclusive."""
    lower_bound, upper_bound = (
        column(claim_count) * percent for percent in EXPECTED_ISSUE_PERCENT
    )
    return (column(claim_count) > 0) & (100 * column(issue_count)).between(
        lower_bound, upper_bound
    )


def run_release_checks(star: Star) -> DataFrame:
    """Run six pre-release checks on the fact table and issue log, returning status and evidence."""
    has_invalid_dates = (col("report_date") < col("loss_date")) | (
        col("settlement_date") > star.calendar.as_of
    )
    duplicate_count = (
        star.claims.groupBy("claim_id").count().agg(or_zero(F.sum(col("count") - 1)))
    )
    metrics = star.claims.agg(
        *alias_columns(
            {
                "claims": F.count("*"),
                "bad_amounts": count_if(is_not_true(col("claim_amount") > 0)),
                "bad_dates": count_if(has_invalid_dates),
                "largest_gap": F.max(F.abs(incurred_difference())),
            }
        )
    ).withColumns(
        {
            "surplus_rows": duplicate_count.scalar(),
            "orphans": find_orphans(star).agg(F.count("*")).scalar(),
            "issues": star.issues.agg(F.count("*")).scalar(),
        }
    )

    def build_check(
        name: str, observed: Column, passed: Column, evidence: Column
    ) -> dict[str, Column]:
        return {
            "check_name": lit(name),
            "observed": observed.cast("double"),
            "status": when(is_true(passed), "PASS").otherwise("FAIL"),
            "evidence": evidence,
        }

    def expect_zero(
        name: str, count_column: str, description: str
    ) -> dict[str, Column]:
        evidence = format_string(
            f"%,d {description} among %,d claims.", count_column, "claims"
        )
        return build_check(name, col(count_column), col(count_column) == 0, evidence)

    return metrics.select(
        explode_records(
            [
                expect_zero("unique_grain", "surplus_rows", "repeats of a claim id"),
                expect_zero(
                    "positive_amounts", "bad_amounts", "missing or non-positive amounts"
                ),
                expect_zero(
                    "lifecycle_dates",
                    "bad_dates",
                    "early reports or future settlements",
                ),
                expect_zero(
                    "dimension_keys", "orphans", "key values unknown to their dimension"
                ),
                build_check(
                    "issue_rate",
                    ratio("issues", "claims"),
                    is_issue_rate_in_range("issues", "claims"),
                    format_string(
                        "%,d issues logged for %,d claims.", "issues", "claims"
                    ),
                ),
                build_check(
                    "financial_reconciliation",
                    col("largest_gap"),
                    col("largest_gap") <= RECONCILIATION_TOLERANCE,
                    concat(
                        lit("Largest gap to paid plus reserve: "),
                        caption("largest_gap"),
                    ),
                ),
            ]
        )
    )
