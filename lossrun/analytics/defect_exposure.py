"""Cost and review workload affected by each type of data quality issue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from lossrun.config import ALL, DEFAULT_REVIEW_CAPACITY
from lossrun.functions.arithmetic import mean, or_zero, ratio, sum_where
from lossrun.functions.claims import is_open
from lossrun.functions.logic import explode_records
from lossrun.operators.frames import alias_columns
from lossrun.operators.ranking import ceil_percent_of
from lossrun.operators.star import Star


def exposure_by_defect(
    star: Star, capacity: int = DEFAULT_REVIEW_CAPACITY
) -> DataFrame:
    """Summarize the distinct affected claims, their cost and risk rank, by issue type and overall.

    Requires a published star schema. The fact and ranking tables are joined on their existing
    buckets, so only the issues are shuffled, after being pre-aggregated per claim.
    """
    ranking = star.ranking("risk_ranking")
    scored_count = star.stored_rows("risk_ranking")
    if ranking is None:
        raise ValueError("Publish the star first, so that it has its risk ranking")
    breakdowns = explode_records(
        [
            {"breakdown": "total", "category": ALL},
            {"breakdown": "issue_type", "category": col("issue_type")},
        ]
    )
    claim_issues = star.issues.select("claim_id", breakdowns)
    claims = star.claims.select(
        "claim_id",
        "status_key",
        "total_incurred",
        "reserve_amount",
        lit(True).alias("loaded"),
    )
    issue_counts = claim_issues.groupBy(*claim_issues.columns).count()
    affected = issue_counts.join(claims, "claim_id", "left").join(
        ranking, "claim_id", "left"
    )
    is_selected = col("risk_position") > scored_count - ceil_percent_of(
        scored_count, capacity
    )
    metrics = {
        "issues": F.sum("count"),
        "unloaded_issues": or_zero(sum_where(isnull("loaded"), "count")),
        "affected_claims": count("loaded"),
        "affected_incurred": F.sum("total_incurred"),
        "incurred_share": F.sum("total_incurred"),
        "open_reserve": sum_where(is_open(), "reserve_amount"),
        "average_risk_percentile": mean(
            col("risk_rank_percentile").cast("decimal(7,6)")
        ),
        "selected_claims": count_if(is_selected),
    }
    enriched = star.describe(affected, ["open_status_flag"])
    portfolio_incurred = star.claims.agg(F.sum("total_incurred")).scalar()
    by_defect = enriched.groupBy("breakdown", "category").agg(*alias_columns(metrics))
    return by_defect.withColumn(
        "incurred_share", ratio("incurred_share", portfolio_incurred)
    )
