"""Review queue and risk score analytics. Scores prioritize manual review but do not prove fraud."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    when,
)

from lossrun.analytics.regions import by_region_and_overall
from lossrun.config import REVIEW_CAPACITIES
from lossrun.functions.arithmetic import clip, or_zero, ratio, rounded_ratio
from lossrun.functions.claims import is_flag_set, is_target
from lossrun.functions.logic import flag, explode_records
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import group_total, running_total
from lossrun.operators.ranking import (
    NumberedRows,
    add_global_row_number,
    ceil_percent_of,
    percent_rank,
)
from lossrun.operators.review import QUEUE_ORDER, SCORE_COLUMN, build_capacity_filters
from lossrun.operators.star import Star

SCORE_BINS = 10
PERCENTILE_PLACES = 6


def queue_positions(claims: DataFrame) -> NumberedRows:
    """Assign each claim a ``queue_position`` in review priority order."""
    projected = claims.select(
        *[key.name for key in QUEUE_ORDER], "synthetic_fraud_target_flag"
    )
    return add_global_row_number(
        projected, [key.ordering() for key in QUEUE_ORDER], "queue_position"
    )


def risk_ranking(claims: DataFrame) -> NumberedRows:
    """Assign each scored claim a position and percentile in ascending score order."""
    scored = claims.select("claim_id", SCORE_COLUMN).dropna(subset=[SCORE_COLUMN])
    ranked, total = add_global_row_number(
        scored, [SCORE_COLUMN, "claim_id"], "risk_position"
    )
    percentile = rounded_ratio("risk_position", lit(total), PERCENTILE_PLACES)
    return NumberedRows(ranked.withColumn("risk_rank_percentile", percentile), total)


def ranked_queue(
    claims: DataFrame, capacities: Sequence[int] = REVIEW_CAPACITIES
) -> DataFrame:
    """Return one row per claim and capacity, with its queue position and selection flag."""
    return expand_by_capacity(*queue_positions(claims), capacities)


def expand_by_capacity(
    queue: DataFrame, claim_count: int, capacities: Sequence[int] = REVIEW_CAPACITIES
) -> DataFrame:
    """Expand a ranked queue to one row per claim and capacity, flagging the selected claims."""
    scenarios = explode_records(
        {
            "capacity_pct": capacity,
            "places": lit(ceil_percent_of(claim_count, capacity)).cast("long"),
        }
        for capacity in capacities
    )
    return queue.select("*", scenarios).select(
        "capacity_pct",
        "claim_id",
        SCORE_COLUMN,
        "queue_position",
        "synthetic_fraud_target_flag",
        flag(col("queue_position") <= col("places")).alias("selected_for_review"),
    )


def capacity_lift(
    claims: DataFrame, capacities: Sequence[int] = REVIEW_CAPACITIES
) -> DataFrame:
    """Compute precision, recall and lift over random review at each capacity."""
    scenarios = explode_records(
        {
            "capacity_pct": capacity,
            "selected_claims": count_if(is_selected),
            "captured_targets": count_if(is_selected & is_target()),
            "targets": count_if(is_target()),
            "claims": count("*"),
        }
        for capacity, is_selected in build_capacity_filters(
            claims, QUEUE_ORDER, capacities
        ).items()
    )
    precision = ratio("captured_targets", "selected_claims")
    return claims.select(scenarios).select(
        "capacity_pct",
        "selected_claims",
        "captured_targets",
        precision.alias("review_precision"),
        ratio("captured_targets", "targets").alias("synthetic_target_recall"),
        (1 - precision).alias("non_target_review_rate"),
        ratio(precision, ratio("targets", "claims")).alias("lift_vs_random"),
    )


def score_positions(claims: DataFrame, scale: int = PERCENTILE_PLACES) -> DataFrame:
    """Compute each scored claim's ascending position and percentile, and descending percent rank.

    Both orderings break ties by claim ID, so one sort is enough: the descending position is
    derived from the first and last positions of the claim's tie group. The score's data type
    bounds the number of tie groups.
    """
    sort_order = [asc_nulls_last(SCORE_COLUMN), "claim_id"]
    numbered = add_global_row_number(
        claims.select("claim_id", SCORE_COLUMN), sort_order
    ).rows
    tie_groups = (
        numbered.dropna(subset=[SCORE_COLUMN])
        .groupBy(SCORE_COLUMN)
        .agg(F.min("position").alias("run_start"), F.max("position").alias("run_end"))
        .withColumn("scored", F.max("run_end").over(Window.partitionBy()))
    )
    rows_ahead = (col("scored") - col("run_end")) + (col("position") - col("run_start"))
    return numbered.join(broadcast(tie_groups), SCORE_COLUMN, "left").select(
        "claim_id",
        when(isnotnull("scored"), col("position")).alias("risk_position"),
        rounded_ratio("position", "scored", scale).alias("risk_rank_percentile"),
        percent_rank(rows_ahead, "scored").alias("risk_rank"),
    )


def _cumulative_score_counts(star: Star) -> DataFrame:
    """Count claims and targets by region group and score, with descending running totals."""
    aggregations = {"claims": count("*"), "targets": count_if(is_target())}
    scored = star.claims.dropna(subset=[SCORE_COLUMN])
    partial_counts = scored.groupBy("region_key", SCORE_COLUMN).agg(
        *alias_columns(aggregations)
    )
    score_counts = (
        by_region_and_overall(star, partial_counts, show_unknown=True)
        .repartition("region")
        .groupBy("region", SCORE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )
    score_desc = [desc(SCORE_COLUMN)]
    return score_counts.withColumns(
        {
            "selected_claims": running_total("claims", ["region"], score_desc),
            "captured_targets": running_total("targets", ["region"], score_desc),
            "scored_claims": group_total("claims", ["region"]),
            "all_targets": group_total("targets", ["region"]),
        }
    )


def threshold_curve(star: Star) -> DataFrame:
    """Compute workload, precision, recall and false positive rate at each score threshold.

    Results are reported overall and by region.
    """
    false_positives = col("selected_claims") - col("captured_targets")
    non_targets = col("scored_claims") - col("all_targets")
    return _cumulative_score_counts(star).select(
        "region",
        col(SCORE_COLUMN).alias("threshold"),
        "selected_claims",
        "captured_targets",
        ratio("selected_claims", "scored_claims").alias("review_share"),
        ratio("captured_targets", "selected_claims").alias("review_precision"),
        ratio("captured_targets", "all_targets").alias("target_recall"),
        ratio(false_positives, non_targets).alias("non_target_selection_rate"),
    )


def score_cutoffs(
    star: Star, capacities: Sequence[int] = REVIEW_CAPACITIES
) -> DataFrame:
    """Find the highest score threshold that fills each capacity, overall and by region.

    All claims tied at the cutoff are included, which can exceed the capacity. Counts are exact.
    """
    scaled_capacity = col("scored_claims") * col("capacity_pct")
    claims_above = col("selected_claims") - col("claims")
    return (
        _cumulative_score_counts(star)
        .withColumn("capacity_pct", explode(lit(list(capacities))))
        .where(
            (100 * claims_above < scaled_capacity)
            & (scaled_capacity <= 100 * col("selected_claims"))
        )
        .select(
            "region",
            "capacity_pct",
            "scored_claims",
            col(SCORE_COLUMN).alias("cutoff_score"),
            claims_above.alias("claims_above"),
            col("selected_claims").alias("claims_at_or_above"),
        )
    )


def score_drift(claims: DataFrame) -> DataFrame:
    """Compute the referral rate and population stability index (PSI) per ingestion batch.

    The baseline for each batch is all preceding batches combined.
    """
    score_bin = clip(floor(col(SCORE_COLUMN) * SCORE_BINS / 100), 0, SCORE_BINS - 1)
    bin_counts = {
        f"bin_{index}": count_if(col("bin") == index) for index in range(SCORE_BINS)
    }
    counts = {
        "claims": count("*"),
        "referrals": count_if(is_flag_set("fraud_referral_flag")),
        **bin_counts,
    }
    baseline_window = Window.orderBy("ingestion_batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batches = (
        claims.dropna(subset=[SCORE_COLUMN, "ingestion_batch"])
        .withColumn("bin", score_bin)
        .groupBy("ingestion_batch")
        .agg(*alias_columns(counts))
        .withColumns(
            {
                f"baseline_{name}": or_zero(F.sum(name).over(baseline_window))
                for name in counts
            }
        )
    )

    def psi_term(bin_name: str) -> Column:
        """Return one bin's PSI term, with add-one smoothing to avoid log(0) on empty bins."""
        current_share, baseline_share = (
            (col(f"{prefix}{bin_name}") + 1) / (col(f"{prefix}claims") + SCORE_BINS)
            for prefix in ("", "baseline_")
        )
        return (current_share - baseline_share) * log(current_share / baseline_share)

    return batches.select(
        "ingestion_batch",
        "claims",
        "baseline_claims",
        ratio("referrals", "claims").alias("referral_rate"),
        ratio("baseline_referrals", "baseline_claims").alias("baseline_referral_rate"),
        when(col("baseline_claims") > 0, sum(map(psi_term, bin_counts))).alias(
            "stability_index"
        ),
    )
