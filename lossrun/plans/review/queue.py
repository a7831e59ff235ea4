"""Build the review queue and evaluate its performance."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.analytics import review
from lossrun.analytics.review_schedule import carryover_schedule
from lossrun.operators.star import Star
from lossrun.sources.outputs import Outputs


def write_scenarios(claims: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the capacity scenarios as CSV and read them back."""
    scenarios = review.capacity_lift(claims)
    path = outputs.write_csv("capacity_scenarios", scenarios)
    return outputs.spark.read.csv(path, scenarios.schema, header=True, mode="FAILFAST")


def investigation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the whole portfolio for review and flag the claims selected at each capacity."""
    return review.ranked_queue(Star.open(spark, folder).claims)


def review_capacity_scenarios(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the review queue's precision, recall and lift at each capacity as CSV."""
    outputs = Outputs.for_job(spark, "review_capacity_scenarios", out)
    return write_scenarios(Star.open(spark, folder).claims, outputs)


def risk_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scored claim's exact rank and percentile within the portfolio."""
    return review.score_positions(Star.open(spark, folder).claims)


def review_schedule_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Fill monthly review capacity with the highest-risk pending claims, carrying over the rest."""
    return carryover_schedule(Star.open(spark, folder).claims)


def approx_review_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the score cutoff for each region's review capacity without ranking every claim."""
    return review.score_cutoffs(Star.open(spark, folder))
