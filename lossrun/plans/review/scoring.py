"""Monitor the risk score and train improved scoring models on review outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossrun.analytics import review
from lossrun.config import NEWER_CLAIMS_FROM
from lossrun.models import review_targets
from lossrun.operators.star import Star


def score_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute workload, precision, recall and false positives per threshold, overall and by region."""
    return review.threshold_curve(Star.open(spark, folder))


def score_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each ingestion batch's scores and referral rate against all earlier ones."""
    return review.score_drift(Star.open(spark, folder).claims)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a monotonic calibration from risk score to the observed rate of review targets."""
    return review_targets.calibrate_scores(Star.open(spark, folder).claims)


def risk_weight_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Re-estimate the weights of the risk rule's eight terms from review outcomes."""
    return review_targets.refit_risk_weights(Star.open(spark, folder))


def review_target_model(
    spark: SparkSession, folder: str, since: date = NEWER_CLAIMS_FROM
) -> DataFrame:
    """Train a review target classifier on past review outcomes and score the newer claims."""
    return review_targets.score_newer_claims(Star.open(spark, folder).claims, since)
