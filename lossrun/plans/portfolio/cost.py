"""Claim cost analyses."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.analytics import exposure
from lossrun.models.relativities import fit_relativities
from lossrun.operators.star import Star


def segment_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top ten claim type and region segments by cost, with their shares."""
    return exposure.top_segments(Star.open(spark, folder))


def incurred_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Build a yearly incurred cost waterfall by claim type, with running start, end and share."""
    return exposure.waterfall(Star.open(spark, folder))


def severity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and p90 of claim size overall, by product and by claim type."""
    return exposure.claim_size_percentiles(Star.open(spark, folder))


def severity_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each region's change in mean claim size into claim type mix and size effects."""
    return exposure.mix_and_size_effects(Star.open(spark, folder))


def severity_relativities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the separate effects of product, claim type, region and loss year on claim size."""
    return fit_relativities(Star.open(spark, folder))


def root_cause_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down one dimension at a time to the segment with the largest cost increase."""
    return exposure.drill_down_to_largest_increase(Star.open(spark, folder))


def policy_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each policy's claim frequency, cost, large losses and time between losses."""
    return exposure.policy_histories(Star.open(spark, folder))
