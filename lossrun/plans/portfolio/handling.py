"""Claim handling analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossrun.analytics import operations
from lossrun.config import NEWER_CLAIMS_FROM
from lossrun.models.settlement_time import forecast_newer_claims
from lossrun.operators.star import Star


def handler_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute workload, claim value, speed and quality metrics for each handler."""
    return operations.handler_metrics(Star.open(spark, folder))


def handler_peer_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each handler with all handlers in the same region."""
    return operations.compare_handlers_to_peers(Star.open(spark, folder))


def handler_capacity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each handler's monthly assignments with capacity, carrying the excess forward."""
    return operations.capacity_load(Star.open(spark, folder))


def aged_reserve_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each handler's top ten aged open claims by reserve."""
    return operations.largest_aged_reserves(Star.open(spark, folder))


def backlog_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize open backlog size, age, queues and reserves by region and team."""
    return operations.backlog_by_team(Star.open(spark, folder))


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the open and aged backlog at every month end."""
    return operations.month_end_backlog(Star.open(spark, folder))


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the duration of each lifecycle stage by claim complexity."""
    return operations.stage_times(Star.open(spark, folder).claims)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare suppliers on queue size, speed, out-of-region work and like-for-like cost."""
    return operations.supplier_metrics(Star.open(spark, folder))


def settlement_days_model(
    spark: SparkSession, folder: str, since: date = NEWER_CLAIMS_FROM
) -> DataFrame:
    """Train a settlement time model and flag newer claims predicted to miss their SLA target."""
    return forecast_newer_claims(Star.open(spark, folder).claims, since)
