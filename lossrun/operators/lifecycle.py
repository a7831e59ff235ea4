"""Derive claim lifecycle dates and stage durations as of a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, when

from lossrun.config import AS_OF, SETTLED_STATUSES
from lossrun.functions.arithmetic import clip
from lossrun.functions.claims import is_finished
from lossrun.functions.dates import date_key, year_month
from lossrun.functions.text import matches_any_label

# The start and end date columns of each stage.
STAGES = {
    "reporting": ("loss_date", "report_date"),
    "assignment": ("report_date", "assignment_date"),
    "assessment": ("assignment_date", "assessment_date"),
    "decision": ("assessment_date", "decision_date"),
    "settlement": ("report_date", "settlement_date"),
}
HANDLING_STAGES = ("assignment", "assessment", "decision")


def stage_days(stage: str) -> Column:
    """Return a stage's duration in days: negative for out-of-order dates, null if one is null."""
    start, end = STAGES[stage]
    return datediff(end, start)


def censor_dates(claims: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Cap the report date at ``as_of``, and set later (planned) handling dates to null."""
    report_date = col("report_date")
    date_columns = [f"{stage}_date" for stage in HANDLING_STAGES]
    return claims.withColumns(
        {
            "report_date": when(report_date > as_of, as_of).otherwise(report_date),
            **{name: when(col(name) <= as_of, col(name)) for name in date_columns},
        }
    )


def with_cycle_days(claims: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add the reporting delay, settlement time of settled claims and age of open claims in days."""
    age_days = clip(datediff(lit(as_of), "report_date"), lowest=0)
    is_settled = matches_any_label("claim_status", SETTLED_STATUSES)
    return claims.withColumns(
        {
            "reporting_delay_days": stage_days("reporting"),
            "settlement_days": when(is_settled, stage_days("settlement")),
            "open_claim_age_days": when(is_finished(), 0).otherwise(age_days),
        }
    )


def with_stage_days(claims: DataFrame) -> DataFrame:
    """Add the days spent on assignment, assessment and decision."""
    return claims.withColumns(
        {f"{stage}_days": stage_days(stage) for stage in HANDLING_STAGES}
    )


def with_date_keys(claims: DataFrame) -> DataFrame:
    """Add the date dimension keys for the loss, report and settlement dates."""
    date_columns = ("loss_date", "report_date", "settlement_date")
    return claims.withColumns({f"{name}_key": date_key(name) for name in date_columns})


def with_ingestion_batch(claims: DataFrame) -> DataFrame:
    """Add the ingestion batch, which is the year and month of the report date."""
    return claims.withColumn("ingestion_batch", year_month("report_date"))


def with_lifecycle(claims: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Censor dates at ``as_of``, then add durations, date keys and the ingestion batch."""
    return (
        claims.transform(censor_dates, as_of)
        .transform(with_cycle_days, as_of)
        .transform(with_stage_days)
        .transform(with_date_keys)
        .transform(with_ingestion_batch)
    )
