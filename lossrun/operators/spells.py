"""Build claim status intervals (spells): maximal runs of consecutive messages with the same status.

This is a gaps-and-islands problem. Windowing over a whole claim would send all messages of a skewed
claim to one task, so runs are first found per claim and day. The per-claim window then sorts only
one summary row per day to merge and number the runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from lossrun.functions.logic import flag
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import running_total
from lossrun.operators.ranking import first_n_per_group
from lossrun.sources.scratch import materialize

_CLAIM_DAY_KEYS = ["claim_id", "from_date"]


def build_status_intervals(messages_df: DataFrame) -> DataFrame:
    """Return one row per status interval.

    A claim's messages with the same timestamp are deduplicated, keeping the highest message ID.
    Null is treated as a status of its own.
    """
    runs_df = materialize(_find_intraday_runs(messages_df))
    intervals_df = runs_df.join(_link_adjacent_days(runs_df), _CLAIM_DAY_KEYS).where(
        col("run") > col("continued")
    )
    ended_at = coalesce("next_run_at", "later_change_at")
    duration_seconds = (ended_at - col("changed_at")).cast("decimal(24,6)")
    return intervals_df.select(
        "claim_id",
        (col("spells_so_far") - col("runs") + col("run"))
        .cast("int")
        .alias("spell_number"),
        "claim_status",
        col("message_id").alias("first_message_id"),
        "from_date",
        to_date(ended_at).alias("to_date"),
        floor(duration_seconds).cast("long").alias("duration_seconds"),
        ended_at.isNull().alias("is_current"),
    )


def _find_intraday_runs(messages_df: DataFrame) -> DataFrame:
    """Return each run's first message, its run number within the day and the next run's start."""
    status_df = messages_df.select(
        "claim_id", "changed_at", "message_id", "claim_status"
    )
    deduped_df = first_n_per_group(
        status_df, ["claim_id", "changed_at"], [desc("message_id")], 1, "run"
    )
    day_window = Window.partitionBy(*_CLAIM_DAY_KEYS).orderBy("changed_at")
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    status = struct("claim_status")
    return (
        deduped_df.withColumn("from_date", to_date("changed_at"))
        .withColumn("unchanged", status.eqNullSafe(lag(status).over(day_window)))
        .where("NOT unchanged")
        .withColumn("run", row_number().over(day_window))
        .withColumn("next_run_at", lead("changed_at").over(day_window))
    )


def _link_adjacent_days(runs_df: DataFrame) -> DataFrame:
    """Summarize runs per claim and day.

    Flags whether the day's first run continues the previous status, and adds the running interval
    count and the time of the first status change on a later day.
    """
    daily_aggs = {
        "runs": count("*"),
        "opening": min_by(struct("claim_status"), "run"),
        "closing": max_by(struct("claim_status"), "run"),
        "first_at": F.min("changed_at"),
        "second_at": F.min("next_run_at"),
    }
    claim_window = Window.partitionBy("claim_id")
    prev_closing_status = lag("closing").over(claim_window.orderBy("from_date"))
    later_days_window = claim_window.orderBy(desc("from_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_change_at = when(col("continued") == 1, col("second_at")).otherwise(
        col("first_at")
    )
    new_interval_count = col("runs") - col("continued")
    return (
        runs_df.groupBy(*_CLAIM_DAY_KEYS)
        .agg(*alias_columns(daily_aggs))
        .withColumn("continued", flag(col("opening").eqNullSafe(prev_closing_status)))
        .withColumn(
            "spells_so_far",
            running_total(new_interval_count, ["claim_id"], ["from_date"]),
        )
        .withColumn("later_change_at", F.min(first_change_at).over(later_days_window))
    )
