"""Aggregate daily feed activity by event time, no matter how late messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, struct, to_date, when

from lossrun.functions.logic import explode_records
from lossrun.schemas import DATE, LONG, schema_of
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables
from lossrun.streaming.batch_log import BatchLog
from lossrun.streaming.runner import run_available_batches, stream_table
from lossrun.streaming.sightings import count_occurrences, summarize_occurrences

LATE_THRESHOLD_SECONDS = 86_400

_COUNT_COLUMNS = ("messages", "claims", "late_messages")
_DAILY_INTAKE_SCHEMA = schema_of(
    change_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG), longest_delay_seconds=LONG
)


def count_intake_occurrences(feed: DataFrame) -> DataFrame:
    """Return an update-mode stream of counts per message (with its delay) and per claim and day.

    The state store keeps about 100 bytes on disk for each message and each (claim, day) pair.
    """
    delay_seconds = (col("received_at") - col("changed_at")).cast("decimal(24,6)")
    message_and_claim = explode_records(
        [
            {"is_message": True, "id": col("message_id").cast("string")},
            {"is_message": False, "id": col("claim_id")},
        ]
    )
    occurrences_df = feed.select(
        to_date("changed_at").alias("change_date"),
        floor(delay_seconds).cast("long").alias("value"),
        message_and_claim,
    )
    return count_occurrences(
        occurrences_df.withColumn("key", struct("change_date", "is_message", "id"))
    )


def track_daily_intake(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Write each micro-batch's increments to daily message and claim counts; return the totals."""
    increment_log = BatchLog(outputs.within("daily_intake"), _DAILY_INTAKE_SCHEMA)
    delay = when(col("is_message"), col("value"))

    def write_increments(batch_df: DataFrame, batch_id: int) -> None:
        new_keys_df = (
            summarize_occurrences(batch_df).where("is_new").select("key.*", "value")
        )
        daily_df = new_keys_df.groupBy("change_date").agg(
            count_if("is_message").alias("messages"),
            count_if(~col("is_message")).alias("claims"),
            count_if(delay > LATE_THRESHOLD_SECONDS).alias("late_messages"),
            F.max(delay).alias("longest_delay_seconds"),
        )
        increment_log.save(batch_id, daily_df)

    run_available_batches(
        count_intake_occurrences(feed), outputs, write_increments, "update"
    )
    max_delay = F.max("longest_delay_seconds").alias("longest_delay_seconds")
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return increment_log.read().groupBy("change_date").agg(*totals, max_delay)


def stream_daily_intake(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track deduplicated daily feed activity and arrival delay by event time."""
    outputs = Outputs.for_job(spark, "stream_daily_intake", out)
    feed = stream_table(Tables(spark, folder), "claim_feed", outputs, files_per_batch)
    return track_daily_intake(feed, outputs)
