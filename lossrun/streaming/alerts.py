"""Emit one review alert per claim when its messages first meet the referral rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from lossrun.functions.claims import REFERRAL_SCORE, is_referred
from lossrun.operators.duplicates import keep_first
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables, constant_table
from lossrun.streaming.batch_log import BatchLog
from lossrun.streaming.runner import run_available_batches, stream_table
from lossrun.streaming.sightings import count_occurrences, summarize_occurrences


def count_referral_occurrences(feed: DataFrame) -> DataFrame:
    """Return an update-mode stream counting qualifying messages per message ID and per claim."""
    qualifying_df = feed.where(is_referred()).select(
        "claim_id",
        struct("message_id", "fraud_risk_score", "claim_amount").alias("value"),
        explode(array("message_id", lit(None))).alias("message_id"),
    )
    return count_occurrences(
        qualifying_df.withColumn("key", struct("claim_id", "message_id"))
    )


def find_new_alerts(occurrences_df: DataFrame) -> DataFrame:
    """Return each claim's earliest qualifying message, if it is new in this micro-batch.

    The input is a micro-batch of ``count_referral_occurrences``. If files arrive out of order, an
    earlier message can follow the one that raised the alert. It is then flagged ``is_amendment``,
    so that consumers update the existing alert instead of raising another.
    """
    is_claim = isnull("key.message_id")
    is_new = col("is_new")
    claims_df = (
        summarize_occurrences(occurrences_df)
        .groupBy("key.claim_id")
        .agg(
            F.min("value").alias("first"),
            F.min(when(is_new, col("key.message_id"))).alias("first_new_id"),
            bool_or(is_claim & ~is_new).alias("is_amendment"),
        )
    )
    is_score_referral = col("first.fraud_risk_score") >= REFERRAL_SCORE
    return claims_df.where(col("first.message_id") == col("first_new_id")).select(
        "claim_id",
        "first.*",
        when(is_score_referral, "score").otherwise("large_loss").alias("reason"),
        "is_amendment",
    )


def raise_alerts(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Write each micro-batch's new alerts and return one alert per claim."""
    occurrences_df = count_referral_occurrences(feed)
    schema = find_new_alerts(
        constant_table(outputs.spark, [], occurrences_df.schema)
    ).schema
    alert_log = BatchLog(outputs.within("alerts"), schema)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alert_log.save(batch_id, find_new_alerts(batch_df))

    run_available_batches(occurrences_df, outputs, write_alerts, "update")
    return keep_first(alert_log.read(), "claim_id", ["message_id"]).drop("is_amendment")


def stream_referral_alerts(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise one review alert for each claim when its messages first meet the referral rule."""
    outputs = Outputs.for_job(spark, "stream_referral_alerts", out)
    feed = stream_table(Tables(spark, folder), "claim_feed", outputs, files_per_batch)
    return raise_alerts(feed, outputs)
