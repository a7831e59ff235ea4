"""Maintain each claim's current state from a message feed.

State is persisted in a table rather than Spark's state store so that other jobs can read it.
The upsert keeps the latest message per claim, which is order-independent and idempotent, so
late messages, duplicate rows and replayed batches don't affect the result.
"""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.duplicates import latest_messages
from lossrun.sources.claim_table import ClaimTable
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables
from lossrun.streaming.runner import run_available_batches, stream_table


def upsert_claims(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert a stream of messages into the ``claims`` table and return that table."""
    claims = ClaimTable(
        outputs.spark, outputs.path("claims"), feed.schema, latest_messages
    )
    run_available_batches(
        feed, outputs, lambda batch_df, _: claims.upsert(latest_messages(batch_df))
    )
    return claims.read()


def stream_claim_upsert(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each claim's current state from a feed with late and duplicate messages.

    Handler notes are dropped because they are long and may contain sensitive text.
    """
    outputs = Outputs.for_job(spark, "stream_claim_upsert", out)
    feed = stream_table(Tables(spark, folder), "claim_feed", outputs, files_per_batch)
    return upsert_claims(feed.drop("note"), outputs).select(
        "claim_id",
        "message_id",
        "policy_id",
        "loss_date",
        "settlement_date",
        "region",
        "claim_status",
        "handler_key",
        "claim_amount",
        "approved_amount",
        "paid_amount",
    )
