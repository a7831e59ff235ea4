"""Incrementally maintain each handler's open caseload and unpaid exposure from a message feed.

A state table holds each claim's current contribution. Each micro-batch is deduplicated to the
latest message per claim, which retracts the stored contribution from the previous handler and adds
its own. A batch therefore writes and shuffles only its own claims, regardless of history size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lossrun.functions.arithmetic import cast_money_total, or_zero
from lossrun.functions.claims import is_finished, is_large_loss
from lossrun.functions.logic import flag, explode_records
from lossrun.functions.text import caption
from lossrun.operators.duplicates import latest_messages
from lossrun.operators.star import Star
from lossrun.schemas import LONG, MONEY_TOTAL, schema_of
from lossrun.sources.claim_table import ClaimTable
from lossrun.sources.outputs import Outputs
from lossrun.sources.scratch import discard_materialized, materialize
from lossrun.sources.tables import Tables
from lossrun.streaming.batch_log import BatchLog
from lossrun.streaming.runner import run_available_batches, stream_table

_EXPOSURE_SCHEMA = schema_of(
    handler_key=LONG, open_claims=LONG, large_losses=LONG, unpaid_amount=MONEY_TOTAL
)


def compute_exposure_contributions(feed: DataFrame) -> DataFrame:
    """Compute each claim's contribution to its handler's metrics as of each message."""
    is_open = ~is_finished()
    unpaid = when(is_open, or_zero("claim_amount") - or_zero("paid_amount")).otherwise(
        0
    )
    return feed.select(
        "claim_id",
        "changed_at",
        "message_id",
        "handler_key",
        flag(is_open).cast("long").alias("open_claims"),
        flag(is_open & is_large_loss()).cast("long").alias("large_losses"),
        cast_money_total(unpaid).alias("unpaid_amount"),
    )


def compute_exposure_deltas(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute signed deltas to the handler metrics. Late and duplicate messages net to zero."""
    versions_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        incoming_df, True
    )
    version = struct("changed_at", "message_id", *_EXPOSURE_SCHEMA.names)
    claims_df = versions_df.groupBy("claim_id").agg(
        F.max(version).alias("new"), F.max(when(col("is_stored"), version)).alias("old")
    )
    key, *metrics = _EXPOSURE_SCHEMA.names
    return claims_df.select(
        explode_records(
            {key: col(side)[key], **{name: sign * col(side)[name] for name in metrics}}
            for side, sign in (("new", 1), ("old", -1))
        )
    )


def track_open_exposure(feed: DataFrame, star: Star, outputs: Outputs) -> DataFrame:
    """Snapshot open claims and unpaid amount per handler after each batch; return the latest."""
    stream = compute_exposure_contributions(feed)
    state_table = ClaimTable(
        outputs.spark, outputs.path("claims"), stream.schema, latest_messages
    )
    exposure_log = BatchLog(outputs.within("exposure"), _EXPOSURE_SCHEMA)

    def update_exposure(batch_df: DataFrame, batch_id: int) -> None:
        """Write the snapshot first, and only once: a replay after the upsert yields zero deltas."""
        incoming_df = materialize(latest_messages(batch_df))
        if not exposure_log.has(batch_id):
            deltas_df = compute_exposure_deltas(
                state_table.versions_of(incoming_df), incoming_df
            )
            combined_df = deltas_df.unionByName(exposure_log.read_last(before=batch_id))
            exposure_log.save(
                batch_id, _aggregate_exposure(combined_df, col("handler_key"))
            )
        state_table.upsert(incoming_df)
        discard_materialized(incoming_df)

    run_available_batches(stream, outputs, update_exposure)
    labelled_df = star.describe(exposure_log.read_last(), ["handler"])
    return _aggregate_exposure(labelled_df, caption("handler").alias("handler"))


def stream_open_exposure(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each handler's open caseload and unpaid exposure current as claims change."""
    tables = Tables(spark, folder)
    outputs = Outputs.for_job(spark, "stream_open_exposure", out)
    feed = stream_table(tables, "claim_feed", outputs, files_per_batch)
    return track_open_exposure(feed, Star(tables), outputs)


def _aggregate_exposure(metrics_df: DataFrame, group_key: Column) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("open_claims", "large_losses")]
    unpaid = cast_money_total(F.sum("unpaid_amount")).alias("unpaid_amount")
    return (
        metrics_df.groupBy(group_key).agg(*counts, unpaid).where(col("open_claims") > 0)
    )
