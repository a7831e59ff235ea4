"""Build each claim's status history from the feed's messages."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.labels import standardize_labels
from lossrun.operators.spells import build_status_intervals
from lossrun.operators.vocabulary import load_vocabularies
from lossrun.schemas import STATUS
from lossrun.sources.outputs import Outputs
from lossrun.sources.sizing import broadcast_if_small
from lossrun.sources.tables import Tables


def claim_status_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each claim's status intervals, with the stage group and duration of each."""
    tables = Tables(spark, folder)
    messages = standardize_labels(
        tables["claim_feed"], load_vocabularies(tables, [STATUS])
    )
    intervals = build_status_intervals(messages)
    stage_groups = broadcast_if_small(
        tables[STATUS.table].select("claim_status", "stage_group")
    )
    leading_columns = ["claim_id", "spell_number", "claim_status"]
    history = intervals.join(stage_groups, "claim_status", "left").select(
        *leading_columns, "stage_group", *intervals.drop(*leading_columns).columns
    )
    return Outputs.for_job(spark, "claim_status_history", out).save_table(
        "status_history", history
    )
