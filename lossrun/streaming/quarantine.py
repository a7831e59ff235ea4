"""Validate extract rows as they arrive and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lossrun.operators.frames import alias_columns
from lossrun.operators.staging import ACCEPT, load_batch_label, with_intake_validation
from lossrun.operators.vocabulary import Vocabulary, load_vocabularies
from lossrun.schemas import LONG, REGION, TEXT, schema_of
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables
from lossrun.streaming.batch_log import BatchLog
from lossrun.streaming.runner import run_available_batches, stream_table


def route_rows(raw_df: DataFrame, regions: Vocabulary, outputs: Outputs) -> DataFrame:
    """Write a stream partitioned by validation outcome and return counts per ingestion batch."""
    is_accepted = col("validation_outcome") == ACCEPT
    count_exprs = {
        "raw_rows": count("*"),
        "accepted_rows": count_if(is_accepted),
        "quarantined_rows": count_if(~is_accepted),
        **{
            f"{rule}_failures": count_if(col(f"{rule}_rule") == "FAIL")
            for rule in ("amount", "date", "region")
        },
    }
    validated_df = with_intake_validation(raw_df, regions)
    row_log = BatchLog(outputs.within("rows"), validated_df.schema)
    count_schema = schema_of(ingestion_batch=TEXT, **dict.fromkeys(count_exprs, LONG))
    count_log = BatchLog(outputs.within("counts"), count_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = row_log.save(batch_id, batch_df, ["validation_outcome"])
        by_ingestion_batch = stored_df.groupBy(
            load_batch_label().alias("ingestion_batch")
        )
        count_log.save(batch_id, by_ingestion_batch.agg(*alias_columns(count_exprs)))

    run_available_batches(validated_df, outputs, write_batch)
    totals = [F.sum(name).alias(name) for name in count_exprs]
    return count_log.read().groupBy("ingestion_batch").agg(*totals)


def stream_quarantine(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming extract rows to accepted or quarantined output, counted by ingestion batch."""
    tables = Tables(spark, folder)
    outputs = Outputs.for_job(spark, "stream_quarantine", out)
    regions = load_vocabularies(tables, [REGION])["region"]
    raw_df = stream_table(tables, "claims_raw", outputs, files_per_batch)
    return route_rows(raw_df, regions, outputs)
