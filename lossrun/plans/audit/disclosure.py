"""Jobs that generate the data dictionary and scan for sensitive text before publication."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.profiling import profile_columns
from lossrun.operators.sensitive_text import scan_text
from lossrun.schemas import GOVERNED_DIMENSIONS
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables


def data_dictionary(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Profile every column of the star schema and issue log, and write the dictionary as JSON."""
    tables = Tables(spark, folder)
    table_names = [
        "fact_claims",
        "quality_issues",
        *[dim.table for dim in GOVERNED_DIMENSIONS],
    ]
    dictionary_df = profile_columns({name: tables[name] for name in table_names})
    return Outputs.for_job(spark, "data_dictionary", out).save_json(
        "data_dictionary", dictionary_df
    )


def sensitive_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the feed's notes for denylisted terms, email addresses, user paths and access tokens."""
    findings_df = scan_text(
        Tables(spark, folder)["claim_feed"], ["message_id", "claim_id"], ["note"]
    )
    return findings_df.select("message_id", "finding", "claim_id")
