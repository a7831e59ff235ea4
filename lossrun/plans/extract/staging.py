"""Stage a raw extract before any corrections are applied."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.staging import (
    CATEGORY_COLUMNS,
    INTAKE_RULES,
    stage_clean,
    stage_raw,
    with_intake_validation,
)
from lossrun.operators.vocabulary import load_vocabularies
from lossrun.plans.extract.delivery import export_csv
from lossrun.schemas import CLAIMS_RAW, REGION
from lossrun.sources.csv import read_typed_csv
from lossrun.sources.outputs import Outputs
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import Tables


def stage_extract_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV extract at ``path``, normalize categories and add a duplicate count per row."""
    extract = read_typed_csv(spark, path, CLAIMS_RAW)
    # Staging scans its input twice, and materializing is cheaper than parsing the CSV again.
    return stage_raw(
        materialize(extract.select("raw_row_id", "claim_id", *CATEGORY_COLUMNS))
    )


def raw_staging(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage the extract from CSV, normalizing categories and counting duplicates per claim."""
    outputs = Outputs.for_job(spark, "raw_staging", out)
    return stage_extract_file(
        spark, export_csv(Tables(spark, folder), "claims_raw", outputs)
    )


def quarantine_split(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Validate amount, date order and region, and write accepted and quarantined rows separately.

    A single write partitions ``rows`` by outcome, so no row can appear in both partitions.
    """
    tables = Tables(spark, folder)
    regions = load_vocabularies(tables, [REGION])["region"]
    validated = with_intake_validation(tables["claims_raw"], regions)
    outputs = Outputs.for_job(spark, "quarantine_split", out)
    saved = outputs.save_table("rows", validated, ["validation_outcome"])
    return saved.select("raw_row_id", *INTAKE_RULES, "validation_outcome")


def clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage typed, deduplicated claims with valid amounts and dates for the model."""
    return stage_clean(Tables(spark, folder)["claims_raw"])
