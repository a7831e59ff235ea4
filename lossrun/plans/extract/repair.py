"""Repair an extract using the data stewards' corrections manifest or cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lossrun.operators import labels
from lossrun.operators.cleaning import repair_by_rule
from lossrun.operators.corrections import apply_corrections, audit_corrections
from lossrun.operators.staging import CATEGORY_COLUMNS
from lossrun.operators.vocabulary import load_vocabularies
from lossrun.schemas import CHANNEL, CLAIM_TYPE, REGION, STATUS
from lossrun.session import run_concurrently
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables

CATEGORY_DIMENSIONS = (REGION, CHANNEL, CLAIM_TYPE, STATUS)


def correction_merge(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write a corrected copy of the extract and return an audit of each manifest entry."""
    tables = Tables(spark, folder)
    extract = tables["claims_raw"]
    corrections = tables["claim_corrections"]
    outputs = Outputs.for_job(spark, "correction_merge", out)
    corrected = apply_corrections(extract, corrections)
    audit, _ = run_concurrently(
        spark,
        lambda: audit_corrections(extract, corrections),
        lambda: outputs.write_table("corrected_extract", corrected),
    )
    return audit


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map case, whitespace and alias variants of category labels to their canonical values."""
    tables = Tables(spark, folder)
    vocabularies = load_vocabularies(tables, CATEGORY_DIMENSIONS)
    standardized = labels.standardize_labels(tables["claims_raw"], vocabularies)
    return standardized.select("raw_row_id", *CATEGORY_COLUMNS, "unmatched_labels")


def restore_labels(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Restore invalid labels from dimension keys, write the extract and return the repairs."""
    tables = Tables(spark, folder)
    extract = tables["claims_raw"]
    vocabularies = load_vocabularies(tables, [REGION, CHANNEL, CLAIM_TYPE])
    restored = labels.restore_labels(extract, vocabularies)
    Outputs.for_job(spark, "restore_labels", out).write_table(
        "restored_extract", restored
    )
    return labels.find_label_repairs(extract, vocabularies)


def rule_based_repair(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Repair an extract without a manifest: fix labels, quarantine unfixable rows and deduplicate.

    A single write partitions ``rows`` into ``usable`` (clean and repaired), ``quarantined``
    and ``duplicate``.
    """
    tables = Tables(spark, folder)
    vocabularies = load_vocabularies(tables, CATEGORY_DIMENSIONS)
    outcome = col("outcome")
    partition_col = when(outcome.isin("clean", "repaired"), "usable").otherwise(outcome)
    repaired = repair_by_rule(tables["claims_raw"], vocabularies)
    outputs = Outputs.for_job(spark, "rule_based_repair", out)
    saved = outputs.save_table(
        "rows", repaired.withColumn("kept_as", partition_col), ["kept_as"]
    )
    return saved.select("raw_row_id", *CATEGORY_COLUMNS, "outcome")
