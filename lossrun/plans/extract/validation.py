"""Validate an extract against the defect rules and the data stewards' corrections manifest."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lossrun.config import AS_OF
from lossrun.operators import defects
from lossrun.operators.corrections import apply_corrections
from lossrun.operators.duplicates import find_duplicate_keys
from lossrun.operators.fingerprints import have_same_content
from lossrun.operators.injection import (
    DEFECT_PLAN,
    inject_defects,
    get_valid_claims_as_text,
)
from lossrun.operators.profiling import summarize_validation
from lossrun.operators.star import Star
from lossrun.operators.vocabulary import load_vocabularies
from lossrun.plans.extract.delivery import Delivery, export_delivery
from lossrun.schemas import QUALITY_ISSUES, TEXT, schema_of
from lossrun.session import run_concurrently
from lossrun.sources.outputs import Outputs
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import Tables, constant_table

ISSUE_LOG_OUTPUT = "issue_log"
SUMMARY_OUTPUT = "validation_summary"


def load_rules(
    dimensions: Mapping[str, DataFrame], as_of: date = AS_OF
) -> list[defects.CellRule]:
    """Build the standard defect rules using the labels from the given dimensions."""
    return defects.build_cell_rules(
        load_vocabularies(dimensions, defects.RULE_DIMENSIONS), as_of
    )


def write_issue_log(verified: DataFrame, outputs: Outputs) -> DataFrame:
    """Assign issue IDs, write the confirmed manifest entries to the issue log and return them all.

    An unconfirmed entry records a failed verdict but does not abort the run.
    """
    entries = defects.with_issue_ids(verified)
    observation = Observation()
    observed = entries.observe(
        observation,
        count("*").alias("entries"),
        count_if(~col("confirmed")).alias("unconfirmed"),
    )
    outputs.write_csv(
        ISSUE_LOG_OUTPUT, observed.where("confirmed").select(*QUALITY_ISSUES.names)
    )
    outputs.record_verdict(observation.get["unconfirmed"] == 0, **observation.get)
    return entries


def write_summary(
    extract: DataFrame, duplicates: DataFrame, entries: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write the validation summary as JSON and the IDs of unconfirmed entries as CSV."""
    unconfirmed = entries.where(~col("confirmed")).select("correction_id")
    summary, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.save_json(
            SUMMARY_OUTPUT, summarize_validation(extract, duplicates, entries)
        ),
        lambda: outputs.write_csv("missed_entries", unconfirmed),
    )
    return summary


def validate_delivery(
    spark: SparkSession,
    delivery: Delivery,
    dimensions_folder: str,
    out: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate delivered CSV files against the dimension tables in ``dimensions_folder``."""
    outputs = Outputs(spark, out, delivery.paths)
    (extract, corrections), rules = run_concurrently(
        spark,
        lambda: delivery.read(spark),
        lambda: load_rules(Tables(spark, dimensions_folder), as_of),
    )
    entries = write_issue_log(
        defects.verify_manifest(extract, corrections, rules), outputs
    )
    return entries.select(
        "correction_id", "claim_id", "issue_type", "severity", "confirmed", "issue_id"
    )


def extract_validation(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Verify every logged defect against the CSV extract and write the issue log."""
    outputs = Outputs.for_job(spark, "extract_validation", out)
    delivery = export_delivery(Tables(spark, folder), outputs.within("delivery"))
    return validate_delivery(spark, delivery, folder, outputs.folder)


def validation_summary(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Summarize row counts, duplicates, detection rate and issues for downstream stages."""
    tables = Tables(spark, folder)
    extract = tables["claims_raw"]
    duplicates, rules = run_concurrently(
        spark, lambda: find_duplicate_keys(extract), lambda: load_rules(tables)
    )
    verified = defects.verify_manifest(
        extract, tables["claim_corrections"], rules, duplicates
    )
    entries = materialize(
        verified.select("correction_id", "issue_type", "severity", "confirmed")
    )
    outputs = Outputs.for_job(spark, "validation_summary", out)
    return write_summary(extract, duplicates, entries, outputs)


def detect_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell in the extract that violates a defect rule, without using a manifest."""
    tables = Tables(spark, folder)
    return defects.detect_issues(tables["claims_raw"], load_rules(tables))


def correction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the defects detected by the rules with those logged in the manifest."""
    corrections = Tables(spark, folder)["claim_corrections"]
    return defects.compare_defects(detect_issues(spark, folder), corrections)


def defect_injection_recall(
    spark: SparkSession, folder: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Inject known defects into the fact's valid claims and count how many the rules detect.

    Writes the corrupted extract and its manifest; the rules run on the extract only. Raises
    ``RuntimeError`` if applying the manifest does not restore the clean extract.
    """
    star = Star.open(spark, folder)
    vocabularies = load_vocabularies(star.tables, defects.RULE_DIMENSIONS)
    clean = get_valid_claims_as_text(star)
    injection = inject_defects(clean, vocabularies, seed=seed)
    outputs = Outputs.for_job(spark, "defect_injection_recall", out)
    corrupted, manifest = run_concurrently(
        spark,
        lambda: outputs.save_table("corrupted_extract", injection.corrupted),
        lambda: outputs.save_table("manifest", injection.manifest),
    )
    if not have_same_content(
        apply_corrections(corrupted, manifest).drop("raw_row_id"), clean
    ):
        raise RuntimeError(
            f"The manifest in {outputs.folder} doesn't restore the clean extract"
        )

    detected = defects.detect_issues(corrupted, defects.build_cell_rules(vocabularies))
    issue_types = constant_table(
        spark, [[name] for name in DEFECT_PLAN], schema_of(issue_type=TEXT)
    )
    return (
        issue_types.join(
            defects.compare_defects(detected, manifest), "issue_type", "left"
        )
        .fillna(0)
        .select(
            "issue_type",
            lit(injection.clean_claims).cast("long").alias("clean_claims"),
            col("logged").alias("injected"),
            col("matched").alias("detected"),
            col("unlogged").alias("false_alarms"),
        )
    )
