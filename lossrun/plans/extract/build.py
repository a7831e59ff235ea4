"""Build the typed, deduplicated and validated claims fact from an extract and its manifest."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lossrun.config import AS_OF
from lossrun.operators.cleaning import (
    QUARANTINED,
    PUBLISHED,
    build_fact,
    get_quarantined_rows,
    screen_extract,
)
from lossrun.operators.corrections import corrections_without_target
from lossrun.operators.frames import get_string_columns
from lossrun.operators.vocabulary import load_vocabularies
from lossrun.plans.extract.delivery import Delivery, export_delivery
from lossrun.schemas import CLAIM_TYPE
from lossrun.session import run_concurrently
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables

SCREENED_ROWS = "screened_rows"


class BuildRejected(RuntimeError):
    """Raised when a strict build fails its quality gate. No fact table is written."""


@dataclass(frozen=True)
class Gate:
    """Quality gate settings. A non-strict gate records a failure and lets the build continue."""

    strict: bool = False
    expected_claims: int | None = None


LENIENT_GATE = Gate()


def screen_and_report(
    extract: DataFrame,
    corrections: DataFrame,
    dimensions: Mapping[str, DataFrame],
    outputs: Outputs,
    as_of: date = AS_OF,
    gate: Gate = LENIENT_GATE,
) -> DataFrame:
    """Screen the extract, apply the quality gate and return every row with its disposition.

    Writes the screened rows, the quarantined claims and the unmatched corrections.
    """
    claim_types = load_vocabularies(dimensions, [CLAIM_TYPE])["claim_type"]
    screened = outputs.save_table(
        SCREENED_ROWS, screen_extract(extract, corrections, claim_types, as_of)
    )
    unmatched = corrections_without_target(
        corrections, screened, get_string_columns(extract)
    )
    count_exprs = [
        count_if(col("disposition") == value) for value in (PUBLISHED, QUARANTINED)
    ]
    (n_published, n_quarantined), n_unmatched, _ = run_concurrently(
        outputs.spark,
        lambda: screened.agg(*count_exprs).first(),
        lambda: outputs.save_table("corrections_without_target", unmatched).count(),
        lambda: outputs.write_csv("held_back", get_quarantined_rows(screened)),
    )

    metrics = {
        "claims": n_published,
        "held_back": n_quarantined,
        "corrections_without_target": n_unmatched,
    }
    passed = (
        not n_quarantined
        and not n_unmatched
        and gate.expected_claims in (None, n_published)
    )
    outputs.record_verdict(
        passed, as_of=as_of, expected_claims=gate.expected_claims, **metrics
    )
    if gate.strict and not passed:
        raise BuildRejected(f"No fact was written: {metrics}; see {outputs.folder}")
    return screened


def build_from_delivery(
    spark: SparkSession,
    delivery: Delivery,
    dimensions_folder: str,
    out: str,
    as_of: date = AS_OF,
    gate: Gate = LENIENT_GATE,
) -> DataFrame:
    """Build the fact from delivered CSV files, write it as CSV to ``fact_claims`` and return it."""
    extract, corrections = delivery.read(spark)
    outputs = Outputs(spark, out, delivery.paths)
    tables = Tables(spark, dimensions_folder)
    fact = build_fact(
        screen_and_report(extract, corrections, tables, outputs, as_of, gate)
    )
    outputs.write_csv("fact_claims", fact)
    return fact


def clean_fact_build(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build the typed, deduplicated and validated fact from the CSV extract and its corrections."""
    outputs = Outputs.for_job(spark, "clean_fact_build", out)
    delivery = export_delivery(Tables(spark, folder), outputs.within("delivery"))
    return build_from_delivery(spark, delivery, folder, outputs.folder)
