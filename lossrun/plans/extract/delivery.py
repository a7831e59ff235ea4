"""Read and write a delivery: a claims extract and its corrections manifest as CSV files."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.profiling import (
    MODEL_OVERRIDES,
    describe_delivery,
    infer_types,
    infer_schema,
)
from lossrun.operators.staging import coerce_types
from lossrun.schemas import CLAIMS_RAW, CLAIM_CORRECTIONS, FACT_CLAIMS
from lossrun.session import run_concurrently
from lossrun.sources import files
from lossrun.sources.csv import ROWS_PER_FILE, land_csv, read_text_csv, read_typed_csv
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables

MIN_ROWS_PER_FILE = 5_000


@dataclass(frozen=True)
class Delivery:
    """Paths to an extract and its manifest, each a CSV file with a header or a folder of them.

    If no cell contains a newline, disable ``line_breaks`` to read large files once, not twice.
    """

    extract: str
    corrections: str
    line_breaks: bool = True

    @property
    def paths(self) -> list[str]:
        return [self.extract, self.corrections]

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Materialize the extract and manifest, keeping non-ID columns as untrimmed strings.

        Raises an error if either input is missing or malformed.
        """
        files.require_exists(spark, self.extract, "claims extract")
        files.require_exists(spark, self.corrections, "corrections manifest")
        extract, corrections = run_concurrently(
            spark,
            lambda: land_csv(spark, self.extract, CLAIMS_RAW, self.line_breaks),
            lambda: land_csv(
                spark, self.corrections, CLAIM_CORRECTIONS, self.line_breaks
            ),
        )
        return extract, corrections


def read_inferred_csv(
    spark: SparkSession, path: str, overrides: Mapping[str, str] = MODEL_OVERRIDES
) -> DataFrame:
    """Read a CSV file that has no declared schema, inferring column types from all rows."""
    raw_df = read_text_csv(spark, path)
    return coerce_types(raw_df, infer_schema(raw_df, overrides))


def export_csv(tables: Tables, name: str, outputs: Outputs) -> str:
    """Export a table as CSV under its own name and return the output folder.

    Targets one file per core, so reads are parallel without a shuffle or a scan for split points.
    """
    rows_per_core = math.ceil(
        tables[name].count() / outputs.spark.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(rows_per_core, MIN_ROWS_PER_FILE), ROWS_PER_FILE)
    return outputs.write_csv(name, tables[name], rows_per_file)


def export_delivery(tables: Tables, outputs: Outputs) -> Delivery:
    """Export the extract and manifest tables as a CSV delivery."""
    paths = run_concurrently(
        outputs.spark,
        lambda: export_csv(tables, "claims_raw", outputs),
        lambda: export_csv(tables, "claim_corrections", outputs),
    )
    return Delivery(*paths)


def raw_csv_round_trip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the extract as CSV and read it back, preserving all of its defects."""
    outputs = Outputs.for_job(spark, "raw_csv_round_trip", out)
    path = export_csv(Tables(spark, folder), "claims_raw", outputs)
    return coerce_types(read_text_csv(spark, path, CLAIMS_RAW.names), CLAIMS_RAW)


def typed_csv_load(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the extract as CSV and load it with the fact schema, counting failed casts."""
    outputs = Outputs.for_job(spark, "typed_csv_load", out)
    path = export_csv(Tables(spark, folder), "claims_raw", outputs)
    raw_df = read_typed_csv(spark, path, CLAIMS_RAW).select(
        "raw_row_id", *FACT_CLAIMS.names
    )
    return coerce_types(raw_df, FACT_CLAIMS, count_as="unreadable_cells")


def schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each extract column's type from all rows and apply the model's type overrides."""
    return infer_types(Tables(spark, folder)["claims_raw"])


def extract_summary(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write a JSON profile of the extract and manifest, including an issue rate check."""
    tables = Tables(spark, folder)
    summary = describe_delivery(tables["claims_raw"], tables["claim_corrections"])
    return Outputs.for_job(spark, "extract_summary", out).save_json(
        "extract_summary", summary
    )
