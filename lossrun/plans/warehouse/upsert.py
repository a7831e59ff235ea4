"""Upsert a new extract into the stored claims fact table."""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from lossrun.config import AS_OF
from lossrun.operators.merging import (
    STORED_FACT,
    last_statements,
    merge_action,
    split_valid_invalid,
    with_load_metadata,
)
from lossrun.session import run_concurrently
from lossrun.sources import files
from lossrun.sources.claim_table import ClaimTable
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables

INITIAL_LOAD = "opening"


def open_fact_table(outputs: Outputs) -> ClaimTable:
    """Open the updatable fact table stored in ``outputs``."""
    return ClaimTable(
        outputs.spark, outputs.path("fact_claims"), STORED_FACT, last_statements
    )


def merge_extract(
    extract: DataFrame, outputs: Outputs, load_name: str, as_of: date = AS_OF
) -> None:
    """Upsert the extract's valid claims into the fact table and quarantine its invalid rows.

    ``load_name`` identifies the extract. The merge is idempotent: repeating it under the same name
    changes nothing, even after later loads.
    """
    valid_df, invalid_df = split_valid_invalid(extract, as_of)
    run_concurrently(
        outputs.spark,
        lambda: open_fact_table(outputs).upsert(
            with_load_metadata(valid_df, load_name), load_name
        ),
        lambda: outputs.within("quarantine").write_table(
            f"load={load_name}", invalid_df
        ),
    )


def compute_load_name(spark: SparkSession, *paths: str) -> str:
    """Return a deterministic load name by hashing the delivered files' paths and fingerprints."""
    fingerprint = "; ".join(
        f"{files.qualify_path(spark, p)}: {files.stamp(spark, p)}" for p in paths
    )
    return f"extract-{sha256(fingerprint.encode()).hexdigest()[:16]}"


def fact_upsert(
    spark: SparkSession, folder: str, out: str | None = None, load: str | None = None
) -> DataFrame:
    """Merge the extract into the fact table, updating existing claims and inserting new ones.

    If ``out`` has no fact table yet, it is initialized from the one in ``folder``. Each ``load`` has
    its own quarantine partition, and its name defaults to one derived from the extract's files.
    """
    tables = Tables(spark, folder)
    load = load or compute_load_name(spark, tables.path("claims_raw"))
    outputs = Outputs.for_job(spark, "fact_upsert", out)
    fact_table = open_fact_table(outputs)
    if fact_table.version() == 0:
        fact_table.upsert(with_load_metadata(tables["fact_claims"], INITIAL_LOAD))
    merge_extract(tables["claims_raw"], outputs, load)
    return fact_table.read().select(
        "claim_id",
        merge_action(load).alias("merge_action"),
        "loss_date",
        "settlement_date",
        "status_key",
        "handler_key",
        "claim_amount",
        "total_incurred",
    )
