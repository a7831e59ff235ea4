"""Upsert a new extract into the stored claims fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, isnull, lead, lit

from lossrun.config import AS_OF
from lossrun.functions.logic import first_match, concat_matching_names
from lossrun.operators.duplicates import keep_first
from lossrun.operators.frames import with_columns_no_pushdown
from lossrun.operators.staging import build_rejection_conditions, cast_to_fact_types
from lossrun.schemas import FACT_CLAIMS, TEXT, extend_schema
from lossrun.sources.claim_table import SEGMENT_COLUMN

# Each stored claim records the load that inserted it and the load that last updated it.
STORED_FACT = extend_schema(FACT_CLAIMS, first_load=TEXT, last_load=TEXT)


def split_valid_invalid(
    extract: DataFrame, as_of: date = AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Return each claim's first valid row, typed, and the invalid rows with ``failed_rules``."""
    validated = with_columns_no_pushdown(
        extract,
        {"failed_rules": concat_matching_names(build_rejection_conditions(as_of))},
    )
    is_valid = col("failed_rules") == ""
    deduplicated = keep_first(validated.where(is_valid), "claim_id", ["raw_row_id"])
    return cast_to_fact_types(deduplicated.select(*FACT_CLAIMS.names)), validated.where(
        ~is_valid
    )


def with_load_metadata(claims: DataFrame, load_id: str) -> DataFrame:
    """Set ``first_load`` and ``last_load`` to ``load_id``."""
    return claims.withColumns({"first_load": lit(load_id), "last_load": lit(load_id)})


def last_statements(versions: DataFrame) -> DataFrame:
    """Return the latest version of each claim, with ``first_load`` from its earliest version.

    There are few segments and at most one version of a claim in each, so window partitions stay small.
    """
    window = Window.partitionBy("claim_id").orderBy(SEGMENT_COLUMN)
    window_exprs = {"first_load": first("first_load"), "_next": lead(SEGMENT_COLUMN)}
    windowed = versions.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    return windowed.where(isnull("_next"))


def merge_action(load_id: str) -> Column:
    """Classify a stored claim as inserted, updated or kept unchanged by the given load."""
    cases = [
        (col("first_load") == load_id, "inserted"),
        (col("last_load") == load_id, "updated"),
    ]
    return first_match(cases, "kept")
