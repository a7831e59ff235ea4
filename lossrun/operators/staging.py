"""Stage a raw text extract: normalize strings, cast types and quarantine invalid rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, isnull, when
from pyspark.sql.types import StructType

from lossrun.functions.cells import parse_cells, parse_claim_column
from lossrun.functions.logic import all_of, isolate_codegen, is_not_true, flag, is_true
from lossrun.functions.text import (
    blank_to_null,
    caption,
    is_blank,
    normalize,
    null_to_empty,
    strip,
)
from lossrun.operators.duplicates import flag_duplicates, keep_first
from lossrun.operators.frames import with_columns_no_pushdown
from lossrun.operators.vocabulary import Vocabulary
from lossrun.schemas import FACT_CLAIMS

CATEGORY_COLUMNS = ("region", "channel", "claim_type", "claim_status")
INTAKE_RULES = ("amount_rule", "date_rule", "region_rule")
ACCEPT = "ACCEPT"
QUARANTINE = "QUARANTINE"

_STAGED_VALUE_COLUMNS = (
    "loss_date",
    "report_date",
    "claim_amount",
    "paid_amount",
    "reserve_amount",
    "total_incurred",
)


def load_batch_label() -> Column:
    """Return the display label for an extract row's ingestion batch."""
    return caption(blank_to_null("ingestion_batch"))


def normalize_text(
    extract_df: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    strip_only: bool = False,
) -> DataFrame:
    """Trim the columns. Unless ``strip_only``, null empty strings and remove control characters."""
    clean_fn = strip if strip_only else normalize
    return extract_df.withColumns({name: clean_fn(name) for name in columns})


def coerce_types(
    extract_df: DataFrame, schema: StructType = FACT_CLAIMS, count_as: str | None = None
) -> DataFrame:
    """Cast the columns in ``schema``, nulling unparseable values. Other columns are unchanged.

    If set, ``count_as`` names a new column counting each row's non-blank, unparseable values.
    """
    parsed_cols = parse_cells(schema)
    if count_as is None:
        return extract_df.withColumns(parsed_cols)
    raw_cols = {f"_text_{name}": col(name) for name in parsed_cols}
    error_flags = [
        flag(isnull(name) & ~is_blank(f"_text_{name}")) for name in parsed_cols
    ]
    return (
        extract_df.withColumns({**raw_cols, **parsed_cols})
        .withColumn(count_as, sum(error_flags))
        .drop(*raw_cols)
    )


def cast_to_fact_types(
    raw_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast string columns (all by default) to the fact table's types, converting blanks to null."""
    names = columns or raw_df.columns
    parsed_cols = parse_cells(
        StructType([field for field in FACT_CLAIMS if field.name in names])
    )
    string_cols = {
        name: isolate_codegen(blank_to_null(name))
        for name in names
        if name not in parsed_cols
    }
    return raw_df.withColumns(parsed_cols | string_cols)


def stage_raw(extract_df: DataFrame) -> DataFrame:
    """Normalize category columns and add the row count per claim ID, keeping every row."""
    return normalize_text(
        flag_duplicates(extract_df.withColumn("claim_id", null_to_empty("claim_id")))
    )


def stage_clean(extract_df: DataFrame, check_incurred: bool = True) -> DataFrame:
    """Cast amounts and dates, keep each claim's first valid row and recompute reporting delay."""
    raw_df = extract_df.select(
        null_to_empty("claim_id").alias("claim_id"),
        "raw_row_id",
        null_to_empty("policy_id").alias("policy_id"),
        *_STAGED_VALUE_COLUMNS,
    )
    typed_df = with_columns_no_pushdown(
        raw_df, {name: parse_claim_column(name) for name in _STAGED_VALUE_COLUMNS}
    )
    valid_df = typed_df.where(
        (col("claim_amount") > 0) & (col("report_date") >= col("loss_date"))
    )
    if check_incurred:
        valid_df = valid_df.where(col("total_incurred") >= 0)
    deduped_df = keep_first(valid_df, "claim_id", ["raw_row_id"])
    return deduped_df.withColumn(
        "reporting_delay_check", datediff("report_date", "loss_date")
    )


def with_intake_validation(extract_df: DataFrame, regions: Vocabulary) -> DataFrame:
    """Add PASS/FAIL columns for the amount, date and region rules, plus ``validation_outcome``.

    The rules are stateless and row-level, so this works on both batch and streaming DataFrames.
    """
    rules = {
        "amount_rule": parse_claim_column("claim_amount") > 0,
        "date_rule": parse_claim_column("report_date")
        >= parse_claim_column("loss_date"),
        "region_rule": regions.has_label(normalize("region")),
    }
    validated_df = extract_df.withColumns(
        {name: when(passed, "PASS").otherwise("FAIL") for name, passed in rules.items()}
    )
    all_passed = all_of(col(name) == "PASS" for name in rules)
    return validated_df.withColumn(
        "validation_outcome", when(all_passed, ACCEPT).otherwise(QUARANTINE)
    )


def build_rejection_conditions(as_of: date) -> dict[str, Column]:
    """Map rule names to conditions that exclude a row from the fact table, regardless of labels."""
    names = ("claim_amount", "loss_date", "report_date", "settlement_date")
    parsed_cols = parse_cells(StructType([FACT_CLAIMS[name] for name in names]))
    amount, loss_date, report_date, settlement_date = parsed_cols.values()
    return {
        "blank_claim_id": is_blank("claim_id"),
        "invalid_amount": is_not_true(amount > 0),
        "missing_date": loss_date.isNull() | report_date.isNull(),
        "report_before_loss": is_true(report_date < loss_date),
        "future_settlement": is_true(settlement_date > as_of),
    }
