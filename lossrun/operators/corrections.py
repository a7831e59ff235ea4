"""Apply the data stewards' corrections manifest (row removals and cell patches) to an extract.

The manifest grows with the extract, so it is broadcast only when small. Corrections are
deduplicated to one per cell, then aggregated to one record per row before joining to the extract.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from lossrun.functions.logic import isolate_codegen, first_match, is_true
from lossrun.functions.text import null_to_empty
from lossrun.operators.frames import get_string_columns
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small

DUPLICATE_ROW = "Duplicate Row"

# Sentinel values used in the manifest for an empty cell and a removed row.
EMPTY_CELL = "<blank>"
REMOVED_ROW = "<row removed>"


def to_manifest_text(value: Column) -> Column:
    """Format a value for the manifest, replacing null and empty strings with ``EMPTY_CELL``."""
    return when(value != "", value).otherwise(EMPTY_CELL)


def get_referenced_columns(extract: DataFrame, corrections: DataFrame) -> list[str]:
    """Return the extract's string columns named in corrections, so joins can prune the rest."""
    names_df = corrections.select("column_name")
    matched_df = names_df.where(
        col("column_name").isin(get_string_columns(extract))
    ).distinct()
    return sorted(name for (name,) in matched_df.collect())


def get_referenced_rows(
    extract: DataFrame, corrections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the extract rows referenced by corrections, with a ``has_row`` flag."""
    row_ids_df = broadcast_if_small(
        corrections.select("raw_row_id").distinct(), sized_like=corrections
    )
    projected_df = extract.select("raw_row_id", *columns, lit(True).alias("has_row"))
    return projected_df.join(row_ids_df, "raw_row_id", "left_semi")


def referenced_cell_value(columns: Sequence[str]) -> Column:
    """Return the value of the column named by ``column_name``, or null if not in ``columns``."""
    candidates = [
        when(col("column_name") == name, null_to_empty(name)) for name in columns
    ]
    return coalesce(*candidates, lit(None).cast("string"))


def _is_removal() -> Column:
    return col("issue_type") == DUPLICATE_ROW


def collect_row_changes(corrections: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate corrections by row into ``is_removed`` and ``patches`` (the latest per column)."""
    patched_column = when(~_is_removal(), col("column_name")).alias("patched_column")
    value = col("corrected_value")
    text = when(value != EMPTY_CELL, value).otherwise("")
    patch = struct("correction_id", text.alias("text"))
    latest_patches_df = (
        corrections.where(_is_removal() | col("column_name").isin(list(columns)))
        .groupBy("raw_row_id", patched_column)
        .agg(max_by(patch, "correction_id").alias("patch"))
    )
    map_entry = when(isnotnull("patched_column"), struct("patched_column", "patch"))
    return latest_patches_df.groupBy("raw_row_id").agg(
        bool_or(isnull("patched_column")).alias("is_removed"),
        map_from_entries(collect_list(map_entry)).alias("patches"),
    )


def patch_cells(
    extract: DataFrame, corrections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all rows with ``columns`` patched and listed duplicates flagged as ``is_removed``."""
    changes_df = broadcast_if_small(
        collect_row_changes(corrections, columns), sized_like=corrections
    )
    joined_df = extract.join(changes_df, "raw_row_id", "left")
    patched_exprs = {
        name: isolate_codegen(coalesce(f"patches.`{name}`.text", name))
        for name in columns
    }
    is_removed = is_true(col("is_removed"))
    return joined_df.withColumns({**patched_exprs, "is_removed": is_removed}).drop(
        "patches"
    )


def apply_corrections(extract: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest patch to each cell and drop the duplicates listed in the manifest."""
    patched_df = patch_cells(
        extract, corrections, get_referenced_columns(extract, corrections)
    )
    return patched_df.where(~col("is_removed")).drop("is_removed")


def audit_corrections(extract: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each correction's outcome, with the cell value before and after all corrections.

    The referenced rows are materialized before the corrections are joined to them. This lets
    adaptive query execution handle skew from a row with very many corrections, which it can't do
    directly on top of another join.
    """
    columns = get_referenced_columns(extract, corrections)
    referenced_df = get_referenced_rows(extract, corrections, columns)
    targets_df = materialize(
        referenced_df.join(
            collect_row_changes(corrections, columns), "raw_row_id", "left"
        )
    )
    entries_df = corrections.select(
        "correction_id", "raw_row_id", "column_name", "issue_type"
    )
    latest_patch = try_element_at("patches", "column_name")
    outcome = first_match(
        [
            (isnull("has_row"), "no_row"),
            (_is_removal(), "removed"),
            (col("is_removed"), "row_removed"),
            (latest_patch.isNull(), "no_column"),
            (latest_patch["correction_id"] > col("correction_id"), "superseded"),
        ],
        "applied",
    )
    is_cell_patched = col("outcome").isin("applied", "superseded")
    return (
        entries_df.join(targets_df, "raw_row_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "correction_id",
            "raw_row_id",
            "column_name",
            "outcome",
            when(is_cell_patched, referenced_cell_value(columns)).alias("value_before"),
            when(is_cell_patched, latest_patch["text"]).alias("value_after"),
        )
    )


def corrections_without_target(
    corrections: DataFrame, row_ids_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return corrections that target a missing row or an unknown column, with the ``reason``."""
    existing_rows_df = row_ids_df.select("raw_row_id", lit(True).alias("has_row"))
    is_unknown_column = ~_is_removal() & ~col("column_name").isin(list(columns))
    reason = first_match(
        [(isnull("has_row"), "no_row"), (is_unknown_column, "no_column")]
    )
    return (
        corrections.join(existing_rows_df, "raw_row_id", "left")
        .select(*corrections.columns, reason.alias("reason"))
        .where(isnotnull("reason"))
    )
