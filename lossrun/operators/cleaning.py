"""Clean and classify extract rows, using a data stewards' corrections manifest or rules alone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, least, when

from lossrun.config import AS_OF
from lossrun.functions.logic import (
    any_of,
    isolate_codegen,
    first_match,
    concat_matching_names,
)
from lossrun.functions.text import is_blank
from lossrun.operators.corrections import get_referenced_columns, patch_cells
from lossrun.operators.duplicates import with_later_duplicate_flag
from lossrun.operators.frames import with_columns_no_pushdown
from lossrun.operators.labels import label_by_key, label_by_spelling
from lossrun.operators.lifecycle import with_date_keys, with_stage_days
from lossrun.operators.staging import (
    build_rejection_conditions,
    cast_to_fact_types,
    load_batch_label,
)
from lossrun.operators.vocabulary import Vocabularies, Vocabulary
from lossrun.schemas import CLEAN_FACT, EXTRACT_COLUMNS

LISTED_DUPLICATE = "listed_duplicate"
OTHER_DUPLICATE = "other_duplicate"
QUARANTINED = "held_back"
PUBLISHED = "published"


def screen_extract(
    extract: DataFrame,
    corrections: DataFrame,
    claim_types: Vocabulary,
    as_of: date = AS_OF,
) -> DataFrame:
    """Correct, validate and cast every extract row, adding ``disposition`` and ``failed_rules``.

    Each row is classified as a duplicate listed in the manifest, a later duplicate of a remaining
    claim, quarantined by validation, or published. ``delivered_batch`` preserves the load batch
    from before corrections, and ``held_cells`` preserves the string values of a quarantined row.
    """
    raw_df = extract.withColumn("delivered_batch", load_batch_label())
    patched_df = patch_cells(
        raw_df, corrections, get_referenced_columns(extract, corrections)
    )
    failure_conditions = {
        **build_rejection_conditions(as_of),
        **{
            f"blank_{name}": is_blank(name)
            for name in ("region", "channel", "claim_status")
        },
    }
    failure_flags = {
        name: isolate_codegen(when(failed, True))
        for name, failed in failure_conditions.items()
    }
    failure_flags["unknown_claim_type"] = ~claim_types.has_label("claim_type")
    disposition = first_match(
        [
            (col("is_removed"), LISTED_DUPLICATE),
            (col("is_later_copy"), OTHER_DUPLICATE),
            (col("failed_rules") != "", QUARANTINED),
        ],
        PUBLISHED,
    )
    classified_df = (
        with_later_duplicate_flag(patched_df, among=~col("is_removed"))
        .withColumn("failed_rules", concat_matching_names(failure_flags))
        .withColumn("disposition", disposition)
    )
    quarantined_values = when(
        col("disposition") == QUARANTINED, array(*EXTRACT_COLUMNS)
    )
    fact_columns = [name for name in EXTRACT_COLUMNS if name in CLEAN_FACT.names]
    # Referencing every input twice makes codegen compile the projection separately from the joins.
    metadata_columns = ("raw_row_id", "delivered_batch", "disposition", "failed_rules")
    projected_df = classified_df.select(
        *[least(name, name).alias(name) for name in metadata_columns],
        isolate_codegen(quarantined_values).alias("held_cells"),
        col("claim_status").alias("lifecycle_stage"),
        *fact_columns,
    )
    return cast_to_fact_types(projected_df, fact_columns)


def get_quarantined_rows(screened_df: DataFrame) -> DataFrame:
    """Return the corrected string values of quarantined rows, with the rules they failed."""
    column_exprs = [
        f"held_cells[{index}] AS {name}" for index, name in enumerate(EXTRACT_COLUMNS)
    ]
    quarantined_df = screened_df.where(col("disposition") == QUARANTINED)
    return quarantined_df.selectExpr("raw_row_id", "failed_rules", *column_exprs)


def build_fact(screened_df: DataFrame) -> DataFrame:
    """Build the claims fact table from the published rows, adding date keys and stage durations."""
    published_df = screened_df.where(col("disposition") == PUBLISHED)
    return with_stage_days(with_date_keys(published_df)).select(*CLEAN_FACT.names)


def repair_by_rule(
    extract: DataFrame, vocabularies: Vocabularies, as_of: date = AS_OF
) -> DataFrame:
    """Standardize the labels of every extract row, adding ``outcome`` and ``failed_rules``.

    Each label is matched to its vocabulary by spelling, falling back to a lookup by key. Amounts
    and dates can't be repaired without a manifest, so rows with invalid ones are quarantined.
    """
    canonical_exprs = {
        f"_governed_{name}": coalesce(
            label_by_spelling(vocabulary), label_by_key(vocabulary)
        )
        for name, vocabulary in vocabularies.items()
    }
    labels = {name: col(f"_governed_{name}") for name in vocabularies}
    failure_conditions = {
        **{f"unknown_{name}": label.isNull() for name, label in labels.items()},
        **build_rejection_conditions(as_of),
    }
    was_repaired = any_of(
        ~label.eqNullSafe(col(name)) for name, label in labels.items()
    )
    validated_df = with_columns_no_pushdown(
        extract.withColumns(canonical_exprs),
        {"failed_rules": concat_matching_names(failure_conditions)},
    )
    repaired_df = validated_df.withColumns(
        {**labels, "was_repaired": was_repaired}
    ).drop(*canonical_exprs)
    is_valid = col("failed_rules") == ""
    outcome = first_match(
        [
            (~is_valid, "quarantined"),
            (col("is_later_copy"), "duplicate"),
            (col("was_repaired"), "repaired"),
        ],
        "clean",
    )
    classified_df = with_later_duplicate_flag(repaired_df, among=is_valid).withColumn(
        "outcome", outcome
    )
    return classified_df.drop("was_repaired", "is_later_copy")
