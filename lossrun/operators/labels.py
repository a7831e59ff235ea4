"""Standardize an extract's category labels to their canonical spelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from lossrun.functions.cells import parse_claim_column
from lossrun.functions.logic import any_of, flag, explode_records
from lossrun.functions.text import blank_to_null, null_to_empty
from lossrun.operators.vocabulary import Vocabularies, Vocabulary


def label_by_spelling(vocabulary: Vocabulary) -> Column:
    """Look up the canonical label for the row's label text, or null if there is no match."""
    return vocabulary.label_of_text(vocabulary.dimension.label)


def label_by_key(vocabulary: Vocabulary) -> Column:
    """Look up the canonical label for the row's dimension key, or null if there is no match."""
    return vocabulary.label_of_key(parse_claim_column(vocabulary.dimension.key))


def standardize_labels(extract: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Normalize case, whitespace and alias variants, and count the rest in ``unmatched_labels``.

    Blank labels become null; other unmatched values are left unchanged.
    """
    matches = {
        name: label_by_spelling(vocabulary) for name, vocabulary in vocabularies.items()
    }
    return extract.withColumns(
        {
            **{
                name: coalesce(match, blank_to_null(name))
                for name, match in matches.items()
            },
            "unmatched_labels": sum(flag(match.isNull()) for match in matches.values()),
        }
    )


def restore_labels(extract: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Restore each invalid label from its dimension key, or leave it if the key is unknown."""
    return extract.withColumns(
        {
            name: coalesce(
                when(~vocabulary.has_label(name), label_by_key(vocabulary)), name
            )
            for name, vocabulary in vocabularies.items()
        }
    )


def find_label_repairs(extract: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Return one row per invalid label, with the replacement looked up from its dimension key."""
    is_invalid = {
        name: ~vocabulary.has_label(name) for name, vocabulary in vocabularies.items()
    }
    repair_records = explode_records(
        {
            "column_name": name,
            "original_value": null_to_empty(name),
            "restored_value": label_by_key(vocabulary),
            "is_invalid": is_invalid[name],
        }
        for name, vocabulary in vocabularies.items()
    )
    invalid_rows = extract.where(any_of(is_invalid.values()))
    return (
        invalid_rows.select("raw_row_id", repair_records)
        .where("is_invalid")
        .drop("is_invalid")
    )
