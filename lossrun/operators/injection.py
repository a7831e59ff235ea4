"""Inject known defects into valid claims to measure the detection rate of the defect rules."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    date_add,
    date_sub,
    explode,
    format_string,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    shiftrightunsigned,
    upper,
    when,
    xxhash64,
)

from lossrun.config import AS_OF, LABEL_ALIASES
from lossrun.functions.cells import parse_claim_column
from lossrun.functions.logic import first_match, map_lookup
from lossrun.functions.text import null_to_empty
from lossrun.operators.corrections import (
    DUPLICATE_ROW,
    REMOVED_ROW,
    to_manifest_text,
    referenced_cell_value,
)
from lossrun.operators.defects import build_cell_rules, severity_of
from lossrun.operators.frames import alias_columns
from lossrun.operators.ranking import NumberedRows, add_global_row_number
from lossrun.operators.staging import CATEGORY_COLUMNS
from lossrun.operators.star import Star
from lossrun.operators.vocabulary import Vocabularies, Vocabulary
from lossrun.schemas import EXTRACT_COLUMNS, FACT_CLAIMS

# Defects to inject per PLAN_CLAIM_COUNT claims. If there are too few claims, later types get fewer.
PLAN_CLAIM_COUNT = 75_000
DEFECT_PLAN = {
    "Missing Region": 200,
    "Missing Claim Amount": 180,
    "Negative Claim Amount": 220,
    "Blank Channel": 180,
    "Inconsistent Region Naming": 250,
    "Inconsistent Claim Status": 250,
    "Incorrect Date Ordering": 200,
    "Future Settlement Date": 150,
    "Whitespace": 150,
    "Mixed Capitalization": 120,
    "Invalid Claim Type": 100,
    DUPLICATE_ROW: 150,
}

# Oversampling factor, so that a single sampling pass nearly always returns enough claims.
DRAW_MARGIN = 1.1


class InjectionResult(NamedTuple):
    """An extract with injected defects, its correction manifest and the original claim count."""

    corrupted: DataFrame
    manifest: DataFrame
    clean_claims: int


def get_valid_claims_as_text(star: Star) -> DataFrame:
    """Return the fact table's claims that pass every defect rule, as extract string columns.

    Label columns that no rule checks are left empty.
    """
    valid_claims = star.claims_with(*CATEGORY_COLUMNS, how="inner").where(
        (col("claim_amount") > 0)
        & (col("report_date") >= col("loss_date"))
        & (isnull("settlement_date") | (col("settlement_date") <= star.calendar.as_of))
    )
    populated_columns = [*FACT_CLAIMS.names, *CATEGORY_COLUMNS]
    string_exprs = {
        name: null_to_empty(col(name).cast("string")) for name in populated_columns
    }
    return valid_claims.select(
        *alias_columns(
            {name: string_exprs.get(name, lit("")) for name in EXTRACT_COLUMNS}
        )
    )


def inject_defects(
    claims: DataFrame,
    vocabularies: Vocabularies,
    plan: Mapping[str, int] = DEFECT_PLAN,
    seed: int = 0,
    as_of: date = AS_OF,
) -> InjectionResult:
    """Corrupt an exact number of distinct claims for each defect type in ``plan``.

    ``claims`` must have string columns. Claims are ordered by a seeded hash and each defect type is
    assigned a consecutive range, so the selection is deterministic regardless of partitioning.
    """
    total = claims.count()
    range_ends = list(
        accumulate(-(-total * count // PLAN_CLAIM_COUNT) for count in plan.values())
    )
    (sampled, sample_size), unsampled = _sample_claims(
        claims, total, range_ends[-1], seed
    )

    row_id = col("raw_row_id")
    issue_type = col("issue_type")
    rules = build_cell_rules(vocabularies, as_of)
    column_by_issue = {
        **{rule.issue_type: rule.column for rule in rules},
        DUPLICATE_ROW: "claim_id",
    }
    assigned_issue = first_match(
        (row_id <= end, name) for name, end in zip(plan, range_ends, strict=True)
    )
    corrupted_values = _build_corrupted_values(vocabularies, as_of)
    planned = sampled.withColumn("issue_type", assigned_issue).withColumns(
        {
            "column_name": map_lookup(issue_type, column_by_issue, "string"),
            "spoilt": first_match(
                (issue_type == name, value) for name, value in corrupted_values.items()
            ),
        }
    )

    # Assign row ids to the sampled claims first, then their duplicates, then all other claims.
    is_duplicated = issue_type == DUPLICATE_ROW
    row_ids = when(is_duplicated, array(row_id, row_id + sample_size)).otherwise(
        array(row_id)
    )
    unsampled_row_id = monotonically_increasing_id() + (2 * sample_size + 1)
    target_columns = sorted(set(column_by_issue.values()))
    replacements = {
        name: when(col("column_name") == name, col("spoilt")).otherwise(col(name))
        for name in target_columns
    }
    corrupted = (
        planned.withColumns(replacements)
        .select(explode(row_ids).alias("raw_row_id"), *claims.columns)
        .union(unsampled.select(unsampled_row_id, "*"))
    )

    correction = when(is_duplicated, REMOVED_ROW).otherwise(
        to_manifest_text(referenced_cell_value(target_columns))
    )
    manifest = planned.where(row_id <= range_ends[-1]).select(
        row_id.alias("correction_id"),
        array_max(row_ids).alias("raw_row_id"),
        "claim_id",
        "column_name",
        "issue_type",
        severity_of(issue_type, rules).alias("severity"),
        to_manifest_text(col("spoilt")).alias("original_value"),
        correction.alias("corrected_value"),
        lit("Planted to exercise the rules").alias("resolution"),
    )
    return InjectionResult(corrupted, manifest, total)


def _sample_claims(
    claims: DataFrame, total: int, min_size: int, seed: int
) -> tuple[NumberedRows, DataFrame]:
    """Split claims into a numbered sample of at least ``min_size`` lowest hashes, and the rest.

    Only hashes below a threshold are sorted. The threshold doubles until the sample is large enough
    or contains every claim.
    """
    unit_hash = shiftrightunsigned(xxhash64(lit(seed), "claim_id"), 11) / 2**53
    threshold = DRAW_MARGIN * (min_size + 100) / max(total, 1)
    while True:
        sample = add_global_row_number(
            claims.where(unit_hash < threshold), [unit_hash, "claim_id"], "raw_row_id"
        )
        if sample.total >= min(min_size, total):
            return sample, claims.where(unit_hash >= threshold)
        threshold *= 2


def _build_corrupted_values(
    vocabularies: Vocabularies, as_of: date
) -> dict[str, Column]:
    """Map each defect type to a string expression that causes only that defect in a valid row."""
    row_id = col("raw_row_id")
    region_alias = map_lookup(
        col("region"),
        {canonical: alias for alias, canonical in LABEL_ALIASES.items()},
        "string",
    )

    def invalid_spelling(vocabulary: Vocabulary, *preferred: Column) -> Column:
        label = col(vocabulary.dimension.label)
        spellings = [*preferred, lower(label), upper(label), concat(label, lit("?"))]
        return first_match(
            (text.isNotNull() & ~vocabulary.has_label(text), text) for text in spellings
        )

    early_report = date_sub(
        parse_claim_column("loss_date"), (row_id % 5 + 1).cast("int")
    )
    future_settlement = date_add(lit(as_of), (row_id % 90 + 1).cast("int"))
    return {
        "Missing Region": lit(""),
        "Missing Claim Amount": lit(""),
        "Negative Claim Amount": concat(lit("-"), "claim_amount"),
        "Blank Channel": lit(""),
        "Inconsistent Region Naming": invalid_spelling(
            vocabularies["region"], region_alias
        ),
        "Inconsistent Claim Status": invalid_spelling(vocabularies["claim_status"]),
        "Incorrect Date Ordering": early_report.cast("string"),
        "Future Settlement Date": future_settlement.cast("string"),
        "Whitespace": format_string(" %s\t", "channel"),
        "Mixed Capitalization": invalid_spelling(vocabularies["claim_type"]),
        "Invalid Claim Type": concat(lit("Unlisted "), "claim_type"),
        DUPLICATE_ROW: col("claim_id"),
    }
