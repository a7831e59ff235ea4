"""The twelve data quality rules, used to detect defects in an extract and to verify a manifest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from lossrun.config import AS_OF
from lossrun.functions.arithmetic import ratio
from lossrun.functions.cells import parse_cell, parse_claim_column
from lossrun.functions.logic import first_match, is_true, map_lookup, explode_records
from lossrun.functions.text import is_blank, is_padded, null_to_empty
from lossrun.operators.corrections import (
    DUPLICATE_ROW,
    to_manifest_text,
    referenced_cell_value,
    get_referenced_columns,
    get_referenced_rows,
)
from lossrun.operators.duplicates import (
    find_duplicate_keys,
    with_duplicate_stats,
    with_later_duplicate_flag,
)
from lossrun.operators.frames import with_columns_no_pushdown, alias_columns
from lossrun.operators.ranking import add_global_row_number
from lossrun.operators.vocabulary import Vocabularies, Vocabulary
from lossrun.schemas import CLAIM_TYPE, DATE, MONEY, REGION, STATUS
from lossrun.sources.scratch import materialize

RULE_DIMENSIONS = (REGION, STATUS, CLAIM_TYPE)
DEFECT_KEY = ("raw_row_id", "column_name", "issue_type")
DUPLICATE_SEVERITY = "High"
ISSUE_ID_FORMAT = "DQ-%05d"


@dataclass(frozen=True)
class CellRule:
    """A row-level data quality rule. ``test`` receives the cell's text, which is never null."""

    issue_type: str
    column: str
    severity: str
    test: Callable[[Column], Column]


def build_cell_rules(vocabularies: Vocabularies, as_of: date = AS_OF) -> list[CellRule]:
    """Build all rules except the duplicate check. For each column, the first match applies."""
    claim_types = vocabularies["claim_type"]

    def unknown_label_check(vocabulary: Vocabulary) -> Callable[[Column], Column]:
        return lambda cell: ~vocabulary.has_label(cell) & ~is_blank(cell)

    def is_negative(cell: Column) -> Column:
        return cell.contains("-") & (parse_cell(cell, MONEY) < 0)

    def is_before_loss_date(cell: Column) -> Column:
        return parse_cell(cell, DATE) < parse_claim_column("loss_date")

    def is_future_date(cell: Column) -> Column:
        return parse_cell(cell, DATE) > as_of

    def is_invalid_type(cell: Column) -> Column:
        return ~claim_types.has_label(cell)

    def is_miscased_type(cell: Column) -> Column:
        return is_invalid_type(cell) & claim_types.has_label_in_any_case(cell)

    regions = vocabularies["region"]
    statuses = vocabularies["claim_status"]
    return [
        CellRule("Missing Region", "region", "High", is_blank),
        CellRule("Missing Claim Amount", "claim_amount", "Critical", is_blank),
        CellRule("Negative Claim Amount", "claim_amount", "Critical", is_negative),
        CellRule("Blank Channel", "channel", "Medium", is_blank),
        CellRule(
            "Inconsistent Region Naming",
            "region",
            "Medium",
            unknown_label_check(regions),
        ),
        CellRule(
            "Inconsistent Claim Status",
            "claim_status",
            "Medium",
            unknown_label_check(statuses),
        ),
        CellRule(
            "Incorrect Date Ordering", "report_date", "Critical", is_before_loss_date
        ),
        CellRule(
            "Future Settlement Date", "settlement_date", "Critical", is_future_date
        ),
        CellRule("Whitespace", "channel", "Low", is_padded),
        CellRule("Mixed Capitalization", "claim_type", "Low", is_miscased_type),
        CellRule("Invalid Claim Type", "claim_type", "High", is_invalid_type),
    ]


def severity_of(issue_type: Column, rules: Sequence[CellRule]) -> Column:
    """Look up the severity of an issue type."""
    severities = {rule.issue_type: rule.severity for rule in rules}
    return map_lookup(
        issue_type, {**severities, DUPLICATE_ROW: DUPLICATE_SEVERITY}, "string"
    )


def detect_issues(extract_df: DataFrame, rules: Sequence[CellRule]) -> DataFrame:
    """Return one row per invalid cell, with its first matching rule, and one per later duplicate.

    The cell rules need no shuffle; only row and claim ids are shuffled to find the duplicates.
    """
    columns = list(dict.fromkeys(rule.column for rule in rules))
    issue_columns = {
        f"_{name}_issue": first_match(
            (rule.test(null_to_empty(name)), rule.issue_type)
            for rule in rules
            if rule.column == name
        )
        for name in columns
    }
    cells = explode_records(
        {"column_name": name, "issue_type": col(issue_column), "cell": col(name)}
        for name, issue_column in zip(columns, issue_columns, strict=True)
    )
    cell_issues_df = (
        with_columns_no_pushdown(extract_df, issue_columns)
        .dropna("all", subset=list(issue_columns))
        .select("raw_row_id", cells)
        .dropna(subset=["issue_type"])
    )
    duplicates_df = with_later_duplicate_flag(
        extract_df.select("raw_row_id", "claim_id")
    ).where("is_later_copy")
    duplicate_issues_df = duplicates_df.select(
        "raw_row_id", lit("claim_id"), lit(DUPLICATE_ROW), "claim_id"
    )
    return cell_issues_df.union(duplicate_issues_df).select(
        *DEFECT_KEY,
        severity_of(col("issue_type"), rules).alias("severity"),
        to_manifest_text(col("cell")).alias("original_value"),
    )


def get_columns_to_verify(
    extract_df: DataFrame, corrections_df: DataFrame
) -> list[str]:
    """Return the string columns that ``verify_manifest`` reads."""
    return sorted(
        {"claim_id", "loss_date", *get_referenced_columns(extract_df, corrections_df)}
    )


def verify_manifest(
    extract_df: DataFrame,
    corrections_df: DataFrame,
    rules: Sequence[CellRule],
    duplicate_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return every manifest entry, with ``confirmed`` set if its rule matches the referenced cell.

    ``duplicate_keys_df`` is an optional precomputed ``find_duplicate_keys`` result for the extract.
    The referenced rows are materialized first so that adaptive query execution (AQE) can split
    the skewed join when many entries reference the same row.
    """
    columns = get_columns_to_verify(extract_df, corrections_df)
    referenced_df = with_duplicate_stats(
        get_referenced_rows(extract_df, corrections_df, columns),
        duplicate_keys_df or find_duplicate_keys(extract_df),
    )
    entries_df = corrections_df.select(*DEFECT_KEY, struct("*").alias("entry"))
    joined_df = entries_df.join(
        materialize(referenced_df), "raw_row_id", "left"
    ).withColumn("cell", when(col("has_row"), referenced_cell_value(columns)))

    checks = {rule.issue_type: rule.test(col("cell")) for rule in rules}
    checks[DUPLICATE_ROW] = col("copies") > 1
    rule_matches = first_match(
        (col("issue_type") == name, check) for name, check in checks.items()
    )
    return joined_df.select(
        "entry.*", is_true(isnotnull("cell") & rule_matches).alias("confirmed")
    )


def with_issue_ids(entries_df: DataFrame) -> DataFrame:
    """Add a sequential ``issue_id`` in ``correction_id`` order; unconfirmed entries get null."""
    numbered_df = add_global_row_number(
        entries_df, [desc("confirmed"), "correction_id"]
    ).rows
    issue_id = when(col("confirmed"), format_string(ISSUE_ID_FORMAT, "position"))
    return numbered_df.withColumn("issue_id", issue_id).drop("position")


def continue_issue_ids(issues_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Offset one validation run's issue ids to continue from the highest id in an existing log.

    Existing ids in any other format are ignored, since they can't collide with a new id.
    """
    issue_number = regexp_extract("issue_id", r"^DQ-(\d{1,18})$", 1).try_cast("long")
    offset = log_df.agg(F.max(issue_number)).first()[0] or 0
    return issues_df.withColumn(
        "issue_id", format_string(ISSUE_ID_FORMAT, issue_number + offset)
    )


def compare_defects(detected_df: DataFrame, logged_df: DataFrame) -> DataFrame:
    """Reconcile distinct detected and logged defects, with counts and coverage per issue type."""
    combined_df = detected_df.select(
        *DEFECT_KEY, lit(True).alias("was_detected")
    ).union(logged_df.select(*DEFECT_KEY, lit(False)))
    defects_df = combined_df.groupBy(*DEFECT_KEY).agg(
        bool_or("was_detected").alias("found"),
        bool_or(~col("was_detected")).alias("listed"),
    )
    is_detected = col("found")
    is_logged = col("listed")
    counts = {
        "detected": count_if(is_detected),
        "logged": count_if(is_logged),
        "matched": count_if(is_detected & is_logged),
        "unlogged": count_if(~is_logged),
        "undetected": count_if(~is_detected),
    }
    by_type_df = defects_df.groupBy("issue_type").agg(*alias_columns(counts))
    return by_type_df.withColumn("coverage", ratio("matched", "detected"))
