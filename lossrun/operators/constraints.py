"""Count key, not-null and check constraint violations in the star schema's tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from lossrun.config import BLANK
from lossrun.functions.arithmetic import or_zero, sum_where
from lossrun.functions.claims import incurred_difference
from lossrun.functions.logic import explode_records
from lossrun.operators.frames import union_all
from lossrun.schemas import (
    CHANNEL,
    CLAIM_TYPE,
    DIMENSIONS,
    FACT_CLAIMS,
    HANDLER,
    PRODUCT,
    STATUS,
    Dimension,
)

_OPTIONAL_FACT_COLUMNS = (
    "assignment_date",
    "assessment_date",
    "decision_date",
    "settlement_date",
    "settlement_days",
    "documentation_missing_flag",
)

# Non-nullable attributes of each dimension, in addition to its key and label.
_REQUIRED_ATTRIBUTES = {
    PRODUCT.table: ["portfolio"],
    CLAIM_TYPE.table: ["cause_group"],
    HANDLER.table: ["team"],
    CHANNEL.table: ["channel_group"],
    STATUS.table: ["stage_group", "status_order", "open_status_flag"],
}


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. ``checks`` maps columns to conditions; a null result passes."""

    primary_key: str
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    checks: Mapping[str, Column] = field(default_factory=dict)


def fact_constraints() -> Constraints:
    """Return the constraints of the claims fact table."""
    primary_key, *non_key_columns = FACT_CLAIMS.names
    required_columns = [
        name for name in non_key_columns if name not in _OPTIONAL_FACT_COLUMNS
    ]
    checks = {
        "claim_amount": col("claim_amount") > 0,
        "fraud_risk_score": col("fraud_risk_score").between(0, 100),
        **{
            name: col(name).isin(0, 1)
            for name in required_columns
            if name.endswith("_flag")
        },
        "report_date": col("report_date") >= col("loss_date"),
        "settlement_date": col("settlement_date") >= col("report_date"),
        "total_incurred": incurred_difference() == 0,
    }
    return Constraints(primary_key, not_null=required_columns, checks=checks)


def dimension_constraints(dimension: Dimension) -> Constraints:
    """Return the constraints of a governed dimension table."""
    checks = {
        "monthly_capacity": col("monthly_capacity") > 0,
        "open_status_flag": col("open_status_flag").isin(0, 1),
    }
    return Constraints(
        dimension.key,
        unique=[dimension.label],
        not_null=[dimension.label, *_REQUIRED_ATTRIBUTES.get(dimension.table, [])],
        checks={
            name: check
            for name, check in checks.items()
            if name in dimension.attributes
        },
    )


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count the violating rows per constraint. Every row with a duplicated key is counted."""
    row_checks = [
        *[("not_null", name, isnull(name)) for name in constraints.not_null],
        *[("check", name, ~check) for name, check in constraints.checks.items()],
    ]
    is_duplicate = col("count") > 1
    key_checks = [
        (
            "primary_key",
            constraints.primary_key,
            is_duplicate | isnull(constraints.primary_key),
        ),
        *[
            ("unique", name, is_duplicate & isnotnull(name))
            for name in constraints.unique
        ],
    ]
    report_dfs = [
        df.groupBy(name)
        .count()
        .select(
            _build_violation_report(
                [(constraint_type, name, or_zero(sum_where(is_violated, "count")))]
            )
        )
        for constraint_type, name, is_violated in key_checks
    ]
    if row_checks:
        violation_counts = [
            (constraint_type, name, count_if(is_violated))
            for constraint_type, name, is_violated in row_checks
        ]
        report_dfs.append(df.select(_build_violation_report(violation_counts)))
    return union_all(report_dfs)


def count_unknown_keys(orphans_df: DataFrame) -> DataFrame:
    """Count violations per foreign key from the output of ``find_orphans``, ignoring null keys."""
    has_key = col("key_value") != BLANK
    orphan_counts = {
        dimension.key: or_zero(
            sum_where(has_key & (col("key_column") == dimension.key), "claims")
        )
        for dimension in DIMENSIONS
    }
    return orphans_df.select(
        _build_violation_report(
            [("foreign_key", key, count) for key, count in orphan_counts.items()]
        )
    )


def _build_violation_report(
    violation_counts: Sequence[tuple[str, str, Column]],
) -> Column:
    columns = ("constraint_type", "column_name", "violations")
    return explode_records(
        dict(zip(columns, record, strict=True)) for record in violation_counts
    )
