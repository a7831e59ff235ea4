"""Reconcile claim counts and incurred amounts by loss month between consecutive releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from lossrun.functions.arithmetic import cast_money_total, or_zero, sum_where
from lossrun.functions.dates import year_month
from lossrun.functions.logic import first_match, explode_records
from lossrun.operators.frames import alias_columns, union_all
from lossrun.operators.star import Star

_ROLL_FORWARD_ENTRIES = (
    "opening",
    "new",
    "restated",
    "moved_in",
    "moved_out",
    "closing",
)


def claim_movements(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Left join each incoming claim's loss month and incurred amount to its existing values."""

    def select_prefixed(claims: DataFrame, prefix: str) -> DataFrame:
        month = year_month("loss_date")
        incurred = col("total_incurred")
        return claims.select(
            "claim_id",
            month.alias(f"{prefix}_month"),
            incurred.alias(f"{prefix}_incurred"),
        )

    return select_prefixed(incoming, "new").join(
        select_prefixed(existing, "old"), "claim_id", "left"
    )


def roll_forward(opening: Star, movements: DataFrame, closing: Star) -> DataFrame:
    """Compute opening, movement and closing claim counts and incurred amounts per loss month.

    Closing balances are aggregated independently from ``closing``, so they validate the merge:
    closing = opening + new + moved in - moved out, plus the restated change for incurred amounts.
    """
    old_incurred = or_zero("old_incurred")
    new_incurred = or_zero("new_incurred")
    is_same_month = col("old_month") == col("new_month")
    entry_type = first_match(
        [(isnull("old_month"), "new"), (is_same_month, "restated")], "moved_in"
    )
    postings = [
        (
            col("new_month"),
            entry_type,
            when(is_same_month, new_incurred - old_incurred).otherwise(new_incurred),
        ),
        (col("old_month"), when(~is_same_month, "moved_out"), old_incurred),
    ]
    fields = ("loss_month", "entry", "amount")
    movement_entries = movements.select(
        explode_records(dict(zip(fields, posting)) for posting in postings)
    )

    def to_balance_entries(
        claims: DataFrame, entry: str, *extra_columns: str
    ) -> DataFrame:
        posting = year_month("loss_date"), lit(entry), col("total_incurred")
        return claims.select(*alias_columns(dict(zip(fields, posting))), *extra_columns)

    issue_counts = closing.issues.groupBy("claim_id").agg(count("*").alias("issues"))
    ledger = union_all(
        [
            to_balance_entries(opening.claims, "opening"),
            movement_entries.dropna(subset=["entry"]),
            to_balance_entries(
                closing.claims.join(issue_counts, "claim_id", "left"),
                "closing",
                "issues",
            ),
        ]
    )
    aggregations = {
        f"{entry}_claims": count_if(col("entry") == entry)
        for entry in _ROLL_FORWARD_ENTRIES
    }
    for entry in _ROLL_FORWARD_ENTRIES:
        name = "restated_change" if entry == "restated" else f"{entry}_incurred"
        aggregations[name] = cast_money_total(
            or_zero(sum_where(col("entry") == entry, "amount"))
        )
    aggregations["closing_issues"] = or_zero(F.sum("issues"))
    return ledger.groupBy("loss_month").agg(*alias_columns(aggregations))
