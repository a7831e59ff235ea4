"""Issue log aggregations. Issues inherit attributes from their claims, never the reverse."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from lossrun.functions.arithmetic import sum_where
from lossrun.functions.logic import is_true
from lossrun.measures.context import ISSUE_ATTRIBUTES, Context, matches_filters
from lossrun.measures.totals import ISSUE_TYPE_COUNTS, Totals, total_column_name
from lossrun.measures.value_counts import ValueCounts
from lossrun.operators.corrections import DUPLICATE_ROW
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import (
    Levels,
    aggregate_by_level,
    group_total,
    is_grouped_by,
    get_grouping_keys,
    with_placeholder_row,
)
from lossrun.operators.star import Star


def raw_row_count(star: Star, claim_count: int | None = None) -> Column:
    """Return the source extracts' row count: one row per claim and per logged duplicate.

    The fact table is not scanned if ``claim_count`` is given or the release records its row count.
    """
    duplicates_df = star.issues.where(col("issue_type") == DUPLICATE_ROW).select()
    claim_count = (
        star.stored_rows("fact_claims") if claim_count is None else claim_count
    )
    uncounted_df = (
        star.claims.select().union(duplicates_df)
        if claim_count is None
        else duplicates_df
    )
    return uncounted_df.agg(count("*") + (claim_count or 0)).scalar()


def filter_issues_by_context(
    star: Star,
    issues_df: DataFrame,
    context: Context,
    attributes: Iterable[str] = (),
    postponed: Collection[str] = (),
) -> DataFrame:
    """Return the issues whose claims match the context's filters, with claim ``attributes`` added.

    Issues with no matching claim get null attributes. The join is skipped unless a claim attribute
    is needed. A published fact table is bucketed, so only the issues are shuffled.
    """
    required_attributes = {*attributes, *context.attributes}
    if required_attributes - set(issues_df.columns):
        issues_df = issues_df.join(star.stored_claims, "claim_id", "left")
    return context.select(star, issues_df, required_attributes, postponed)


def compute_issue_totals(
    star: Star, levels: Levels, totals: Totals, value_counts: ValueCounts
) -> DataFrame:
    """Count issues for each grouping level and key combination."""
    context = totals.context
    keys = get_grouping_keys(levels)
    issue_columns = sorted(ISSUE_ATTRIBUTES & {"issue_type", *keys, *context.filters})
    per_claim_df = star.issues.groupBy("claim_id", *issue_columns).agg(
        count("*").alias("_issues")
    )
    if (claims_df := value_counts.claims_with_issues()) is None:
        selected_df = filter_issues_by_context(
            star, per_claim_df, context, keys, postponed=["issue_type"]
        )
    else:
        filtered_df = per_claim_df.where(
            matches_filters(context.filters_on(ISSUE_ATTRIBUTES - {"issue_type"}))
        )
        selected_df = filtered_df.withColumnRenamed("claim_id", "_claim").join(
            claims_df, "_claim"
        )
        selected_df = selected_df.withColumn("claim_id", col("_claim"))
    issues_df = selected_df.select(
        *keys,
        "_issues",
        col("claim_id").alias("_claim"),
        col("issue_type").alias("_type"),
        is_true(matches_filters(context.filters_on(["issue_type"]))).alias(
            "_type_chosen"
        ),
    )

    is_selected_type = col("_type_chosen")
    count_exprs = {total_column_name("issues"): sum_where(is_selected_type, "_issues")}
    for name in totals.wanted(["claims_with_issues"]):
        count_exprs[total_column_name(name)] = count_distinct(
            when(is_selected_type, col("_claim"))
        )
    type_count_exprs = {
        total_column_name(name): sum_where(
            col("_type").isin(*ISSUE_TYPE_COUNTS[name]), "_issues"
        )
        for name in totals.wanted(ISSUE_TYPE_COUNTS)
    }
    row_count = count("_issues").alias("_present")
    counts_df = (
        aggregate_by_level(
            with_placeholder_row(issues_df),
            levels,
            row_count,
            *alias_columns(count_exprs | type_count_exprs),
        )
        .where((col("_present") > 0) | ~is_grouped_by(levels, keys))
        .drop("_present")
    )
    if "issue_type" not in keys:
        return counts_df

    partition_keys = ["level", *[key for key in keys if key != "issue_type"]]
    pooled_df = counts_df.withColumns(
        {name: group_total(name, partition_keys) for name in type_count_exprs}
    )
    return pooled_df.where(
        ~is_grouped_by(levels, ["issue_type"]) | isnotnull(total_column_name("issues"))
    )
