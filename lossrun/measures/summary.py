"""Evaluate measures by computing the totals their formulas require, then applying the formulas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lossrun.functions.logic import explode_records
from lossrun.measures.catalogue import Measure, find_measure
from lossrun.measures.claim_totals import compute_claim_totals
from lossrun.measures.context import ISSUE_ATTRIBUTES, ROLE_NAME, Context
from lossrun.measures.issue_totals import compute_issue_totals, raw_row_count
from lossrun.measures.totals import (
    CLAIM_SUMS,
    DISTINCT_HANDLERS,
    ISSUE_COUNTS,
    ISSUE_TYPE_COUNTS,
    RAW_ROWS,
    REVIEW_COUNTS,
    Scope,
    Totals,
    capacity_column_name,
    total_column_name,
)
from lossrun.measures.value_counts import ValueCounts
from lossrun.operators.frames import alias_columns, union_all
from lossrun.operators.grouping import Levels, get_grouping_keys, rollup_levels
from lossrun.operators.star import Star

# Measures identified by name or title. In a mapping, the keys are the output column names.
Measures = Iterable[str | Measure] | Mapping[str, str | Measure]

_ADDITIVE_TOTALS = (*CLAIM_SUMS, *REVIEW_COUNTS, DISTINCT_HANDLERS)


def subtotal_levels(group_by: Sequence[str]) -> Levels:
    """Return the rollup levels. Roles overlap, so the role key is included in every level."""
    role_keys = [key for key in group_by if key == ROLE_NAME]
    return [
        (*role_keys, *level)
        for level in rollup_levels([key for key in group_by if key != ROLE_NAME])
    ]


def summarize(
    star: Star,
    measures: Measures,
    levels: Levels = ((),),
    context: Context | None = None,
    shared_aggregates: DataFrame | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Compute the measures for each grouping level and each key combination that has data.

    The result contains ``level`` (the index into ``levels``), the grouping keys as captions,
    ``capacity_pct`` if the context has multiple capacities, and one column per measure. A grand
    total row is returned even if no rows match the filters. On empty input, counts are 0 and sums,
    means and ratios are null. A measure whose name collides with a key gets the suffix ``_measure``.

    If ``shared_aggregates`` from ``build_shared_aggregates`` is given, additive sums are read from
    it instead of the fact table. With ``as_text``, values are formatted for display in reports.
    """
    keys = get_grouping_keys(levels)
    if not levels or (
        ROLE_NAME in keys and not all(ROLE_NAME in level for level in levels)
    ):
        raise ValueError(
            "Give at least one level, and group by role in all levels or in none"
        )
    if not isinstance(measures, Mapping):
        measures = {find_measure(measure).name: measure for measure in measures}
    totals = Totals(context or Context())
    measure_exprs = {}
    for name, measure in zip(measures, map(find_measure, measures.values())):
        value = measure.formula(totals)
        output_value = (
            measure.display.text(value) if as_text and measure.display else value
        )
        measure_exprs[f"{name}_measure" if name in keys else name] = output_value

    totals_df = _explode_capacities(
        _compute_all_totals(star, levels, totals, shared_aggregates), totals
    )
    capacity_columns = ["capacity_pct"] if len(totals.context.capacities) > 1 else []
    return totals_df.select(
        "level", *keys, *capacity_columns, *alias_columns(measure_exprs)
    )


def _compute_all_totals(
    star: Star, levels: Levels, totals: Totals, shared_aggregates: DataFrame | None
) -> DataFrame:
    """Aggregate claims and issues separately, as joining first would count a claim per issue."""
    keys = get_grouping_keys(levels)
    claim_levels = [
        [key for key in level if key not in ISSUE_ATTRIBUTES] for level in levels
    ]
    claim_keys = get_grouping_keys(claim_levels)
    needs_issues = (
        bool(totals.wanted([*ISSUE_COUNTS, *ISSUE_TYPE_COUNTS])) or claim_keys != keys
    )
    value_counts = ValueCounts(star, claim_levels, totals, needs_issues)

    needs_claims = (
        value_counts.is_needed
        or not needs_issues
        or totals.wanted(_ADDITIVE_TOTALS, *Scope)
    )
    claim_dfs = (
        compute_claim_totals(
            star, claim_levels, totals, value_counts, shared_aggregates
        )
        if needs_claims
        else []
    )
    issue_dfs = (
        [compute_issue_totals(star, levels, totals, value_counts)]
        if needs_issues
        else []
    )
    if claim_keys == keys or not claim_dfs:
        totals_df = _outer_join_totals([*claim_dfs, *issue_dfs], keys)
    else:
        claim_totals_df = _outer_join_totals(claim_dfs, claim_keys)
        totals_df = issue_dfs[0].join(claim_totals_df, ["level", *claim_keys], "left")
    if totals.wanted([RAW_ROWS]):
        claim_count = (
            None if value_counts.scores is None else sum(value_counts.scores.values())
        )
        totals_df = totals_df.withColumn(
            total_column_name(RAW_ROWS), raw_row_count(star, claim_count)
        )
    return totals_df


def _outer_join_totals(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer join DataFrames that share only ``level`` and ``keys``, using a single shuffle."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    value_columns = [name for name in union_df.columns if name not in ("level", *keys)]
    return union_df.groupBy("level", *keys).agg(
        *[F.max(name).alias(name) for name in value_columns]
    )


def _explode_capacities(df: DataFrame, totals: Totals) -> DataFrame:
    count_names = totals.wanted(REVIEW_COUNTS)
    capacities = totals.context.capacities
    if not count_names and len(capacities) == 1:
        return df
    scenarios = explode_records(
        {
            "capacity_pct": capacity,
            **{
                total_column_name(name): col(
                    total_column_name(capacity_column_name(name, capacity))
                )
                for name in count_names
            },
        }
        for capacity in capacities
    )
    return df.select("*", scenarios)
