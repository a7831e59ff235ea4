"""Claim aggregations. Each result has one row per grouping level and key combination."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from lossrun.functions.arithmetic import sum_where
from lossrun.functions.dates import (
    DATE_ATTRIBUTES,
    MONTHLY_ATTRIBUTES,
    in_calendar,
    month_start,
    trailing_window_start,
)
from lossrun.functions.logic import is_true
from lossrun.measures.context import (
    HANDLER_ATTRIBUTES,
    Context,
    get_fact_columns,
    matches_filters,
    with_attributes,
)
from lossrun.measures.totals import (
    AMOUNT_PERCENTILES,
    CLAIM_SUMS,
    DISTINCT_HANDLERS,
    REVIEW_COUNTS,
    Scope,
    Totals,
    capacity_column_name,
    total_column_name,
)
from lossrun.measures.value_counts import ValueCounts
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import (
    Levels,
    aggregate_by_level,
    group_total,
    is_grouped_by,
    get_grouping_keys,
    explode_levels,
    with_placeholder_row,
)
from lossrun.operators.review import build_report_capacity_filters
from lossrun.operators.star import Star
from lossrun.sources.scratch import materialize

POOLED_SCOPES = (Scope.CURRENT, Scope.PRIOR_YEAR, Scope.ALL_HANDLERS)

# The start date of each to-date or rolling period, given its end date.
PERIOD_STARTS: dict[Scope, Callable[[Column], Column]] = {
    Scope.MONTH_TO_DATE: lambda end_date: trunc(end_date, "month"),
    Scope.QUARTER_TO_DATE: lambda end_date: trunc(end_date, "quarter"),
    Scope.YEAR_TO_DATE: lambda end_date: trunc(end_date, "year"),
    Scope.TWELVE_MONTHS: lambda end_date: trailing_window_start(end_date, 12),
}


def build_shared_aggregates(
    star: Star, keys: Iterable[str], context: Context
) -> DataFrame:
    """Materialize all current and prior-year claim sums by ``keys`` for reuse across summaries.

    The result supports any grouping levels over these keys under this context, but not handler or
    review measures.
    """
    totals = Totals(context, requested={Scope.PRIOR_YEAR: list(CLAIM_SUMS)})
    keys = list(keys)
    value_counts = ValueCounts(star, [keys], totals, with_issues=False)
    pre_agg_df = _pre_aggregate_claims(
        star,
        keys,
        _get_additive_aggregates(star, totals, value_counts),
        totals,
        value_counts,
    )
    return materialize(_label_aggregates(star, pre_agg_df, keys, totals))


def compute_claim_totals(
    star: Star,
    levels: Levels,
    totals: Totals,
    value_counts: ValueCounts,
    labelled_df: DataFrame | None = None,
) -> list[DataFrame]:
    """Compute the sums for every scope in one scan, plus the totals that need ``value_counts``.

    Claims are pre-aggregated by their integer keys, so only the aggregated rows are joined to
    dimensions and expanded to grouping levels. Date and handler filters are applied after
    pre-aggregation, because comparison measures need rows that those filters exclude.
    """
    keys = get_grouping_keys(levels)
    agg_exprs = _get_additive_aggregates(star, totals, value_counts)
    pre_agg_df = _pre_aggregate_claims(star, keys, agg_exprs, totals, value_counts)
    if labelled_df is None and (
        _get_required_periods(totals) or totals.wanted(AMOUNT_PERCENTILES)
    ):
        pre_agg_df = materialize(pre_agg_df)
    if labelled_df is None:
        labelled_df = _label_aggregates(star, pre_agg_df, keys, totals)
    running_dfs = (
        [_compute_running_totals(star, pre_agg_df, levels, totals)]
        if _get_required_periods(totals)
        else []
    )
    pooled_df = _compute_pooled_totals(
        with_placeholder_row(labelled_df), list(agg_exprs), levels, totals
    )
    return [pooled_df, *running_dfs, *value_counts.by_level(pre_agg_df)]


def _compute_pooled_totals(
    labelled_df: DataFrame, sum_names: list[str], levels: Levels, totals: Totals
) -> DataFrame:
    """Compute the current, prior-year and all-handler totals for each result row."""
    keys = get_grouping_keys(levels)
    is_current = col("_years_back") == 0
    is_selected_handler = col("_handler_chosen")
    scope_conditions = {
        Scope.CURRENT: is_current & is_selected_handler,
        Scope.PRIOR_YEAR: ~is_current & is_selected_handler,
        Scope.ALL_HANDLERS: is_current,
    }
    agg_exprs = {"_has_claims": bool_or(is_selected_handler)}
    for scope, in_scope in scope_conditions.items():
        for name in (
            sum_names if scope is Scope.CURRENT else totals.wanted(sum_names, scope)
        ):
            agg_exprs[total_column_name(name, scope)] = sum_where(
                in_scope, f"_cell_{name}"
            )
        for name in totals.wanted([DISTINCT_HANDLERS], scope):
            handler_key = when(in_scope, col("_handler_key"))
            agg_exprs[total_column_name(name, scope)] = count_distinct(handler_key)
    pooled_df = aggregate_by_level(labelled_df, levels, *alias_columns(agg_exprs))

    # Each handler appears in one row per peer group, so even the distinct count is additive.
    peer_group_keys = ["level", *[key for key in keys if key not in HANDLER_ATTRIBUTES]]
    peer_total_names = totals.wanted(
        [*CLAIM_SUMS, DISTINCT_HANDLERS], Scope.ALL_HANDLERS
    )
    if columns := [
        total_column_name(name, Scope.ALL_HANDLERS) for name in peer_total_names
    ]:
        pooled_df = pooled_df.withColumns(
            {name: group_total(name, peer_group_keys) for name in columns}
        )
    return pooled_df.where(col("_has_claims") | ~is_grouped_by(levels, keys)).drop(
        "_has_claims"
    )


def _get_additive_aggregates(
    star: Star, totals: Totals, value_counts: ValueCounts
) -> dict[str, Column]:
    """Return the additive aggregates the formulas need, including review counts per capacity."""
    names = ["claims", *totals.wanted(CLAIM_SUMS, *Scope)]
    agg_exprs = {name: CLAIM_SUMS[name].aggregate() for name in names}
    if review_counts := totals.wanted(REVIEW_COUNTS):
        capacity_filters = build_report_capacity_filters(
            star, totals.context.capacities, value_counts.scores
        )
        for capacity, in_queue in capacity_filters.items():
            for name in review_counts:
                agg_exprs[capacity_column_name(name, capacity)] = REVIEW_COUNTS[name](
                    in_queue
                )
    return agg_exprs


def _get_required_periods(totals: Totals) -> dict[Scope, Callable[[Column], Column]]:
    """Return the start-date function of each to-date or rolling period the formulas need."""
    return {
        scope: start_fn
        for scope, start_fn in PERIOD_STARTS.items()
        if scope in totals.requested
    }


def _pre_aggregate_claims(
    star: Star,
    keys: list[str],
    agg_exprs: dict[str, Column],
    totals: Totals,
    value_counts: ValueCounts,
) -> DataFrame:
    """Aggregate claims by the fact columns for ``keys`` and the columns that distinguish scopes."""
    context = totals.context
    date_attributes = DATE_ATTRIBUTES.keys() & {*keys, *context.filters}
    needs_prior_year = Scope.PRIOR_YEAR in totals.requested
    postponed = {
        *(DATE_ATTRIBUTES if needs_prior_year or _get_required_periods(totals) else ()),
        *(HANDLER_ATTRIBUTES if Scope.ALL_HANDLERS in totals.requested else ()),
    }
    required_attributes = [
        attr
        for name in agg_exprs
        if name in CLAIM_SUMS
        for attr in CLAIM_SUMS[name].attributes
    ]
    claims_df = context.select(star, star.stored_claims, required_attributes, postponed)
    claims_df, amount_keys = value_counts.watch_amounts(
        claims_df, matches_filters(context.filters_on(postponed))
    )

    claim_date = col(context.date_column)
    grain = {
        "_day": context.date_grain(date_attributes),
        "_handler_chosen": is_true(
            matches_filters(context.filters_on(HANDLER_ATTRIBUTES))
        ),
    }
    if needs_prior_year:
        next_year_in_calendar = in_calendar(add_months(claim_date, 12), star.calendar)
        grain["_recurs"] = is_true(
            in_calendar(claim_date, star.calendar) & next_year_in_calendar
        ).cast("int")
    if totals.wanted([DISTINCT_HANDLERS], *POOLED_SCOPES):
        grain["_handler_key"] = col("handler_key")
    if _get_required_periods(totals):
        date_bucket = (
            _date_bucket_start(claim_date, star)
            if date_attributes <= MONTHLY_ATTRIBUTES
            else claim_date
        )
        grain["_span_day"] = when(in_calendar(claim_date, star.calendar), date_bucket)
    return claims_df.groupBy(
        *get_fact_columns(keys), *alias_columns(grain), *amount_keys
    ).agg(*[expr.alias(f"_cell_{name}") for name, expr in agg_exprs.items()])


def _date_bucket_start(claim_date: Column, star: Star) -> Column:
    """Return the latest possible period start on or before ``claim_date``.

    Periods are assumed to end at a month end or on the calendar's as-of date. The result is the
    first of the month, unless the calendar's trailing twelve months start within that month.
    """
    rolling_start = PERIOD_STARTS[Scope.TWELVE_MONTHS](lit(star.calendar.as_of))
    return greatest(
        month_start(claim_date), when(rolling_start <= claim_date, rolling_start)
    )


def _label_aggregates(
    star: Star, pre_agg_df: DataFrame, keys: list[str], totals: Totals
) -> DataFrame:
    """Add dimension and date attributes to the pre-aggregated rows and apply the date filters.

    If a prior-year comparison is needed, rows are also duplicated with dates shifted a year ahead.
    """
    context = totals.context
    date_attributes = DATE_ATTRIBUTES.keys() & {*keys, *context.filters}
    if Scope.PRIOR_YEAR in totals.requested:
        pre_agg_df = pre_agg_df.withColumn(
            "_years_back", explode(sequence(lit(0), "_recurs"))
        )
        pre_agg_df = pre_agg_df.withColumn(
            "_day", add_months("_day", col("_years_back") * 12)
        )
    else:
        pre_agg_df = pre_agg_df.withColumn("_years_back", lit(0))
    labelled_df = with_attributes(star, pre_agg_df, {*keys, *date_attributes}, "_day")
    return labelled_df.where(matches_filters(context.filters_on(DATE_ATTRIBUTES)))


def _compute_running_totals(
    star: Star, pre_agg_df: DataFrame, levels: Levels, totals: Totals
) -> DataFrame:
    """Compute to-date and rolling 12-month sums ending on each row's last selected date."""
    context = totals.context
    keys = get_grouping_keys(levels)
    period_starts = _get_required_periods(totals)
    date_levels = [[key for key in level if key in DATE_ATTRIBUTES] for level in levels]
    non_date_levels = [
        [key for key in level if key not in DATE_ATTRIBUTES] for level in levels
    ]

    # Each calendar period expands to at most 366 rows, regardless of the fact table's size.
    date_attributes = DATE_ATTRIBUTES.keys() & {*keys, *context.filters}
    calendar_df = with_attributes(star, star.days(), date_attributes, "calendar_date")
    selected_dates_df = calendar_df.where(
        matches_filters(context.filters_on(DATE_ATTRIBUTES))
    )
    periods_df = (
        explode_levels(
            selected_dates_df.withColumn("_day", col("calendar_date")), date_levels
        )
        .groupBy("level", *get_grouping_keys(date_levels))
        .agg(F.max("_day").alias("_last_day"))
    )
    end_date = col("_last_day")
    earliest_start = least(
        end_date, *[start_fn(end_date) for start_fn in period_starts.values()]
    )
    period_dates_df = periods_df.withColumn(
        "_span_day", explode(sequence(earliest_start, end_date))
    )

    agg_exprs = {
        total_column_name(name, scope): sum_where(
            col("_span_day") >= start_fn(end_date), f"_cell_{name}"
        )
        for scope, start_fn in period_starts.items()
        for name in totals.wanted(CLAIM_SUMS, scope)
    }
    labelled_df = with_attributes(
        star,
        pre_agg_df.where("_handler_chosen"),
        get_grouping_keys(non_date_levels),
        "_day",
    )
    joined_df = explode_levels(labelled_df, non_date_levels).join(
        period_dates_df, ["level", "_span_day"]
    )
    return joined_df.groupBy("level", *keys).agg(*alias_columns(agg_exprs))
