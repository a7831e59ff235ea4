"""Filter context for measures: slicers, user role, date role and what-if parameters."""

import re
from calendar import monthrange
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from lossrun.config import DEFAULT_REVIEW_CAPACITY, ROLE_REGIONS
from lossrun.functions.dates import DATE_ATTRIBUTES, MONTHLY_ATTRIBUTES, month_start
from lossrun.functions.logic import all_of
from lossrun.operators.star import DATE_ROLES, Star, resolve_fact_columns
from lossrun.schemas import HANDLER, QUALITY_ISSUES

# Group by this attribute to compare the results visible to each role.
ROLE_NAME = "role_name"

HANDLER_ATTRIBUTES = frozenset(HANDLER.schema.names)
ISSUE_ATTRIBUTES = frozenset(QUALITY_ISSUES.names) - {"claim_id"}


@dataclass(frozen=True)
class Between:
    """An inclusive range of values."""

    first: Any
    last: Any


Filters = Mapping[str, Collection[Any] | Between]


def matches_filters(filters: Filters) -> Column:
    """Return a predicate for rows that match every filter. A ``None`` value selects nulls."""
    return all_of(
        _matches_selection(col(name), selection) for name, selection in filters.items()
    )


def _matches_selection(column: Column, selection: Collection[Any] | Between) -> Column:
    if isinstance(selection, Between):
        return column.between(selection.first, selection.last)
    is_selected = column.isin([value for value in selection if value is not None])
    return is_selected | column.isNull() if None in selection else is_selected


def is_visible_to(role: str) -> Column:
    """Return a predicate for the role's regions. This is a report filter, not access control."""
    regions = ROLE_REGIONS[role]
    return lit(True) if regions is None else col("region").isin(*regions)


@dataclass(frozen=True)
class Context:
    """The filters and parameters under which measures are computed.

    ``filters`` maps a fact column, dimension attribute, calendar attribute or issue column to its
    selected values. Filters propagate from claims to their issues, but not from issues to claims.
    """

    filters: Filters = field(default_factory=dict)
    role: str | None = None
    date_role: str = "loss"
    capacities: Sequence[int] = (DEFAULT_REVIEW_CAPACITY,)
    metric: str = "Total Incurred"

    def __post_init__(self) -> None:
        if self.role is not None and self.role not in ROLE_REGIONS:
            raise ValueError(
                f"Unknown role {self.role!r}; choose from {sorted(ROLE_REGIONS)}"
            )
        if self.date_role not in DATE_ROLES:
            raise ValueError(
                f"Unknown date {self.date_role!r}; choose from {sorted(DATE_ROLES)}"
            )
        if not self.capacities or len(set(self.capacities)) < len(self.capacities):
            raise ValueError("Choose at least one capacity, and each only once")
        for name, selection in self.filters.items():
            if isinstance(selection, str) or not isinstance(
                selection, Collection | Between
            ):
                raise ValueError(
                    f"The filter on {name} needs a list of values or a range"
                )

    @property
    def date_column(self) -> str:
        """The fact column that calendar attributes are derived from."""
        return DATE_ROLES[self.date_role]

    @property
    def attributes(self) -> set[str]:
        """The attributes referenced by the filters and the role."""
        return {
            *self.filters,
            *(["region"] if ROLE_REGIONS.get(self.role) is not None else []),
        }

    def date_grain(self, attributes: Iterable[str]) -> Column:
        """Return the claim date at the coarsest grain the calendar ``attributes`` allow."""
        date_attributes = DATE_ATTRIBUTES.keys() & set(attributes)
        if not date_attributes:
            return lit(None).cast("date")
        claim_date = col(self.date_column)
        return (
            month_start(claim_date)
            if date_attributes <= MONTHLY_ATTRIBUTES
            else claim_date
        )

    def filters_on(self, attributes: Collection[str]) -> Filters:
        """Return the filters on the given attributes."""
        return {
            name: selection
            for name, selection in self.filters.items()
            if name in attributes
        }

    def select(
        self,
        star: Star,
        df: DataFrame,
        attributes: Iterable[str],
        postponed: Collection[str] = (),
    ) -> DataFrame:
        """Apply the role and filters to ``df`` and add ``attributes``.

        Filters on ``postponed`` attributes are left to the caller, for measures that need rows they
        exclude. If date filters are postponed, the year before the selected dates is also kept.
        """
        issue_only_attributes = ISSUE_ATTRIBUTES.difference(df.columns)
        pushdown_filters = [
            item for item in self.filters.items() if item[0] not in postponed
        ]
        for name, selection in [
            *pushdown_filters,
            ("region", ROLE_REGIONS.get(self.role)),
        ]:
            if isinstance(selection, Between) or (
                selection is not None and None not in selection
            ):
                df = star.skip_to(df, name, matches_filters({name: selection}))
        df = with_attributes(
            star, df, {*attributes, *self.attributes}, self.date_column
        )
        if self.role is not None:
            df = df.where(is_visible_to(self.role))
        for name, selection in self.filters.items():
            if date_bounds := _get_date_bounds(name, selection):
                start_date = (
                    date_bounds[0] - timedelta(days=366)
                    if name in postponed
                    else date_bounds[0]
                )
                df = df.where(col(self.date_column).between(start_date, date_bounds[1]))
                if self.date_role == "loss" and "loss_month" in df.columns:
                    month_bounds = f"{start_date:%Y-%m}", f"{date_bounds[1]:%Y-%m}"
                    df = df.where(col("loss_month").between(*month_bounds))
        active_filters = self.filters_on(
            set(self.filters) - {*postponed, *issue_only_attributes}
        )
        return df.where(matches_filters(active_filters)) if active_filters else df


def with_attributes(
    star: Star, df: DataFrame, attributes: Iterable[str], date_column: str
) -> DataFrame:
    """Add the requested dimension, calendar (from ``date_column``) and role attributes."""
    requested = set(attributes)
    df = star.describe(
        df, {*requested, "region"} if ROLE_NAME in requested else requested
    )
    if date_attributes := sorted(requested & DATE_ATTRIBUTES.keys()):
        df = df.withColumns(
            {name: DATE_ATTRIBUTES[name](date_column) for name in date_attributes}
        )
    if ROLE_NAME in requested:
        matching_roles = array(
            *[when(is_visible_to(role), role) for role in ROLE_REGIONS]
        )
        df = df.withColumn(ROLE_NAME, explode(matching_roles)).dropna(
            subset=[ROLE_NAME]
        )
    return df


def get_fact_columns(attributes: Iterable[str]) -> list[str]:
    """Return the fact columns that determine ``attributes``, ignoring calendar attributes."""
    non_date_attributes = [name for name in attributes if name not in DATE_ATTRIBUTES]
    return resolve_fact_columns(
        "region" if name == ROLE_NAME else name for name in non_date_attributes
    )


def _get_date_bounds(
    attribute: str, selection: Collection[Any] | Between
) -> tuple[date, date] | None:
    """Return the date range covering a year or month selection, for Parquet data skipping."""
    values = (
        [selection.first, selection.last]
        if isinstance(selection, Between)
        else list(selection)
    )
    matches = [
        re.fullmatch(r"([12]\d{3})(?:-(0[1-9]|1[0-2]))?", str(value))
        for value in values
    ]
    if (
        attribute not in ("calendar_year", "year_month")
        or not matches
        or not all(matches)
    ):
        return None
    start_date = min(date(int(match[1]), int(match[2] or 1), 1) for match in matches)
    last_month = max(date(int(match[1]), int(match[2] or 12), 1) for match in matches)
    return start_date, last_month.replace(
        day=monthrange(last_month.year, last_month.month)[1]
    )
