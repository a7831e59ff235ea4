"""The base aggregates (totals) from which all measures are calculated.

Ratios are not additive, so subtotals can't be rolled up from finer-grained ratios. Instead, each
level aggregates the underlying sums and counts and divides last.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from lossrun.config import OVERDUE_DAYS
from lossrun.functions.arithmetic import or_zero, sum_where
from lossrun.functions.claims import (
    has_status,
    is_aged,
    is_high_risk,
    is_large_loss,
    is_open,
    is_flag_set,
    is_target,
)
from lossrun.measures.context import Context


class Scope(Enum):
    """Which claims a total covers, relative to a result row."""

    CURRENT = "current"
    PRIOR_YEAR = "prior_year"
    ALL_HANDLERS = "all_handlers"
    MONTH_TO_DATE = "month_to_date"
    QUARTER_TO_DATE = "quarter_to_date"
    YEAR_TO_DATE = "year_to_date"
    TWELVE_MONTHS = "twelve_months"


class ClaimSum(NamedTuple):
    """An additive aggregate over claims, and the dimension attributes it depends on."""

    aggregate: Callable[[], Column]
    is_count: bool
    attributes: tuple[str, ...] = ()


def _count_if(condition: Callable[[], Column], *attributes: str) -> ClaimSum:
    return ClaimSum(lambda: count_if(condition()), True, attributes)


def _count_in_status(status: str) -> ClaimSum:
    return _count_if(lambda: has_status(status), "claim_status")


def _count_with_flag(name: str) -> ClaimSum:
    return _count_if(lambda: is_flag_set(name))


def _count_non_null(name: str) -> ClaimSum:
    return ClaimSum(lambda: count(name), True)


def _sum(name: str) -> ClaimSum:
    return ClaimSum(lambda: F.sum(name), False)


def _sum_if(condition: Callable[[], Column], name: str, *attributes: str) -> ClaimSum:
    return ClaimSum(lambda: sum_where(condition(), name), False, attributes)


_OPEN_FLAG_COLUMN = "open_status_flag"

CLAIM_SUMS = {
    "claims": _count_non_null("*"),
    "open_claims": _count_if(is_open, _OPEN_FLAG_COLUMN),
    "aged_claims": _count_if(is_aged, _OPEN_FLAG_COLUMN),
    "overdue_claims": _count_if(lambda: is_aged(OVERDUE_DAYS), _OPEN_FLAG_COLUMN),
    "settled": _count_in_status("Settled"),
    "rejected": _count_in_status("Rejected"),
    "awaiting_documents": _count_in_status("Awaiting Documents"),
    "awaiting_supplier": _count_in_status("Awaiting Supplier"),
    "under_investigation": _count_in_status("Under Investigation"),
    "sla_met": _count_with_flag("sla_met_flag"),
    "reopened": _count_with_flag("reopened_flag"),
    "complaints": _count_with_flag("complaint_flag"),
    "referrals": _count_with_flag("fraud_referral_flag"),
    "targets": _count_if(is_target),
    "high_risk": _count_if(is_high_risk),
    "large_losses": _count_if(is_large_loss),
    "claimed": _sum("claim_amount"),
    "claimed_values": _count_non_null("claim_amount"),
    "approved": _sum("approved_amount"),
    "paid": _sum("paid_amount"),
    "reserve": _sum("reserve_amount"),
    "open_reserve": _sum_if(is_open, "reserve_amount", _OPEN_FLAG_COLUMN),
    "aged_reserve": _sum_if(is_aged, "reserve_amount", _OPEN_FLAG_COLUMN),
    "incurred": _sum("total_incurred"),
    "large_loss_incurred": _sum_if(is_large_loss, "total_incurred"),
    "settlement_days": _sum("settlement_days"),
    "settlement_days_values": _count_non_null("settlement_days"),
    "reporting_delay": _sum("reporting_delay_days"),
    "reporting_delay_values": _count_non_null("reporting_delay_days"),
    "open_age": _sum_if(is_open, "open_claim_age_days", _OPEN_FLAG_COLUMN),
    "open_age_values": _count_if(
        lambda: is_open() & isnotnull("open_claim_age_days"), _OPEN_FLAG_COLUMN
    ),
}

# Counts that depend on the review capacity. Each takes the review queue's membership predicate.
REVIEW_COUNTS: dict[str, Callable[[Column], Column]] = {
    "selected": count_if,
    "captured": lambda in_queue: count_if(in_queue & is_target()),
}

# Non-additive totals, recomputed from the underlying values at every level.
DISTINCT_HANDLERS = "handlers"
DISTINCT_POLICIES = "policies"
DAY_PERCENTILES = {"median_days": 0.5, "p90_days": 0.9}
AMOUNT_PERCENTILES = {"median_amount": 0.5, "p90_amount": 0.9}

ISSUE_COUNTS = ("issues", "claims_with_issues")

# Counts of specific issue types. They ignore any filter on, or grouping by, the issue type.
ISSUE_TYPE_COUNTS = {
    "duplicate_issues": ("Duplicate Row",),
    "region_gaps": ("Missing Region",),
    "amount_issues": ("Missing Claim Amount", "Negative Claim Amount"),
    "date_issues": ("Incorrect Date Ordering", "Future Settlement Date"),
    "required_field_gaps": ("Missing Region", "Missing Claim Amount", "Blank Channel"),
}

# Row count of all extracts loaded so far, unaffected by filters and roles.
RAW_ROWS = "raw_rows"

_COUNT_TOTALS = frozenset(
    {
        *(name for name, total in CLAIM_SUMS.items() if total.is_count),
        *REVIEW_COUNTS,
        DISTINCT_HANDLERS,
        DISTINCT_POLICIES,
        *ISSUE_COUNTS,
        *ISSUE_TYPE_COUNTS,
    }
)

# The period-to-date and rolling scopes, not listed here, support only CLAIM_SUMS.
_TOTALS_BY_SCOPE = {
    Scope.CURRENT: {
        *CLAIM_SUMS,
        *_COUNT_TOTALS,
        *DAY_PERCENTILES,
        *AMOUNT_PERCENTILES,
        RAW_ROWS,
    },
    Scope.PRIOR_YEAR: {*CLAIM_SUMS, DISTINCT_HANDLERS},
    Scope.ALL_HANDLERS: {*CLAIM_SUMS, DISTINCT_HANDLERS},
}


def total_column_name(name: str, scope: Scope = Scope.CURRENT) -> str:
    """Return the name of the intermediate column that holds a total."""
    return f"_{scope.value}_{name}"


def capacity_column_name(name: str, capacity: int) -> str:
    """Return the name of a review count at the given capacity."""
    return f"{name}_at_{capacity}"


@dataclass(frozen=True)
class Totals:
    """Accessor passed to measure formulas: ``totals("paid")`` is the result row's sum of payments.

    Requested totals are recorded, so that only those are computed and only the columns and
    dimensions they need are read.
    """

    context: Context
    scope: Scope = Scope.CURRENT
    requested: dict[Scope, list[str]] = field(default_factory=dict)

    def __call__(self, name: str) -> Column:
        if name not in _TOTALS_BY_SCOPE.get(self.scope, CLAIM_SUMS):
            raise ValueError(
                f"There is no total {name!r} over scope {self.scope.value}"
            )
        self.requested.setdefault(self.scope, []).append(name)
        column_name = total_column_name(name, self.scope)
        return or_zero(column_name) if name in _COUNT_TOTALS else col(column_name)

    def over(self, scope: Scope) -> "Totals":
        """Return an accessor for the same totals in another scope, such as the prior year."""
        return replace(self, scope=scope)

    def wanted(self, candidates: Collection[str], *scopes: Scope) -> list[str]:
        """Return the ``candidates`` requested in any of ``scopes`` (default: ``Scope.CURRENT``)."""
        requested_names = {
            name
            for scope in scopes or [Scope.CURRENT]
            for name in self.requested.get(scope, [])
        }
        return [name for name in candidates if name in requested_names]
