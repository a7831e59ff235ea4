"""Allocate monthly review capacity, carrying unreviewed claims forward.

A month-by-month approach would rank the portfolio once per month. Because all months use the same
priority order, it is equivalent to traverse the queue once and assign each claim to the first
month in its wait window with remaining capacity. Each month then has a cutoff position after which
it is full, so a claim's review month can be derived independently from its own queue position.

Cutoff positions are found by counting claims per wait window within ranges of the queue. A range
in which no month reaches capacity is allocated using exact integer counts and discarded; the rest
are split and recounted. Each pass splits a limited number of ranges, so the data collected to the
driver is bounded by the number of distinct wait windows, regardless of the number of claims.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    floor,
    format_string,
    greatest,
    least,
    lit,
    size,
)

from lossrun.config import DEFAULT_REVIEW_CAPACITY
from lossrun.functions.dates import month_index
from lossrun.functions.logic import first_match, map_lookup
from lossrun.operators.ranking import add_global_row_number, ceil_percent_of
from lossrun.operators.review import QUEUE_ORDER

SPLITS_PER_RANGE = 16
RANGES_PER_PASS = 64

# Claim counts keyed by wait window: (first eligible month, last eligible month).
WaitWindowCounts = dict[tuple[int, int], int]


class QueueRange(NamedTuple):
    """A contiguous range of queue positions, aligned so that ``first - 1`` is a multiple of ``length``."""

    first: int
    length: int

    @property
    def last(self) -> int:
        return self.first + self.length - 1


def carryover_schedule(
    claims: DataFrame,
    capacity_pct: int = DEFAULT_REVIEW_CAPACITY,
    num_splits: int = SPLITS_PER_RANGE,
) -> DataFrame:
    """Return the review month and position within that month for each scheduled claim.

    A month's capacity is ``capacity_pct`` percent of the claims reported in it, rounded up. A
    claim's wait window runs from its report month through its settlement month, and always
    includes the report month.
    """
    report_month = month_index("report_date")
    volumes = sorted(claims.groupBy(report_month).count().collect())
    capacity = {
        month: ceil_percent_of(volume, capacity_pct)
        for month, volume in volumes
        if capacity_pct
    }

    end_month = least(month_index("settlement_date"), lit(max(capacity, default=0)))
    wait_windows = claims.select(
        *[key.name for key in QUEUE_ORDER],
        report_month.alias("first_month"),
        greatest(report_month, end_month).alias("last_month"),
    )
    queue, claim_count = add_global_row_number(
        wait_windows, [key.ordering() for key in QUEUE_ORDER]
    )
    cutoffs = _find_cutoff_positions(queue, claim_count, capacity, num_splits)

    position = col("position")

    def is_available(month: Column) -> Column:
        in_wait_window = month.between(col("first_month"), col("last_month"))
        return in_wait_window & (position <= map_lookup(month, cutoffs, "bigint"))

    months = lit(list(cutoffs)).cast("array<int>")
    scheduled = (
        queue.where(position <= max(cutoffs.values(), default=0))
        .withColumn("month", array_min(F.filter(months, is_available)))
        .dropna(subset=["month"])
        .select("claim_id", "first_month", "month", "position")
    )

    # Every month is filled exactly to capacity, so its row offset is the sum of earlier capacities.
    offsets = {
        month: sum(n for other, n in capacity.items() if other < month)
        for month in capacity
    }
    month = col("month")
    return add_global_row_number(scheduled, ["month", "position"], "place").rows.select(
        "claim_id",
        format_string("%04d-%02d", floor(month / 12), month % 12 + 1).alias(
            "review_month"
        ),
        (col("place") - map_lookup(month, offsets, "bigint")).alias("review_position"),
        (month - col("first_month")).alias("months_waited"),
    )


def _find_cutoff_positions(
    queue: DataFrame, claim_count: int, capacity: Mapping[int, int], num_splits: int
) -> dict[int, int]:
    """Find the queue position at which each month reaches capacity."""
    remaining, cutoffs = dict(capacity), {}
    range_counts: dict[QueueRange, WaitWindowCounts] = {}
    ranges_to_split = [
        QueueRange(
            1,
            next(
                num_splits**power
                for power in count(1)
                if num_splits**power >= claim_count
            ),
        )
    ]
    while remaining:
        unsplit_counts = {
            queue_range: range_counts[queue_range]
            for queue_range in range_counts.keys() - set(ranges_to_split)
        }
        range_counts = unsplit_counts | _count_by_subrange(
            queue, ranges_to_split, num_splits, sorted(remaining)
        )
        for queue_range in sorted(range_counts):
            demand = _demand_by_month(range_counts[queue_range], sorted(remaining))
            if queue_range.length > 1 and any(
                remaining[month] <= n for month, n in demand.items()
            ):
                break
            del range_counts[queue_range]
            for month, num_claims in demand.items():
                remaining[month] -= num_claims
                if not remaining[month]:
                    del remaining[month]
                    cutoffs[month] = queue_range.last
        ranges_to_split = list(
            islice(_predict_cutoff_ranges(range_counts, remaining), RANGES_PER_PASS)
        )
    return cutoffs


def _demand_by_month(
    window_counts: WaitWindowCounts, open_months: Sequence[int]
) -> Counter[int]:
    """Count claims by the first month in their wait window that has remaining capacity."""
    demand: Counter[int] = Counter()
    for (first_month, last_month), num_claims in window_counts.items():
        index = bisect_left(open_months, first_month)
        if index < len(open_months) and open_months[index] <= last_month:
            demand[open_months[index]] += num_claims
    return demand


def _predict_cutoff_ranges(
    range_counts: Mapping[QueueRange, WaitWindowCounts],
    remaining_capacity: Mapping[int, int],
) -> Iterator[QueueRange]:
    """Yield the ranges expected to contain a cutoff, assuming a uniform mix of claims in each.

    This heuristic only saves passes by splitting later ranges early. It does not affect the result.
    """
    remaining: dict[int, float] = dict(remaining_capacity)
    for queue_range in sorted(range_counts):
        initial_open_count = len(remaining)
        unallocated = 1.0
        while unallocated > 0 and (
            demand := _demand_by_month(range_counts[queue_range], sorted(remaining))
        ):
            fraction = min(
                unallocated,
                *(
                    remaining[month] / num_claims
                    for month, num_claims in demand.items()
                ),
            )
            for month, num_claims in demand.items():
                if remaining[month] / num_claims <= fraction:
                    del remaining[month]
                else:
                    remaining[month] -= fraction * num_claims
            unallocated -= fraction
        if len(remaining) < initial_open_count and queue_range.length > 1:
            yield queue_range


def _count_by_subrange(
    queue: DataFrame,
    ranges: Collection[QueueRange],
    num_splits: int,
    open_months: Sequence[int],
) -> dict[QueueRange, WaitWindowCounts]:
    """Split each range evenly and count claims by subrange and wait window, clipped to open months."""
    position = col("position")

    def range_start(length: Column | int) -> Column:
        return position - (position - 1) % length

    starts_by_length = defaultdict(list)
    for queue_range in ranges:
        starts_by_length[queue_range.length].append(queue_range.first)
    subrange_length = first_match(
        (range_start(n).isin(starts), n // num_splits)
        for n, starts in starts_by_length.items()
    )
    window_bounds = col("first_month"), col("last_month")
    eligible_months = F.filter(
        lit(list(open_months)), lambda month: month.between(*window_bounds)
    )
    counts = (
        queue.where(position.between(min(ranges).first, max(ranges).last))
        .withColumn("length", subrange_length)
        .dropna(subset=["length"])
        .withColumn("wait", eligible_months)
        .where(size("wait") > 0)
        .groupBy(
            range_start(col("length")), "length", array_min("wait"), array_max("wait")
        )
        .count()
    )
    range_counts: dict[QueueRange, WaitWindowCounts] = defaultdict(dict)
    for start, length, first_month, last_month, num_claims in counts.collect():
        range_counts[QueueRange(start, length)][first_month, last_month] = num_claims
    return range_counts
