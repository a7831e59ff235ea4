"""Select the rows at given sort positions without a global sort (Floyd and Rivest, 1975).

Each position is known to lie in a range of the sort order. Sampling that range gives a few pivots
near the position, and counting the rows between them narrows the range by a factor of several
hundred. Once the sample covers the whole range, it contains the target row. Sampling only guides
pivot selection; the result comes from exact counts. Input rows are never shuffled or persisted, and
a heavily skewed value is handled like any other range.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    get,
    lit,
    rand,
    when,
)

from lossrun.functions.logic import all_of, any_of, first_match

# Approximate number of sort keys collected to the driver per range in each pass.
SAMPLE_ROWS = 10_000

# Pivot offsets, in standard deviations from a position's expected index in the sample.
_PIVOT_DEVIATIONS = (-4, -2, -1, -0.5, 0, 0.5, 1, 2, 4)


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort last in both directions."""

    name: str
    descending: bool

    def ordering(self) -> Column:
        return (
            desc_nulls_last(self.name) if self.descending else asc_nulls_last(self.name)
        )

    def comes_before(self, value: Any) -> Column:
        """Return whether the column sorts before ``value``, a literal or another column."""
        col = F.col(self.name)
        return coalesce(
            col > value if self.descending else col < value, col.isNotNull()
        )

    def sort(self, rows: list[Row]) -> None:
        """Sort collected rows in place by this key. The sort is stable."""
        name, reverse = self
        rows.sort(
            key=lambda row: ((row[name] is None) != reverse, row[name]), reverse=reverse
        )


class RowRange(NamedTuple):
    """A range of ``size`` consecutive rows matching ``condition``, starting at offset ``before``."""

    condition: Column
    before: int
    size: int

    def among(self, positions: Collection[int]) -> list[int]:
        """Return the positions that fall within this range."""
        return [
            position
            for position in positions
            if 0 < position - self.before <= self.size
        ]


def find_keys_at_positions(
    rows: DataFrame,
    order: Sequence[SortKey],
    positions: Collection[int],
    ranges: Sequence[RowRange] | None = None,
) -> dict[int, Row]:
    """Return the sort keys at each 1-based position. Out-of-range positions are omitted.

    If the ``ranges`` containing the positions are known, pass them in sort order to save passes.
    ``rows`` is scanned several times and may contain ties and duplicates.
    """
    keys_df = rows.select(*[key.name for key in order])
    ranges = [RowRange(lit(True), 0, keys_df.count())] if ranges is None else ranges
    keys_by_position: dict[int, Row] = {}
    while ranges := [row_range for row_range in ranges if row_range.among(positions)]:
        unresolved, pivots = [], []
        for row_range, sample in zip(ranges, _sample_ranges(keys_df, order, ranges)):
            offsets = {
                pos: pos - row_range.before - 1 for pos in row_range.among(positions)
            }
            if len(sample) == row_range.size:
                keys_by_position |= {
                    pos: sample[offset] for pos, offset in offsets.items()
                }
            else:
                unresolved.append(row_range)
                pivots += _choose_pivots(
                    sample, [offset / row_range.size for offset in offsets.values()]
                )

        splits = (
            list(_split_ranges(keys_df, order, unresolved, pivots))
            if unresolved
            else []
        )
        keys_by_position |= {
            pos: pivot
            for subrange, pivot in splits
            if pivot
            for pos in subrange.among(positions)
        }
        ranges = [subrange for subrange, pivot in splits if not pivot]
    return keys_by_position


def sorts_before(
    last: Row | Mapping, order: Sequence[SortKey], inclusive: bool = True
) -> Column:
    """Build a predicate for rows that sort before ``last``, including ties if ``inclusive``."""
    is_before = lit(inclusive)
    for key in reversed(order):
        value = last[key.name]
        is_before = key.comes_before(value) | (
            F.col(key.name).eqNullSafe(value) & is_before
        )
    return is_before


def _filter_to_ranges(keys_df: DataFrame, ranges: Sequence[RowRange]) -> DataFrame:
    """Filter to rows in the given ranges and tag each row with its range index."""
    range_index = first_match(
        (row_range.condition, i) for i, row_range in enumerate(ranges)
    )
    return keys_df.where(any_of(r.condition for r in ranges)).withColumn(
        "_stretch", range_index
    )


def _sample_ranges(
    keys_df: DataFrame, order: Sequence[SortKey], ranges: Sequence[RowRange]
) -> list[list[Row]]:
    """Collect a sorted random sample of each range in a single scan."""
    fractions = lit([SAMPLE_ROWS / row_range.size for row_range in ranges])
    sampled_rows = (
        _filter_to_ranges(keys_df, ranges)
        .where(rand() < get(fractions, "_stretch"))
        .collect()
    )
    for key in reversed(order):
        key.sort(sampled_rows)
    return [
        [row for row in sampled_rows if row["_stretch"] == i]
        for i in range(len(ranges))
    ]


def _choose_pivots(sample: Sequence[Row], quantiles: Sequence[float]) -> list[Row]:
    """Return sorted sample rows that bracket the range's ``quantiles`` with high probability."""
    size = len(sample)
    pivot_indices = {
        round(q * size + z_score * math.sqrt(q * (1 - q) * size + 1))
        for q in quantiles
        for z_score in _PIVOT_DEVIATIONS
    }
    return [row for i, row in enumerate(sample) if i in pivot_indices]


def _split_ranges(
    keys_df: DataFrame,
    order: Sequence[SortKey],
    ranges: Sequence[RowRange],
    pivots: list[Row],
) -> Iterator[tuple[RowRange, Row | None]]:
    """Split the ranges at the pivots and count the rows in each subrange.

    Yields ``(subrange, pivot)`` for rows equal to a pivot and ``(subrange, None)`` for the rest.
    """
    pivot_arrays = {
        name: lit([pivot[name] for pivot in pivots]).cast(f"array<{dtype}>")
        for name, dtype in keys_df.dtypes
    }

    def get_pivot(index: Column) -> dict[str, Column]:
        return {name: get(values, index) for name, values in pivot_arrays.items()}

    def bisect(index: Column, step: Column) -> Column:
        is_after = (index + step <= len(pivots)) & ~sorts_before(
            get_pivot(index + step - 1), order
        )
        return when(is_after, index + step).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(max(len(pivots).bit_length(), 1)))])
    bucketed_df = _filter_to_ranges(keys_df, ranges).withColumn(
        "_passed", aggregate(steps, lit(0), bisect)
    )
    key_matches = [
        F.col(name).eqNullSafe(value)
        for name, value in get_pivot(F.col("_passed")).items()
    ]
    is_pivot = all_of([F.col("_passed") < len(pivots), *key_matches])
    counts_df = bucketed_df.groupBy(
        "_stretch", "_passed", is_pivot.alias("_is_pivot")
    ).count()

    offsets = [row_range.before for row_range in ranges]
    for i, pivot_index, equals_pivot, size in sorted(counts_df.collect()):
        lower_bound = [
            ~sorts_before(pivot, order) for pivot in pivots[:pivot_index][-1:]
        ]
        upper_bound = [
            sorts_before(pivot, order, equals_pivot)
            for pivot in pivots[pivot_index:][:1]
        ]
        subrange = RowRange(
            all_of([ranges[i].condition, *lower_bound, *upper_bound]), offsets[i], size
        )
        yield subrange, pivots[pivot_index] if equals_pivot else None
        offsets[i] += size
