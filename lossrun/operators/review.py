"""Select the top percentage of claims by risk score without a global sort.

Scores have three integer digits and two decimals, so a histogram of claims by score is small at any
scale. The histogram gives the cutoff score for each review capacity, and a selection algorithm then
finds the cutoff claim among those tied at that score.
"""

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, isnotnull, lit

from lossrun.operators.ranking import ceil_percent_of
from lossrun.operators.selection import (
    SortKey,
    RowRange,
    find_keys_at_positions,
    sorts_before,
)
from lossrun.operators.star import Star

SCORE_COLUMN = "fraud_risk_score"

ScoreCounts = Mapping[Decimal | None, int]

_BY_SCORE = SortKey(SCORE_COLUMN, descending=True)

# When scores are tied, investigators review the larger claim first.
QUEUE_ORDER = (_BY_SCORE, SortKey("claim_amount", True), SortKey("claim_id", False))

# Reports read the portfolio's risk percentile in descending order, so higher ids come first in a tie.
PERCENTILE_ORDER = (_BY_SCORE, SortKey("claim_id", True))


def build_capacity_filters(
    claims: DataFrame,
    sort_keys: Sequence[SortKey],
    capacities: Sequence[int],
    score_counts: ScoreCounts | None = None,
) -> dict[int, Column]:
    """Map each capacity to a filter that selects that percentage of ``claims``, rounded up.

    ``sort_keys`` must start with the score, descending. Each filter compares a row with the cutoff
    claim, so it stays valid under any later filter or grouping. Pass precomputed ``score_counts``
    to avoid a scan.
    """
    score_counts = (
        dict(claims.groupBy(SCORE_COLUMN).count().collect())
        if score_counts is None
        else score_counts
    )
    queue_sizes = _queue_sizes(sum(score_counts.values()), capacities)
    positions = set(queue_sizes.values())
    return _build_cutoff_filters(
        find_keys_at_positions(
            claims, sort_keys, positions, [*_find_tie_ranges(score_counts, positions)]
        ),
        queue_sizes,
        sort_keys,
    )


def build_report_capacity_filters(
    star: Star, capacities: Sequence[int], score_counts: ScoreCounts | None = None
) -> dict[int, Column]:
    """Build capacity filters for the reports' queue of scored claims; see ``build_capacity_filters``.

    A published star schema stores this ranking, so its cutoff claims are looked up directly.
    """
    ranking = star.ranking("risk_ranking")
    if ranking is None:
        scored_claims = star.claims.where(isnotnull(SCORE_COLUMN))
        score_counts = score_counts and {
            score: n for score, n in score_counts.items() if score is not None
        }
        return build_capacity_filters(
            scored_claims, PERCENTILE_ORDER, capacities, score_counts
        )
    total = star.stored_rows("risk_ranking")
    queue_sizes = _queue_sizes(total, capacities)
    cutoff_claims = ranking.where(
        col("risk_position").isin([total + 1 - n for n in queue_sizes.values()])
    )
    cutoff_by_position = {
        total + 1 - row.risk_position: row for row in cutoff_claims.collect()
    }
    return _build_cutoff_filters(cutoff_by_position, queue_sizes, PERCENTILE_ORDER)


def _queue_sizes(claim_count: int, capacities: Sequence[int]) -> dict[int, int]:
    if not all(0 <= capacity <= 100 for capacity in capacities):
        raise ValueError(f"Capacities are percentages from 0 to 100, not {capacities}")
    return {capacity: ceil_percent_of(claim_count, capacity) for capacity in capacities}


def _build_cutoff_filters(
    cutoff_by_position: Mapping[int, Row],
    queue_sizes: Mapping[int, int],
    sort_keys: Sequence[SortKey],
) -> dict[int, Column]:
    return {
        capacity: (
            sorts_before(cutoff_by_position[size], sort_keys) if size else lit(False)
        )
        for capacity, size in queue_sizes.items()
    }


def _find_tie_ranges(
    score_counts: ScoreCounts, positions: set[int]
) -> Iterator[RowRange]:
    """Yield the ranges of tied scores that contain the given queue positions."""
    offset = 0
    for score in sorted(
        score_counts, key=lambda score: Decimal("inf") if score is None else -score
    ):
        if any(0 < position - offset <= score_counts[score] for position in positions):
            yield RowRange(
                col(SCORE_COLUMN).eqNullSafe(score), offset, score_counts[score]
            )
        offset += score_counts[score]
