"""Table size estimates and size-based join hints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 8 << 20

_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes for stored tables. Runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table of ``rows``, or 0 if unknown. Runs no job.

    Unlike ``estimated_bytes``, the result isn't inflated by joins.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def is_small(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast."""
    return estimated_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it is small; otherwise leave it for a shuffle join.

    If given, ``sized_like`` is used for the size estimate instead. Pass it only when ``rows`` has
    at most a few rows per row of that table.
    """
    return (
        broadcast(rows)
        if is_small(rows if sized_like is None else sized_like)
        else rows
    )


def hint_hash_join_if_small(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Hint a hash join, if size allows, to avoid sorting a table with ``num_buckets`` buckets.

    Uses a broadcast join if ``rows`` is small, or a shuffle hash join if it is small per bucket.
    """
    if is_small(rows):
        return broadcast(rows)
    return (
        rows.hint("shuffle_hash")
        if estimated_bytes(rows) <= num_buckets * BROADCAST_BYTES
        else rows
    )
