"""Storage layouts for the star schema's large tables, for data skipping and shuffle-free joins.

The fact table is partitioned by loss month and bucketed by claim ID, with one file per bucket in
each partition. Both rankings use the same bucketing, so the three tables join on claim ID without
a shuffle. Within a file, claims are sorted by the columns that reports filter on, so row group
statistics let readers skip most row groups for any given value.
"""

import math

from lossrun.sources.releases import Layout

# Low-cardinality columns come first so that later columns also form long runs of equal values.
CLUSTERING_COLUMNS = ("risk_key", "region_key", "status_key", "fraud_risk_score")

# Above this many claims, bucket count and bucket size both grow with the square root of the total.
CLAIMS_IN_ONE_BUCKET = 200_000

# Target number of row groups per file for an average month, subject to the row count bounds.
ROW_GROUPS_PER_FILE = 64
ROW_GROUP_SIZE_BOUNDS = (256, 1_000_000)

# Each release writes its new issues to one partition, which later releases reuse.
ISSUE_LAYOUT = Layout(partition_by="logged_in_release")


def fact_layout(claims: int, num_months: int) -> Layout:
    """Return the fact table layout for the given number of claims and loss months."""
    num_buckets = max(math.ceil(math.sqrt(claims / CLAIMS_IN_ONE_BUCKET)), 1)
    rows_per_group = claims // (num_months * num_buckets * ROW_GROUPS_PER_FILE)
    min_rows, max_rows = ROW_GROUP_SIZE_BOUNDS
    return Layout(
        "loss_month",
        "claim_id",
        num_buckets,
        CLUSTERING_COLUMNS,
        min(max(rows_per_group, min_rows), max_rows),
    )


def ranking_layout(base_layout: Layout, position_col: str) -> Layout:
    """Return a layout bucketed like the fact table and sorted by ``position_col`` for fast lookups."""
    return Layout(None, base_layout.bucket_by, base_layout.buckets, (position_col,))
