"""Compute non-additive totals from a single scan that counts claims by value.

Claims are counted once, at the finest grain that any level needs: by policy, by settlement days,
by amount bucket, by score, and by claim id for claims with issues. Every level is then rolled up
from those counts. Amount percentiles also need the exact amounts in a few buckets, which are
collected during the scan for the additive sums.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    isnotnull,
    lit,
    percentile,
    struct,
    when,
)

from lossrun.config import ROLE_REGIONS
from lossrun.measures.context import (
    ISSUE_ATTRIBUTES,
    ROLE_NAME,
    get_fact_columns,
    with_attributes,
)
from lossrun.measures.totals import (
    AMOUNT_PERCENTILES,
    DAY_PERCENTILES,
    DISTINCT_POLICIES,
    RAW_ROWS,
    REVIEW_COUNTS,
    Totals,
    total_column_name,
)
from lossrun.operators.distinct import count_distinct_by_level
from lossrun.operators.frames import alias_columns
from lossrun.operators.grouping import (
    Levels,
    aggregate_by_level,
    get_grouping_keys,
    explode_levels,
)
from lossrun.operators.percentiles import (
    bucket_index,
    find_percentile_buckets,
    compute_percentiles_from_buckets,
)
from lossrun.operators.review import SCORE_COLUMN, ScoreCounts
from lossrun.operators.star import Star
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small, source_bytes

# Approximate size of a claim in Parquet. Only used to size tasks when counting would need a scan.
BYTES_PER_CLAIM = 32


class ValueCounts:
    """Value counts for one summary, computed lazily and only for the requested totals."""

    def __init__(
        self, star: Star, levels: Levels, totals: Totals, with_issues: bool
    ) -> None:
        self._star = star
        self._levels = levels
        self._totals = totals
        self._keys = get_grouping_keys(levels)
        self._context = totals.context
        needed = {
            "_policy": totals.wanted([DISTINCT_POLICIES]),
            "_days": totals.wanted(DAY_PERCENTILES),
            "_bucket": totals.wanted(AMOUNT_PERCENTILES),
        }
        self.is_needed = any(needed.values())

        # These counts would need separate scans, so include them if this scan runs anyway.
        is_full_portfolio = self._context.attributes <= ISSUE_ATTRIBUTES
        needs_scores = totals.wanted(
            [*REVIEW_COUNTS, RAW_ROWS]
        ) and not star.stored_rows("fact_claims")
        needed["_claim"] = (
            self.is_needed and with_issues and (self._keys or not is_full_portfolio)
        )
        needed["_score"] = self.is_needed and needs_scores and is_full_portfolio
        self._values = [name for name, is_needed in needed.items() if is_needed]

    @cached_property
    def scores(self) -> ScoreCounts | None:
        """Claim counts by score for the whole portfolio, or None if not computed."""
        if "_score" not in self._values:
            return None
        return dict(self._counts["_score"].groupBy("_score").sum("count").collect())

    def claims_with_issues(self) -> DataFrame | None:
        """Return the id and keys of each selected claim with an issue, or None if not computed."""
        if "_claim" not in self._values:
            return None
        return self._described("_claim").select("_claim", *self._keys)

    def watch_amounts(
        self, claims_df: DataFrame, is_selected: Column
    ) -> tuple[DataFrame, list[str]]:
        """Add the grouping columns that ``by_level`` needs; return the DataFrame and their names.

        The columns are null except for selected claims in a bucket that a percentile depends on.
        """
        if "_bucket" not in self._values:
            return claims_df, []
        bucket_keys_df = broadcast_if_small(
            self._deciding.select("_spot").distinct(), self._deciding
        )
        join_key = self._spot(
            self._context.date_grain(self._keys), bucket_index("claim_amount")
        )
        joined_df = claims_df.join(
            bucket_keys_df, (join_key == col("_spot")) & is_selected, "left"
        )
        amount = when(isnotnull("_spot"), col("claim_amount"))
        return joined_df.withColumn("_amount", amount), ["_spot", "_amount"]

    def by_level(self, sums_df: DataFrame) -> Iterable[DataFrame]:
        """Yield the requested totals as DataFrames with one row per level and key combination."""
        if "_policy" in self._values:
            policies_df = self._described("_policy")
            name = total_column_name(DISTINCT_POLICIES)
            yield count_distinct_by_level(
                policies_df, self._levels, "_policy", name, self._most_rows()
            )
        if "_days" in self._values:
            percentiles = {
                name: percentile("_days", fraction, col("count"))
                for name, fraction in self._fractions(DAY_PERCENTILES).items()
            }
            yield aggregate_by_level(
                self._described("_days"), self._levels, *alias_columns(percentiles)
            )
        if "_bucket" in self._values:
            amounts_df = sums_df.select(
                "_spot", "_amount", col("_cell_claims").alias("count")
            )
            bucket_amounts_df = amounts_df.join(self._deciding, "_spot")
            group_by = ["level", *self._keys]
            fractions = self._fractions(AMOUNT_PERCENTILES)
            yield compute_percentiles_from_buckets(
                bucket_amounts_df, group_by, "_amount", fractions
            ).drop("value_count")

    @cached_property
    def _counts(self) -> dict[str, DataFrame]:
        """For each value column, the ``count`` of claims by finest-grain group and value."""
        claims_df = self._star.stored_claims.withColumn("_is_loaded", lit(True))
        if "_claim" in self._values:
            issue_claim_ids_df = self._star.issues.select(
                col("claim_id").alias("_claim")
            ).distinct()
            claims_df = claims_df.join(
                issue_claim_ids_df, col("claim_id") == col("_claim"), "full"
            )
            claims_df = claims_df.withColumn("claim_id", coalesce("claim_id", "_claim"))
        value_exprs = {
            "_day": self._context.date_grain(self._keys),
            "_policy": col("policy_id"),
            "_days": col("settlement_days"),
            "_bucket": bucket_index("claim_amount"),
            "_score": col(SCORE_COLUMN),
        }
        required_exprs = {
            name: expr
            for name, expr in value_exprs.items()
            if name in ("_day", *self._values)
        }
        selected_df = self._context.select(self._star, claims_df, []).withColumns(
            required_exprs
        )
        grain = [*get_fact_columns(self._keys), "_day"]
        count = F.count("_is_loaded").alias("count")
        if self._values in (["_policy"], ["_days"]):
            return dict.fromkeys(
                self._values, selected_df.groupBy(*grain, *self._values).agg(count)
            )

        grouped = selected_df.groupingSets(
            [[*grain, name] for name in self._values], *grain, *self._values
        )
        grouping_set_index = sum(
            index * (1 - grouping(name)) for index, name in enumerate(self._values)
        )
        counts_df = materialize(
            grouped.agg(count, grouping_set_index.alias("_kind")), ["_kind"]
        )
        return {
            name: counts_df.where(col("_kind") == index).select(*grain, name, "count")
            for index, name in enumerate(self._values)
        }

    @cached_property
    def _deciding(self) -> DataFrame:
        """Each level's percentile buckets, one row per ``_spot`` (finest-grain group, bucket)."""
        bucket_counts_df = self._described("_bucket").dropna(subset=["_bucket"])
        keyed_df = bucket_counts_df.withColumn(
            "_spot", self._spot(col("_day"), col("_bucket"))
        )
        group_by = ["level", *self._keys]
        exploded_df = explode_levels(keyed_df, self._levels).select(
            *group_by, "_bucket", "_spot", "count"
        )
        histogram_df = exploded_df.groupBy(*group_by, "_bucket").agg(
            F.sum("count").alias("count")
        )
        percentile_buckets_df = find_percentile_buckets(
            histogram_df, group_by, self._fractions(AMOUNT_PERCENTILES)
        )
        return materialize(
            exploded_df.drop("count").join(
                percentile_buckets_df, [*group_by, "_bucket"]
            )
        )

    def _spot(self, day: Column, bucket: Column) -> Column:
        return struct(
            *get_fact_columns(self._keys), day.alias("_day"), bucket.alias("_bucket")
        )

    def _described(self, value_column: str) -> DataFrame:
        return with_attributes(
            self._star, self._counts[value_column], self._keys, "_day"
        )

    def _most_rows(self) -> int:
        """Estimate the row count of ``_described`` if no two claims share a group and value."""
        stored_row_count = self._star.stored_rows("fact_claims")
        claim_count = (
            stored_row_count or source_bytes(self._star.claims) // BYTES_PER_CLAIM
        )
        return claim_count * (len(ROLE_REGIONS) if ROLE_NAME in self._keys else 1)

    def _fractions(self, percentiles: dict[str, float]) -> dict[str, float]:
        return {
            total_column_name(name): percentiles[name]
            for name in self._totals.wanted(percentiles)
        }
