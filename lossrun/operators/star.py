"""The claims star schema: fact table, issue log, dimensions and calendar."""

from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from lossrun.config import DEFAULT_CALENDAR, Calendar
from lossrun.operators.dimensions import (
    BAND_DIMENSIONS,
    build_band_members,
    build_band_dimension,
    build_calendar,
)
from lossrun.schemas import DIMENSIONS, GOVERNED_DIMENSIONS, Dimension
from lossrun.sources.releases import Release
from lossrun.sources.sizing import broadcast_if_small, is_small
from lossrun.sources.tables import Tables

# Fact table column for each role of the role-playing date dimension.
DATE_ROLES = {
    "loss": "loss_date",
    "report": "report_date",
    "settlement": "settlement_date",
}

_ATTRIBUTE_KEYS = {name: dim.key for dim in DIMENSIONS for name in dim.attributes}


def resolve_fact_columns(attributes: Iterable[str]) -> list[str]:
    """Map attributes to distinct fact columns: the dimension's foreign key, or the name itself."""
    return list(dict.fromkeys(_ATTRIBUTE_KEYS.get(name, name) for name in attributes))


@dataclass(frozen=True)
class Star:
    """Star schema tables keyed by name. Only the tables a query uses need to be present."""

    tables: Mapping[str, DataFrame]
    calendar: Calendar = DEFAULT_CALENDAR

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ) -> "Star":
        """Open the star schema from the Parquet tables or latest published release in ``folder``."""
        return cls(Tables(spark, folder), calendar)

    @property
    def claims(self) -> DataFrame:
        """The fact table, with one row per claim."""
        return self.tables["fact_claims"]

    @property
    def stored_claims(self) -> DataFrame:
        """The fact table, including ``loss_month`` when it can be used for partition pruning."""
        is_stored = isinstance(self.tables, Tables)
        return self.tables.with_partitions("fact_claims") if is_stored else self.claims

    @property
    def release(self) -> Release | None:
        """The release being read, or None if the star schema is not a published one."""
        return self.tables.release if isinstance(self.tables, Tables) else None

    def ranking(self, name: str) -> DataFrame | None:
        """Return the ranking ``name`` published for this version of the fact table, if any."""
        return self.tables.ranking(name) if self.release else None

    def stored_rows(self, name: str) -> int | None:
        """Return the row count published with the fact table or a ranking, if any."""
        return self.tables.stored_rows(name) if self.release else None

    def skip_to(
        self, claims_df: DataFrame, attribute: str, predicate: Column
    ) -> DataFrame:
        """Filter claims to matching dimension members if the stored fact is sorted by their key.

        A filter on a label is only applied after the join. The equivalent filter on a list of keys
        is pushed down to the Parquet reader, which skips the row groups of all other members.
        """
        sort_columns = (
            self.release.tables["fact_claims"].layout.sort_by if self.release else ()
        )
        for dimension in DIMENSIONS:
            if attribute in dimension.attributes and dimension.key in sort_columns:
                dim_df = self.dimension(dimension)
                if is_small(dim_df):
                    keys = [
                        row[dimension.key] for row in dim_df.where(predicate).collect()
                    ]
                    return claims_df.where(col(dimension.key).isin(keys))
        return claims_df

    @property
    def issues(self) -> DataFrame:
        """The issue log, with zero or more rows per claim."""
        return self.tables["quality_issues"]

    @property
    def spark(self) -> SparkSession:
        return self.claims.sparkSession

    def with_claims(self, claims_df: DataFrame) -> "Star":
        """Return a copy of this star schema with the fact table replaced."""
        return Star(ChainMap({"fact_claims": claims_df}, self.tables), self.calendar)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return all members of a governed or band dimension."""
        if dimension.table in BAND_DIMENSIONS:
            return build_band_dimension(self.spark, dimension)
        return self.tables[dimension.table]

    def days(self) -> DataFrame:
        """Return the date dimension."""
        return build_calendar(self.spark, self.calendar)

    def all_dimensions(self) -> dict[str, DataFrame]:
        """Return the date dimension and the nine other dimensions, keyed by table name."""
        return {
            "dim_date": self.days(),
            **{dim.table: self.dimension(dim) for dim in DIMENSIONS},
        }

    def describe(
        self, df: DataFrame, attributes: Iterable[str], how: str = "left"
    ) -> DataFrame:
        """Add dimension attributes to ``df`` by foreign key, joining only the required dimensions.

        A left join returns nulls for an unmatched key, and an inner join drops the row. Attributes
        that belong to no dimension, or that are already in ``df``, are ignored.
        """
        missing_attributes = set(attributes) - set(df.columns)
        for dimension in GOVERNED_DIMENSIONS:
            if names := [
                name for name in dimension.attributes if name in missing_attributes
            ]:
                dim_df = self.dimension(dimension).select(dimension.key, *names)
                df = df.join(broadcast_if_small(dim_df), dimension.key, how)
        for dimension, _ in BAND_DIMENSIONS.values():
            values = dict(
                zip(
                    dimension.schema.names,
                    zip(*build_band_members(dimension)),
                    strict=True,
                )
            )
            for name in (
                name for name in dimension.attributes if name in missing_attributes
            ):
                df = df.withColumn(name, get(lit([None, *values[name]]), dimension.key))
                if how == "inner":
                    df = df.dropna(subset=[name])
        return df

    def sum_by(
        self, claims_df: DataFrame, attributes: Sequence[str], *aggs: Column
    ) -> DataFrame:
        """Aggregate claims by the foreign keys of ``attributes``, then add the attributes.

        Grouping by integer keys is several times faster than grouping by labels. Unmatched keys and
        members that share an attribute value stay in separate rows, so the caller must re-aggregate.
        """
        return self.describe(
            claims_df.groupBy(*resolve_fact_columns(attributes)).agg(*aggs), attributes
        )

    def claims_with(self, *attributes: str, how: str = "left") -> DataFrame:
        """Return the fact table enriched with the given dimension attributes."""
        return self.describe(self.claims, attributes, how)
