"""Input tables: a folder of Parquet tables, and constant tables such as the band dimensions."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from lossrun.schemas import TABLE_SCHEMAS
from lossrun.sources import files
from lossrun.sources.releases import Release, Releases


class Tables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, each loaded lazily with its declared schema.

    Table ``name`` is the Parquet file or folder ``name.parquet``. If the folder contains published
    star schemas, reads are pinned to ``release``, which defaults to the release that is current at
    construction time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, release: Release | None = None
    ) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self.release = release or Releases(spark, folder).current()

    @classmethod
    def of(cls, release: Release) -> "Tables":
        """Return the tables of ``release``."""
        return cls(release.spark, release.root, release)

    def path(self, name: str) -> str:
        """Return the path of table ``name``. Partitions shared from earlier releases are elsewhere."""
        return (
            self.release.path(name)
            if self.release
            else f"{self._folder}/{name}.parquet"
        )

    def with_partitions(self, name: str) -> DataFrame:
        """Return table ``name`` with any partition columns appended."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def ranking(self, name: str) -> DataFrame | None:
        """Return a precomputed ranking, or ``None`` if the fact table is unpublished or modified."""
        return self.with_partitions(name) if self._is_as_published else None

    def stored_rows(self, name: str) -> int | None:
        """Return the published row count of the fact table or a ranking.

        Returns ``None`` if the fact table is unpublished or was modified after publication.
        """
        return self.release.notes["rows"][name] if self._is_as_published else None

    @cached_property
    def _is_as_published(self) -> bool:
        release = self.release
        return release is not None and release.notes["fact"] == release.stamp(
            "fact_claims"
        )

    def _open(self, name: str) -> DataFrame:
        if self.release is None or name not in self.release.tables:
            return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        df = self.release.read(name)
        partition_by = self.release.tables[name].layout.partition_by
        return (
            df.select(*TABLE_SCHEMAS[name].names, partition_by) if partition_by else df
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_partitions(name)
        schema_columns = TABLE_SCHEMAS[name].names
        return df if df.columns == schema_columns else df.select(schema_columns)

    def __contains__(self, name: object) -> bool:
        return name in TABLE_SCHEMAS and files.exists(self._spark, self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame as a plan literal. Unlike a parallelized list, it stays in the JVM."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
