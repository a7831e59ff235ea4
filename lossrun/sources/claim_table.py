"""A merge-on-read Parquet table of claims, in which an upsert writes only the incoming claims.

Each upsert appends a segment and then commits a versioned manifest of the segments. Readers use the
latest manifest, so an interrupted write is never visible and can safely be retried. Newer segments
are compacted into an older one once their combined size reaches its size, which keeps the segment
count low and rewrites each row only a logarithmic number of times. A table supports only one writer
at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lossrun.sources import files
from lossrun.sources.sizing import broadcast_if_small
from lossrun.sources.tables import constant_table

# Segment index that orders the versions of a claim; later upserts have higher values.
SEGMENT_COLUMN = "_segment"


class ClaimTable:
    """A table keyed by ``claim_id``. ``resolve`` deduplicates each claim's versions to one row."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._schema = schema
        self._resolve = resolve
        self._written_here: set[str] = set()

    def version(self) -> int:
        """Return the current table version, which is the number of commits."""
        file_names = files.list_names(self._spark, f"{self._folder}/listings")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        return max(versions, default=0)

    def segments(self) -> list[str]:
        """Return the active segment folders under ``data``, oldest first. Others can be deleted."""
        return self._listed(self.version(), "segments")

    def read(self) -> DataFrame:
        """Return the current rows. Rows in the oldest segment that have no update skip the sort."""
        segments = self.segments()
        versions_df = self._versions(segments)
        if len(segments) < 2:
            return versions_df.drop(SEGMENT_COLUMN)
        base_df = versions_df.where(col(SEGMENT_COLUMN) == 0)
        delta_df = versions_df.where(col(SEGMENT_COLUMN) > 0)
        updated_ids = broadcast_if_small(delta_df.select("claim_id"))
        changed_df = base_df.join(updated_ids, "claim_id", "left_semi").unionByName(
            delta_df
        )
        unchanged_df = base_df.join(updated_ids, "claim_id", "left_anti").select(
            *self._schema.names
        )
        return unchanged_df.unionByName(self._resolved(changed_df))

    def versions_of(self, claims: DataFrame) -> DataFrame:
        """Return all stored versions of the claims in ``claims``, which should be a stored table.

        If it is small, its IDs are broadcast so that no other rows are shuffled.
        """
        claim_ids = broadcast_if_small(claims.select("claim_id"))
        return (
            self._versions(self.segments())
            .join(claim_ids, "claim_id", "left_semi")
            .drop(SEGMENT_COLUMN)
        )

    def upsert(self, updates: DataFrame, load: str | None = None) -> None:
        """Upsert ``updates``, which must have one row per claim, unless ``load`` was already applied.

        Segments written by this instance are deleted once compacted. Segments from earlier runs may
        still have readers, so they are left in place.
        """
        version = self.version()
        applied_loads = self._listed(version, "loads")
        if load in applied_loads:
            return
        segments = [*self._listed(version, "segments"), self._write(updates)]
        sizes = [files.size(self._spark, self._path(name)) for name in segments]
        compaction_indices = [
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        ]
        if compaction_indices:
            compacted_df = self._resolved(
                self._versions(segments[compaction_indices[0] :])
            )
            segments[compaction_indices[0] :] = [self._write(compacted_df)]
        manifest = {
            "segments": segments,
            "loads": [*applied_loads, load] if load else applied_loads,
        }
        files.commit_note(self._spark, self._listing(version + 1), manifest)
        for name in self._written_here - set(segments):
            files.remove_temp_folder(self._spark, self._path(name))
        self._written_here &= set(segments)

    def _write(self, df: DataFrame) -> str:
        segment = uuid4().hex
        df.select(*self._schema.names).write.parquet(self._path(segment))
        self._written_here.add(segment)
        return segment

    def _versions(self, segments: Sequence[str]) -> DataFrame:
        segment_dfs = [
            self._spark.read.schema(self._schema).parquet(self._path(name))
            for name in segments
        ]
        dfs = segment_dfs or [constant_table(self._spark, [], self._schema)]
        indexed_dfs = (
            df.withColumn(SEGMENT_COLUMN, lit(index)) for index, df in enumerate(dfs)
        )
        return reduce(DataFrame.unionByName, indexed_dfs)

    def _resolved(self, versions_df: DataFrame) -> DataFrame:
        return self._resolve(versions_df).select(*self._schema.names)

    def _path(self, segment: str) -> str:
        return f"{self._folder}/data/{segment}"

    def _listed(self, version: int, key: str) -> list[str]:
        manifest = (
            files.read_note(self._spark, self._listing(version)) if version else {}
        )
        return manifest.get(key, [])

    def _listing(self, version: int) -> str:
        return f"{self._folder}/listings/{version:08d}.json"
