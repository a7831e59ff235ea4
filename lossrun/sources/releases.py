"""Versioned releases that publish multiple tables atomically.

A release is first written to a new folder under ``versions``. A numbered manifest is then committed
under ``releases``, and readers use the highest number. Nothing is overwritten, so a failed write
can't corrupt the current release, and readers keep a consistent snapshot of the one they opened.

Each release is also registered as a database of external tables in the Spark catalog, which gives
Spark their bucketing metadata and the locations of partitions shared with earlier releases.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lossrun.sources import files
from lossrun.sources.outputs import Outputs


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioning, bucketing, sort order and Parquet row group size."""

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    sort_by: Sequence[str] = ()
    rows_per_group: int = 1_000_000

    @property
    def is_plain(self) -> bool:
        """Whether the table is neither partitioned nor bucketed, so it can be read by path."""
        return not (self.partition_by or self.bucket_by)

    def clauses(self) -> Iterator[str]:
        """Yield the ``CREATE TABLE`` clauses for this layout."""
        if self.sort_by:
            yield f"OPTIONS ('parquet.block.row.count.limit' = '{self.rows_per_group}')"
        if self.partition_by:
            yield f"PARTITIONED BY ({self.partition_by})"
        if self.bucket_by:
            sort_clause = (
                f" SORTED BY ({', '.join(self.sort_by)})" if self.sort_by else ""
            )
            yield f"CLUSTERED BY ({self.bucket_by}){sort_clause} INTO {self.buckets} BUCKETS"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance a bucketed table by partition and bucket, splitting skewed ones across tasks."""
        if not self.bucket_by:
            return df
        bucketed_df = df.withColumn(
            "_bucket", pmod(F.hash(self.bucket_by), lit(self.buckets))
        )
        rebalance_columns = filter(None, [self.partition_by, "_bucket"])
        return bucketed_df.hint("rebalance", *rebalance_columns).drop("_bucket")


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types, layout and the version that stores each partition."""

    columns: Mapping[str, str]
    layout: Layout
    partitions: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """The tables of one release and the metadata (``notes``) committed with them."""

    spark: SparkSession
    root: str
    number: int
    version: str
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def outputs(self) -> Outputs:
        """The ``Outputs`` for this release's version folder."""
        return Outputs(self.spark, f"{self.root}/versions/{self.version}")

    @property
    def database(self) -> str:
        """The release's database name in the catalog."""
        return f"release_{sha256(self.outputs.folder.encode()).hexdigest()[:16]}"

    def path(self, name: str, version: str | None = None) -> str:
        """Return the path of table ``name`` in ``version``, which defaults to this release's."""
        return f"{self.root}/versions/{version or self.version}/{name}.parquet"

    def stamp(self, name: str) -> list[str]:
        """Return a fingerprint of each of the table's folders, to detect external modification."""
        versions = sorted({self.version, *self.tables[name].partitions.values()})
        return [
            files.stamp(self.spark, self.path(name, version)) for version in versions
        ]

    def definitions(self, *names: str) -> Iterator[str]:
        """Yield idempotent DDL statements that register the tables in a catalog."""
        database_location = _sql_string_literal(self.outputs.path("database"))
        yield f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
        for name in names:
            table = self.tables[name]
            columns = ",\n".join(
                f"    `{column}` {dtype}" for column, dtype in table.columns.items()
            )
            clauses = ["USING parquet", *table.layout.clauses()]
            yield (
                f"CREATE TABLE IF NOT EXISTS {self.database}.{name} (\n{columns}\n)\n"
                + "\n".join(
                    [*clauses, f"LOCATION {_sql_string_literal(self.path(name))}"]
                )
            )
            if table.partitions:
                key = table.layout.partition_by
                yield f"ALTER TABLE {self.database}.{name} ADD IF NOT EXISTS" + "".join(
                    f"\n    PARTITION ({key} = {_sql_string_literal(value)})"
                    f" LOCATION {_sql_string_literal(f'{self.path(name, version)}/{key}={value}')}"
                    for value, version in sorted(table.partitions.items())
                )

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with all its stored columns."""
        table = self.tables[name]
        if table.layout.is_plain:
            schema = ", ".join(
                f"`{column}` {dtype}" for column, dtype in table.columns.items()
            )
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.table(self._define(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        shared_partitions: Mapping[str, str] | None = None,
    ) -> None:
        """Write a table to a draft release. The partition column, if any, must be last in ``df``.

        ``shared_partitions`` maps additional partition values to the earlier versions that store
        them. Their data is referenced rather than copied.
        """
        table = self.tables[name] = StoredTable(dict(df.dtypes), layout)
        if layout.is_plain:
            df.write.parquet(self.path(name))
            return
        files.make_folder(self.spark, self.path(name))
        layout.arrange(df).write.insertInto(self._define(name))
        partition_specs = [
            entry.partition("=")
            for entry in files.list_names(self.spark, self.path(name))
        ]
        new_partitions = {
            value: self.version
            for key, _, value in partition_specs
            if key == layout.partition_by
        }
        self.tables[name] = replace(
            table, partitions={**(shared_partitions or {}), **new_partitions}
        )

    def _define(self, name: str) -> str:
        for statement in self.definitions(name):
            self.spark.sql(statement)
        return f"{self.database}.{name}"


class Releases:
    """Manages the releases stored in one folder, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def count(self) -> int:
        """Return the current release number, or 0 if nothing has been committed."""
        names = files.list_names(self._spark, f"{self._folder}/releases")
        numbers = [
            name.removesuffix(".json") for name in names if name.endswith(".json")
        ]
        return max((int(number) for number in numbers if number.isdigit()), default=0)

    def current(self) -> Release | None:
        """Return the current release, or ``None`` if nothing has been committed."""
        return self[number] if (number := self.count()) else None

    def __getitem__(self, number: int) -> Release:
        files.require_exists(self._spark, self._note(number), f"release {number}")
        manifest = files.read_note(self._spark, self._note(number))
        tables = {
            name: StoredTable(
                table["columns"], Layout(**table["layout"]), table["partitions"]
            )
            for name, table in manifest["tables"].items()
        }
        root = files.qualify_path(self._spark, self._folder)
        return Release(
            self._spark, root, number, manifest["version"], tables, manifest["notes"]
        )

    @contextmanager
    def draft(self, base_number: int | None = None) -> Iterator[Release]:
        """Yield a draft release and commit it if the ``with`` block exits without error.

        Raises ``FileExistsError`` if a concurrent writer has already committed the successor of
        release ``base_number``, which defaults to the current release.
        """
        number = 1 + (self.count() if base_number is None else base_number)
        root = files.qualify_path(self._spark, self._folder)
        release = Release(self._spark, root, number, f"{number:08d}-{uuid4().hex}")
        try:
            yield release
        except Exception:
            self._spark.sql(f"DROP DATABASE IF EXISTS {release.database} CASCADE")
            files.remove_temp_folder(self._spark, release.outputs.folder)
            raise
        self._commit(release)

    def restore(self, number: int) -> Release:
        """Roll back to an earlier release by committing it under a new number. Copies no data."""
        release = replace(self[number], number=self.count() + 1)
        for version in _referenced_versions(release):
            files.require_exists(
                self._spark, f"{release.root}/versions/{version}", "version folder"
            )
        self._commit(release)
        return release

    def unused_versions(self, keep: int = 2) -> list[str]:
        """List version folders not needed by the last ``keep`` releases or an in-progress draft.

        The folders are not deleted, because they may still have active readers.
        """
        latest = self.count()
        retained_numbers = range(max(latest - max(keep, 1), 0) + 1, latest + 1)
        referenced = {
            version
            for number in retained_numbers
            for version in _referenced_versions(self[number])
        }
        all_versions = files.list_names(self._spark, f"{self._folder}/versions")
        candidates = [
            version for version in all_versions if version < f"{latest + 1:08d}"
        ]
        return [
            f"{self._folder}/versions/{version}"
            for version in candidates
            if version not in referenced
        ]

    def _commit(self, release: Release) -> None:
        tables = {name: asdict(table) for name, table in sorted(release.tables.items())}
        manifest = {
            "version": release.version,
            "notes": release.notes,
            "tables": tables,
        }
        files.commit_note(self._spark, self._note(release.number), manifest)

    def _note(self, number: int) -> str:
        return f"{self._folder}/releases/{number:08d}.json"


def _referenced_versions(release: Release) -> set[str]:
    partition_versions = (
        table.partitions.values() for table in release.tables.values()
    )
    return {release.version}.union(*partition_versions)


def _sql_string_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )
