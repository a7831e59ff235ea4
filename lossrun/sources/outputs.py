"""Read and write a job's named outputs in its output folder."""

import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossrun.functions.dates import year_month
from lossrun.sources import files
from lossrun.sources.csv import ROWS_PER_FILE, write_csv
from lossrun.sources.scratch import new_run_folder

PASS = "PASS"
FAIL = "FAIL"


class Outputs:
    """Named tables and JSON documents stored in one folder.

    Writes overwrite the previous output of the same name, so reruns never duplicate rows. A hidden
    marker file tracks each output, and an existing path without a marker is never overwritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Iterable[str] = ()
    ) -> None:
        """``inputs`` are the job's input paths. Outputs that overlap them are rejected."""
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._inputs = [f"{files.qualify_path(spark, path)}/" for path in inputs]

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        job: str,
        folder: str | None,
        inputs: Iterable[str] = (),
    ) -> "Outputs":
        """Return the outputs in ``folder``, defaulting to a new folder in shared scratch space."""
        return cls(spark, folder or new_run_folder(spark, job), inputs)

    def path(self, name: str) -> str:
        """Return the path of output ``name``."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Outputs":
        """Return an ``Outputs`` scoped to the subfolder ``name``."""
        return Outputs(self.spark, self.path(name), self._inputs)

    def is_complete(self, name: str) -> bool:
        """Return whether the last write of table ``name`` completed successfully."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        """Write ``df`` as Parquet, partitioned by the ``partition_by`` columns."""
        writer = df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=rows_per_file
        )
        writer.parquet(
            self._target(name), mode="overwrite", partitionBy=list(partition_by)
        )

    def write_by_loss_month(self, name: str, claims: DataFrame) -> None:
        """Write claims partitioned by loss month to enable partition pruning.

        The rebalance hint writes one file for a small month and splits a skewed month across tasks.
        """
        claims_with_month = claims.withColumn("loss_month", year_month("loss_date"))
        self.write_table(
            name, claims_with_month.hint("rebalance", "loss_month"), ["loss_month"]
        )

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table ``name``."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def save_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        self.write_table(name, df, partition_by)
        return self.read_table(name, df.schema).select(*df.columns)

    def write_csv(
        self, name: str, df: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> str:
        """Write ``df`` as CSV files with headers and return the output path."""
        write_csv(df, self._target(name), "overwrite", rows_per_file)
        return self.path(name)

    def save_json(self, name: str, summary: DataFrame) -> DataFrame:
        """Write a small summary DataFrame as a single JSON file and read it back."""
        writer = summary.repartition(1).write
        writer.json(self._target(name), mode="overwrite", ignoreNullFields=False)
        return self.read_json(name, summary.schema)

    def read_json(self, name: str, schema: StructType) -> DataFrame:
        """Read the JSON summary ``name``."""
        return self.spark.read.json(self.path(name), schema, mode="FAILFAST")

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a small dict to ``name.json``."""
        files.write_note(self.spark, self._target(f"{name}.json"), content)

    def read_note(self, name: str) -> dict[str, Any]:
        """Read ``name.json``, returning an empty dict if it is missing or partially written."""
        path = self.path(f"{name}.json")
        try:
            return (
                files.read_note(self.spark, path)
                if files.exists(self.spark, path)
                else {}
            )
        except ValueError:
            return {}

    def record_verdict(self, passed: bool, **evidence: Any) -> None:
        """Leave ``verdict.json`` for whoever decides whether the outputs may be released."""
        self.write_note("verdict", {"verdict": PASS if passed else FAIL, **evidence})

    def check_free(self, name: str) -> None:
        """Raise if ``name`` is invalid, overlaps an input, or would overwrite an unmanaged path."""
        path = self.path(name)
        marker = self.path(f".{name}.output")
        if not re.fullmatch(r"\w[\w.=-]*", name):
            raise ValueError(f"{name!r} can't be the name of an output")
        target = f"{files.qualify_path(self.spark, path)}/" if self._inputs else path
        for source in self._inputs:
            if source.startswith(target) or target.startswith(source):
                raise ValueError(f"The output {path} overlaps the input {source}")
        if files.exists(self.spark, path) and not files.exists(self.spark, marker):
            raise FileExistsError(
                f"{path} exists and isn't an earlier output of these jobs"
            )

    def _target(self, name: str) -> str:
        """Validate output ``name``, write its marker file and return its path."""
        self.check_free(name)
        files.write_note(self.spark, self.path(f".{name}.output"), {})
        return self.path(name)
