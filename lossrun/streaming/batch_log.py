"""Store streaming output in one subdirectory per micro-batch."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lossrun.sources import files
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import constant_table


class BatchLog:
    """Idempotent sink: a replayed batch overwrites its own subdirectory, avoiding duplicates."""

    def __init__(self, outputs: Outputs, schema: StructType) -> None:
        self._outputs = outputs
        self._schema = schema

    def save(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the output of batch ``batch_id`` and return the stored rows."""
        return self._outputs.save_table(f"batch={batch_id}", df, partition_by)

    def has(self, batch_id: int) -> bool:
        """Return whether the output of batch ``batch_id`` was fully written."""
        return self._outputs.is_complete(f"batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._rows(self._numbers())

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest fully written batch with an ID less than ``before``."""
        for batch_id in reversed(self._numbers()):
            if batch_id < before and self.has(batch_id):
                return self._rows([batch_id])
        return self._rows([])

    def _numbers(self) -> list[int]:
        names = files.list_names(self._outputs.spark, self._outputs.folder)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def _rows(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return constant_table(self._outputs.spark, [], self._schema)
        reader = self._outputs.spark.read.schema(self._schema)
        paths = [self._outputs.path(f"batch={batch_id}") for batch_id in batch_ids]
        return reader.parquet(*paths, basePath=self._outputs.folder).select(
            *self._schema.names
        )
