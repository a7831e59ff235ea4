"""Running Arrow kernels over DataFrames in slices of bounded size, and storing their results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lossrun.llm.arrays import changes, lengths_to_offsets
from lossrun.session import temporary_settings
from lossrun.sources.scratch import materialize

Columns = Mapping[str, Any]

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_utf8(name: str = "text") -> Column:
    """A text column with any bytes that aren't UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


def unique_column_name(rows: DataFrame, wish: str) -> str:
    """A name for a working column that clashes with none of ``rows``."""
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish += "_"
    return wish


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Cut the lineage with a table in the shared folder, and free the shuffles that led to it."""
    return materialize(rows, compression=compression)


def preserve_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """A block whose operators leave the session's batch size as it was, if they also run in it."""
    return temporary_settings(spark, {_BATCH_BYTES_CONF: str(BATCH_BYTES)})


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows that hold about ``limit`` bytes. A longer text is a slice of its own."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_arrow_columns(
    rows: DataFrame,
    kernel: Callable[..., Columns],
    fields: str,
    *inputs: Column,
    slice_bytes: int | None = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``fields``, which ``kernel`` computes from Arrow arrays of ``inputs``.

    The first input is the text that ``slice_bytes`` measures. Other columns never leave the JVM,
    and one that is named like a new column is replaced.
    """
    _limit_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(*columns: pa.Array) -> pa.Array:
        parts = (
            slice_by_bytes(columns[0], slice_bytes) if slice_bytes else [slice(None)]
        )
        results = (kernel(*(column[part] for column in columns)) for part in parts)
        return pa.concat_arrays(
            [_to_record_batch(each, arrow_schema).to_struct_array() for each in results]
        )

    run.__name__ = kernel.__name__
    # Marked so, the kernel isn't run a second time for a filter on its results.
    function = arrow_udf(run, schema).asNondeterministic()
    result = unique_column_name(rows, "result")
    added = {name: col(result)[name] for name in schema.names}
    return rows.withColumn(result, function(*inputs)).withColumns(added).drop(result)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """Replace each partition by the sets of columns that ``kernel`` yields for its batches."""
    _limit_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in kernel(batches))

    run.__name__ = kernel.__name__
    return rows.mapInArrow(run, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key``, so that no key lies in two of them."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        cut = np.flatnonzero(changes(held[key].to_numpy())).max(initial=0)
        if cut:
            yield held[:cut]
            held = held[cut:]
    if held:
        yield held


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _limit_batch_size(spark: SparkSession) -> None:
    """Keep Python workers small, unless the session has chosen a batch size itself."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
