"""Read and write comma-separated UTF-8 CSV with a header, preserving cell values exactly.

Cells may contain line breaks, and Spark reads each multiline file in a single task. Files larger
than ``spark.sql.files.maxPartitionBytes`` are therefore split into records in parallel first.
Both paths use Spark's CSV parser and produce the same result.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    concat,
    count,
    explode,
    from_csv,
    isnull,
    lit,
    lower,
    replace,
    transform,
)
from pyspark.sql.types import StructType

from lossrun.functions.cells import parse_cells
from lossrun.functions.logic import any_of, first_match
from lossrun.schemas import TEXT, schema_of
from lossrun.sources.csv_ranges import can_seek, split_records
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import estimated_bytes

ROWS_PER_FILE = 1_000_000

# Conservative estimate of the average cell size for keys, dates, amounts and labels.
_CELL_BYTES = 24

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_CORRUPT_RECORD_COLUMN = "_broken"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

log = logging.getLogger(__name__)


class BrokenFile(RuntimeError):
    """An input file has malformed records or missing or duplicate IDs and is rejected in full."""


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``df`` as CSV with ISO dates and empty cells for nulls, preserving whitespace."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path,
        mode=mode,
        nullValue="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def max_rows_per_unsplit_file(df: DataFrame) -> int:
    """Estimate the maximum rows per file that a single task can read without splitting."""
    range_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    return min(math.ceil(range_bytes / (_CELL_BYTES * len(df.columns))), ROWS_PER_FILE)


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read all columns as strings. Empty cells become empty strings, never null.

    ``columns`` defaults to the first file's header. A file with a mismatched header fails the read
    instead of populating the wrong columns. Set ``line_breaks=False`` when cells are known to have
    no line breaks, to skip the record boundary scan on large files.
    """
    return _read_cells(spark, path, columns, line_breaks).fillna("")


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV and parse the ``schema`` columns by header name. Unparseable values become null.

    Columns not in the schema remain strings.
    """
    raw_df = read_text_csv(spark, path, line_breaks=line_breaks)
    if missing := sorted(set(schema.names) - set(raw_df.columns)):
        raise ValueError(f"{path} lacks the columns {missing}")
    return raw_df.withColumns(parse_cells(schema))


def land_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Parse, materialize and validate a CSV so downstream stages can reuse it without reparsing.

    Columns are read as in ``read_typed_csv``, and the first schema field is the primary key. Raises
    ``BrokenFile`` if a record has the wrong number of cells or a null or duplicate key.
    """
    header = read_typed_csv(spark, path, schema, line_breaks).columns
    raw_df = _read_cells(spark, path, [*header, _CORRUPT_RECORD_COLUMN], line_breaks)
    landed_df = materialize(raw_df.fillna("", header).withColumns(parse_cells(schema)))
    key = schema.names[0]
    key_counts = landed_df.groupBy(key).agg(
        count("*").alias("rows"), count(_CORRUPT_RECORD_COLUMN).alias("broken")
    )
    invalid_keys = key_counts.where(
        isnull(key) | (col("rows") > 1) | (col("broken") > 0)
    )
    if invalid_count := invalid_keys.agg(F.sum("rows")).first()[0]:
        hint = "" if line_breaks else "; its cells may hold line breaks after all"
        raise BrokenFile(
            f"{path}: {invalid_count} records are malformed or lack a unique {key}{hint}"
        )
    return landed_df.drop(_CORRUPT_RECORD_COLUMN)


def _read_cells(
    spark: SparkSession, path: str, columns: Sequence[str] | None, line_breaks: bool
) -> DataFrame:
    """Read all files at ``path`` as string columns, with empty cells as null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    schema = None if columns is None else schema_of(**dict.fromkeys(columns, TEXT))
    native_df = reader.csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    range_bytes = spark._jconf.filesMaxPartitionBytes()
    if not line_breaks or estimated_bytes(native_df) <= range_bytes:
        return native_df

    metadata = col("_metadata")
    needs_split = (metadata["file_size"] > range_bytes) & ~metadata["file_name"].rlike(
        _COMPRESSED_FILE_PATTERN
    )
    listing_df = spark.read.load(path, "binaryFile").where(needs_split)
    large_files = listing_df.select(
        metadata["file_path"].alias("uri"), metadata["file_size"].alias("size")
    )
    uri, total_bytes = large_files.agg(F.min("uri"), F.sum("size")).first()
    if uri is None:
        return native_df
    if not can_seek(uri):
        log.warning("PyArrow can't open %s, so each file is read by a single task", uri)
        return native_df
    records = split_records(
        large_files, range_bytes, tasks=math.ceil(total_bytes / range_bytes)
    )
    return native_df.where(~needs_split).union(
        _parse_records(records, native_df.schema)
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse raw CSV records into columns. A header that doesn't match the schema fails the read."""
    # ``from_csv`` treats U+FFFF as a line ending, so escape it before parsing and restore it after.
    escapes = [("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1")]
    options = {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    }
    options["columnNameOfCorruptRecord"] = _CORRUPT_RECORD_COLUMN
    data_columns = [name for name in schema.names if name != _CORRUPT_RECORD_COLUMN]
    parse_schema = schema_of(
        **dict.fromkeys([*data_columns, _CORRUPT_RECORD_COLUMN], TEXT)
    )
    cells = from_csv(
        _apply_replacements(col("record"), escapes), parse_schema.toDDL(), options
    )
    expected_header = lit([*map(str.lower, data_columns), None])
    error_message = concat(lit("CSV header does not conform to the schema: "), "record")
    has_escapes = any_of(col("record").contains(raw) for raw, _ in escapes)
    unescapes = [(escaped, raw) for raw, escaped in reversed(escapes)]

    def to_cell_array(parsed: Column) -> Column:
        values = array(*[parsed[name] for name in parse_schema.names])
        header_matches = transform(values, lower) == expected_header
        unescaped = transform(
            values, lambda value: _apply_replacements(value, unescapes)
        )
        cases = [
            (col("is_header"), assert_true(header_matches, error_message)),
            (has_escapes, unescaped),
        ]
        return first_match(cases, values)

    # Binding the result to a lambda argument below a generator ensures each record is parsed once.
    cell_array = explode(array_compact(transform(array(cells), to_cell_array))).alias(
        "cells"
    )
    output_columns = [
        col("cells")[index].alias(name) for index, name in enumerate(schema.names)
    ]
    return records.select(cell_array).select(output_columns)


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
