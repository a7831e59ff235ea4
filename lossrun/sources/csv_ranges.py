"""Split large multiline CSV files into byte ranges that tasks can read in parallel.

A line break ends a record unless it is inside quotes, which depends on all preceding bytes. The
first pass therefore computes each range's final quote state for both possible initial states,
outside and inside quotes. For well-formed CSV this follows from quote parity; a stray quote in an
unquoted cell is treated as a literal, matching the parser. A prefix scan over these summaries
resolves each range's actual initial state, and a second pass splits the range into records. File
contents are never shuffled.
"""

import re
import sys
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, explode, last, lit, sequence, when

from lossrun.functions.arithmetic import or_zero
from lossrun.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8 << 20

_PEEK_BYTES = 1 << 16
_UNQUOTED = '(?:[^",][^,]*)?'
_OPENED = '"(?:[^"]|"")*'
_UNCLOSED_QUOTE_PATTERN = f'^(?:{_UNQUOTED},|{_OPENED}"{_UNQUOTED},)*{_OPENED}$'


def can_seek(uri: str) -> bool:
    """Return whether PyArrow, which tasks use to read byte ranges, can open the file."""
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def split_records(files_df: DataFrame, range_bytes: int, tasks: int) -> DataFrame:
    """Split the listed files (uri, size) into ``record`` strings with an ``is_header`` flag."""

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(row["uri"]) as file:
                end_states = _RangeReader(file).states_after(
                    row["start"], row["start"] + range_bytes
                )
            yield pa.RecordBatch.from_pylist(
                [row | dict(zip(("if_outside", "if_inside"), end_states))]
            )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(row["uri"]) as file:
                yield from _RangeReader(file).records(
                    row["start"], range_bytes, row["inside"]
                )

    start_offsets = sequence(lit(0), col("size") - 1, lit(range_bytes))
    ranges = files_df.select("uri", explode(start_offsets).alias("start")).repartition(
        tasks
    )
    summary_schema = "uri string, start long, if_outside boolean, if_inside boolean"
    ranges_with_state = _with_initial_quote_state(
        materialize(ranges.mapInArrow(summarize_ranges, summary_schema))
    )
    records = ranges_with_state.repartition(tasks).mapInArrow(
        read_records, "record binary, is_header boolean"
    )
    return records.withColumn("record", col("record").cast("string"))


def _with_initial_quote_state(summaries: DataFrame) -> DataFrame:
    """Compute each range's initial quote state with a prefix scan.

    A range either preserves the state, flips it, or resets it to a fixed value.
    """
    preceding = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    with_flips = summaries.withColumn(
        "flips", count_if(if_outside & ~if_inside).over(preceding)
    )
    reset_value = when(if_outside == if_inside, if_outside.cast("int") + col("flips"))
    last_reset = or_zero(last(reset_value, ignorenulls=True).over(preceding))
    inside = (last_reset + col("flips")) % 2 == 1
    return with_flips.select("uri", "start", inside.alias("inside"))


class _RangeReader:
    """Byte range reader for an open CSV file. Lines and records belong to the range they start in."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        head = self._read(0, _PEEK_BYTES)
        self._newline = re.search(rb"\r\n|\n|\r|\Z", head)[0] or b"\n"
        self._first = re.match(rb"(?:\xef\xbb\xbf)?[\r\n]*", head).end()

    def states_after(self, start: int, end: int) -> list[bool]:
        """Return whether the range ends inside quotes, for initial states [outside, inside]."""
        states = [False, True]
        for chunk in self._chunks(start, end):
            transitions = {
                state: len(chunk) not in _find_record_ends(chunk, state)
                for state in set(states)
            }
            states = [transitions[state] for state in states]
        return states

    def records(
        self, start: int, length: int, inside: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of the range's records without line terminators, skipping empty lines."""
        has_header = start <= self._first < start + length
        for text, end_offsets in self._whole_records(start, start + length, inside):
            records = pc.binary_replace_slice(
                _pieces(text, end_offsets), -1, len(text), b""
            )
            is_header = np.arange(len(records)) < has_header
            batch = pa.record_batch(
                [records.cast(pa.binary()), is_header], ["record", "is_header"]
            )
            yield batch.filter(np.diff(end_offsets, prepend=0) > 1)
            has_header = False

    def _whole_records(self, start: int, end: int, inside: bool) -> Iterator[tuple]:
        """Yield (bytes, end offsets) for the records that start in the range.

        Skips any record continued from an earlier range, and reads past ``end`` if needed to
        complete the last record.
        """
        pending: list[bytes] = []
        for chunk in self._chunks(start, end):
            end_offsets = _find_record_ends(chunk, inside or bool(pending))
            if inside and len(end_offsets):
                chunk = chunk[end_offsets[0] :]
                end_offsets = end_offsets[1:] - end_offsets[0]
                inside = False
            if len(end_offsets):
                yield b"".join([*pending, chunk]), end_offsets + sum(map(len, pending))
                pending, chunk = [], chunk[end_offsets[-1] :]
            if chunk and not inside:
                pending.append(chunk)
        if pending:
            for chunk in self._chunks(end, self._size):
                if len(end_offsets := _find_record_ends(chunk, inside=True)):
                    pending.append(chunk[: end_offsets[0]])
                    break
                pending.append(chunk)
            yield b"".join(pending), np.array([sum(map(len, pending))])

    def _chunks(self, start: int, end: int) -> Iterator[bytes]:
        """Yield the lines that start in the range, LF-terminated, in chunks of a few megabytes."""
        boundaries = map(self._line_start, chain(range(start, end, CHUNK_BYTES), [end]))
        for chunk_start, chunk_end in pairwise(boundaries):
            if text := self._read(chunk_start, chunk_end - chunk_start).replace(
                self._newline, b"\n"
            ):
                yield text if text.endswith(b"\n") else text + b"\n"

    def _line_start(self, offset: int) -> int:
        """Return the offset of the first line that starts at or after ``offset``."""
        if offset <= self._first:
            return self._first
        while block := self._read(offset - 1, _PEEK_BYTES):
            if (newline_index := block.find(self._newline[-1:])) >= 0:
                return offset + newline_index
            offset += len(block)
        return self._size

    def _read(self, offset: int, length: int) -> bytes:
        return self._file.read_at(length, offset) if offset < self._size else b""


def _find_record_ends(text: bytes, inside: bool) -> np.ndarray:
    """Return the end offsets of the lines in ``text`` that end outside quotes."""
    line_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    quote_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord('"'))
    quoted_line_indices = np.unique(np.searchsorted(line_ends, quote_offsets, "right"))
    lines = _pieces(text, line_ends).take(quoted_line_indices)
    transitions = [
        pc.match_substring_regex(variant, _UNCLOSED_QUOTE_PATTERN)
        .to_numpy(zero_copy_only=False)
        .tolist()
        for variant in (lines, pc.binary_replace_slice(lines, 0, 0, b'"'))
    ]
    states = [inside]
    for transition in zip(*transitions):
        states.append(transition[states[-1]])
    return line_ends[
        ~np.repeat(
            states, np.diff(quoted_line_indices, prepend=0, append=len(line_ends))
        )
    ]


def _pieces(text: bytes, end_offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.append(0, end_offsets).astype(np.int64)),
        pa.py_buffer(text),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return file_system.open_input_file(path)
