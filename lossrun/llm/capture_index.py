"""A two-level capture index: sorted lines in compressed blocks, plus a sparse block index.

Each line holds a key and its record's location, separated by a tab. Keys start with the reversed
host, so captures from the same site are adjacent. Each range partition is written as one part: a
file of gzip blocks, and a block index with every block's first key, offset and length. A lookup
binary-searches the parts, a block index and a block, and reads only the byte ranges it needs.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
)

from lossrun.llm.batches import Columns, map_batches

MANIFEST = "index.json"
PART_SUFFIXES = (".cdx.gz", ".idx")

_TEMP_SUFFIX = ".open"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^#]*)"


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``https://www.Example.com/a?b#c`` becomes ``com,example)/a?b``.

    The scheme, user info, ``www``, default port and fragment are dropped, and spaces and control
    characters become ``%20``. A null URL is treated as empty.
    """
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = split(regexp_replace(host, r"^www\d*\.", ""), r"\.")
    return concat(array_join(reverse(labels), ","), port, lit(")/"), path)


class Folder:
    """A directory accessible to every executor, on any file system that Arrow supports."""

    def __init__(self, uri: str) -> None:
        if uri.startswith("file:"):
            self._files = LocalFileSystem()
            self._path = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self._files, self._path = FileSystem.from_uri(uri)
        self._open = lru_cache(64)(self._files.open_input_file)

    def draft(self, name: str) -> pa.NativeFile:
        """Open a temporary file for writing. It is not visible as ``name`` until it is published."""
        path = f"{self._path}/{name}{_TEMP_SUFFIX}"
        return self._files.open_output_stream(path, None, buffer_size=1 << 20)

    def publish(self, name: str, target: "Folder") -> None:
        """Move a temporary file to its final name in ``target``, unless an earlier attempt did."""
        destination = f"{target._path}/{name}"
        if self._files.get_file_info(destination).type == FileType.NotFound:
            self._files.move(f"{self._path}/{name}{_TEMP_SUFFIX}", destination)

    def read(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        with self._files.open_input_file(f"{self._path}/{name}") as file:
            return file.read()

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member in the given byte range."""
        return gzip.decompress(
            self._open(f"{self._path}/{name}").read_at(length, offset)
        )


def write_index_parts(
    captures: DataFrame, uri: str, lines_per_block: int
) -> list[tuple[str, str]]:
    """Index materialized (key, file, offset, length) rows and return each part's first key and name.

    Every task attempt writes uniquely named temporary files, and only completed parts are returned.
    The result has at most one entry per shuffle partition.
    """

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        if not (block := list(islice(lines, lines_per_block))):
            return
        folder = Folder(uri)
        name = f"index-{uuid4().hex}"
        first_key = block[0].partition("\t")[0]
        with folder.draft(f"{name}.cdx.gz") as data_file, folder.draft(
            f"{name}.idx"
        ) as index_file:
            while block:
                compressed = gzip.compress("\n".join(block).encode(), 6)
                key = block[0].partition("\t")[0]
                index_file.write(
                    f"{key}\t{data_file.tell()}\t{len(compressed)}\n".encode()
                )
                data_file.write(compressed)
                block = list(islice(lines, lines_per_block))
        yield {"first_key": [first_key], "name": [name]}

    lines = captures.select(
        concat_ws("\t", "key", "file", "offset", "length").alias("line")
    )
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    return map_batches(
        sorted_lines, write_part, "first_key string, name string"
    ).collect()


class CaptureIndex:
    """Reader for a capture index, with LRU caches for block indexes and blocks."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        parts = json.loads(folder.read(MANIFEST))["parts"]
        self._first_keys = [first_key.encode() for first_key, _ in parts]
        self._names = [name for _, name in parts]
        self._directory = lru_cache(16)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)

    def find(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """Yield (file, offset, length) for each record whose key starts with ``prefix``, in key order."""
        # Byte 0xFF never occurs in UTF-8, so it gives an upper bound for all keys with the prefix.
        low = prefix.encode()
        high = prefix.encode() + b"\xff"
        for name in self._names[_find_overlapping_blocks(self._first_keys, low, high)]:
            block_index = self._directory(name)
            for entry in block_index[_find_overlapping_blocks(block_index, low, high)]:
                lines = self._block(name, entry)
                for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]:
                    _, file, offset, length = line.split(b"\t")
                    yield file.decode(), int(offset), int(length)

    def _read_directory(self, name: str) -> list[bytes]:
        return self._folder.read(f"{name}.idx").splitlines()

    def _read_block(self, name: str, entry: bytes) -> list[bytes]:
        _, offset, length = entry.split(b"\t")
        return self._folder.read_member(
            f"{name}.cdx.gz", int(offset), int(length)
        ).splitlines()


def _find_overlapping_blocks(
    first_keys: Sequence[bytes], low: bytes, high: bytes
) -> slice:
    """Return the slice of sorted blocks or parts that may contain a key in ``[low, high)``."""
    return slice(
        max(bisect_left(first_keys, low) - 1, 0), bisect_left(first_keys, high)
    )
