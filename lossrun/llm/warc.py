"""Write pages to WARC 1.1 archives with a capture index, and fetch them through that index.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated:
each is stored once in a response record, and other pages get a revisit record that references it.

Tasks write to a hidden staging directory. Only files from task attempts that Spark accepted are
listed and moved into the archive, so even readers that bypass the index never see truncated or
duplicated records.
"""

import gzip
from base64 import b32encode
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    sha1,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from lossrun.llm.batches import BATCH_BYTES, Columns, map_batches, store, sanitize_utf8
from lossrun.llm.capture_index import (
    MANIFEST,
    PART_SUFFIXES,
    CaptureIndex,
    Folder,
    write_index_parts,
    url_key,
)
from lossrun.sources import files
from lossrun.sources.scratch import discard_materialized

FILE_LIST = "files.json"
RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_CONCURRENT_MOVES = 64
_LOCATION_SCHEMA = "file string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def capture_key(url: Column, page_id: Column) -> Column:
    """Build a page's index key. The id lets range partitioning split the captures of one URL."""
    id_string = coalesce(page_id.cast("string"), lit(""))
    return concat(url_key(url), lit(" "), id_string, lit(";"))


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase Base32, the format used in WARC headers."""

    def hex_to_base32hex(digest: Column) -> Column:
        chunks = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    base32hex = transform(array(sha1(payload)), hex_to_base32hex)[0]
    return translate(base32hex, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    block_lines: int = 512,
) -> None:
    """Write one record per (page_id, url, html) row to ``folder``, and build the capture index.

    Among identical payloads of at least ``min_revisit_bytes``, the highest id gets the response
    record. Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids
    sort first. Duplicate rows each get a record, long pages are not truncated, other columns are
    ignored, and empty input produces an empty archive. Raises ``FileExistsError`` if the folder
    already has an archive. If a write was interrupted while moving files into place, call
    ``finish_archive`` to complete it.
    """
    spark = pages_df.sparkSession
    uri = files.qualify_path(spark, folder)
    if files.exists(spark, f"{uri}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    if files.exists(spark, f"{uri}/{FILE_LIST}"):
        raise FileExistsError(
            f"{folder} holds an archive that finish_archive can complete"
        )
    staging_dir = f"_drafts-{uuid4().hex}"
    files.make_folder(spark, f"{uri}/{staging_dir}")
    try:
        records_df = _plan_records(pages_df, min_revisit_bytes)
        captures_df = store(
            _write_staging_files(records_df, f"{uri}/{staging_dir}", captured_at)
        )
        index_parts = write_index_parts(
            captures_df, f"{uri}/{staging_dir}", block_lines
        )
        # Collects only one filename per task that wrote records.
        filenames = sorted(
            row.file for row in captures_df.select("file").distinct().collect()
        )
        discard_materialized(captures_df)
    except Exception:
        files.remove_temp_folder(spark, f"{uri}/{staging_dir}")
        raise
    listing = {"drafts": staging_dir, "records": filenames, "parts": index_parts}
    files.commit_note(spark, f"{uri}/{FILE_LIST}", listing)
    finish_archive(spark, folder)
    files.remove_temp_folder(spark, f"{uri}/{staging_dir}")


def finish_archive(spark: SparkSession, folder: str) -> None:
    """Move the listed staging files into the archive, then commit its manifest. Idempotent."""
    uri = files.qualify_path(spark, folder)
    if files.exists(spark, f"{uri}/{MANIFEST}"):
        return
    listing = files.read_note(spark, f"{uri}/{FILE_LIST}")
    index_parts = listing["parts"]
    filenames = [
        *listing["records"],
        *(name + suffix for _, name in index_parts for suffix in PART_SUFFIXES),
    ]
    staging = Folder(f"{uri}/{listing['drafts']}")
    archive = Folder(uri)
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(pool.map(lambda name: staging.publish(name, archive), filenames))
    files.commit_note(spark, f"{uri}/{MANIFEST}", {"parts": index_parts})


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its key and either its payload or, for a revisit, the original's key.

    The join is salted to avoid skew on common payloads, with the original replicated to each salt.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
        xxhash64(payload).alias("check"),
        pmod(xxhash64("page_id", "url"), lit(_get_task_count(pages_df))).alias("salt"),
    )
    join_keys = ["sha1", "check", "salt"]
    payload_window = Window.partitionBy("sha1", "check")
    originals_df = (
        hashed_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy(*join_keys)
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .select(
            *join_keys,
            F.max("original").over(payload_window).alias("original"),
            F.sum("copies").over(payload_window).alias("copies"),
        )
        .where("copies > 1")
    )
    original_id = col("original.page_id")
    original_url = col("original.url")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    return hashed_df.join(store(originals_df), join_keys, "left").select(
        "page_id",
        "url",
        "sha1",
        capture_key(col("url"), col("page_id")).alias("key"),
        octet_length("payload").alias("size"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, capture_key(original_url, original_id)).alias("original_key"),
        original_url.alias("original_url"),
    )


def _write_staging_files(records: DataFrame, uri: str, captured_at: str) -> DataFrame:
    """Write one staging file per task, and return each record's key and location."""

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        # A retried task writes a new file, and only the successful attempt is indexed.
        filename = f"records-{uuid4().hex}.warc.gz"
        with Folder(uri).draft(filename) as file:
            for batch in chain([first_batch], batches):
                offsets, lengths = [], []
                for page in batch.to_pylist():
                    member = gzip.compress(
                        _serialize_record(page, captured_at), 1, mtime=0
                    )
                    offsets.append(file.tell())
                    lengths.append(file.write(member))
                filenames = pa.repeat(filename, len(batch))
                yield {
                    "key": batch["key"],
                    "file": filenames,
                    "offset": offsets,
                    "length": lengths,
                }

    return map_batches(records, write_records, f"key string, {_LOCATION_SCHEMA}")


def fetch_records(requests_df: DataFrame, folder: str, prefix: Column) -> DataFrame:
    """Fetch the records whose key starts with each distinct ``prefix`` in ``requests_df``.

    Use ``capture_key`` for one page, ``url_key`` for a URL and everything under it, or a prefix
    like ``com,example`` for a domain. Returns page_id, url, record_type, refers_to and payload. A
    revisit's payload is read from its response record. Null and unmatched prefixes return no rows.

    Prefixes are sorted so that each index block is read once. The matching byte ranges are then
    repartitioned across tasks and read in file order, however many a single prefix matches.
    """
    uri = files.qualify_path(requests_df.sparkSession, folder)

    def locate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = CaptureIndex(Folder(uri))
        prefixes = chain.from_iterable(batch["prefix"].to_pylist() for batch in batches)
        locations = chain.from_iterable(map(index.find, prefixes))
        return _iter_column_batches(
            dict(zip(("file", "offset", "length"), location)) for location in locations
        )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        archive = Folder(uri)
        index = CaptureIndex(archive)
        locations = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        return _iter_column_batches(
            _read_page(archive, index, location) for location in locations
        )

    prefixes_df = requests_df.select(prefix.alias("prefix")).dropna().distinct()
    sorted_df = prefixes_df.repartitionByRange("prefix").sortWithinPartitions("prefix")
    locations_df = map_batches(sorted_df, locate_records, _LOCATION_SCHEMA)
    offset_bucket = floor(col("offset") / (1 << 16))
    repartitioned_df = locations_df.repartition(
        _get_task_count(requests_df), "file", offset_bucket
    )
    return map_batches(
        repartitioned_df.sortWithinPartitions("file", "offset"),
        read_records,
        _RECORD_SCHEMA,
    )


def _get_task_count(rows: DataFrame) -> int:
    """Return a fixed partition count, as AQE would coalesce small rows that trigger large reads."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _serialize_record(page: dict[str, Any], captured_at: str) -> bytes:
    block = (
        _HTTP_HEADER_TEMPLATE % page["size"] + _DOUBLE_CRLF + (page["payload"] or b"")
    )
    digest = b32encode(page["sha1"]).decode()
    headers = {
        "WARC-Type": REVISIT if page["original_key"] else RESPONSE,
        "WARC-Record-ID": _make_record_id(page["key"], digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["original_key"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["original_key"], digest, captured_at
            ),
            "WARC-Refers-To-Target-URI": _target(page["original_url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Key": page["original_key"],
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def _make_record_id(key: str, digest: str, captured_at: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, key + digest + captured_at)}>"


def _target(url: str | None) -> str:
    return quote(url or "about:blank", _URL_PUNCTUATION)


def _read_page(
    archive: Folder, index: CaptureIndex, location: tuple[str, int, int]
) -> dict[str, Any]:
    headers, payload = _parse_record(archive.read_member(*location))
    original_headers = {}
    if headers["WARC-Type"] == REVISIT:
        for candidate in index.find(headers["Refers-To-Key"]):
            original_headers, payload = _parse_record(archive.read_member(*candidate))
            if original_headers["WARC-Record-ID"] == headers["WARC-Refers-To"]:
                break
        else:
            raise LookupError(
                f"The archive lacks the response {headers['WARC-Refers-To']}"
            )
    return {
        "page_id": _parse_page_id(headers),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": _parse_page_id(original_headers),
        "payload": payload,
    }


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP body."""
    header_bytes, _, block = record.partition(_DOUBLE_CRLF)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(block) != int(
        headers["Content-Length"]
    ) + len(_DOUBLE_CRLF):
        raise ValueError("The byte range doesn't hold one whole WARC record")
    return (
        headers,
        block[block.index(_DOUBLE_CRLF) + len(_DOUBLE_CRLF) : -len(_DOUBLE_CRLF)],
    )


def _iter_column_batches(rows: Iterator[dict[str, Any]]) -> Iterator[Columns]:
    """Group rows into columnar batches of a few megabytes each."""
    for first_row in rows:
        buffer, buffer_bytes = [first_row], 0
        while buffer_bytes < BATCH_BYTES // 2 and (row := next(rows, None)):
            buffer.append(row)
            buffer_bytes += 256 + len(row.get("payload", b""))
        yield {name: [row[name] for row in buffer] for name in first_row}
