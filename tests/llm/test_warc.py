"""Tests for writing WARC archives and reading them back via the index or as plain gzip files."""

import gzip
import hashlib
import json
import re
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from lossrun.llm import queries, warc
from lossrun.llm.batches import map_batches
from lossrun.llm.capture_index import CaptureIndex, Folder, url_key
from lossrun.llm.warc import (
    FILE_LIST,
    capture_key,
    fetch_records,
    finish_archive,
    write_archive,
)
from lossrun.session import temporary_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    table,
    with_colliding_columns,
)

INPUT_SCHEMA = "page_id long, url string, html string"

# All URLs, including the password in one of them, are synthetic test data.
SURT_KEYS_BY_URL = {
    "https://www.Example.com/A?b=1#top": "com,example)/a?b=1",
    "http://user:secret@blog.example.org:80": "org,example,blog)/",
    "http://example.org:8080/a b": "org,example:8080)/a%20b",
    "example.net?q": "net,example)/?q",
    None: ")/",
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    rows = [
        (n, f"http://h{n % 3}.example.com/{n % 50}", f"<p>{n % 200}</p>")
        for n in range(300)
    ]
    write_archive(table(spark, rows, INPUT_SCHEMA), str(folder), block_lines=8)
    return folder


def test_url_key_uses_surt_format(spark):
    urls = table(spark, [(url,) for url in SURT_KEYS_BY_URL], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == SURT_KEYS_BY_URL


def test_output_files_are_valid_warc(archive):
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.glob("*.warc.gz")
    )
    type_counts = Counter()
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        type_counts[
            re.search(rb"WARC-Type: (\w+)", header)[1], b"<p>" in rest[:length]
        ] += 1
        data = rest[length + 4 :]
    assert type_counts == {(b"response", True): 200, (b"revisit", False): 100}


def test_index_lookup_reads_at_most_two_blocks(archive, monkeypatch):
    folder, reads = Folder(f"file:{archive}"), []
    read = folder.read_member
    monkeypatch.setattr(
        folder, "read_member", lambda *args: reads.append(args) or read(*args)
    )
    for n in range(300):
        reads.clear()
        assert (
            len(list(CaptureIndex(folder).find(f"com,example,h{n % 3})/{n % 50} {n};")))
            == 1
        )
        assert len(reads) <= 2


def test_prefix_lookup_returns_host_records_and_ignores_missing_keys(spark, archive):
    prefixes = table(
        spark, [("com,example,h1)",), ("aaa",), ("zzz",), (None,)], "prefix string"
    )
    rows = collect_sorted_by_id(fetch_records(prefixes, str(archive), col("prefix")))
    assert [(row.page_id, row.refers_to, row.payload.decode()) for row in rows] == [
        (n, n + 200 if n < 100 else None, f"<p>{n % 200}</p>") for n in range(1, 300, 3)
    ]


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(table(spark, [], INPUT_SCHEMA), str(archive))


def test_edge_case_rows_round_trip(spark, tmp_path):
    # Synthetic CRLF injection attempts against a header and a record boundary.
    injection = "http://é.example.com/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"
    input_rows = [(n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    input_rows += [
        (20, *injection),
        (20, *injection),
        (None, None, "one"),
        (21, "u", "long " * 10**6),
    ]
    pages = with_colliding_columns(
        table(spark, input_rows, INPUT_SCHEMA), "payload", "key"
    )
    write_archive(pages, str(tmp_path))
    rows = collect_sorted_by_id(
        fetch_records(pages, str(tmp_path), capture_key(col("url"), col("page_id")))
    )
    expected = Counter((n, (html or "").encode()) for n, _, html in input_rows)
    assert Counter((row.page_id, row.payload) for row in rows) == expected
    revisits = [
        (row.page_id, row.refers_to) for row in rows if row.record_type == "revisit"
    ]
    assert revisits == [(None, 3), (0, 1)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        [(n, "u", html) for n, html in enumerate(["a", "a", "bb", "bb"])],
        INPUT_SCHEMA,
    )
    write_archive(pages, str(tmp_path), min_revisit_bytes=2)
    rows = collect_sorted_by_id(fetch_records(pages, str(tmp_path), lit("")))
    assert [row.refers_to for row in rows] == [None, None, 3, None]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, [], INPUT_SCHEMA), str(tmp_path))
    assert fetch_records(spark.range(1), str(tmp_path), lit("")).collect() == []


def test_job_matches_reference_sql_and_payload_digests(spark, sample_folder):
    result = queries.warc_round_trip(spark, sample_folder)
    assert_matches_sql(result, "payload_revisits", sample_folder)
    pages = collect_sorted_by_id(queries.read_table(spark, sample_folder, "pages"))
    digests = [
        b32encode(hashlib.sha1(page.html.encode()).digest()).decode() for page in pages
    ]
    assert [row.payload_digest for row in collect_sorted_by_id(result)] == digests


def make_pages(spark):
    return table(
        spark,
        [(n, f"http://example.com/{n}", f"<p>{n}</p>") for n in range(40)],
        INPUT_SCHEMA,
    )


def read_warc_page_ids(folder):
    """Return the sorted page IDs from all WARC files under ``folder``, bypassing the index."""
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.rglob("*.warc.gz")
    )
    return sorted(map(int, re.findall(rb"Page-ID: (\d+)", data)))


def test_archive_excludes_files_from_lost_task_attempts(spark, tmp_path, monkeypatch):
    def map_batches_with_retry(df, kernel, fields):
        def run_twice(batches):
            buffered = list(batches)
            next(kernel(iter(buffered)), None)
            return kernel(iter(buffered))

        return map_batches(df, run_twice, fields)

    for module in ("warc", "capture_index"):
        monkeypatch.setattr(f"lossrun.llm.{module}.map_batches", map_batches_with_retry)
    write_archive(make_pages(spark), str(tmp_path))
    manifest = json.loads((tmp_path / FILE_LIST).read_text())
    assert read_warc_page_ids(tmp_path) == list(range(40))
    assert (
        sorted(file.name for file in tmp_path.rglob("records-*")) == manifest["records"]
    )
    assert len(list(tmp_path.rglob("index-*"))) == 2 * len(manifest["parts"])


def test_failed_write_leaves_no_files_and_can_be_retried(spark, tmp_path, monkeypatch):
    def map_batches_with_failure(df, kernel, fields):
        def fail_after_write(batches):
            yield from kernel(batches)
            raise InterruptedError("stopped after writing")

        return map_batches(df.coalesce(1), fail_after_write, fields)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(warc, "map_batches", map_batches_with_failure)
        write_archive(make_pages(spark), str(tmp_path))
    assert list(tmp_path.iterdir()) == []
    write_archive(make_pages(spark), str(tmp_path))
    assert read_warc_page_ids(tmp_path) == list(range(40))


def test_finish_archive_completes_interrupted_commit(spark, tmp_path, monkeypatch):
    def publish_records_only(staging, name, target, original_publish=Folder.publish):
        if name.startswith("index-"):
            raise InterruptedError
        original_publish(staging, name, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_records_only)
        write_archive(make_pages(spark), str(tmp_path))
    with pytest.raises(FileExistsError, match="finish_archive"):
        write_archive(make_pages(spark), str(tmp_path))
    for _ in range(2):
        finish_archive(spark, str(tmp_path))
    rows = collect_sorted_by_id(fetch_records(spark.range(1), str(tmp_path), lit("")))
    assert (
        [row.page_id for row in rows] == read_warc_page_ids(tmp_path) == list(range(40))
    )


def test_duplicate_payloads_do_not_skew_write_tasks(spark, tmp_path):
    pages = table(
        spark,
        [(n, "http://example.com/", "Not found") for n in range(900)],
        INPUT_SCHEMA,
    )
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    conf["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with temporary_settings(spark, conf):
        write_archive(pages, str(tmp_path))
    per_file = Counter(
        file for file, _, _ in CaptureIndex(Folder(f"file:{tmp_path}")).find("")
    )
    assert sum(per_file.values()) == 900 and max(per_file.values()) < 450
    rows = collect_sorted_by_id(fetch_records(pages, str(tmp_path), lit("")))
    assert [row.refers_to for row in rows] == [899] * 899 + [None]
