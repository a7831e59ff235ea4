"""Tests that parallel reads of a large CSV match a single-task read, using synthetic dirty data."""

import csv
import gzip
import io
import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lossrun.schemas import LONG, TEXT, schema_of
from lossrun.session import temporary_settings
from lossrun.sources import csv_ranges
from lossrun.sources.csv import BrokenFile, land_csv, read_text_csv

SMALL_RANGE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "1500"}

# Raw cells as written to the file. LONG_CELL is longer than two byte ranges and resembles records.
RAW_CSV_CELLS = [
    *("", " a ", "Sörvane", "#x", "\\", '5" pipe', 'a"b"c"', "￿", '"￾1￿"', "\x00"),
    *(
        '""',
        '""""',
        '"a,b"',
        '"a\nb"',
        '"\n"',
        '"\n\n,"',
        '"say ""hi""\n""there"""',
        '"a\r\nb"',
    ),
]
LONG_CELL = '"' + '7,looks,""like"" a record\n' * 150 + '"'


def write_file(path, newline="\n", prefix="", end="", header="id,left,right"):
    rng = random.Random(1)
    rows = [
        f"{n},{rng.choice(RAW_CSV_CELLS)},{rng.choice(RAW_CSV_CELLS)}"
        for n in range(300)
    ]
    rows[100] = f"100,{LONG_CELL},after"
    rows.insert(200, "")
    path.write_bytes((prefix + newline.join([header, *rows]) + end).encode())
    return str(path)


@settings(max_examples=300, deadline=None)
@given(st.text('a,"\n', max_size=40), st.integers(1, 12), st.integers(1, 12))
def test_range_reader_matches_stdlib_parser_for_any_range_size(
    text, range_bytes, chunk_bytes
):
    text = f"h\n{text}\n"
    reader, in_quotes, records = (
        csv_ranges._RangeReader(pa.BufferReader(text.encode())),
        False,
        [],
    )
    with patch.object(csv_ranges, "CHUNK_BYTES", chunk_bytes):
        for start in range(0, len(text), range_bytes):
            for batch in reader.records(start, range_bytes, in_quotes):
                records += batch.to_pylist()
            in_quotes = reader.states_after(start, start + range_bytes)[in_quotes]
    parsed = [
        list(csv.reader(io.StringIO(record["record"].decode() + "\n")))
        for record in records
    ]
    assert parsed == [[row] for row in csv.reader(io.StringIO(text)) if row]
    assert [record["is_header"] for record in records] == [True] + [False] * (
        len(records) - 1
    )


@pytest.mark.parametrize(
    ("newline", "start", "end"),
    [("\n", "", "\n"), ("\r\n", "\N{BYTE ORDER MARK}", ""), ("\r", "", "\r")],
    ids=["line feeds", "marked, both and unfinished", "carriage returns"],
)
def test_parallel_read_matches_single_task_read(spark, tmp_path, newline, start, end):
    path = write_file(tmp_path / "an export.csv", newline, start, end)
    expected = read_text_csv(spark, path).collect()
    with temporary_settings(spark, SMALL_RANGE_SETTINGS):
        rows = read_text_csv(spark, path).select("*", spark_partition_id()).collect()
    assert len(expected) == 300 and sorted(row[:3] for row in rows) == sorted(expected)
    assert len({row[3] for row in rows}) > 3


def test_mixed_small_compressed_and_large_files_are_read_exactly_once(spark, tmp_path):
    write_file(tmp_path / "large.csv")
    (tmp_path / "small.csv").write_text('id,left,right\n300,"a\nb",c\n')
    rows = "".join(f"{number},a,b\n" for number in range(301, 600))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"id,left,right\n{rows}".encode(), 0)
    )
    with temporary_settings(spark, SMALL_RANGE_SETTINGS):
        df = land_csv(spark, str(tmp_path), schema_of(id=LONG, left=TEXT))
    assert sorted(row.id for row in df.collect()) == list(range(600))


@pytest.mark.parametrize("end", ["\n300,too few", "\n300,too,many,cells"])
def test_malformed_record_in_large_file_raises(spark, tmp_path, end):
    path = write_file(tmp_path / "export.csv", end=end)
    with temporary_settings(spark, SMALL_RANGE_SETTINGS), pytest.raises(
        BrokenFile, match="1 records"
    ):
        land_csv(spark, path, schema_of(id=LONG))


@pytest.mark.parametrize("header", ["id,right,left", "id,left,right,more"])
def test_header_mismatch_in_large_file_raises(spark, tmp_path, header):
    path = write_file(tmp_path / "export.csv", header=header)
    with temporary_settings(spark, SMALL_RANGE_SETTINGS), pytest.raises(
        Exception, match="not conform"
    ):
        read_text_csv(spark, path, ["id", "left", "right"]).collect()
