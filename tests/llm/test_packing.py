"""Test sum-of-squares bin packing against brute force, and round-trip the packed sequences."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from lossrun.llm import queries
from lossrun.llm.packing import assemble_sequences, pack_documents, pack_sum_of_squares
from lossrun.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(path, docs, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece = ids[max(stop - capacity, 0) : stop]
            yield doc_id, piece_index, stop - len(piece), len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimizes_sum_of_squares(seed):
    lengths = random.Random(seed).choices(range(1, 13), k=150)
    gaps = []

    def score_placement(sequence, length):
        counts = Counter(
            gap - length * (i == sequence) for i, gap in enumerate([*gaps, 12])
        )
        return sum(count**2 for gap, count in counts.items() if 0 < gap < 12)

    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        if candidates := [
            (score_placement(i, length), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]:
            assert (score_placement(sequence, length), 12 - offset) == min(candidates)
        else:
            assert (sequence, offset) == (len(gaps), 0)
            gaps.append(12)
        gaps[sequence] -= length


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        generate_text(1, 20_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_colliding_columns(
        table(spark, rows, "doc_id long, text string"), "length", "ids"
    )
    packed = pack_documents(docs, path, capacity=32, pool_pieces=15)
    pieces = packed.collect()
    assert Counter(row[:5] for row in pieces) == Counter(
        expected_pieces(path, rows, 32)
    )
    assert max(sequence_lengths(pieces)) == 32
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(make_documents(spark, []), path).collect() == []


def test_job_produces_near_optimal_sequence_count(spark, path, training_folder):
    docs = queries.read_table(spark, training_folder, "documents").select(
        "doc_id", "text"
    )
    rows = queries.sequence_packing(spark, training_folder).collect()
    expected = expected_pieces(path, docs.collect(), 1024)
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) == 1024 and len(lengths) < 1.01 * sum(lengths) / 1024
