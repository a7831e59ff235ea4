"""Test first-fit packing against a linear scan, and token IDs against the tokenizer library."""

import math
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossrun.llm import queries
from lossrun.llm.first_fit import first_fit, pack_first_fit, pad_sequences
from lossrun.llm.packing import assemble_sequences
from lossrun.llm.vocabularies import resolve_tokenizer_path
from lossrun.llm.word_ends import STABLE_CODE_POINT_RANGES, WordEndEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\x1c\xa0'sS1½.,<Σİßé́漢😀\x00",
    "'LL",
    "The",
    "ing",
    "<|endoftext|>",
    "</w>",
]


def path():
    return resolve_tokenizer_path(queries.WORD_END_TOKENIZER)


@cache
def encoders():
    return Tokenizer.from_file(path()), WordEndEncoder(path())


def plain_ids(text):
    return encoders()[0].encode(text or "", add_special_tokens=False).ids


def assert_same_ids(texts):
    ids, offsets = encoders()[1].encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(plain_ids, texts)
    ]


def reference_first_fit(lengths, capacity):
    bin_loads = [0] * len(lengths)
    for length in lengths:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += length


def reference_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = np.array([*plain_ids(text), 1], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), piece.tobytes(), len(ids)


def collect_contiguous_sequences(rows, capacity):
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        sequences.setdefault(row.sequence_id, []).append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return list(sequences.values())


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_finds_first_bin_that_fits(lengths):
    assert list(zip(*first_fit(lengths, 20))) == list(reference_first_fit(lengths, 20))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none())
)
def test_token_ids_match_library(texts):
    assert_same_ids(texts)


def test_token_ids_match_library_for_all_stable_code_points_and_vocab_entries():
    characters = [
        chr(code_point)
        for first, last in STABLE_CODE_POINT_RANGES
        for code_point in range(first, last + 1)
    ]
    assert_same_ids([f"a{char}{char}. {char}" for char in characters])
    entries = [entry.removesuffix("</w>") for entry in encoders()[0].get_vocab()]
    assert_same_ids(
        [
            f"{entry} {entry}q {entry}{next_entry}"
            for entry, next_entry in pairwise(entries)
        ]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordEndEncoder(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def test_single_group_matches_reference_first_fit_decreasing(spark):
    docs = make_documents(
        spark, [generate_text(seed, seed % 37) for seed in range(150)]
    )
    rows = pack_first_fit(docs, path(), capacity=64).collect()
    remainders = sorted(
        (row for row in rows if row.length < 64), key=lambda r: (-r.length, r.doc_id)
    )
    bin_indices = {}
    placements = [
        (bin_indices.setdefault(row.sequence_id, len(bin_indices)), row.offset)
        for row in remainders
    ]
    assert placements == list(
        reference_first_fit([row.length for row in remainders], 64)
    )


def test_edge_case_rows_preserve_all_tokens_for_any_grouping(spark):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 10**5]),
        *[(3, "one")] * 60,
        (None, "no id"),
    ]
    docs = with_colliding_columns(
        table(spark, input_rows, "doc_id long, text string"), "group", "length", "ids"
    )
    layouts = []
    for seed in (1, 2):
        rows = pack_first_fit(
            docs, path(), 256, group_documents=10, seed=seed
        ).collect()
        pieces = [row[:5] for row in rows]
        assert sorted(pieces, key=repr) == sorted(
            reference_pieces(input_rows, 256), key=repr
        )
        layouts.append(sorted(map(len, collect_contiguous_sequences(rows, 256))))
    assert layouts[0] != layouts[1] and max(map(max, layouts)) < 25


def test_pads_sequences_unless_length_is_power_of_two(spark):
    packed = pack_first_fit(
        make_documents(spark, ["a " * 12, "a " * 7]), path(), capacity=16
    )
    rows = pad_sequences(assemble_sequences(packed), 16, pad_id=7).collect()
    word_ids = plain_ids("a")
    assert {row.padding: np.frombuffer(row.ids, "<u4").tolist() for row in rows} == {
        3: [*word_ids * 12, 1, 7, 7, 7],
        0: [*word_ids * 7, 1],
    }


def test_empty_input_returns_no_rows(spark):
    assert pack_first_fit(make_documents(spark, []), path()).collect() == []


def test_job_packs_all_documents_with_near_minimal_padding(spark, training_folder):
    docs = queries.read_table(spark, training_folder, "documents").select(
        "doc_id", "text"
    )
    pieces = reference_pieces(docs.collect(), 2048)
    rows = queries.first_fit_packing(spark, training_folder).collect()
    expected = [
        (*location, zlib.crc32(ids), doc_length)
        for *location, ids, doc_length in pieces
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len(collect_contiguous_sequences(rows, 2048)) <= min_sequences + 1
