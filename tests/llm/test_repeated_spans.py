"""Tests for BWT merging and repeated span removal against brute-force reference implementations."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossrun.llm import bwt, queries
from lossrun.llm.repeated_spans import remove_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)


def reference_spans(texts, window):
    """Yield the repeated spans and remaining bytes of each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[pos : pos + window] for d in encoded for pos in range(len(d) - window + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                mask[pos : pos + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, bytes(byte for byte, masked in zip(data, mask) if not masked)


def assert_matches_reference(rows, window):
    expected = reference_spans([row.text for row in rows], window)
    assert [(row.spans, row.remaining or b"") for row in rows] == list(expected)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab", min_size=1, max_size=25), min_size=1, max_size=4),
        min_size=1,
    ),
    st.integers(1, 30),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    texts = ["\0".join(strings) + "\0" for strings in shards]
    bwts = [bwt.transform(np.frombuffer(text.encode(), np.uint8)) for text in texts]
    merged = bwt.merge_transforms([last_column for last_column, _ in bwts], depth)
    suffixes = [
        t[i:].split("\0")[0][:depth]
        for t, (_, order) in zip(texts, bwts)
        for i in order
    ]
    ordered = [suffixes[row] for row in merged.rows]
    assert ordered == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(["", *ordered], ordered)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp


def test_removes_all_200_byte_repeats_and_keeps_199_byte_repeats(spark):
    long = generate_text(1, 60)[:200]
    short = generate_text(2, 60)[:199]
    texts = [
        f"<{long}>",
        f"[{long}]",
        f"<{short}>",
        f"[{short}]",
        long[:100],
        long[100:],
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(make_documents(spark, texts)))
    assert [row.remaining.decode() for row in rows] == ["<>", "[]", *texts[2:]]


def test_handles_edge_case_rows(spark):
    long = generate_text(3, 60_000)
    texts = [*EDGE_CASE_TEXTS, long + long[5000:5300], "y" * 200, "z" * 201]
    duplicate_id_rows = [
        (50, generate_text(4, 80)),
        (50, generate_text(4, 80)),
        (51, generate_text(5, 80)),
        (51, long[:400]),
    ]
    null_or_negative_id_rows = [
        (None, generate_text(6, 80)),
        (None, long[900:1200]),
        (-1, generate_text(7, 80)),
    ]
    docs = table(
        spark,
        [*enumerate(texts), *duplicate_id_rows, *null_or_negative_id_rows],
        "doc_id long, text string",
    )
    rows = remove_repeated_spans(with_colliding_columns(docs, "spans")).collect()
    assert_matches_reference(rows, 200)
    assert len(rows) == len(texts) + 7 and preserves_colliding_columns(rows)
    assert all((row.remaining is None) == (row.text is None) for row in rows)


@pytest.mark.parametrize(("window", "limit"), [(1, 1024), (14, 1024), (14, 2)])
def test_dense_repeats_match_reference_including_skewed_anchors(spark, window, limit):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé", (5, 4, 1), k=rng.randrange(150))) for _ in range(120)
    ]
    result = remove_repeated_spans(
        make_documents(spark, texts), window, segments_per_anchor=limit
    )
    assert_matches_reference(result.collect(), window)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The multi-byte characters on each side of the repeated span share the byte adjacent to it.
    texts = ["é passage è", "ĩ passage é"]
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts), 8, whole_characters=True)
    )
    assert [(row.spans, row.remaining) for row in rows] == [([(0, 13)], b"")] * 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_folder):
    docs = collect_sorted_by_id(queries.read_table(spark, sample_folder, "documents"))
    expected = [
        (
            doc.doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_spans([doc.text for doc in docs], 200)
        )
        for size in [len(doc.text.encode())]
    ]
    assert (
        collect_sorted_by_id(queries.repeated_spans(spark, sample_folder)) == expected
    )
