"""Test token alignment against the tokenizer libraries and a byte-by-byte reference."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lossrun.llm import alignment, queries
from lossrun.llm.alignment import align_tokens, token_links
from lossrun.llm.arrays import lengths_to_offsets, segment_ids
from lossrun.llm.id_pairs import score_links
from lossrun.llm.sparse import Sparse
from lossrun.llm.tokenizer_pair import TokenizerPair
from lossrun.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ", "one ", "it's <|endoftext|> <s> <0x41>", "a  b\r\n\n c　 d\xa0 e", "one"),
    *(
        generate_text(seed, 60, lang)
        for seed in range(3)
        for lang in ("aa", "bb", "cc")
    ),
]
FRAGMENTS = [
    *" \n\t\r\xa0 ▁'s1.é漢😀\x00\x85",
    "  ",
    "the",
    " of",
    "<s>",
    "<|endoftext|>",
    "да",
]


def paths():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_MODEL
    )


@cache
def libraries():
    tokenizer = Tokenizer.from_file(paths()[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=paths()[1])


def plain_tokens(text):
    """Return each tokenizer's tokens as (id, start byte, end byte) tuples."""
    if not text or "▁" in text:
        return [], []
    tokenizer, model = libraries()
    a_encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = model.encode(text)
    pieces = [
        model.id_to_piece(token_id).replace("▁", " ").encode() for token_id in b_ids
    ]
    b_lengths = [
        1 if model.is_byte(token_id) else len(piece)
        for token_id, piece in zip(b_ids, pieces)
    ]
    return [
        [
            (token_id, *span)
            for token_id, span in zip(ids, pairwise(accumulate(lengths, initial=0)))
        ]
        for ids, lengths in (
            (a_encoding.ids, map(len, a_encoding.tokens)),
            (b_ids, b_lengths),
        )
    ]


def reference_groups(a, b):
    boundaries = sorted({0} | {end for *_, end in a} & {end for *_, end in b})
    group_starts = [
        np.searchsorted([start for _, start, _ in tokens], boundaries)
        for tokens in (a, b)
    ]
    return [
        (range(*left), range(*right))
        for left, right in zip(*map(pairwise, group_starts))
    ]


def count_shared_bytes(a, b):
    """Count the overlapping bytes for each pair of token positions."""
    token_by_byte = [
        [i for i, (_, *span) in enumerate(tokens) for _ in range(*span)]
        for tokens in (a, b)
    ]
    return Counter(zip(*token_by_byte))


def reference_rows(texts):
    tokenized = list(map(plain_tokens, texts))
    links = [
        [(a[i][0], b[j][0]) for i, j in count_shared_bytes(a, b)] for a, b in tokenized
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (a, b), doc_links in zip(tokenized, links):
        groups = reference_groups(a, b)
        serialized_groups = ";".join(
            "|".join(
                ",".join(str(tokens[i][0]) for i in positions)
                for tokens, positions in zip((a, b), group)
            )
            for group in groups
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in doc_links)
        stats = (
            len(a),
            len(b),
            len(groups),
            len(doc_links),
            n_best,
            sum(map(counts.get, doc_links)),
        )
        yield *stats, serialized_groups, sum(
            len(left) * len(right) for left, right in groups
        )


@pytest.mark.parametrize("shape", [(7, 5, 6), (1, 9, 1), (0, 3, 2), (3, 0, 2)])
def test_sparse_matmul_matches_dense(shape):
    def to_sparse(dense):
        indices = dense.nonzero()
        offsets = lengths_to_offsets(np.count_nonzero(dense, axis=1))
        return Sparse(offsets, indices[1], dense[indices], dense.shape[1])

    rng = np.random.default_rng(1)
    left, right = (
        rng.integers(-3, 4, (n_rows, shape[1])).clip(0) for n_rows in shape[::2]
    )
    product = to_sparse(left) @ to_sparse(right).transposed()
    dense = np.zeros(shape[::2])
    dense[segment_ids(product.offsets), product.columns] = product.values
    assert (dense == left @ right.T).all()


@pytest.fixture(scope="module")
def local_pair():
    return TokenizerPair(*paths())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), max_size=4)
)
def test_segmented_encoding_matches_full_text_encoding(local_pair, texts):
    segment_indices, offsets, *encodings = local_pair.encode(
        pa.array(texts, pa.string())
    )
    for side, encoding in enumerate(encodings):
        ids, _, bounds = encoding.joined(segment_indices, offsets)
        expected = [[token[0] for token in plain_tokens(text)[side]] for text in texts]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.mark.parametrize("held_pairs", [10**6, 100, 0])
def test_alignments_match_reference_for_any_in_memory_pair_limit(spark, held_pairs):
    docs = with_colliding_columns(
        make_documents(spark, TEXTS), "rare", "key", "links", "n_a", "count_sum"
    )
    rows = collect_sorted_by_id(
        score_links(align_tokens(docs, TokenizerPair(*paths())), held_pairs)
    )
    columns = "n_a n_b n_groups n_links n_best count_sum groups n_group_links".split()
    assert [tuple(row[column] for column in columns) for row in rows] == list(
        reference_rows(TEXTS)
    )
    assert preserves_colliding_columns(rows) and {
        (row.rare, row.key) for row in rows
    } == {("rare", "key")}


@pytest.mark.parametrize("by_group", [False, True])
def test_links_tokens_that_overlap_or_share_a_group(spark, monkeypatch, by_group):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 500)
    texts = [text and text[:300] for text in TEXTS]
    expected = []
    for doc_id, (a, b) in enumerate(map(plain_tokens, texts)):
        shared_bytes = count_shared_bytes(a, b)
        group_pairs = [
            (i, j)
            for left, right in reference_groups(a, b)
            for i in left
            for j in right
        ]
        pairs = group_pairs if by_group else shared_bytes
        expected += [
            (doc_id, i, j, a[i][0], b[j][0], shared_bytes[i, j]) for i, j in pairs
        ]
    links = token_links(make_documents(spark, texts), TokenizerPair(*paths()), by_group)
    assert sorted(links.collect()) == expected


def test_aligns_long_text_without_truncation(spark):
    texts = ["seldom unaligned", " ".join(["seldom unaligned"] * 200_000)]
    single, repeated = collect_sorted_by_id(
        align_tokens(make_documents(spark, texts), TokenizerPair(*paths()))
    )
    assert repeated.n_links == single.n_links * 200_000 and repeated.groups == ";".join(
        [single.groups] * 200_000
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    pair = TokenizerPair(*paths())
    assert score_links(align_tokens(docs, pair)).collect() == []
    assert token_links(docs, pair).collect() == []


def test_job_hashes_alignment_groups_for_each_document(spark, sample_folder):
    texts = [
        doc.text
        for doc in collect_sorted_by_id(
            queries.read_table(spark, sample_folder, "documents")
        )
    ]
    expected = [
        (
            *stats,
            serialized_groups
            and hashlib.sha256(serialized_groups.encode()).hexdigest(),
            n_group_links,
        )
        for *stats, serialized_groups, n_group_links in reference_rows(texts)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_alignment(spark, sample_folder))
    ] == expected
