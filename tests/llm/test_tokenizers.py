"""Tests for BPE-dropout, WordPiece token counts and the word encoder against library tokenizers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from lossrun.llm import merge_dropout, queries
from lossrun.llm.arrays import mix64
from lossrun.llm.byte_pairs import WordEncoder, read_tokenizer_json
from lossrun.llm.merge_dropout import SentencePieceTables, decode_pieces, encode_pieces
from lossrun.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from lossrun.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 300),
    generate_text(2, 300, "bb").replace(" ", ""),
    " " * 90 + "indented",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceTables(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = read_tokenizer_json(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def make_word_piece(pieces):
    vocabulary = {piece: n for n, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


def test_ids_match_sentencepiece_without_dropout(spark, model, library):
    texts = [text.replace("▁", "_") for text in TEXTS if text is not None]
    rows = collect_sorted_by_id(
        encode_pieces(make_documents(spark, texts), model, dropout=0)
    )
    assert [row.ids for row in rows] == library.encode(texts)
    assert not any(row.n_skipped for row in rows)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip_with_dropout(spark, model, library, dropout):
    docs = with_colliding_columns(
        make_documents(spark, [*TEXTS, generate_text(3, 120_000)], 14), "ids", "decoded"
    )
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(docs, model, dropout), model)
    )
    assert all(row.decoded == row.text for row in rows) and preserves_colliding_columns(
        rows
    )
    assert all(library.decode(row.ids) == row.text for row in rows if row.text)
    assert [row.ids for row in rows[:2]] == [None, []]
    assert (len(rows[-1].ids) == len(rows[-1].text) + 1) == (dropout == 1)


def test_segmentation_is_determined_by_seed_and_doc_id(spark, model):
    text = generate_text(4, 2000)
    rows = [(None, text), (1, text), (1, text), (2, text)]

    def segment(seed, num_partitions):
        docs = table(spark, rows, "doc_id long, text string", num_partitions)
        return collect_sorted_by_id(encode_pieces(docs, model, 0.2, seed))

    baseline = segment(1, 1)
    assert baseline == segment(1, 4) != segment(2, 1)
    assert baseline[0].ids != baseline[1].ids == baseline[2].ids != baseline[3].ids
    merges = len(text) + 1 - len(baseline[1].ids)
    assert baseline[1].n_skipped / (baseline[1].n_skipped + merges) == pytest.approx(
        0.2, abs=0.02
    )


def reference_bpe_dropout(processor, text, key, dropout):
    """Return the token IDs and the number of skipped merges, using naive BPE-dropout.

    Each iteration scans all adjacent pairs and tries the best-scoring one not already skipped.
    """
    text = "▁" + text.replace(" ", "▁")
    offsets = list(range(len(text) + 1))
    skipped = set()
    while True:
        spans = [
            span
            for span in zip(offsets, offsets[1:], offsets[2:])
            if span not in skipped
        ]
        pairs = [(processor[text[span[0] : span[2]]], span) for span in spans]
        candidates = [
            (-processor.get_score(n), span)
            for n, span in pairs
            if not processor.is_unknown(n)
        ]
        if not candidates:
            return [processor[text[a:b]] for a, b in zip(offsets, offsets[1:])], len(
                skipped
            )
        left, middle, end = span = min(candidates)[1]
        span_hash = int(mix64(np.array([key + left]))[0])
        span_hash ^= (((middle - left) << 16) + end - left) * 0x9E3779B97F4A7C15
        span_hash = span_hash * 0xBF58476D1CE4E5B9 % 2**64
        if (span_hash ^ span_hash >> 29) * 0x94D049BB133111EB % 2**64 < dropout * 2**64:
            skipped.add(span)
        else:
            offsets.remove(middle)


def test_dropout_matches_reference_on_whole_texts(spark, model, library):
    texts = [
        *(generate_text(6, 25, lang) for lang in SYLLABLES),
        generate_text(7, 25).replace(" ", ""),
    ]
    docs = make_documents(spark, texts).selectExpr("*", "xxhash64(5L, doc_id) AS key")
    for row in encode_pieces(docs, model, 0.25, seed=5).collect():
        assert (row.ids, row.n_skipped) == reference_bpe_dropout(
            library, row.text, row.key, 0.25
        )


def test_heap_and_matrix_implementations_skip_same_merges(spark, model, monkeypatch):
    docs = make_documents(spark, TEXTS)
    expected = collect_sorted_by_id(encode_pieces(docs, model, 0.3))
    monkeypatch.setattr(merge_dropout, "_WIDTHS", (1,))
    assert collect_sorted_by_id(encode_pieces(docs, model, 0.3)) == expected


def test_splitting_long_words_preserves_segmentation(
    spark, model, library, monkeypatch
):
    texts = [
        "漢字かな交じり文2024年" * 200,
        *("".join(generate_text(5, 400, lang).split()) for lang in SYLLABLES),
    ]
    docs = make_documents(spark, texts)
    assert [
        row.ids for row in collect_sorted_by_id(encode_pieces(docs, model, 0))
    ] == library.encode(texts)
    expected = collect_sorted_by_id(encode_pieces(docs, model, 0.3))
    monkeypatch.setattr(
        merge_dropout, "_cut_long_words", lambda *args: np.flatnonzero(args[-1])
    )
    assert collect_sorted_by_id(encode_pieces(docs, model, 0.3)) == expected


def test_decode_skips_control_and_invalid_ids(spark, model, library):
    ids = [
        1,
        *library.encode("word"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        decode_pieces(table(spark, [(ids,)], "ids array<int>"), model).first().decoded
        == "word�"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.from_regex("(##)?[abc]{1,5}", fullmatch=True), max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=5),
)
def test_automaton_counts_match_greedy_wordpiece(pieces, words):
    pieces += ["a", "##a", "##b"]
    automaton = LongestMatchAutomaton(pieces)
    wordpiece = make_word_piece(pieces)
    for word in words:
        assert automaton.count(word) == sum(
            t.value != "[UNK]" for t in wordpiece.tokenize(word)
        )


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [
        (None, "ab"),
        (0, None),
        (1, " "),
        *[(2, "abab x\ta")] * 2,
        (3, "ab" * 10**5),
    ]
    docs = with_colliding_columns(
        table(spark, rows, "doc_id long, text string", 6), "n_tokens"
    )
    actual = collect_sorted_by_id(count_tokens(docs, ["a", "ab", "abac", "##a", "##b"]))
    expected = [(1, 1, 0), (0, 0, 0), (0, 0, 0), (3, 5, 1), (3, 5, 1), (1, 199_999, 0)]
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in actual] == expected
    assert preserves_colliding_columns(actual)


FRAGMENTS = st.sampled_from(
    [*" \n\t  aé1.'s漢", "  ", "'ll", "<|endoftext|>", "w" * 70]
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=4
    )
)
def test_word_encoder_matches_tokenizer_ids(encoders, texts):
    word_encoder, tokenizer = encoders
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert ids[start:stop].tolist() == expected.ids


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(encode_pieces(make_documents(spark, []), model), model).collect()
        == []
    )
    assert count_tokens(make_documents(spark, []), ["a"]).collect() == []


def test_dropout_and_token_count_jobs_on_sample_data(spark, sample_folder):
    docs = collect_sorted_by_id(queries.read_table(spark, sample_folder, "documents"))
    assert queries.merge_dropout(spark, sample_folder).where("lossless").count() == len(
        docs
    )
    wordpiece = make_word_piece(
        read_word_pieces(resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    expected = [
        sum(len(wordpiece.tokenize(word)) for word in doc.text.split()) for doc in docs
    ]
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(queries.token_counts(spark, sample_folder))
    ] == expected
