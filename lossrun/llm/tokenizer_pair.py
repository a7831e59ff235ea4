"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import json
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lossrun.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from lossrun.llm.byte_pairs import WordEncoder, read_tokenizer_json
from lossrun.llm.vocabularies import WORD_START, decode_byte_level_token


class Tokens(NamedTuple):
    """Flattened tokens for a batch of strings: token ids, byte lengths and per-string offsets."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> "Tokens":
        """Concatenate the tokens of the strings at ``indices``, grouped by ``offsets``."""
        token_counts = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], token_counts)
        return Tokens(
            self.ids[positions],
            self.lengths[positions],
            lengths_to_offsets(token_counts)[offsets],
        )


class Segments(NamedTuple):
    """Texts as indices (``numbers``) into their distinct segments, plus each segment's tokens."""

    numbers: np.ndarray
    offsets: np.ndarray
    a: Tokens
    b: Tokens


class TokenizerPair:
    """Two tokenizers that both add a prefix space and treat special tokens as plain text."""

    def __init__(self, bpe_path: str, sentencepiece_path: str) -> None:
        config = json.loads(read_tokenizer_json(bpe_path))
        self._definition = json.dumps({**config, "added_tokens": []})
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        a_bytes = [
            decode_byte_level_token(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]

        self._pieces = model = SentencePieceProcessor(model_file=sentencepiece_path)
        pieces = (
            model.id_to_piece(i).replace(WORD_START, " ") for i in range(len(model))
        )
        b_bytes = [
            bytes.fromhex(piece[3:5]) if model.is_byte(piece_id) else piece.encode()
            for piece_id, piece in enumerate(pieces)
        ]
        if any(b" " in piece.lstrip(b" ") for piece in b_bytes):
            raise ValueError(f"{sentencepiece_path} has pieces that span several words")
        self._spellings = [
            pa.array(vocab, pa.large_binary()) for vocab in (a_bytes, b_bytes)
        ]

    def encode(self, texts: pa.Array) -> Segments:
        """Split texts where neither tokenizer merges, and encode each distinct segment once.

        A text has no segments if it is null or empty, or fails to round-trip in either tokenizer.
        """
        indices, offsets, segments = _split_distinct_segments(texts)
        stripped = (
            pc.binary_replace_slice(segments, 0, 1, b"").cast(pa.string()).to_pylist()
        )
        piece_ids = self._pieces.encode(stripped, num_threads=1) if stripped else []
        b_encoding = np.fromiter(
            chain.from_iterable(piece_ids), np.int64
        ), lengths_to_offsets([*map(len, piece_ids)])
        encodings = [
            self._words.encode(segments) if stripped else b_encoding,
            b_encoding,
        ]

        tokens, is_lossless = [], np.ones(len(segments), bool)
        for (ids, token_offsets), vocab in zip(encodings, self._spellings):
            data, byte_offsets = flatten_bytes(vocab.take(ids))
            is_lossless &= np.asarray(
                pc.equal(to_binary_array(data, byte_offsets[token_offsets]), segments)
            )
            tokens.append(
                Tokens(ids.astype(np.int64), np.diff(byte_offsets), token_offsets)
            )
        a, b = (
            encoded.joined(np.flatnonzero(is_lossless), lengths_to_offsets(is_lossless))
            for encoded in tokens
        )
        is_valid = segment_sums(~is_lossless[indices], offsets) == 0
        sizes = np.diff(offsets)
        return Segments(
            indices[np.repeat(is_valid, sizes)],
            lengths_to_offsets(sizes * is_valid),
            a,
            b,
        )

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._definition)


def _split_distinct_segments(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split before each non-final space that follows a visible character, and dictionary-encode."""
    data, offsets = flatten_bytes(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], 0x20)
    offsets = offsets + lengths_to_offsets(is_non_empty)
    spaces = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_boundary = np.zeros(len(data) + 1, bool)
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1, E2 or E3.
    is_boundary[spaces] = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pc.dictionary_encode(to_binary_array(data, boundaries))
    return (
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
        encoded.dictionary,
    )
