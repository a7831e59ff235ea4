"""SentencePiece byte-pair encoding (BPE) and decoding, with seeded BPE-dropout.

The encoder keeps a priority queue of adjacent symbol pairs that form a piece, and always pops the
best-ranked pair, breaking ties leftmost first. With dropout (Provilkov et al., 2020), a popped
candidate is skipped if a hash of the seed, the document and the candidate's position falls below
the dropout rate. Different seeds give different segmentations, while task retries are deterministic.

Pieces never cross word boundaries, so the queues of all short words are vectorized as columns of a
matrix. A long word, such as a line in a script without spaces, is split between characters that are
not adjacent in any piece. Only segments that are still long fall back to a heap.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from lossrun.llm.arrays import (
    to_code_points,
    flatten_bytes,
    flatten_lists,
    map_characters,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from lossrun.llm.batches import Columns, with_arrow_columns, sanitize_utf8
from lossrun.llm.vocabularies import WORD_START, get_normal_piece_ids

_SPACE = ord(" ")
_UNKNOWN, _ABSORBED = -1, -2
_COLUMN_BITS = 6
_WIDTHS = (1, 4, 8, 12, 16, 32, 1 << _COLUMN_BITS)
_NO_MERGE = np.iinfo(np.int32).max
_ENCODE_BYTES = 1 << 19


class SentencePieceTables:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.ids = {
            text.replace(WORD_START, " "): n
            for text, n in get_normal_piece_ids(model).items()
        }
        if (
            not model.is_byte(int(self.byte_ids[0]))
            or model.normalize("ﬁ  A") != " ﬁ  A".replace(" ", WORD_START)
            or any(" " in text.lstrip(" ") for text in self.ids)
        ):
            raise ValueError(
                f"{path} must have byte fallback, not normalize, and split at spaces"
            )

        surfaces = {piece_id: text.encode() for text, piece_id in self.ids.items()}
        surfaces |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.surfaces = pa.array(
            [surfaces.get(n, b"") for n in range(model.get_piece_size())]
        )
        scores = np.array([model.get_score(n) for n in range(model.get_piece_size())])
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        merges = {
            self.ids[text[:split]] << 32 | self.ids[text[split:]]: piece_id
            for text, piece_id in self.ids.items()
            for split in range(1, len(text))
            if text[:split] in self.ids and text[split:] in self.ids
        }
        self.pairs = pd.Index(np.array([*merges], np.int64))
        self.products = np.array([*merges.values(), _UNKNOWN], np.int32)
        bigrams = {
            ord(a) << 32 | ord(b) for text in self.ids for a, b in zip(text, text[1:])
        }
        self.neighbours = pd.Index(np.array([*bigrams], np.int64))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or a negative value if there is none."""
        return self.products.take(
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        )

    def never_joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the code point pairs that are not adjacent in any piece."""
        return self.neighbours.get_indexer(left.astype(np.int64) << 32 | right) < 0


def encode_pieces(
    docs: DataFrame, model: SentencePieceTables, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add the piece ``ids`` of each ``text``, and ``n_skipped``, the number of skipped merges.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes
    so that it doesn't decode as a space. Dropout is keyed by ``seed`` and ``doc_id``: duplicate
    rows get the same result, the same text under another id is sampled independently, and a null id
    is a valid key. Null text yields null ids and empty text an empty list; long texts are not
    truncated. Other columns pass through unless they share a name with an output column. Empty
    input yields empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode(texts: pa.Array, keys: pa.Array) -> Columns:
        code_points, offsets = to_code_points(texts)
        is_nonempty = np.diff(offsets) > 0
        code_points = np.insert(code_points, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        merger = _BpeMerger(
            model,
            code_points,
            mix64(concat_ranges(keys.to_numpy(), np.diff(offsets))),
            dropout,
        )
        is_word_start = (code_points == _SPACE) & (np.roll(code_points, 1) != _SPACE)
        is_word_start[offsets[:-1][is_nonempty]] = True
        merger.merge_words(
            _cut_long_words(model, code_points, np.append(is_word_start, True))
        )
        ids, id_offsets = _apply_byte_fallback(
            model, merger.symbols, code_points, offsets
        )
        return {
            "ids": pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null()),
            "n_skipped": segment_sums(merger.skips, offsets),
        }

    dropout_key = xxhash64(lit(seed).cast("long"), "doc_id")
    schema = "ids array<int>, n_skipped long"
    return with_arrow_columns(
        docs, encode, schema, sanitize_utf8(), dropout_key, slice_bytes=_ENCODE_BYTES
    )


def decode_pieces(rows: DataFrame, model: SentencePieceTables) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, or null where ``ids`` is null.

    Control ids, null elements and out-of-range ids are ignored, and invalid UTF-8 bytes decode to
    U+FFFD. Rows are decoded independently and long lists are not truncated. Other columns pass
    through unless named ``decoded``. Empty input yields empty output.
    """

    def decode(id_lists: pa.Array) -> Columns:
        ids, offsets = flatten_lists(id_lists)
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(model.surfaces))
        )
        data, byte_offsets = flatten_bytes(
            model.surfaces.take(pc.if_else(in_vocabulary, ids, None))
        )
        raw = data.tobytes()
        bounds = byte_offsets[offsets].tolist()
        texts = [
            raw[start:stop].removeprefix(b" ").decode(errors="replace")
            for start, stop in zip(bounds, bounds[1:])
        ]
        return {
            "decoded": pc.if_else(
                id_lists.is_valid(), pa.array(texts, pa.string()), None
            )
        }

    return with_arrow_columns(
        rows, decode, "decoded string", col("ids"), slice_bytes=None
    )


def _cut_long_words(
    model: SentencePieceTables, code_points: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return word offsets, splitting long words at positions that no merge can cross."""
    offsets = np.flatnonzero(is_word_start)
    long_words = np.flatnonzero(np.diff(offsets) > _WIDTHS[-1])
    interior = concat_ranges(offsets[long_words] + 1, np.diff(offsets)[long_words] - 1)
    split_points = interior[
        model.never_joins(code_points[interior - 1], code_points[interior])
    ]
    return np.insert(offsets, np.searchsorted(offsets, split_points), split_points)


class _BpeMerger:
    """Merge state for a batch slice. A merge replaces its left symbol and tombstones the right."""

    def __init__(
        self,
        model: SentencePieceTables,
        code_points: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.symbols = map_characters(
            code_points, lambda character: model.ids.get(character, _UNKNOWN)
        )
        self.skips = np.zeros(len(code_points), np.int32)
        self._model = model
        self._keys = keys
        self._cutoff = round(dropout * 2**32)

    def merge_words(self, offsets: np.ndarray) -> None:
        starts, lengths = offsets[:-1], np.diff(offsets)
        for prev_width, width in zip(_WIDTHS, _WIDTHS[1:]):
            words = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(words):
                self._merge_in_step(starts[words], lengths[words])
        for word in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_with_heap(int(starts[word]), int(lengths[word]))

    def _is_skipped(self, keys, left_lengths, lengths):
        """Decide dropout by hash, for scalar or array candidates. ``keys`` identify positions."""
        span_hash = ((left_lengths << 16) + lengths) * 0x9E3779B97F4A7C15
        mixed = (keys ^ span_hash) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
        mixed = (mixed ^ mixed >> 29) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
        return mixed >> 32 < self._cutoff

    def _merge_in_step(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge words in lockstep, popping one candidate from each word's queue per iteration."""
        # Copy the words into one contiguous array, each followed by a sentinel that never merges.
        positions = concat_ranges(starts, lengths + 1)
        word_offsets = lengths_to_offsets(lengths + 1)
        symbols = self.symbols.take(positions, mode="clip")
        symbols[word_offsets[1:] - 1] = _UNKNOWN
        num_symbols, num_words = len(symbols), len(starts)
        next_index = np.arange(1, num_symbols + 1)
        prev_index = np.arange(-1, num_symbols - 1)
        index_in_word = concat_ranges(np.zeros(num_words, np.int64), lengths + 1)
        queue_slots = index_in_word * num_words + np.repeat(
            np.arange(num_words), lengths + 1
        )
        queue = np.full((lengths.max() + 1) * num_words, _NO_MERGE, np.int32)
        merged_ids = np.empty(num_symbols, np.int32)

        def push_candidates(left: np.ndarray, right: np.ndarray) -> None:
            merged_ids[left] = pieces = self._model.merged(
                symbols.take(left), symbols.take(right)
            )
            priorities = self._model.ranks.take(
                pieces
            ) << _COLUMN_BITS | index_in_word.take(left)
            queue[queue_slots.take(left)] = np.where(pieces < 0, _NO_MERGE, priorities)

        push_candidates(prev_index[1:], next_index[:-1])
        while True:
            best = queue.reshape(-1, num_words).min(axis=0)
            active_words = np.flatnonzero(best != _NO_MERGE)
            if not len(active_words):
                break
            left = word_offsets.take(active_words) + (
                best.take(active_words) & (1 << _COLUMN_BITS) - 1
            )
            right = next_index.take(left)
            after = next_index.take(right)
            spans = ((end - left).view(np.uint64) for end in (right, after))
            skipped = self._is_skipped(self._keys.take(positions.take(left)), *spans)
            queue[queue_slots[left[skipped]]] = _NO_MERGE
            self.skips[positions[left[skipped]]] += 1

            accepted = np.flatnonzero(~skipped)
            left, right, after = (
                left.take(accepted),
                right.take(accepted),
                after.take(accepted),
            )
            symbols[left], symbols[right] = merged_ids.take(left), _ABSORBED
            next_index[left], prev_index[after], queue[queue_slots.take(right)] = (
                after,
                left,
                _NO_MERGE,
            )
            push_candidates(
                np.append(prev_index.take(left), left), np.append(left, after)
            )
        in_word = index_in_word < np.repeat(lengths, lengths + 1)
        self.symbols[positions[in_word]] = symbols[in_word]

    def _merge_with_heap(self, start: int, length: int) -> None:
        """Merge one long word in the same priority order, using a heap in O(n log n)."""
        model = self._model
        symbols = [*self.symbols[start : start + length].tolist(), _UNKNOWN]
        next_index = list(range(1, length + 2))
        prev_index = list(range(-1, length))
        heap: list[tuple[int, ...]] = []

        def push_candidate(left: int, right: int) -> None:
            if (pair := symbols[left] << 32 | symbols[right]) in model.pairs:
                piece = int(model.products[model.pairs.get_loc(pair)])
                rank = int(model.ranks[piece])
                heapq.heappush(heap, (rank, left, right, next_index[right], piece))

        for position in range(length - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, after, piece = heapq.heappop(heap)
            if (
                symbols[left] == _ABSORBED
                or next_index[left] != right
                or next_index[right] != after
            ):
                continue
            if self._is_skipped(
                int(self._keys[start + left]), right - left, after - left
            ):
                self.skips[start + left] += 1
                continue
            symbols[left], symbols[right] = piece, _ABSORBED
            next_index[left], prev_index[after] = after, left
            push_candidate(prev_index[left], left)
            push_candidate(left, after)
        self.symbols[start : start + length] = symbols[:-1]


def _apply_byte_fallback(
    model: SentencePieceTables,
    symbols: np.ndarray,
    code_points: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and their offsets, encoding out-of-vocabulary characters as UTF-8 byte pieces."""
    positions = np.flatnonzero(symbols != _ABSORBED)
    symbols = symbols.take(positions)
    unknown = np.flatnonzero(symbols == _UNKNOWN)
    characters = code_points[positions[unknown]].astype("<i4")
    widths = np.ones(len(symbols), np.int64)
    widths[unknown] += np.searchsorted([0x80, 0x800, 0x10000], characters, "right")
    ids = np.repeat(symbols, widths)
    starts = lengths_to_offsets(widths)
    utf8_bytes = np.frombuffer(
        characters.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[concat_ranges(starts[unknown], widths[unknown])] = model.byte_ids[utf8_bytes]
    return ids, starts[np.searchsorted(positions, offsets)]
