"""Split batches of texts into words, delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossrun.llm.arrays import flatten_lists, mix64, lengths_to_offsets, segment_sums


class EncodedWords(NamedTuple):
    """Each text's words as indices into ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per vocabulary entry) over the words of each text."""
        return segment_sums(word_values.take(self.numbers), self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split ``texts`` into dictionary-encoded words. Null texts yield no words."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(parts).to_numpy() > 0
    encoded = pc.dictionary_encode(parts)
    indices = encoded.indices.to_numpy()[is_non_empty].astype(np.intp)
    return EncodedWords(
        encoded.dictionary, indices, lengths_to_offsets(is_non_empty)[offsets]
    )


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window_size`` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    values = values.astype(np.uint64)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes = mix64(hashes + values[offset : offset + num_windows])
    return hashes
