"""Byte-level BPE tokenization from a ``tokenizers`` JSON file, encoding each distinct word once."""

import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lossrun.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

ID_BYTES = 4

# The regex that the byte-level pre-tokenizer uses to split text.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SHORT_WORD_LIMIT = 64

# The UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer_json(path: str) -> str:
    """Return the contents of a tokenizer file after validating that it is plain byte-level BPE."""
    text = Path(path).read_text(encoding="utf-8")
    config = json.loads(text)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (config["model"].get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            f"{path} must be byte-level BPE that neither normalizes nor adds a space"
        )
    return text


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split before spaces where the pre-tokenizer also splits, and each distinct word is
    encoded once. Short, simple words take a fast path: they are concatenated into one string and
    encoded by tiktoken with the same merges.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(256)) - set(printable))
        unicode_to_byte = {
            256 + index: byte for index, byte in enumerate(non_printable)
        }
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._added
        }
        self._quick = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` and their offsets. A null text has no tokens."""
        data, offsets = flatten_bytes(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_word_start = np.append(
            (data == 0x20) & (np.roll(is_visible, 1) | np.roll(is_visible, -1)), True
        )
        # Don't split at a trailing space, because the byte after it belongs to the next text.
        is_word_start[offsets[1:] - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        id_bytes, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_BYTES,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes.

        Fast-path words start with exactly one space, so they still split apart when concatenated.
        """
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        is_fast = (
            (lengths > 1)
            & (lengths <= _SHORT_WORD_LIMIT)
            & (data[offsets[:-1]] == 0x20)
        )
        is_fast &= (second_bytes > 0x20) & ~np.isin(
            second_bytes, _MULTIBYTE_SPACE_LEAD_BYTES
        )
        for token in self._added:
            is_fast &= ~np.asarray(pc.match_substring(words, token))

        fast_data, fast_offsets = flatten_bytes(words.filter(is_fast))
        ids = self._quick.encode_to_numpy(
            fast_data.tobytes().decode(), disallowed_special=()
        )
        fast_ids = to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), fast_offsets),
        )
        fallback_ids = [
            array(
                "I", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
            for word in words.filter(~is_fast).cast(pa.string()).to_pylist()
        ]
        indices = (
            np.where(is_fast, np.cumsum(is_fast), len(fast_ids) + np.cumsum(~is_fast))
            - 1
        )
        return pa.concat_arrays(
            [fast_ids, pa.array(fallback_ids, pa.large_binary())]
        ).take(indices)
