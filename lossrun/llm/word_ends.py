"""Token encoding for ``tokenizers`` BPE files that use an end-of-word suffix."""

import json
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lossrun.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from lossrun.llm.byte_pairs import ID_BYTES
from lossrun.llm.vocabularies import decode_byte_level_token
from lossrun.llm.words import split_words

# Characters unchanged by NFC, whose category and lowercase mapping are the same in all
# current Unicode versions: Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul.
STABLE_CODE_POINT_RANGES = (
    (0x21, 0x7E),
    (0xA1, 0x12F),
    (0x131, 0x17F),
    (0x391, 0x3A1),
    (0x3A3, 0x3CE),
    (0x400, 0x45F),
    (0x2010, 0x2027),
    (0x3041, 0x3096),
    (0x30A1, 0x30FC),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)

# The normalization and pre-tokenization that a supported tokenizer applies before BPE merges.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_UNSTABLE_CHAR_PATTERN = (
    "[^"
    + "".join(f"{chr(first)}-{chr(last)}" for first, last in STABLE_CODE_POINT_RANGES)
    + "]"
)
_SHORT_WORD_LIMIT = 128


class WordEndEncoder:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Whitespace is only a delimiter, so each distinct word is encoded once. Replacing the end-of-word
    suffix with a space gives a plain byte vocabulary, so short words of Unicode-stable characters
    can use tiktoken as a fast path with the same merges. Other words fall back to ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        suffix = config["model"].get("end_of_word_suffix")
        if (
            not suffix
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or sorted(model["vocab"], key=model["vocab"].get)[512:]
            != ["".join(merge).replace(" ", "") for merge in model["merges"]]
        ):
            raise ValueError(
                f"{path} must be lower-case BPE with word ends, ids in merge order"
            )
        self._definition = json.dumps(config, separators=(",", ":"))
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = {
            decode_byte_level_token(token.replace(suffix, " ")): token_id
            for token, token_id in model["vocab"].items()
        }
        self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` and per-text offsets. Null texts yield no tokens."""
        words = split_words(texts)
        ids, byte_offsets = flatten_bytes(
            self._encode_words(words.vocabulary).take(words.numbers)
        )
        return ids.view(np.uint32), byte_offsets[words.offsets] // ID_BYTES

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as bytes."""
        use_fast_path = pc.binary_length(words).to_numpy() <= _SHORT_WORD_LIMIT
        use_fast_path &= ~np.asarray(
            pc.match_substring_regex(words, _UNSTABLE_CHAR_PATTERN)
        )
        for token in self._added:
            use_fast_path &= ~np.asarray(pc.match_substring(words, token))

        lowercased = pc.utf8_lower(words.filter(use_fast_path))
        buffer, offsets = flatten_bytes(
            pc.replace_substring_regex(lowercased, _SPLIT_PATTERN, r"\0 ")
        )
        ids = self._quick.encode_to_numpy(
            buffer.tobytes().decode(), disallowed_special=()
        )
        fast_ids = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        fallback_ids = [
            array(
                "I", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
            for word in words.filter(~use_fast_path).to_pylist()
        ]
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_ids) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(
            [fast_ids, pa.array(fallback_ids, pa.large_binary())]
        ).take(indices)

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "word ends",
            pat_str="[^ ]+ ",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)
