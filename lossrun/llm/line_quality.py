"""Quality filtering by labelling each line as content or boilerplate.

A linear-chain conditional random field (CRF) labels a document's lines jointly, so a short line
between paragraphs is treated as content while a clean line surrounded by boilerplate is not.
Documents are filtered on the fraction of characters that Viterbi decoding labels as content.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from lossrun.llm.arrays import (
    changes,
    to_code_points,
    factorize,
    flatten_lists,
    map_characters,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from lossrun.llm.batches import (
    Columns,
    with_arrow_columns,
    map_batches,
    slice_by_bytes,
    sanitize_utf8,
)
from lossrun.llm.crf import LinearChainCRF, fit, viterbi
from lossrun.llm.words import EncodedWords, split_words, window_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
TRAINING_LINES = 32
SPLICED_LINES = 3

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?!。"

# Initial weight of each line feature for training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "bias": 0.5,
    "length": 1.5,
    "word_length": 0.0,
    "symbol_share": -15.0,
    "capital_share": -3.0,
    "digit_share": -3.0,
    "punctuation_share": -3.0,
    "letterless_word_share": -4.0,
    "stutter_share": -4.0,
    "repeated_word_share": -1.0,
    "ends_sentence": 0.5,
    "repeats_earlier_line": -4.0,
    "is_first": 0.0,
    "is_last": 0.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array([*PRIOR_WEIGHTS.values()]), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_SYMBOL, _CAPITAL, _DIGIT, _PUNCTUATION, _LETTER, _SENTENCE_END = (
    1 << bit for bit in range(6)
)
_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


class _LineFeatures(NamedTuple):
    """Line numbers, counts and features for the lines that contain at least one word."""

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit the CRF using document-level ``labels`` (doc_id, quality 0 or 1).

    Lines of good documents are labelled as content, except for duplicates of an earlier line. Lines
    of bad documents are labelled as boilerplate. Up to ``max_examples`` documents are sampled by
    hash, and from those up to ``max_examples`` sequences of ``TRAINING_LINES`` lines. Label rows
    with nulls are dropped, and ids with conflicting labels count as bad. Returns ``PRIOR_MODEL`` if
    there are no examples.

    Training on whole documents would teach the model that labels never change between lines. To
    get sequences with both labels, lines are split into runs of ``SPLICED_LINES`` and shuffled.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", sanitize_utf8().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sequences = map_batches(
        texts.select("text", "good", xxhash64("doc_id", "text").alias("draw")),
        _training_stretches,
        "draw long, features array<double>, content array<boolean>",
    )
    sample = sequences.orderBy("draw").limit(max_examples).toArrow()
    is_content = pc.list_flatten(sample["content"])
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    permutation = np.argsort(
        mix64(np.arange(len(is_content)) // SPLICED_LINES), kind="stable"
    )
    offsets = np.append(np.arange(0, len(is_content), TRAINING_LINES), len(is_content))
    return fit(
        features[permutation],
        np.asarray(is_content)[permutation],
        offsets,
        PRIOR_MODEL,
        penalty,
    )


def label_lines(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Label the lines of each ``text`` and flag documents that pass the filter as ``kept``.

    ``boilerplate_lines`` lists zero-based line numbers. ``content_share`` is the fraction of word
    characters in the remaining lines, and must be at least ``min_content_share`` to pass.
    Regardless of that fraction, a document is ``base_failed`` and not kept if it has fewer than
    ``MIN_WORDS`` words, or if more than ``MAX_REPEAT_PERCENT`` percent of its words fall in a
    repeated five-word window. The counts used by these rules are also added as columns.

    Null or empty texts get zero counts and are not kept. Long texts are not truncated. Rows are
    labelled independently, so duplicates get identical results. Other columns pass through, nulls
    included, unless they share a name with an output column. Empty input produces empty output.
    """

    def label_batch(texts: pa.Array) -> Columns:
        lines = _extract_line_features(texts)
        is_content = viterbi(model, lines.features, lines.offsets)
        totals = {
            name: segment_sums(counts, lines.offsets)
            for name, counts in lines.counts.items()
        }
        content_chars = segment_sums(
            lines.counts["word_chars"] * is_content, lines.offsets
        )
        content_share = content_chars / np.maximum(totals["word_chars"], 1)
        is_repetitive = (
            100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * totals["n_words"]
        )
        base_failed = (totals["n_words"] < MIN_WORDS) | is_repetitive
        return totals | {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                lengths_to_offsets(~is_content)[lines.offsets],
                lines.numbers[~is_content],
            ),
        }

    return with_arrow_columns(docs, label_batch, _OUTPUT_SCHEMA, sanitize_utf8())


def _training_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        lines = _extract_line_features(docs["text"])
        doc_indices = segment_ids(lines.offsets)
        is_content = (
            np.asarray(docs["good"])[doc_indices] & ~lines.counts["n_dup_lines"]
        )
        positions = np.arange(len(doc_indices)) - lines.offsets[doc_indices]
        starts = np.flatnonzero(positions % TRAINING_LINES == 0)
        offsets = np.append(starts, len(doc_indices))
        features = lines.features.ravel()
        yield {
            "draw": mix64(
                docs["draw"].to_numpy()[doc_indices[starts]] + positions[starts]
            ).view(np.int64),
            "features": pa.ListArray.from_arrays(
                offsets * len(PRIOR_WEIGHTS), features
            ),
            "content": pa.ListArray.from_arrays(offsets, is_content),
        }


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    all_lines, line_offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    words = split_words(all_lines)
    nonblank_indices = np.flatnonzero(np.diff(words.offsets))
    words = words._replace(
        offsets=np.append(words.offsets[nonblank_indices], len(words.numbers))
    )
    offsets = np.searchsorted(nonblank_indices, line_offsets)
    doc_indices = segment_ids(offsets)

    line_codes = pc.dictionary_encode(all_lines).indices.to_numpy()[nonblank_indices]
    is_duplicate = np.ones(len(nonblank_indices), bool)
    is_duplicate[
        np.unique(doc_indices * len(all_lines) + line_codes, return_index=True)[1]
    ] = False
    repeats_prev_word = ~changes(words.numbers)
    repeats_prev_word[words.offsets[:-1]] = False

    code_points, char_offsets = to_code_points(words.vocabulary)
    char_classes = map_characters(code_points, _character_class)

    def count_per_word(char_class: int) -> np.ndarray:
        return segment_sums(char_classes & char_class > 0, char_offsets)

    n_words = np.diff(words.offsets)
    n_chars = words.totals(np.diff(char_offsets))
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": words.totals(count_per_word(_SYMBOL)),
        "n_dup_lines": is_duplicate,
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, doc_indices), words.offsets
        ),
    }
    last_char_indices = char_offsets[words.numbers[words.offsets[1:] - 1] + 1] - 1
    lexical_features = {
        "length": 1,
        "word_length": np.minimum(n_chars / n_words, 20) / 10,
        "symbol_share": counts["n_symbols"] / n_chars,
        "capital_share": words.totals(count_per_word(_CAPITAL)) / n_chars,
        "digit_share": words.totals(count_per_word(_DIGIT)) / n_chars,
        "punctuation_share": words.totals(count_per_word(_PUNCTUATION)) / n_chars,
        "letterless_word_share": words.totals(count_per_word(_LETTER) == 0) / n_words,
        "stutter_share": segment_sums(repeats_prev_word, words.offsets) / n_words,
        "repeated_word_share": counts["n_repeat_words"] / n_words,
    }
    # Longer lines carry more evidence, so weight their own features more relative to their neighbours.
    length_weight = np.sqrt(np.minimum(n_words, 200) / 10)
    features = {
        name: value * length_weight for name, value in lexical_features.items()
    } | {
        "bias": np.ones(len(nonblank_indices)),
        "ends_sentence": char_classes[last_char_indices] & _SENTENCE_END > 0,
        "repeats_earlier_line": is_duplicate,
        "is_first": changes(doc_indices),
        "is_last": np.roll(changes(doc_indices), -1),
    }
    matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
    return _LineFeatures(
        offsets, nonblank_indices - line_offsets[doc_indices], counts, matrix
    )


def _in_repeated_window(
    words: EncodedWords, line_doc_indices: np.ndarray
) -> np.ndarray:
    """Flag words in any window that occurs more than once in its document. Windows can span lines."""
    doc_indices = np.repeat(line_doc_indices, np.diff(words.offsets))
    hashes = window_hashes(doc_indices << 32 | words.numbers, REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    window_ids, _ = factorize(hashes[starts])
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(doc_indices), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _character_class(character: str) -> int:
    return (
        _SYMBOL * (character in SYMBOLS)
        | _CAPITAL * character.isupper()
        | _DIGIT * character.isdigit()
        | _PUNCTUATION * (unicodedata.category(character)[0] in "PS")
        | _LETTER * character.isalpha()
        | _SENTENCE_END * (character in SENTENCE_ENDS)
    )
