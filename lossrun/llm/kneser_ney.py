"""Per-language interpolated Kneser-Ney character models, trained on a full corpus.

Spark counts the n-grams and derives continuation counts and discounts. Each model is sent to tasks
as two sorted arrays of hashes with their weights, queried by binary search. Models are never
pruned: if they exceed the per-task size limit, tasks receive only the most frequent contexts, and
the few n-grams that need other contexts are scored by joining with the materialized weights. Both
paths give the same result.

Text is normalized to lowercase letters and combining marks; any run of other characters collapses
to a single space.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    log2,
    struct,
    substring,
    transform,
    when,
)

from lossrun.llm.arrays import (
    to_code_points,
    factorize,
    map_characters,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from lossrun.llm.batches import (
    Columns,
    with_arrow_columns,
    map_batches,
    slice_by_bytes,
    store,
    sanitize_utf8,
)
from lossrun.llm.rare_grams import NUM_CODE_POINTS, add_rare_ngram_bits
from lossrun.llm.words import window_hashes
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small

_SPACE = ord(" ")
_NGRAMS_PER_TASK = 1 << 19
_SLICE_BYTES = 1 << 19
_BINS_PER_DOUBLING = 32

# Counts over all texts (n) and excluding held-out texts (n_fit).
_COUNT_COLUMNS = ("n", "n_fit")
_SCORE_SCHEMA = "struct<length: long, bits: array<double>, rare: array<struct<gram: string, n: long>>>"


class HashArray(NamedTuple):
    """Lookup table of weights keyed by hash, sorted for binary search."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, strings: pa.ChunkedArray, weights: np.ndarray) -> "HashArray":
        """Build a lookup table with one weight per distinct string."""
        code_points, offsets = to_code_points(strings.combine_chunks())
        lengths = np.diff(offsets)
        hashes = np.empty(len(strings), np.uint64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            hashes[rows] = _hash_rows(
                code_points[offsets[rows, None] + np.arange(length)]
            )
        hashes, indices = np.unique(hashes, return_index=True)
        return cls(hashes, weights[indices])

    def find(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the weight of each hash, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.weights[indices], default)


class NgramModel(NamedTuple):
    """Character n-gram model for one language with ``alphabet`` distinct characters.

    P(gram) = direct[gram] + backoff[context] * P(gram[1:])
    """

    name: str
    alphabet: int
    direct: HashArray
    backoff: HashArray


class CharacterModels(NamedTuple):
    """Per-language models sorted by name, and their maximum n-gram length.

    If only some contexts fit in memory, ``held`` identifies those contexts and ``stored`` is the
    full weights table: (lang, gram, context, direct, backoff).
    """

    languages: Sequence[NgramModel]
    order: int
    held: HashArray | None
    stored: DataFrame | None


def fit_models(
    texts: DataFrame, order: int, max_grams: int
) -> tuple[CharacterModels, CharacterModels]:
    """Fit two model sets from (lang, text, withheld): on all texts, and excluding held-out texts.

    At most ``max_grams`` n-grams are sent to tasks. Each context is sent in full or not at all.
    """
    if order < 2 or max_grams < 0:
        raise ValueError("order must be at least 2, and max_grams at least 0")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _count_ngrams(batches, order)

    partial_counts = map_batches(
        texts, count_partition, "lang string, gram string, n long, n_fit long"
    )
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    ngrams = _with_lower_order_ngrams(
        store(partial_counts.groupBy("lang", "gram").agg(*totals)), order
    )
    level_stats = materialize(_compute_level_stats(ngrams))
    stats_rows = sorted(level_stats.collect())
    weights = _compute_ngram_weights(ngrams, level_stats)

    stored = (
        store(weights) if sum(row.n_grams for row in stats_rows) > max_grams else None
    )
    local_weights = (
        (weights if stored is None else _select_top_contexts(stored, max_grams))
        .drop("use")
        .toArrow()
    )
    local_contexts = (
        None
        if stored is None
        else HashArray.of(local_weights["context"], np.ones(len(local_weights)))
    )

    def build_models(count_col: str) -> CharacterModels:
        sizes = {
            row.lang: row[f"{count_col}_grams"] for row in stats_rows if row.level == 1
        }
        languages = [
            _build_ngram_model(local_weights, count_col, lang, size)
            for lang, size in sizes.items()
            if size
        ]
        all_weights = (
            stored
            and stored.select("lang", "gram", "context", f"{count_col}.*").dropna()
        )
        return CharacterModels(languages, order, local_contexts, all_weights)

    return build_models("n"), build_models("n_fit")


def with_cross_entropies(
    docs: DataFrame, models: CharacterModels, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cross-entropy of ``text`` per language in bits per character.

    The column is null for texts with no letters.
    """
    languages, order, local_contexts, stored = models

    def score_batch(texts: pa.Array) -> Columns:
        return {output_col: _score_texts(texts, languages, order, local_contexts)}

    scored = with_arrow_columns(
        docs,
        score_batch,
        f"{output_col} {_SCORE_SCHEMA}",
        sanitize_utf8(),
        slice_bytes=_SLICE_BYTES,
    )
    if stored is not None and languages:
        scored = add_rare_ngram_bits(
            scored, output_col, stored, [model.name for model in languages], order
        )
    length = col(output_col)["length"]
    bits = col(output_col)["bits"]
    return scored.withColumn(
        output_col, when(length > 0, transform(bits, lambda b: b / length))
    )


def _with_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams and a ``level`` column with each n-gram's length.

    Lower orders use continuation counts: the number of distinct preceding characters.
    """
    suffixes = array(*[substring("gram", start, order) for start in range(1, order)])
    by_suffix = counts.withColumn("gram", explode(suffixes)).groupBy("lang", "gram")
    continuation_counts = (
        by_suffix.agg(*[F.max(name).alias(name) for name in _COUNT_COLUMNS])
        .groupBy("lang", substring("gram", 2, order).alias("gram"))
        .agg(*[count_if(col(name) > 0).alias(name) for name in _COUNT_COLUMNS])
    )
    return counts.unionByName(materialize(continuation_counts)).withColumn(
        "level", F.length("gram")
    )


def _compute_level_stats(ngrams: DataFrame) -> DataFrame:
    """Aggregate by language and level: the total, and each count column's discount and distinct n-grams."""
    aggregations = [F.sum("n").alias("total")]
    for name in _COUNT_COLUMNS:
        n1, n2 = (count_if(col(name) == frequency) + 1 for frequency in (1, 2))
        aggregations.append((n1 / (n1 + 2 * n2)).alias(f"{name}_discount"))
        aggregations.append(count_if(col(name) > 0).alias(f"{name}_grams"))
    return ngrams.groupBy("lang", "level").agg(*aggregations)


def _compute_ngram_weights(ngrams: DataFrame, level_stats: DataFrame) -> DataFrame:
    """Compute each n-gram's direct and backoff weights for both count columns.

    ``use`` is the relative frequency of the n-gram's context, summed over languages. Window
    partitions are bounded: even a frequent context has at most one row per character and language.
    """
    context_window = W.partitionBy("context", "lang")

    def weight_struct(count_col: str) -> Column:
        count = col(count_col)
        discount = col(f"{count_col}_discount")
        total = F.sum(count).over(context_window)
        num_distinct = count_if(count > 0).over(context_window)
        direct = (count - discount) / total
        backoff = discount * num_distinct / total
        weights = struct(direct.alias("direct"), backoff.alias("backoff"))
        return when(count > 0, weights).alias(count_col)

    return (
        ngrams.join(broadcast_if_small(level_stats), ["lang", "level"])
        .withColumn("context", substring("gram", 1, col("level") - 1))
        .withColumn(
            "use", F.sum(col("n") / col("total")).over(W.partitionBy("context"))
        )
        .select("lang", "gram", "context", "use", *map(weight_struct, _COUNT_COLUMNS))
    )


def _select_top_contexts(weights: DataFrame, max_grams: int) -> DataFrame:
    """Keep the most frequent contexts that fit in ``max_grams`` rows, using a log-scale histogram."""
    usage_bin = floor(log2("use") * _BINS_PER_DOUBLING)
    for bin_id, num_ngrams in sorted(
        weights.groupBy(usage_bin).count().collect(), reverse=True
    ):
        max_grams -= num_ngrams
        if max_grams < 0:
            return weights.where(usage_bin > bin_id)
    return weights


def _build_ngram_model(
    weights: pa.Table, count_col: str, lang: str, alphabet_size: int
) -> NgramModel:
    lang_weights = weights.filter(
        (pc.field("lang") == lang) & pc.field(count_col).is_valid()
    ).flatten()
    direct = HashArray.of(
        lang_weights["gram"], lang_weights[f"{count_col}.direct"].to_numpy()
    )
    backoff = HashArray.of(
        lang_weights["context"], lang_weights[f"{count_col}.backoff"].to_numpy()
    )
    return NgramModel(lang, alphabet_size, direct, backoff)


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    """Count a partition's n-grams by language, with and without the held-out texts."""
    buffer: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[Columns]:
        while buffer:
            lang, (ngrams, counts) = buffer.popitem()
            yield {
                "lang": pa.repeat(lang, len(ngrams)),
                "gram": _ngrams_to_strings(ngrams),
                "n": counts[0].astype(np.int64),
                "n_fit": counts[1].astype(np.int64),
            }

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            docs = batch.filter(pc.equal(batch["lang"], lang))
            partial_counts = [buffer[lang]] if lang in buffer else []
            for chunk in slice_by_bytes(docs["text"], _SLICE_BYTES):
                ngrams, ngram_ids, offsets = _distinct_ngrams(
                    docs["text"][chunk], order
                )
                is_train = np.repeat(
                    ~np.asarray(docs["withheld"][chunk]), np.diff(offsets)
                )
                partial_counts.append(
                    (ngrams, [np.bincount(ngram_ids), np.bincount(ngram_ids, is_train)])
                )
            ngrams = np.concatenate([ngrams for ngrams, _ in partial_counts])
            counts = np.concatenate([counts for _, counts in partial_counts], axis=1)
            ngram_ids, indices = factorize(_hash_rows(ngrams))
            buffer[lang] = ngrams[indices], np.array(
                [np.bincount(ngram_ids, row) for row in counts]
            )
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _NGRAMS_PER_TASK:
            yield from flush()
    yield from flush()


def _score_texts(
    texts: pa.Array,
    languages: Sequence[NgramModel],
    order: int,
    local_contexts: HashArray | None,
) -> pa.Array:
    """Return each text's length, total bits per language, and the rare n-grams left unscored."""
    ngrams, ngram_ids, offsets = _distinct_ngrams(texts, order)
    levels = [
        [
            np.unique(_hash_rows(chars), return_inverse=True)
            for chars in (suffix, suffix[:, :-1])
        ]
        for suffix in (ngrams[:, -length:] for length in range(1, order + 1))
    ]
    is_rare = np.zeros(len(ngrams), bool)
    if local_contexts is not None:
        for _, (contexts, context_indices) in levels:
            is_rare |= local_contexts.find(contexts, 0.0)[context_indices] == 0
    bits = np.empty((len(texts), len(languages)))
    for lang_index, model in enumerate(languages):
        probs = np.full(len(ngrams), 1 / NUM_CODE_POINTS)
        for (hashes, hash_indices), (contexts, context_indices) in levels:
            probs *= model.backoff.find(contexts, 1.0)[context_indices]
            probs += model.direct.find(hashes, 0.0)[hash_indices]
        bits[:, lang_index] = segment_sums(
            np.where(is_rare, 0, -np.log2(probs)).take(ngram_ids), offsets
        )
    fields = {
        "length": np.diff(offsets),
        "bits": pa.ListArray.from_arrays(
            np.arange(len(offsets)) * len(languages), bits.ravel()
        ),
        "rare": _count_ngrams_per_text(
            ngrams, ngram_ids, offsets, np.flatnonzero(is_rare.take(ngram_ids))
        ),
    }
    return pa.StructArray.from_arrays([*fields.values()], [*fields])


def _count_ngrams_per_text(
    ngrams: np.ndarray,
    ngram_ids: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
) -> pa.Array:
    """Return each text's distinct n-grams at ``positions``, with their counts."""
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    keys, counts = np.unique(text_ids << 32 | ngram_ids[positions], return_counts=True)
    entries = [_ngrams_to_strings(ngrams[keys & 0xFFFFFFFF]), counts]
    entry_offsets = np.searchsorted(keys >> 32, np.arange(len(offsets)))
    return pa.ListArray.from_arrays(
        entry_offsets, pa.StructArray.from_arrays(entries, ["gram", "n"])
    )


def _ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    strings = np.ascontiguousarray(ngrams, "<i4").view(f"<U{ngrams.shape[1]}").ravel()
    return pa.array(strings.tolist(), pa.string())


def _distinct_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, ...]:
    """Dictionary-encode the n-grams of ``texts`` as (distinct n-grams, ids, per-text offsets).

    Texts are left-padded with spaces, giving one n-gram per normalized character. Texts with no
    letters have no n-grams.
    """
    code_points, offsets = to_code_points(texts)
    normalized = map_characters(code_points, _normalize_character)
    has_letter = segment_sums(normalized > _SPACE, offsets) > 0
    is_space = normalized == _SPACE
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    after_space = np.roll(is_space, 1)
    after_space[text_starts] = True
    keep_mask = ~(is_space & after_space) & np.repeat(has_letter, np.diff(offsets))
    lengths = segment_sums(keep_mask, offsets)
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(
        np.abs(normalized[keep_mask]), np.repeat(offsets[:-1], order - 1), _SPACE
    )
    starts = concat_ranges(offsets[:-1] + np.arange(len(texts)) * (order - 1), lengths)
    ngram_ids, indices = factorize(window_hashes(padded, order).take(starts))
    return padded[starts[indices, None] + np.arange(order)], ngram_ids, offsets


def _normalize_character(character: str) -> int:
    """Return the code point, lowercased for letters, negated for combining marks, else a space."""
    if character.isalpha():
        return ord(character.lower()[0])
    return -ord(character) if unicodedata.category(character)[0] == "M" else _SPACE


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.full(len(code_points), 1 << 32, np.uint64)
    for column in code_points.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes
