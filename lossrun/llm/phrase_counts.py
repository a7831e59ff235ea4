"""Exact counts of frequent phrases by dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards, which are scanned round-robin, one per *pass*. Words are counted
from the first pass. A longer phrase becomes a candidate in the pass after both its subphrases reach
the threshold, so all lengths are counted concurrently. Once a phrase has been counted over every
shard (one *cycle*), its count is final, and it is pruned unless it is frequent.

Candidates are never enumerated. Instead, tasks receive a bounded-size *schedule* that maps a phrase
hash to the first pass in which its extensions may be counted. Each cell is written once, so each
phrase is counted for exactly one cycle. Hash collisions only cause unnecessary counting.
The counts themselves are keyed by phrase text, in buckets that Spark shuffles and materializes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    url_decode,
    url_encode,
)

from lossrun.llm.arrays import (
    to_binary_array,
    changes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
)
from lossrun.llm.batches import (
    Columns,
    map_batches,
    slice_by_bytes,
    store,
    sanitize_utf8,
)
from lossrun.sources.scratch import discard_materialized, materialize
from lossrun.sources.sizing import estimated_bytes

# Phrases never cross a segment delimiter. Word separators only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"
UNKNOWN_LANGUAGE = "und"

_NEVER = 255
_SCAN_BYTES = 4 << 20
_BITMAP_BITS = 32_768

# Bytes of compressed input per bucket and per schedule cell.
_INPUT_BYTES_PER_BUCKET = 1 << 20
_INPUT_BYTES_PER_CELL = 8
_BUCKETS_PER_TASK = 6

_BLOCK_SCHEMA = "bucket long, lines binary, counts binary, starts binary"


def count_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 3,
    max_schedule_bytes: int = 1 << 27,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Returns columns lang, phrase and count. Words are ASCII-lowercased and joined by a single space,
    and overlapping occurrences are all counted. The empty phrase holds the total word count.
    Neither ``shards`` nor ``max_schedule_bytes`` affects the result.

    Null text is treated as empty, and a null language as ``und``. Long texts are not truncated,
    duplicate rows are counted again, and other columns are ignored. Empty input gives empty output.
    """
    if (
        min(min_count, max_words, shards, max_schedule_bytes) < 1
        or shards * max_words >= _NEVER
    ):
        raise ValueError(
            f"All settings must be positive, and shards * max_words below {_NEVER}"
        )
    language = coalesce(sanitize_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    sharded_docs = docs.where(isnotnull("text")).select(
        concat(sanitize_utf8(), lit(".")).alias("text"),
        concat(url_encode(language), lit("\n")).alias("tag"),
        (monotonically_increasing_id() % shards).alias("shard"),
    )
    corpus = materialize(sharded_docs, ["shard"], "zstd")
    corpus_bytes = estimated_bytes(corpus)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        math.ceil(corpus_bytes / _INPUT_BYTES_PER_BUCKET),
        parallelism * _BUCKETS_PER_TASK,
    )
    schedule = np.full(
        min(corpus_bytes // _INPUT_BYTES_PER_CELL + 1, max_schedule_bytes),
        _NEVER,
        np.uint8,
    )

    pass_index, last_start_pass, previous_counts = 0, 0, []
    while pass_index < last_start_pass + shards:
        cycle = _PassConfig(pass_index, shards, min_count, max_words, len(schedule))
        shard_counts = _scan(
            corpus.where(col("shard") == pass_index % shards), cycle, schedule, buckets
        )
        blocks = reduce(
            DataFrame.union, [df.drop("cells") for df in previous_counts], shard_counts
        )
        merged_counts = store(
            _merge_count_blocks(blocks, cycle, buckets), compression="zstd"
        )
        discard_materialized(*previous_counts)
        pass_index, previous_counts = pass_index + 1, [merged_counts]
        if _activate_schedule_cells(schedule, merged_counts, pass_index):
            last_start_pass = pass_index
    frequent_phrases = store(_to_phrase_rows(merged_counts))
    discard_materialized(corpus, merged_counts)
    return frequent_phrases


class _PassConfig(NamedTuple):
    """Settings sent to tasks for one pass. ``stop`` is the pass index."""

    stop: int
    shards: int
    min_count: int
    max_words: int
    cells: int

    def is_counted(self, starts: np.ndarray, later: int = 0) -> np.ndarray:
        """Return whether phrases with these start passes are active ``later`` passes from now."""
        return (starts <= self.stop + later) & (
            starts > self.stop + later - self.shards
        )


class _Words(NamedTuple):
    """The dictionary-encoded words of a batch slice.

    ``spellings`` holds each distinct word with a trailing space, followed by the language tags.
    """

    spellings: pa.Array
    numbers: np.ndarray
    tags: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tags: pa.Array) -> "_Words":
        """Split texts into words. Each text must end with a segment delimiter."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        separators = SEGMENT_DELIMITERS + WORD_SEPARATORS
        normalized = np.frombuffer(
            bytes(data).translate(bytes.maketrans(separators, b" " * len(separators))),
            "u1",
        )
        in_word = normalized != ord(" ")
        word_starts, word_ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        words = to_binary_array(
            normalized[in_word | np.roll(in_word, 1)],
            lengths_to_offsets(word_ends - word_starts + 1),
        )
        words, tags = map(pc.dictionary_encode, (words, tags.cast(pa.large_binary())))
        words_per_text = np.diff(np.searchsorted(word_starts, offsets))
        segment_ends = np.flatnonzero(
            np.isin(np.arange(256), list(SEGMENT_DELIMITERS))[data]
        )
        return cls(
            pa.concat_arrays([words.dictionary, tags.dictionary]),
            words.indices.to_numpy(),
            np.repeat(tags.indices.to_numpy() + len(words.dictionary), words_per_text),
            np.searchsorted(segment_ends, word_starts),
        )

    def phrase_hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the hash of the phrase starting at each word, for each length from 0."""
        vocab = self.spellings.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
        hashes = vocab_hashes[self.tags]
        word_hashes = vocab_hashes[self.numbers]
        yield hashes
        for last_word_hashes in (word_hashes[shift:] for shift in range(max_words)):
            hashes = mix64(hashes[: len(last_word_hashes)] + last_word_hashes)
            yield hashes


class _Tally(NamedTuple):
    """Phrases serialized as lines of words plus a language tag, with counts and start passes."""

    lines: pa.Array
    counts: np.ndarray
    starts: np.ndarray

    @classmethod
    def unpack(cls, blocks: pa.RecordBatch) -> "_Tally":
        lines, counts, starts = (flatten_bytes(blocks[name])[0] for name in cls._fields)
        line_ends = np.flatnonzero(lines == ord("\n")) + 1
        return cls(
            to_binary_array(lines, np.append(0, line_ends)),
            counts.view(np.int64),
            starts,
        )

    def pack(self, bounds: np.ndarray) -> dict[str, pa.Array]:
        """Serialize the phrases between consecutive bounds into blocks, each shuffled as one row."""
        lines, offsets = flatten_bytes(self.lines)
        return {
            "lines": to_binary_array(lines, offsets[bounds]),
            "counts": to_binary_array(self.counts, bounds),
            "starts": to_binary_array(self.starts, bounds),
        }

    def where(self, mask: np.ndarray) -> "_Tally":
        return _Tally(self.lines.filter(mask), self.counts[mask], self.starts[mask])

    def plus(self, other: "_Tally") -> "_Tally":
        """Merge two tallies, summing the counts of duplicate phrases."""
        encoded = pc.dictionary_encode(pa.concat_arrays([self.lines, other.lines]))
        phrase_ids = encoded.indices.to_numpy()
        num_phrases = len(encoded.dictionary)
        counts = np.zeros(num_phrases, np.int64)
        starts = np.empty(num_phrases, np.uint8)
        np.add.at(counts, phrase_ids, np.append(self.counts, other.counts))
        starts[phrase_ids] = np.append(self.starts, other.starts)
        return _Tally(encoded.dictionary, counts, starts)

    def phrases_and_tags(self) -> list[pa.Array]:
        pattern = "^(?P<phrase>.*?) ?(?P<tag>[^ ]*)$"
        return pc.extract_regex(self.lines.cast(pa.string()), pattern).flatten()


def _scan(
    shard: DataFrame, cycle: _PassConfig, schedule: np.ndarray, buckets: int
) -> DataFrame:
    """Count the active phrases in a shard, returning blocks of partial counts per batch slice."""
    compressed_schedule = pa.compress(schedule, "zstd", asbytes=True)

    def count_active_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_schedule = np.frombuffer(
            pa.decompress(compressed_schedule, cycle.cells, "zstd"), np.uint8
        )
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SCAN_BYTES):
                words = _Words.of(batch["text"][chunk], batch["tag"][chunk])
                starts = np.zeros(len(words.numbers), np.uint8)
                for length, hashes in enumerate(words.phrase_hashes(cycle.max_words)):
                    if len(positions := np.flatnonzero(cycle.is_counted(starts))):
                        yield _build_count_blocks(
                            words, length, positions, hashes, starts, buckets
                        )
                    if 0 < length < cycle.max_words:
                        extension_starts = local_schedule[hashes % cycle.cells]
                        starts = np.maximum(extension_starts[:-1], extension_starts[1:])
                        starts[words.pieces[length:] != words.pieces[:-length]] = _NEVER

    return map_batches(shard.select("text", "tag"), count_active_phrases, _BLOCK_SCHEMA)


def _build_count_blocks(
    words: _Words,
    length: int,
    places: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    buckets: int,
) -> Columns:
    """Count the phrases at word positions ``places`` and pack them into one block per bucket.

    Hashes only sort and bucket phrases. Equality is checked on the words, so collisions are safe.
    """
    places = places[np.argsort(hashes[places])]
    key_columns = [
        *(words.numbers[places + shift] for shift in range(length)),
        words.tags[places],
    ]
    group_starts = np.flatnonzero(reduce(np.logical_or, map(changes, key_columns)))
    tokens = words.spellings.take(
        np.column_stack([ids[group_starts] for ids in key_columns]).ravel()
    )
    lines, offsets = flatten_bytes(tokens)
    counts, places = np.diff(group_starts, append=len(places)), places[group_starts]
    tally = _Tally(
        to_binary_array(lines, offsets[:: length + 1]), counts, starts[places]
    )
    bucket_ids = ((hashes[places] >> 32) * buckets >> 32).astype(np.int64)
    bounds = np.flatnonzero(changes(bucket_ids))
    return {
        "bucket": bucket_ids[bounds],
        **tally.pack(np.append(bounds, len(bucket_ids))),
    }


def _merge_count_blocks(
    blocks: DataFrame, cycle: _PassConfig, buckets: int
) -> DataFrame:
    """Merge counts into one block per bucket, with the schedule ``cells`` of its frequent phrases."""

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_slices = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*np.flatnonzero(changes(batch[0].to_numpy())), len(batch)]
            )
        )
        empty_tally = _Tally(
            pa.array([], pa.large_binary()), np.empty(0, "i8"), np.empty(0, "u1")
        )
        for bucket, group in groupby(
            bucket_slices, lambda batch: batch["bucket"][0].as_py()
        ):
            tally = reduce(_Tally.plus, map(_Tally.unpack, group), empty_tally)
            is_frequent = tally.counts >= cycle.min_count
            cells = _get_schedule_cells(
                tally.where(is_frequent & cycle.is_counted(tally.starts)), cycle
            )
            retained = tally.where(
                is_frequent | cycle.is_counted(tally.starts, later=1)
            )
            yield {
                "bucket": [bucket],
                "cells": [cells],
                **retained.pack(lengths_to_offsets([len(retained.lines)])),
            }

    num_partitions = math.ceil(buckets / _BUCKETS_PER_TASK)
    sorted_blocks = blocks.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return map_batches(
        sorted_blocks, merge_buckets, f"{_BLOCK_SCHEMA}, cells array<long>"
    )


def _get_schedule_cells(frequent_tally: _Tally, cycle: _PassConfig) -> np.ndarray:
    """Return the schedule indices of the phrases that are short enough to be extended."""
    phrases, tags = frequent_tally.phrases_and_tags()
    words = _Words.of(pc.binary_join_element_wise(phrases, "", "."), tags)
    phrase_offsets = np.flatnonzero(changes(words.pieces))
    lengths = np.diff(phrase_offsets, append=len(words.pieces))
    hashes_by_length = enumerate(words.phrase_hashes(cycle.max_words - 1))
    hashes = np.concatenate(
        [
            hashes[phrase_offsets[lengths == length]]
            for length, hashes in hashes_by_length
        ]
    )
    return (hashes % cycle.cells).astype(np.int64)


def _activate_schedule_cells(
    schedule: np.ndarray, merged_counts: DataFrame, pass_index: int
) -> bool:
    """Schedule extensions of newly frequent phrases for ``pass_index``; return whether any exist.

    Only bitmaps are collected to the driver, with one bit per schedule cell.
    """
    cell = col("cell")
    bitmaps = (
        merged_counts.select(explode("cells").alias("cell"))
        .groupBy(cell - cell % _BITMAP_BITS)
        .agg(bitmap_construct_agg(cell % _BITMAP_BITS))
    )
    for offset, bitmap in bitmaps.collect():
        cells = offset + np.flatnonzero(
            np.unpackbits(bytearray(bitmap), bitorder="little")
        )
        schedule[cells] = np.minimum(schedule[cells], pass_index)
    return pass_index in schedule


def _to_phrase_rows(merged_counts: DataFrame) -> DataFrame:
    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tally in map(_Tally.unpack, batches):
            phrases, tags = tally.phrases_and_tags()
            yield {
                "lang": pc.ascii_rtrim(tags, "\n"),
                "phrase": phrases,
                "count": tally.counts,
            }

    schema = "lang string, phrase string, count long"
    phrase_counts = map_batches(merged_counts.drop("cells"), unpack_blocks, schema)
    return phrase_counts.withColumn("lang", url_decode("lang"))
