"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle for each refinement pass. Instead, suffixes
are first partitioned so that identical windows of ``min_bytes`` always go to the same task:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter, fixed-length substrings.
   Consecutive windows with the same anchor form a *run*. A run with a unique anchor can't repeat.
2. Identical runs are counted and deduplicated, and the bytes of one are extracted as a *segment*.
3. Each task splits its anchors' segments into shards, computes their BWTs and merges them. An
   interval with a common prefix of ``min_bytes`` is a repeat if it has two or more occurrences,
   counting duplicate runs.
4. A skewed anchor with too many distinct segments for one task is repartitioned by whole windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    octet_length,
    struct,
    substring,
)

from lossrun.llm.arrays import (
    to_binary_array,
    changes,
    factorize,
    flatten_bytes,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from lossrun.llm.batches import (
    Columns,
    with_arrow_columns,
    map_batches,
    slice_by_bytes,
    store,
    unique_column_name,
    sanitize_utf8,
    rebatch_by_key,
)
from lossrun.llm.bwt import END_SYMBOL, merge_transforms, transform
from lossrun.operators.frames import union_all
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small

SEGMENTS_PER_ANCHOR = 1024
_SCAN_BYTES = 1 << 16
_SHARD_BYTES = 30_000
_MERGE_BYTES = 1 << 18

# A text is keyed by document id, a content hash that disambiguates duplicate ids, and byte offset.
_TEXT_KEY = ("id", "tag", "origin")
_RUN_KEY = ("anchor", "fingerprint")
_RUN_SCHEMA = (
    "id long, tag int, origin int, start int, length int, anchor long, fingerprint long,"
    " copied boolean, shared boolean, salt int"
)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Adds
    ``spans``, the maximal removed byte ranges, and ``remaining``, the retained bytes. With
    ``whole_characters``, spans are widened to character boundaries so the result is valid UTF-8.

    Null, empty and short texts have no spans, and ``remaining`` is null for null text. Long texts
    are not truncated. Duplicate rows count as repeats, so their text is removed too; ``doc_id`` may
    be null or non-unique. Other columns pass through unless they share a name with an added column.
    Empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    text_bytes = sanitize_utf8().cast("binary")
    row_id = coalesce(col("doc_id").cast("long"), lit(-1))
    text_hash = F.hash("text")
    texts = docs.where(octet_length(text_bytes) >= min_bytes).select(
        row_id.alias("id"),
        text_hash.alias("tag"),
        lit(0).alias("origin"),
        text_bytes.alias("data"),
        lit(False).alias("copied"),
    )
    repeated_ranges = _find_repeated_ranges(
        texts, min_bytes, max(min_bytes // 3, 1), segments_per_anchor
    )
    match_col = unique_column_name(docs, "found")
    ranges_by_row = store(repeated_ranges).select(struct("*").alias(match_col))
    join_condition = (col(match_col)["id"] == row_id) & (
        col(match_col)["tag"] == text_hash
    )

    def remove_spans(texts: pa.Array, range_lists: pa.Array) -> Columns:
        return _remove_covered_ranges(texts, range_lists, whole_characters)

    joined = docs.join(ranges_by_row.hint("shuffle_hash"), join_condition, "left")
    schema = f"spans {_SPANS_TYPE}, remaining binary"
    return with_arrow_columns(
        joined, remove_spans, schema, text_bytes, col(match_col)["ranges"]
    ).drop(match_col)


def removed_bytes() -> Column:
    """Return the total length of ``spans`` in bytes."""
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def _find_repeated_ranges(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, max_segments: int
) -> DataFrame:
    """Return the key of each text with repeated windows and the byte ``ranges`` they cover."""
    runs = store(_find_shared_runs(texts, window_bytes, anchor_bytes))
    segments = store(_extract_segments(texts, runs))
    range_dfs = []
    # When anchors span whole windows, each anchor has one segment, so the recursion ends there.
    if anchor_bytes < window_bytes:
        skewed_anchors = materialize(
            segments.groupBy("anchor").count().where(col("count") > max_segments)
        )
        if not skewed_anchors.isEmpty():
            skewed_anchors = broadcast_if_small(skewed_anchors)
            skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
            skewed_ranges = _find_repeated_ranges(
                skewed_segments.select(*texts.columns),
                window_bytes,
                window_bytes,
                max_segments,
            )
            range_dfs.append(
                skewed_ranges.join(skewed_segments, list(_TEXT_KEY)).select(
                    *_RUN_KEY, "ranges"
                )
            )
            segments = segments.join(skewed_anchors, "anchor", "left_anti")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sliced_batches = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["data"], _MERGE_BYTES)
        )
        return (
            _search_segments(batch, window_bytes)
            for batch in rebatch_by_key(sliced_batches, "anchor")
        )

    partitioned = segments.select(*_RUN_KEY, "data", "copied").repartition("anchor")
    schema = f"anchor long, fingerprint long, ranges {_SPANS_TYPE}"
    range_dfs.append(
        map_batches(
            partitioned.sortWithinPartitions("anchor"), search_partition, schema
        )
    )

    def to_text_offsets(span: Column) -> Column:
        return struct(
            *[(col("start") + span[field]).alias(field) for field in ("start", "stop")]
        )

    by_text = runs.join(union_all(range_dfs), list(_RUN_KEY)).groupBy(*_TEXT_KEY)
    return by_text.agg(
        flatten(collect_set(F.transform("ranges", to_text_offsets))).alias("ranges")
    )


def _find_shared_runs(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the runs whose anchor occurs more than once.

    Each batch leaves one run per anchor unsalted to detect matches across batches. The anchor's
    other runs are already known to be shared, and are salted to spread hot anchors over all tasks.
    Texts are sorted first so that batching and salting are deterministic across task retries.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = slice_by_bytes(batch["data"], _SCAN_BYTES)
            chunk_runs = [
                _split_into_runs(batch[chunk], window_bytes, anchor_bytes)
                for chunk in chunks
            ]
            runs = {
                name: np.concatenate([columns[name] for columns in chunk_runs])
                for name in chunk_runs[0]
            }
            anchor_ids, representatives = factorize(runs["anchor"])
            runs["shared"] |= np.bincount(anchor_ids).take(anchor_ids) > 1
            runs["salt"] = np.arange(1, len(anchor_ids) + 1)
            runs["salt"][representatives] = 0
            yield runs

    group_size = count("*").over(W.partitionBy("anchor", "salt"))
    sorted_texts = texts.sortWithinPartitions(*_TEXT_KEY)
    runs = map_batches(sorted_texts, find_runs, _RUN_SCHEMA).withColumn(
        "meeting", group_size
    )
    return runs.where(col("shared") | (col("meeting") > 1)).drop(
        "shared", "salt", "meeting"
    )


def _extract_segments(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the bytes of each distinct run and flag the runs that have duplicates."""
    location = struct(*_TEXT_KEY, "start", "length")
    distinct_runs = runs.groupBy(*_RUN_KEY).agg(
        F.min(location).alias("place"),
        ((count("*") > 1) | bool_or("copied")).alias("copied"),
    )
    run_struct = struct(*_RUN_KEY, "start", "length", "copied")
    by_text = distinct_runs.select("*", "place.*").groupBy(*_TEXT_KEY)
    runs_by_text = by_text.agg(collect_list(run_struct).alias("orders"))
    texts_with_runs = texts.drop("copied").join(
        runs_by_text.hint("shuffle_hash"), list(_TEXT_KEY)
    )

    def slice_segments(data: Column) -> Column:
        def add_run_bytes(run: Column) -> Column:
            return run.withField(
                "data", substring(data, run["start"] + 1, run["length"])
            )

        return F.transform("orders", add_run_bytes)

    # Bind the text to a lambda variable so it is read once per row instead of once per segment.
    segments = F.transform(array("data"), slice_segments)[0]
    return (
        texts_with_runs.select(*_TEXT_KEY, inline(segments))
        .withColumn("origin", col("origin") + col("start"))
        .drop("start", "length")
    )


def _split_into_runs(
    texts: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Group consecutive windows into runs by anchor. Each text must be at least one window long."""
    data, offsets = flatten_bytes(texts["data"])
    hashes_per_window = window_bytes - anchor_bytes + 1
    hashes = mix64(
        _rolling_reduce(data.astype(np.uint64) + 1, anchor_bytes, _combine_hashes)
    )
    anchors = _rolling_reduce(hashes, hashes_per_window, np.minimum)

    window_start_limits = offsets[1:] - window_bytes + 1
    is_boundary = np.append(changes(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    # Periodic text can keep the same anchor indefinitely, so split long runs to bound segment size.
    for long_run in np.flatnonzero(np.diff(boundaries) > 2 * window_bytes):
        is_boundary[
            boundaries[long_run] : boundaries[long_run + 1] : 2 * window_bytes
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_start_limits[text_indices]
    starts, window_counts, text_indices = (
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
        text_indices[in_bounds],
    )

    # A window can repeat within its own run only if the anchor occurs there twice.
    hash_counts = window_counts + hashes_per_window - 1
    is_anchor = hashes.take(concat_ranges(starts, hash_counts)) == np.repeat(
        anchors[starts], hash_counts
    )
    lengths = window_counts + window_bytes - 1
    raw_bytes = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    fingerprints = [
        xxhash.xxh3_64_intdigest(raw_bytes[start:stop]) for start, stop in bounds
    ]
    runs = {
        name: np.asarray(texts[name])[text_indices] for name in (*_TEXT_KEY, "copied")
    }
    return runs | {
        "start": starts - offsets[text_indices],
        "length": lengths,
        "anchor": anchors[starts].view(np.int64),
        "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        "shared": runs["copied"]
        | (segment_sums(is_anchor, lengths_to_offsets(hash_counts)) > 1),
    }


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes. This runs several times per byte, so it uses only cheap mixing."""
    combined = earlier * np.uint64(0x9E3779B97F4A7C15)
    combined ^= combined >> np.uint64(29)
    combined += later
    return combined


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _search_segments(segments: pa.RecordBatch, window_bytes: int) -> Columns:
    """Return the byte ranges covered by repeated windows in each segment."""
    num_shards = min(-(-segments["data"].nbytes // _SHARD_BYTES), len(segments))
    shard_ids = np.arange(len(segments)) % num_shards
    segments = segments.take(np.argsort(shard_ids, kind="stable"))
    data, offsets = flatten_bytes(segments["data"])
    # UTF-8 never contains byte 255, so adding one frees 0 for use as the string terminator.
    text = np.insert(data + 1, offsets[1:], END_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    bounds = offsets[lengths_to_offsets(np.bincount(shard_ids))]
    shard_bwts = [
        transform(text[start:stop]) for start, stop in zip(bounds, bounds[1:])
    ]
    merged = merge_transforms([bwt for bwt, _ in shard_bwts], window_bytes)

    positions = np.concatenate(
        [start + suffix_array for start, (_, suffix_array) in zip(bounds, shard_bwts)]
    )
    match_ranks = np.flatnonzero(merged.common_prefixes >= window_bytes)
    is_repeated = np.zeros(len(text), bool)
    is_repeated[positions[merged.rows[np.append(match_ranks, match_ranks - 1)]]] = True
    duplicate_indices = np.flatnonzero(segments["copied"])
    is_repeated[
        concat_ranges(
            offsets[duplicate_indices],
            np.diff(offsets)[duplicate_indices] - window_bytes,
        )
    ] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts = edges[::2]
    stops = edges[1::2] + window_bytes - 1
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    group_starts = np.flatnonzero(changes(segment_indices))
    run_keys = {
        name: segments[name].take(segment_indices[group_starts]) for name in _RUN_KEY
    }
    bounds = np.append(group_starts, len(segment_indices))
    return run_keys | {
        "ranges": _to_span_lists(
            starts - offsets[segment_indices], stops - offsets[segment_indices], bounds
        )
    }


def _to_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.ListArray.from_arrays(offsets, spans)


def _remove_covered_ranges(
    texts: pa.Array, range_lists: pa.Array, whole_characters: bool
) -> Columns:
    """Merge each text's overlapping or adjacent ranges into maximal spans and remove them."""
    data, offsets = flatten_bytes(texts)
    ranges, range_offsets = flatten_lists(range_lists)
    text_indices = segment_ids(range_offsets)
    starts, stops = (
        np.sort(offsets[text_indices] + ranges.field(name))
        for name in ("start", "stop")
    )
    if whole_characters:
        is_continuation = np.append(data >> 6 == 2, False)
        for _ in range(3):
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]
    is_span_start = changes(text_indices)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    starts, stops, text_indices = (
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
        text_indices[is_span_start],
    )
    span_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, stops - starts)] = False
    remaining = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stops - starts)[span_offsets]
    )
    return {
        "spans": _to_span_lists(
            starts - offsets[text_indices], stops - offsets[text_indices], span_offsets
        ),
        "remaining": pc.if_else(texts.is_valid(), remaining, None),
    }
