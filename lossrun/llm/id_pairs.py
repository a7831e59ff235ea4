"""Count linked token id pairs across two vocabularies and score documents by pair frequency.

``pairs`` holds a document's distinct linked id pairs as sorted 64-bit keys, and ``pair_links``
holds the 32-bit link count of each pair. Both are packed into binary columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from lossrun.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from lossrun.llm.batches import (
    Columns,
    with_arrow_columns,
    map_batches,
    unique_column_name,
)
from lossrun.sources.scratch import materialize

PAIR_COLUMNS = "pairs binary, pair_links binary"

_ID_BITS = 21
_SCORE_COLUMNS = ("n_best", "count_sum")


def pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pack each id pair into a single key. Ids must be below two million."""
    return a_ids << _ID_BITS | b_ids


def distinct_pairs(keys: np.ndarray, offsets: np.ndarray) -> Columns:
    """Deduplicate and count each document's link keys to build ``pairs`` and ``pair_links``."""
    doc_pairs, link_counts = np.unique(
        segment_ids(offsets) << 2 * _ID_BITS | keys, return_counts=True
    )
    pair_offsets = np.searchsorted(doc_pairs, np.arange(len(offsets)) << 2 * _ID_BITS)
    return {
        "pairs": to_binary_array(doc_pairs & (1 << 2 * _ID_BITS) - 1, pair_offsets),
        "pair_links": to_binary_array(link_counts.astype(np.int32), pair_offsets),
    }


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Return the row ``count`` and an ``is_best`` flag for each linked (a_id, b_id) pair.

    A pair is best if it has the highest count for its a_id, including ties. Batches are
    pre-aggregated before the shuffle, and each a_id has at most one row per b_id.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys, row_counts = np.unique(
                flatten_bytes(batch["pairs"])[0].view(np.int64), return_counts=True
            )
            yield {
                "a_id": keys >> _ID_BITS,
                "b_id": keys % (1 << _ID_BITS),
                "count": row_counts,
            }

    partial_counts = map_batches(
        aligned.select("pairs"), count_batches, "a_id long, b_id long, count long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(W.partitionBy("a_id"))
    return counts.withColumn("is_best", col("count") == max_count)


def score_links(aligned: DataFrame, max_broadcast_pairs: int = 2_000_000) -> DataFrame:
    """Replace the pair columns with the scores ``n_best`` and ``count_sum``.

    ``n_best`` is the number of a row's links that belong to best pairs, and ``count_sum`` sums the
    pair counts over all its links. Counts come from ``count_id_pairs`` over the whole input,
    including duplicate rows. Up to ``max_broadcast_pairs`` of the most frequent pairs are sent to
    every task. The rest are looked up with a join, which therefore has no hot keys. The limit does
    not affect the result.

    Rows without links score zero. Other columns pass through unless they share a name with an
    output column. Empty input produces empty output.
    """
    row_id_col = unique_column_name(aligned, "row")
    rare_col = unique_column_name(aligned, "rare")
    with_row_ids = aligned.withColumn(row_id_col, monotonically_increasing_id())
    materialized = materialize(with_row_ids, compression="zstd")
    key = shiftleft("a_id", _ID_BITS).bitwiseOR(col("b_id")).alias("key")
    score_cols = col("is_best").cast("byte").alias("n_best"), col("count").alias(
        "count_sum"
    )
    pair_scores = materialize(count_id_pairs(materialized).select(key, *score_cols))
    count_cutoff = _find_count_cutoff(pair_scores, max_broadcast_pairs)
    frequent_pairs = (
        pair_scores.where(col("count_sum") > count_cutoff).toArrow().sort_by("key")
    )
    # Append a sentinel key that never matches, so searchsorted always returns a valid index.
    lookup_keys = np.append(frequent_pairs["key"], np.iinfo(np.int64).max)
    lookup_scores = {
        name: np.append(frequent_pairs[name], np.int8(0)) for name in _SCORE_COLUMNS
    }

    def score_frequent_pairs(pairs: pa.Array, pair_links: pa.Array) -> Columns:
        packed, byte_offsets = flatten_bytes(pairs)
        keys = packed.view(np.int64)
        offsets = byte_offsets // 8
        links = flatten_bytes(pair_links)[0].view(np.int32)
        indices = np.searchsorted(lookup_keys, keys)
        is_rare = lookup_keys[indices] != keys
        indices[is_rare] = -1
        rare_pairs = pa.StructArray.from_arrays(
            [keys[is_rare], links[is_rare]], ["key", "links"]
        )
        scores = {
            name: segment_sums(values[indices] * links, offsets)
            for name, values in lookup_scores.items()
        }
        return {
            **scores,
            rare_col: pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[offsets], rare_pairs
            ),
        }

    schema = (
        f"n_best long, count_sum long, {rare_col} array<struct<key: long, links: int>>"
    )
    scored = with_arrow_columns(
        materialized, score_frequent_pairs, schema, col("pairs"), col("pair_links")
    )
    scored = scored.drop("pairs", "pair_links")
    if count_cutoff:
        scored = _add_rare_pair_scores(
            materialize(scored), pair_scores, row_id_col, rare_col
        )
    return scored.drop(row_id_col, rare_col)


def _find_count_cutoff(pair_scores: DataFrame, max_pairs: int) -> int:
    """Return a count exceeded by at most ``max_pairs`` pairs, or 0 if all pairs fit the limit."""
    log2_bin = floor(log2("count_sum"))
    histogram = (
        pair_scores.groupBy(log2_bin).agg(F.max("count_sum"), count("*")).collect()
    )
    for _, max_count, num_pairs in sorted(histogram, reverse=True):
        max_pairs -= num_pairs
        if max_pairs < 0:
            return max_count
    return 0


def _add_rare_pair_scores(
    scored: DataFrame, pair_scores: DataFrame, row_id_col: str, rare_col: str
) -> DataFrame:
    score_sums = [
        F.sum(col(name) * col("links")).alias(name) for name in _SCORE_COLUMNS
    ]
    matched = scored.select(row_id_col, inline(rare_col)).join(pair_scores, "key")
    rare_scores = matched.groupBy(row_id_col).agg(struct(*score_sums).alias(rare_col))
    totals = {
        name: col(name) + coalesce(col(rare_col)[name], lit(0))
        for name in _SCORE_COLUMNS
    }
    return (
        scored.drop(rare_col).join(rare_scores, row_id_col, "left").withColumns(totals)
    )
