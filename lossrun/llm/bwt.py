"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan (2014): an interleave records the merged order of the shards'
sorted suffixes, and each pass refines it by one more symbol. As in Egidi and Manzini (2017), the
pass that separates two adjacent suffixes gives their longest common prefix (LCP) length. Each pass
here visits only the blocks split off by the previous one, so a long repeat costs no more than a
short one.

Strings are non-empty and terminated by ``END_SYMBOL``, which matches no symbol, including itself.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lossrun.llm.arrays import changes, lengths_to_offsets

END_SYMBOL = 0

# Two ranks and a position must fit in one 63-bit sort key.
MAX_SHARD_SYMBOLS = (1 << 21) - 1


class MergedSuffixes(NamedTuple):
    """The suffixes of all shards in sorted order.

    ``rows`` holds their indices into the concatenated shard BWTs. ``common_prefixes`` holds each
    suffix's LCP length with the previous suffix, capped at the merge depth.
    """

    rows: np.ndarray
    common_prefixes: np.ndarray


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute one shard's BWT and suffix array by prefix doubling on the suffixes still tied."""
    size = len(text)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    bits = size.bit_length()
    depth = (63 - bits) // 8
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys = keys << 8 | padded[step : step + size]
    suffix_array = np.empty(size, np.intp)
    ranks = np.zeros(size + 1, np.int64)
    tied = positions = np.arange(size)
    while len(tied):
        packed = np.sort(keys << bits | tied)
        tied = packed & ((1 << bits) - 1)
        is_group_start = changes(packed >> bits)
        suffix_array[positions] = tied
        ranks[tied] = np.maximum.accumulate(positions * is_group_start) + 1
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied.take(unresolved)
        positions = positions.take(unresolved)
        keys = ranks.take(tied) << bits | ranks.take(tied + depth, mode="clip")
        depth *= 2
    return text.take(suffix_array - 1), suffix_array


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Merge the shards' suffixes by their first ``depth`` symbols, using only the BWTs.

    A block is a run of suffixes in the interleave that share all symbols compared so far. It is
    identified by its end rank, which stays valid when sub-blocks split off its front.
    """
    last_column = np.concatenate(transforms)
    size = len(last_column)
    lf_mapping = _last_to_first(transforms)
    first_column = np.empty(size, np.uint8)
    first_column[lf_mapping] = last_column

    counts = np.bincount(first_column)
    sizes = np.concatenate(
        [np.ones(counts[END_SYMBOL], np.intp), counts[1:][counts[1:] > 0]]
    )
    ends = np.cumsum(sizes)
    rows = np.argsort(first_column, kind="stable")
    block_ids = np.empty(size, np.int32)
    block_starts = np.zeros(size + 1, np.int32)
    lcp = np.full(size + 1, depth, np.int32)
    lcp[0] = 0

    for prefix_length in range(depth):
        source_blocks = np.repeat(ends.astype(np.int32), sizes)
        block_ids[rows], block_starts[ends], lcp[ends] = (
            source_blocks,
            ends - sizes,
            prefix_length,
        )

        # Stable-sort the new blocks' rows by preceding symbol, as in a radix sort pass. The suffixes
        # that are one symbol longer then appear in sorted order at the front of their own blocks.
        symbols = last_column.take(rows)
        order = np.argsort(symbols, kind="stable")[
            len(rows) - np.count_nonzero(symbols) :
        ]
        if prefix_length == depth - 1 or not len(order):
            break
        rows = lf_mapping.take(rows.take(order))
        target_blocks = block_ids.take(rows)
        run_starts = np.flatnonzero(
            changes(target_blocks) | changes(source_blocks.take(order))
        )
        run_stops = np.append(run_starts[1:], len(rows))
        target_blocks = target_blocks.take(run_starts)
        sizes = run_stops - run_starts
        ends = (
            block_starts.take(target_blocks)
            + run_stops
            - np.maximum.accumulate(run_starts * changes(target_blocks))
        )

        is_split = ends < target_blocks
        rows = rows[np.repeat(is_split, sizes)]
        split_indices = np.flatnonzero(is_split)
        ends = ends.take(split_indices)
        sizes = sizes.take(split_indices)
        np.maximum.at(
            block_starts, target_blocks.take(split_indices), ends.astype(np.int32)
        )
    return MergedSuffixes(np.argsort(block_ids, kind="stable"), lcp[:size])


def _last_to_first(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the LF mapping: each row to the row in its shard whose suffix starts one symbol earlier."""
    offsets = lengths_to_offsets([len(shard) for shard in transforms])
    lf_mapping = np.empty(offsets[-1], np.intp)
    for start, shard in zip(offsets, transforms):
        lf_mapping[start + np.argsort(shard, kind="stable")] = np.arange(
            start, start + len(shard)
        )
    return lf_mapping
