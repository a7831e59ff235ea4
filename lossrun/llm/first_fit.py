"""Pack tokenized documents into training sequences by first-fit decreasing (Johnson, 1974).

Documents are hashed into random groups, each a representative sample of the length distribution,
and every group is packed independently. In descending order of length, each chunk goes into the
first sequence with enough remaining capacity. A tournament tree over the remaining capacities
finds that sequence in logarithmic time.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    when,
    xxhash64,
)

from lossrun.llm.arrays import to_binary_array, lengths_to_offsets, segment_ids
from lossrun.llm.batches import Columns, map_batches, slice_by_bytes, sanitize_utf8
from lossrun.llm.byte_pairs import ID_BYTES
from lossrun.llm.word_ends import WordEndEncoder
from lossrun.sources.scratch import materialize

_ENCODE_BYTES = 9 << 20


class TournamentTree:
    """A binary tree with bins as leaves, where each node holds its subtree's maximum free capacity."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Allocate ``length`` in the first bin that fits it. Return the bin index and the offset in it."""
        remaining, node = self._room, 1
        if remaining[node] < length:
            raise ValueError(f"No bin has room for {length}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while (
            node > 1
            and (max_remaining := max(remaining[node], remaining[node ^ 1]))
            < remaining[node // 2]
        ):
            node //= 2
            remaining[node] = max_remaining
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return each chunk's sequence index and offset."""
    tree = TournamentTree(len(lengths), capacity)
    sequence_indices, offsets = (
        np.array([*map(tree.place, lengths)], np.int64).reshape(-1, 2).T
    )
    return sequence_indices, offsets


def pack_first_fit(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    group_documents: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the chunks into sequences of ``capacity``.

    Returns doc_id, start, length, ``ids`` (little-endian uint32), doc_tokens, sequence_id and
    offset. Documents are split only at multiples of ``capacity`` tokens. A full chunk is its own
    sequence and isn't shuffled. Partial chunks are packed in groups of about ``group_documents``
    using only their lengths, with ties broken by doc_id.

    A null or empty text produces only the end id. Every row is treated as a document, even if its
    id is null or duplicated, and duplicates are assigned to groups like any other rows. Other
    columns are ignored, and empty input produces an empty result.
    """
    if min(capacity, group_documents) < 1:
        raise ValueError("capacity and group_documents must be positive")
    tokenized = _pieces(docs, WordEndEncoder(tokenizer_path), capacity, end_id)
    chunks = materialize(tokenized.withColumn("number", monotonically_increasing_id()))
    is_full = col("length") == capacity
    partial_chunks = chunks.where(~is_full)
    num_groups = max(math.ceil(partial_chunks.count() / group_documents), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("number", "ascending"),
        ]
        group = group.sort_by(order)
        sequence_indices, offsets = first_fit(group["length"].to_pylist(), capacity)
        # Use the first chunk's number as the sequence id, since it is unique across all groups.
        sequence_ids = group["number"].filter(offsets == 0).take(sequence_indices)
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    group_key = pmod(xxhash64(lit(seed).cast("long"), "number"), lit(num_groups)).alias(
        "group"
    )
    placements = (
        partial_chunks.select(group_key, "number", "doc_id", "length")
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    full_chunk_columns = {"sequence_id": col("number"), "offset": lit(0).cast("long")}
    packed = partial_chunks.join(placements.hint("shuffle_hash"), "number")
    return (
        chunks.where(is_full)
        .withColumns(full_chunk_columns)
        .unionByName(packed)
        .drop("number")
    )


def pad_sequences(
    sequences: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Pad each assembled sequence's ``ids`` to ``capacity`` and record the pad count in ``padding``.

    A sequence whose length is a power of two is not padded, since such lengths batch evenly. Null
    ids stay null, and other columns pass through.
    """
    length = (octet_length("ids") / ID_BYTES).cast("int")
    padded_length = when(bit_count(length) == 1, length).otherwise(
        greatest(length, lit(capacity))
    )
    ids = rpad(
        "ids", padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.withColumns({"padding": padded_length - length, "ids": ids})


def _pieces(
    docs: DataFrame, encoder: WordEndEncoder, capacity: int, end_id: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _ENCODE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                doc_lengths = np.diff(offsets) + 1
                chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
                doc_indices = segment_ids(chunk_offsets)
                starts = (
                    np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
                ) * capacity
                lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
                yield {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary_array(terminated_ids, lengths_to_offsets(lengths)),
                    "doc_tokens": doc_lengths[doc_indices],
                }

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(texts, tokenize, schema)
