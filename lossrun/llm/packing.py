"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each chunk is placed to
minimize the sum of N(g) squared (Csirik et al., 2006). This keeps gaps of every size available, so
later chunks tend to find an exact fit.

The original algorithm assumes an unbounded stream and may open a sequence just to create a gap.
Pools are finite and would leave those sequences underfilled, so this variant opens a sequence only
when a chunk fits in no existing one.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from lossrun.llm.arrays import to_binary_array, lengths_to_offsets, segment_ids
from lossrun.llm.batches import (
    Columns,
    map_batches,
    slice_by_bytes,
    store,
    sanitize_utf8,
)
from lossrun.llm.byte_pairs import WordEncoder, read_tokenizer_json

_ENCODE_BYTES = 3 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into chunks of up to ``capacity`` tokens.

    Returns doc_id, piece (the chunk index), start, length and ``ids``, encoded as little-endian
    uint32. Only a document's first chunk can be shorter than ``capacity``. A null or empty text
    yields just the EOS token. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_json)
            for row_slice in slice_by_bytes(batch["text"], _ENCODE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_chunks(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, tokenize, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 2,
    pool_pieces: int = 50_000,
) -> DataFrame:
    """Assign each row of ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset`` within it.

    A full chunk forms its own sequence and skips the shuffle. Partial chunks are hash-partitioned
    into pools of about ``pool_pieces``. One task packs each pool using only the lengths, ordered by
    descending length and then by id. Empty input yields empty output.
    """
    tokenized = tokenize_and_chunk(docs, tokenizer_path, capacity, eos_id)
    chunks = store(tokenized.withColumn("number", monotonically_increasing_id()))
    is_full = col("length") == capacity
    partial_chunks = chunks.where(~is_full)
    num_pools = max(math.ceil(partial_chunks.count() / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("number", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        sequence_ids, offsets = pack_sum_of_squares(
            pool["length"].to_pylist(), capacity
        )
        odd_ids = 2 * (sequence_ids * num_pools + pool["pool"][0].as_py()) + 1
        return pa.table(
            {"number": pool["number"], "sequence_id": odd_ids, "offset": offsets}
        )

    pool_id = pmod(xxhash64("number"), lit(num_pools)).alias("pool")
    assignments = (
        partial_chunks.select(pool_id, "number", "doc_id", "length")
        .groupBy("pool")
        .applyInArrow(pack_pool, "number long, sequence_id long, offset long")
    )
    full_chunk_columns = {
        "sequence_id": 2 * col("number"),
        "offset": lit(0).cast("long"),
    }
    packed = partial_chunks.join(assignments.hint("shuffle_hash"), "number")
    return (
        chunks.where(is_full)
        .withColumns(full_chunk_columns)
        .unionByName(packed)
        .drop("number")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order, and return each chunk's sequence id and offset.

    Ties are broken in favour of the smallest gap.
    """
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a sequence is removed from or added to each gap size. New
    # sequences (gap ``capacity``) cost more than any other choice; full ones (gap 0) aren't counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2 * len(lengths), 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequences_by_gap[gap].append(num_sequences)
            num_sequences += 1
        sequences_by_gap[new_gap].append(sequences_by_gap[gap].pop())
        sequence_ids[chunk_index], offsets[chunk_index] = (
            sequences_by_gap[new_gap][-1],
            capacity - gap,
        )
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                remove_cost[changed_gap] = 1 - 2 * count if count else np.inf
                add_cost[changed_gap] = 1 + 2 * count
    return sequence_ids, offsets


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> Columns:
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_index = segment_ids(chunk_offsets)
    lengths = np.full(len(doc_index), capacity)
    lengths[chunk_offsets[:-1]] = (doc_lengths - 1) % capacity + 1
    token_offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": doc_ids.take(doc_index),
        "piece": np.arange(len(doc_index)) - chunk_offsets[doc_index],
        "start": token_offsets[:-1] - token_offsets[chunk_offsets[doc_index]],
        "length": lengths,
        "ids": to_binary_array(ids, token_offsets),
    }
