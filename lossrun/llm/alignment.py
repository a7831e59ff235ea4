"""Align two tokenizations of the same texts by multiplying sparse incidence matrices.

Given token-by-byte matrices A and B, ``A @ B.T`` has an entry for each pair of overlapping tokens,
whose value is the number of shared bytes. A *group* ends at each token boundary common to both
sides. Multiplying A's token-by-group matrix by B's group-by-token matrix links all tokens within
a group.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lossrun.llm.arrays import (
    to_binary_array,
    changes,
    flatten_bytes,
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
from lossrun.llm.id_pairs import PAIR_COLUMNS, distinct_pairs, pair_keys
from lossrun.llm.sparse import Sparse
from lossrun.llm.tokenizer_pair import Segments, TokenizerPair, Tokens

LINKS_AT_ONCE = 1 << 20

_ENCODE_BYTES = 2 << 20
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


class Alignment(NamedTuple):
    """The overlap matrix and group-by-token matrices for two tokenizations of the same bytes."""

    overlaps: Sparse
    a_groups: Sparse
    b_groups: Sparse

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> "Alignment":
        a_bytes, b_bytes = (
            Sparse.incidence(lengths_to_offsets(side.lengths)) for side in (a, b)
        )
        overlaps = a_bytes @ b_bytes.transposed()
        # A link starts a new group if it shares neither token with the previous link.
        rows = segment_ids(overlaps.offsets)
        is_group_start = changes(rows) & changes(overlaps.columns)
        return cls(
            overlaps,
            Sparse.incidence(np.append(rows[is_group_start], len(a.ids))),
            Sparse.incidence(np.append(overlaps.columns[is_group_start], len(b.ids))),
        )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add alignment columns for each text: ``groups``, counts and linked token ID pairs.

    ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. The counts are n_a and n_b (tokens), n_groups,
    n_links (overlaps) and n_group_links. ``pairs`` and ``pair_links`` are used by ``id_pairs``.

    A text that is null, empty or doesn't round-trip byte for byte through a tokenizer has no
    tokens, so it gets zero counts and empty values. Long texts are not truncated, and each row is
    aligned independently, including duplicates. Other columns pass through unless their name
    collides with an output column. Empty input produces empty output.
    """

    def align_slice(texts: pa.Array) -> Columns:
        return _compute_alignment_columns(tokenizers.encode(texts))

    fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "groups string",
        PAIR_COLUMNS,
    ]
    return with_arrow_columns(
        docs, align_slice, ", ".join(fields), sanitize_utf8(), slice_bytes=_ENCODE_BYTES
    )


def token_links(
    docs: DataFrame, tokenizers: TokenizerPair, by_group: bool = False
) -> DataFrame:
    """Return one row per pair of overlapping tokens, or per pair within a group if ``by_group``.

    The columns are doc_id, a_place and b_place (0-based token positions in the text), a_id, b_id
    and shared_bytes. Texts without tokens produce no rows, duplicate rows produce duplicate links,
    and other columns are ignored. Links are generated in bounded blocks regardless of group size.
    """

    def link_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                segment_indices, offsets, *sides = tokenizers.encode(
                    batch["text"][row_slice]
                )
                a, b = (side.joined(segment_indices, offsets) for side in sides)
                yield from _links(batch["doc_id"][row_slice], a, b, by_group)

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    schema = (
        "doc_id long, a_place long, b_place long, a_id int, b_id int, shared_bytes int"
    )
    return map_batches(texts, link_tokens, schema)


def _links(
    doc_ids: pa.Array, a: Tokens, b: Tokens, by_group: bool
) -> Iterator[Columns]:
    alignment = Alignment.of(a, b)
    a_byte_offsets = lengths_to_offsets(a.lengths)
    b_byte_offsets = lengths_to_offsets(b.lengths)
    doc_indices = segment_ids(a.offsets)
    for start_row, links in (
        _iter_group_link_blocks(alignment) if by_group else [(0, alignment.overlaps)]
    ):
        rows = start_row + segment_ids(links.offsets)
        columns = links.columns
        overlap_end = np.minimum(a_byte_offsets[rows + 1], b_byte_offsets[columns + 1])
        yield {
            "doc_id": doc_ids.take(doc_indices[rows]),
            "a_place": rows - a.offsets[doc_indices[rows]],
            "b_place": columns - b.offsets[doc_indices[rows]],
            "a_id": a.ids[rows],
            "b_id": b.ids[columns],
            "shared_bytes": (
                overlap_end - np.maximum(a_byte_offsets[rows], b_byte_offsets[columns])
            ).clip(0),
        }


def _iter_group_link_blocks(alignment: Alignment) -> Iterator[tuple[int, Sparse]]:
    """Yield the product of the group matrices in row blocks, as ``(start_row, block)`` pairs."""
    memberships = alignment.a_groups.transposed()
    block_ids = (
        lengths_to_offsets(memberships.terms(alignment.b_groups))[:-1] // LINKS_AT_ONCE
    )
    for start, end in pairwise([*np.flatnonzero(changes(block_ids)), len(block_ids)]):
        yield start, memberships.rows(start, end) @ alignment.b_groups


def _compute_alignment_columns(segments: Segments) -> Columns:
    """Align each distinct segment once and combine per text, as groups never span segments."""
    segment_indices, offsets, a, b = segments
    overlaps, a_groups, b_groups = alignment = Alignment.of(a, b)
    group_offsets = np.searchsorted(a_groups.offsets, a.offsets)
    link_offsets = overlaps.offsets[a.offsets]
    group_link_offsets = lengths_to_offsets(a_groups.transposed().terms(b_groups))[
        a.offsets
    ]
    offsets_by_column = dict(
        zip(
            _COUNT_COLUMNS,
            (a.offsets, b.offsets, group_offsets, link_offsets, group_link_offsets),
        )
    )

    def gather_by_text(
        values: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_bytes, byte_offsets = flatten_bytes(
            to_binary_array(values, segment_offsets).take(segment_indices)
        )
        return flat_bytes.view(values.dtype), byte_offsets[offsets] // values.itemsize

    serialized, id_offsets = _serialize_groups(alignment, a, b)
    groups_by_text = to_binary_array(
        *gather_by_text(serialized, id_offsets[a.offsets + b.offsets])
    )
    pairs = pair_keys(a.ids[segment_ids(overlaps.offsets)], b.ids[overlaps.columns])
    return {
        **{
            name: segment_sums(np.diff(bounds)[segment_indices], offsets)
            for name, bounds in offsets_by_column.items()
        },
        "groups": pc.ascii_rtrim(groups_by_text.view(pa.large_string()), ";"),
        **distinct_pairs(*gather_by_text(pairs, link_offsets)),
    }


def _serialize_groups(
    alignment: Alignment, a: Tokens, b: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Serialize token IDs in group order as delimited text; return the bytes and per-ID offsets."""
    a_starts = alignment.a_groups.offsets
    b_starts = alignment.b_groups.offsets
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    ids[alignment.a_groups.columns + b_starts[segment_ids(a_starts)]] = a.ids
    ids[alignment.b_groups.columns + a_starts[segment_ids(b_starts) + 1]] = b.ids
    id_bytes, id_offsets = flatten_bytes(
        pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), "", ",")
    )
    serialized = id_bytes.copy()
    serialized[id_offsets[a_starts[1:] + b_starts[:-1]] - 1] = ord("|")
    serialized[id_offsets[a_starts[1:] + b_starts[1:]] - 1] = ord(";")
    return serialized, id_offsets
