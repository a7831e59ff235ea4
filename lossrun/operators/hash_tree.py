"""A Merkle tree over a keyed table, used to locate differences between tables (Merkle, 1987).

Each node covers the keys that share a hash prefix, so the ranges are balanced regardless of key
distribution. A node stores the row count and the sum of row hashes for its range. Sums are additive
and independent of row order and file layout, so trees of different depths can be compared.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from lossrun.operators.fingerprints import row_hash
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import broadcast_if_small

ROWS_PER_LEAF = 64
BITS_PER_LEVEL = 8
_BITS_BELOW_LEAVES = 8

NODE_SCHEMA = "node long, row_count long, digest decimal(38,0), bits int"


class HashTree(NamedTuple):
    """Stored ``nodes``: the root (0 bits), one level per ``BITS_PER_LEVEL``, and the leaves."""

    nodes: DataFrame
    leaf_bits: int

    def level(self, bits: int) -> DataFrame:
        """Return partial aggregates that sum to the nodes with a prefix length of ``bits``."""
        stored_bits = min(
            level_bits for level_bits in _levels(self.leaf_bits) if level_bits >= bits
        )
        level_df = self.nodes.where(col("bits") == stored_bits)
        return level_df.select(
            shiftright("node", stored_bits - bits).alias("node"), "row_count", "digest"
        )


class KeyRanges(NamedTuple):
    """A set of key hash ranges, identified by their ``node`` ids at one tree level."""

    nodes: DataFrame
    bits: int

    def restrict(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to rows whose key is in these ranges, with no shuffle if there are few ranges."""
        return _filter_by_nodes(df, node_id_for_key(key, self.bits), self.nodes)


def node_id_for_key(key: str, bits: int) -> Column:
    """Return the id of the node covering a key: the first ``bits`` bits of the key's hash."""
    return shiftrightunsigned(xxhash64(key), 64 - bits)


def build_tree(df: DataFrame, key: str) -> HashTree:
    """Build a stored table's hash tree in one scan. Write its nodes partitioned by ``bits``."""
    leaf_bits = max((df.count() // ROWS_PER_LEAF).bit_length(), 1)
    leaves_df = df.groupBy(node_id_for_key(key, leaf_bits).alias("leaf")).agg(
        count("*").alias("row_count"), F.sum(_content_hash(df)).alias("digest")
    )
    ancestor_id = call_function("shiftright", col("leaf"), leaf_bits - col("bits"))
    nodes_df = (
        leaves_df.withColumn("bits", explode(lit(_levels(leaf_bits))))
        .groupBy(ancestor_id.alias("node"), "bits")
        .agg(*[F.sum(name).alias(name) for name in ("row_count", "digest")])
    )
    return HashTree(nodes_df, leaf_bits)


def find_differing_leaves(
    left_tree: HashTree, right_tree: HashTree
) -> KeyRanges | None:
    """Return the finest key ranges in which the tables differ, or None if their roots match.

    At each level, only the children of mismatched nodes from the previous level are compared.
    """
    differing_ranges = None
    for bits in _levels(min(left_tree.leaf_bits, right_tree.leaf_bits)):
        negated_df = right_tree.level(bits).select(
            "node", -col("row_count"), -col("digest")
        )
        signed_df = left_tree.level(bits).union(negated_df)
        if differing_ranges:
            signed_df = _filter_by_nodes(
                signed_df,
                shiftright("node", bits - differing_ranges.bits),
                differing_ranges.nodes,
            )
        mismatched_df = _find_mismatched_nodes(signed_df)
        if not differing_ranges and mismatched_df.isEmpty():
            return None
        differing_ranges = KeyRanges(materialize(mismatched_df), bits)
    return differing_ranges


def find_differing_key_ranges(
    left_df: DataFrame, right_df: DataFrame, key: str, leaf_bits: int
) -> KeyRanges:
    """Return the ranges in which the inputs differ, at a level where keys rarely share a range.

    Changing a few percent of the rows affects most leaves. This narrows those leaves down while
    shuffling only hashes.
    """
    bits = leaf_bits + _BITS_BELOW_LEAVES

    def to_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        columns = (
            node_id_for_key(key, bits),
            lit(sign),
            _content_hash(df) if sign > 0 else -_content_hash(df),
        )
        return df.select(*columns).toDF("node", "row_count", "digest")

    return KeyRanges(
        materialize(
            _find_mismatched_nodes(
                to_signed_hashes(left_df, 1).union(to_signed_hashes(right_df, -1))
            )
        ),
        bits,
    )


def _content_hash(df: DataFrame) -> Column:
    return xxhash64(lit(str(sorted(df.dtypes))), row_hash(df)).cast("decimal(28,0)")


def _find_mismatched_nodes(signed_df: DataFrame) -> DataFrame:
    is_mismatch = (F.sum("row_count") != 0) | (F.sum("digest") != 0)
    return (
        signed_df.groupBy("node")
        .agg(is_mismatch.alias("differs"))
        .where("differs")
        .select("node")
    )


def _levels(leaf_bits: int) -> list[int]:
    return [*range(0, leaf_bits, BITS_PER_LEVEL), leaf_bits]


def _filter_by_nodes(df: DataFrame, node_id: Column, nodes_df: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(nodes_df.toDF("_node")), node_id == col("_node"), "left_semi"
    )
