"""Connect similar members within groups of any size, without enumerating all pairs.

Each task compares the members of one bounded *tile* and returns a spanning forest. A small group is
a single tile. A large group is partitioned into blocks, with a few pivots replicated to every
block, so members that connect to the pivots' main component are transitively connected. Only the
remaining *unmatched* members are then compared with every block. A group of near duplicates thus
takes linear work, and connectivity is preserved. A group with many unmatched members is *skewed*:
its second pass would be quadratic, so the caller may supply a fallback to connect it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lossrun.llm.arrays import changes
from lossrun.llm.batches import Columns, map_batches, store, rebatch_by_key
from lossrun.llm.components import connected_components, local_connected_components
from lossrun.sources.scratch import materialize

NUM_PIVOTS = 12

# A group is skewed if its unmatched members fill more than this many blocks.
UNMATCHED_BLOCKS = 4

Comparison = Callable[[pa.RecordBatch], np.ndarray]

# Member columns that pass through the tile comparison unchanged.
_MEMBER_COLUMN_TYPES = {
    "group": "long",
    "node": "long",
    "load": "double",
    "blocks": "long",
}


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparison,
    link_skewed_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (node, root), root < node, spanning the ``compare`` matches within each group.

    ``members`` has columns (group, node, load), where load is the fraction of a block that a member
    fills. ``compare`` takes a tile's rows of ``payloads`` (node, ...) and returns a symmetric
    boolean matrix. Both DataFrames are read several times. A node whose id equals its group id is
    one of that group's pivots. ``link_skewed_groups`` takes (group, node) for all members of skewed
    groups and returns their edges.
    """

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _link_within_tiles(tiles, compare)
            for tiles in rebatch_by_key(batches, "tile")
        )

    def run_pass(
        df: DataFrame, tile: Column, is_pivot: Column, can_be_unmatched: Column
    ) -> DataFrame:
        tile_columns = {
            "tile": tile,
            "is_pivot": is_pivot,
            "may_stray": can_be_unmatched,
        }
        tile_rows = (
            df.withColumns(tile_columns)
            .select(*_MEMBER_COLUMN_TYPES, *tile_columns)
            .join(payloads, "node")
        )
        tiles = tile_rows.repartition("tile").sortWithinPartitions("tile", "node")
        fields = [
            *map(" ".join, _MEMBER_COLUMN_TYPES.items()),
            "root long",
            "may_stray boolean",
            "stray boolean",
        ]
        return map_batches(tiles, link_tiles, ", ".join(fields))

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), _block_count().alias("blocks")
    )
    large_groups = materialize(group_sizes.where("blocks > 1"))
    sized_members = members.join(large_groups, "group", "left").fillna(1, "blocks")
    is_split = col("blocks") > 1
    block = _assigned_block("blocks")
    is_sampled = pmod(xxhash64("node", "group"), col("size")) < NUM_PIVOTS
    is_pivot = is_split & (is_sampled | (col("node") == col("group")))
    target_block = explode(
        when(is_pivot, _all_blocks("blocks")).otherwise(array(block))
    )
    in_assigned_block = is_split & (col("visited") == block)
    tile = xxhash64("group", "visited")
    first_pass = store(
        run_pass(
            sized_members.withColumn("visited", target_block),
            tile,
            is_pivot,
            in_assigned_block,
        )
    )
    edges = first_pass.select("node", "root")

    unmatched_counts = materialize(
        first_pass.where("stray").groupBy("group").agg(_block_count().alias("parties"))
    )
    min_blocks, max_blocks = unmatched_counts.agg(
        F.min("parties"), F.max("parties")
    ).first()
    if link_skewed_groups and max_blocks and max_blocks > UNMATCHED_BLOCKS:
        is_skewed = col("parties") > UNMATCHED_BLOCKS
        skewed_members = members.join(
            unmatched_counts.where(is_skewed), "group", "left_semi"
        )
        edges = edges.unionByName(
            link_skewed_groups(store(skewed_members.select("group", "node")))
        )
        unmatched_counts = unmatched_counts.where(~is_skewed)
    if min_blocks and (min_blocks <= UNMATCHED_BLOCKS or not link_skewed_groups):
        build_tiles = transform(
            _all_blocks("parties"), lambda probe: xxhash64("group", probe, block)
        )
        probe_block = _assigned_block("parties")
        probe_tiles = transform(
            _all_blocks("blocks"), lambda build: xxhash64("group", probe_block, build)
        )
        tiles = when(col("stray"), array_union(build_tiles, probe_tiles)).otherwise(
            build_tiles
        )
        candidates = first_pass.where("may_stray").join(unmatched_counts, "group")
        second_pass = run_pass(candidates, explode(tiles), lit(False), lit(False))
        edges = edges.unionByName(second_pass.select("node", "root"))
    return edges.where("node != root")


def link_overlapping_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Run ``find_spanning_edges`` for nodes that belong to many, mostly redundant, groups.

    One group per node is compared first. The remaining groups are compared only if their members
    are not yet connected.
    """

    def link_groups(groups: DataFrame) -> DataFrame:
        selected_members = members.join(
            materialize(groups.select("group").distinct()), "group"
        )
        return find_spanning_edges(store(selected_members), payloads, compare)

    components = connected_components(
        link_groups(members.groupBy("node").agg(F.min("group").alias("group")))
    )
    root = coalesce("root", "node")
    by_group = members.join(components, "node", "left").groupBy("group")
    disconnected_groups = by_group.agg(
        (F.min(root) < F.max(root)).alias("apart")
    ).where("apart")
    return components.unionByName(link_groups(disconnected_groups))


def link_whole_groups(members: DataFrame) -> DataFrame:
    """Return an edge (node, root) from each member to its group's minimum node, without comparing."""
    roots = materialize(members.groupBy("group").agg(F.min("node").alias("root")))
    return members.join(roots, "group").select("node", "root")


def _block_count() -> Column:
    """Aggregate member loads into a block count. Decimals make the sum order-independent."""
    return ceil(F.sum(least("load", lit(1.0)).cast("decimal(8,6)"))).cast("long")


def _assigned_block(count: str) -> Column:
    return pmod(xxhash64("group", "node"), col(count))


def _all_blocks(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _link_within_tiles(tiles: pa.RecordBatch, compare: Comparison) -> Columns:
    """Find each member's minimum connected node within its tile, and flag unmatched members."""
    nodes = tiles["node"].to_numpy()
    is_pivot = np.asarray(tiles["is_pivot"])
    can_be_unmatched = np.asarray(tiles["may_stray"])
    roots = nodes.copy()
    is_unmatched = can_be_unmatched.copy()
    bounds = [*np.flatnonzero(changes(tiles["tile"].to_numpy())).tolist(), len(tiles)]
    for tile in map(slice, bounds, bounds[1:]):
        adjacency = compare(tiles[tile])
        labels = _component_roots(adjacency)
        roots[tile] = nodes[tile][labels]
        if len(pivots := np.flatnonzero(is_pivot[tile])):
            # Choose the main component from the pivots alone, so it is the same in every block.
            main_pivot = pivots[
                np.bincount(
                    _component_roots(adjacency[np.ix_(pivots, pivots)])
                ).argmax()
            ]
            is_unmatched[tile] &= labels != labels[main_pivot]
    output_mask = can_be_unmatched | (roots != nodes)
    result = {
        "root": roots[output_mask],
        "may_stray": can_be_unmatched[output_mask],
        "stray": is_unmatched[output_mask],
    }
    return result | {
        name: tiles[name].to_numpy()[output_mask] for name in _MEMBER_COLUMN_TYPES
    }


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    return local_connected_components(len(adjacency), *np.nonzero(adjacency))
