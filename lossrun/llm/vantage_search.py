"""Nearest-neighbour search by cosine similarity, with one vantage-point tree per shard.

The metric is the chord distance between unit vectors, which ranks neighbours as cosine does. Each
node splits its vectors at the median distance from its vantage point (Yianilos, 1993), and the
triangle inequality gives a lower bound on the distance from a query to each subtree. A subtree is
pruned if that bound times ``relaxation`` exceeds the distance to the current k-th neighbour. A
factor of 1 is exact; a larger one prunes more, and returns neighbours at most that many times as
far away as the true ones.

Trees are stored as rows in preorder: vantage point, near subtree, far subtree. The shards come from
the cells of a top-level routing tree, so the same bound also prunes entire shards.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lossrun.llm.arrays import changes, mix64, lengths_to_offsets
from lossrun.llm.batches import Columns, with_arrow_columns, store
from lossrun.llm.vantage_routes import (
    CHORD_TOLERANCE,
    SAMPLE_PER_CELL,
    Routes,
    find_cells_in_radius,
    chord_distance,
    fit_routes,
    assign_cells,
)
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import constant_table

LEAF_ROWS = 32

# Allows for rounding error in cosine similarities, so that ties are never missed.
_COSINE_TOLERANCE = 1e-12

_CELL = ["dimensions", "cell"]
_SHARD = ["dimensions", "cell", "shard"]
_INDEX_SCHEMA = (
    "dimensions int, cell long, shard int, position int, vec_id long, vector array<double>,"
    " nearest double, farthest double"
)
_ROUTE_SCHEMA = "dimensions int, cell long, vector array<double>, farthest double"
_NEIGHBOURS_SCHEMA = "query_id long, found array<struct<vec_id: long, score: double>>"


def build_index(
    vectors_df: DataFrame, shard_rows: int = 8192, max_sample_rows: int = 32_768
) -> DataFrame:
    """Index the valid (vec_id, embedding) rows in shards of up to roughly ``shard_rows`` rows.

    Cells are fitted on a hash-based sample of at most ``max_sample_rows`` vectors. An oversized
    cell, such as one with many identical vectors, is hash-partitioned by id into several shards.

    Rows are dropped if the id or vector is null, or the vector is zero or contains a null or
    non-finite value. Duplicate rows are indexed once. The index is materialized and can be saved.
    ``nearest`` and ``farthest`` bound a subtree's distances from its parent's vantage point, and
    the rows with a null shard hold the routing tree.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    row_count = valid_df.count()
    sample_size = min(
        math.ceil(row_count / shard_rows) * SAMPLE_PER_CELL, max_sample_rows
    )
    bucket = pmod(xxhash64("vec_id", lit("sample")), lit(max(row_count, 1)))
    sample = (
        valid_df.where(bucket < 2 * sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    routes = {
        dim: fit_routes(unit_vectors)
        for dim, _, unit_vectors in _group_by_dimensions(sample["vector"])
    }

    routed_df = _with_cell_id(valid_df, routes)
    sharded_df = _assign_partitions(
        routed_df, _compute_partition_counts(routed_df, _CELL, shard_rows), "shard"
    ).distinct()
    trees_df = sharded_df.groupBy(*_SHARD).applyInArrow(_build_tree, _INDEX_SCHEMA)
    nodes = [
        (dim, n, v.tolist(), r)
        for dim, dim_routes in routes.items()
        for n, (v, r) in dim_routes.items()
    ]
    routes_df = constant_table(
        vectors_df.sparkSession, nodes, StructType.fromDDL(_ROUTE_SCHEMA)
    )
    return store(trees_df.unionByName(routes_df, allowMissingColumns=True))


def search(
    index: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    relaxation: float = 1.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the top ``k`` neighbours of each (vec_id, embedding) as (query_id, rank, vec_id, score).

    Each query first probes a shard of its own cell, then only the cells that can't be pruned. A
    shard is replicated only if it has over ``block_rows`` queries, and neither side is broadcast.

    The score is the cosine similarity in double precision, and ties go to the smaller id. A query
    never matches its own id or a vector of another dimension, and returns fewer than ``k`` rows if
    there aren't enough candidates. Queries are validated like indexed rows, and queries with the
    same id share one result list. Other columns are ignored.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    routes: dict[int, Routes] = {}
    for node in index.where("shard IS NULL").collect():
        routes.setdefault(node.dimensions, {})[node.cell] = (
            np.array(node.vector),
            node.farthest,
        )
    shard_counts_df = (
        index.where("position = 0")
        .groupBy(*_CELL)
        .agg((F.max("shard") + 1).alias("parts"))
    )

    def search_primary_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        neighbours, radii = _search_tree(tree, block, k, relaxation)
        ((dim, _, unit_vectors),) = _group_by_dimensions(block["vector"])
        query_indices, cells = find_cells_in_radius(
            routes.get(dim, {}), unit_vectors, radii / relaxation
        ).T
        candidate_cells = pa.ListArray.from_arrays(
            np.searchsorted(query_indices, range(len(block) + 1)), cells
        )
        passthrough = {name: block[name] for name in (*_SHARD, "vector")}
        return pa.table(
            {
                "query_id": block["vec_id"],
                "found": neighbours,
                "reached": candidate_cells,
                **passthrough,
            }
        )

    def search_secondary_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        neighbours, _ = _search_tree(tree, block, k, relaxation)
        return pa.table({"query_id": block["vec_id"], "found": neighbours})

    routed_df = materialize(
        _assign_partitions(
            _with_cell_id(_filter_valid_vectors(queries_df).distinct(), routes),
            shard_counts_df,
            "shard",
        )
    )
    extra_fields = "reached array<long>, dimensions int, cell long, shard int, vector array<double>"
    primary_df = materialize(
        _visit(
            index,
            routed_df,
            block_rows,
            search_primary_shard,
            f"{_NEIGHBOURS_SCHEMA}, {extra_fields}",
        )
    )
    probes_df = (
        primary_df.withColumns(
            {"home": struct("cell", "shard"), "vec_id": col("query_id")}
        )
        .withColumn("cell", explode("reached"))
        .join(shard_counts_df, _CELL)
        .withColumn("shard", _explode_partition_ids())
        .where(struct("cell", "shard") != col("home"))
        .select(routed_df.columns)
    )
    secondary_df = _visit(
        index, probes_df, block_rows, search_secondary_shard, _NEIGHBOURS_SCHEMA
    )
    candidates_df = secondary_df.union(primary_df[secondary_df.columns]).select(
        "query_id", inline("found")
    )
    rank = row_number().over(W.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _visit(
    index: DataFrame,
    visits: DataFrame,
    block_rows: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    fields: str,
) -> DataFrame:
    """Cogroup each shard's tree with each block of queries routed to it, and apply ``kernel``."""
    schema = StructType.fromDDL(fields)
    empty_table = to_arrow_schema(schema).empty_table()

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        return kernel(tree, block) if len(block) else empty_table

    block_counts_df = _compute_partition_counts(visits, _SHARD, block_rows)
    trees_df = index.join(block_counts_df, _SHARD).withColumn(
        "block", _explode_partition_ids()
    )
    grouped_queries = _assign_partitions(visits, block_counts_df, "block").groupBy(
        *_SHARD, "block"
    )
    return (
        trees_df.groupBy(*_SHARD, "block")
        .cogroup(grouped_queries)
        .applyInArrow(search_shard, schema)
    )


def _with_cell_id(vectors_df: DataFrame, routes: dict[int, Routes]) -> DataFrame:
    def find_cells(vectors: pa.Array) -> Columns:
        cells = np.empty(len(vectors), np.int64)
        for dim, indices, unit_vectors in _group_by_dimensions(vectors):
            cells[indices] = assign_cells(routes.get(dim, {}), unit_vectors)
        return {"cell": cells}

    return with_arrow_columns(
        vectors_df, find_cells, "cell long", col("vector"), slice_bytes=None
    )


def _compute_partition_counts(
    rows: DataFrame, by: list[str], rows_per_partition: int
) -> DataFrame:
    """Compute each group's partition count (``parts``), materialized so joins have size stats."""
    num_partitions = ceil(count("*") / rows_per_partition).cast("int").alias("parts")
    return materialize(rows.groupBy(*by).agg(num_partitions))


def _assign_partitions(rows: DataFrame, parts: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with each row's partition id, based on a hash of ``vec_id``."""
    partition_id = pmod(xxhash64("vec_id", lit(name)), col("parts")).cast("int")
    return (
        rows.join(parts, parts.columns[:-1])
        .withColumn(name, partition_id)
        .drop("parts")
    )


def _explode_partition_ids() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = vectors_df.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    dimensions = size(vector).alias("dimensions")
    return valid_df.select(
        col("vec_id").cast("long"), vector.alias("vector"), dimensions
    )


def _group_by_dimensions(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, unit vectors) for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        scaled, norms = _vectors(vectors.filter(dims == dim))
        yield dim, np.flatnonzero(dims == dim), scaled / norms[:, None]


def _vectors(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by a power of two so squaring can't overflow."""
    vectors = pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _get_child_ranges(start: int, stop: int) -> list[tuple[int, int]]:
    """Return the row ranges of the near and far children, or an empty list for a leaf."""
    middle = (start + 1 + stop) // 2
    return [(start + 1, middle), (middle, stop)] if stop - start > LEAF_ROWS else []


def _build_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, norms = _vectors(shard["vector"])
    unit_vectors = vectors / norms[:, None]
    id_hashes = mix64(shard["vec_id"].to_numpy())
    order = np.arange(len(shard))
    nearest, farthest = np.zeros((2, len(shard)))
    stack = [(0, len(shard))]
    while stack:
        start, stop = stack.pop()
        if not (children := _get_child_ranges(start, stop)):
            continue
        vantage = start + id_hashes[order[start:stop]].argmin()
        order[[start, vantage]] = order[[vantage, start]]
        descendants = order[start + 1 : stop]
        distances = chord_distance(
            unit_vectors[descendants] @ unit_vectors[order[start]]
        )
        distance_order = np.argsort(distances, kind="stable")
        descendants[:], distances = (
            descendants[distance_order],
            distances[distance_order],
        )
        for child_start, child_stop in children:
            nearest[child_start], farthest[child_start] = distances[
                [child_start - start - 1, child_stop - start - 2]
            ]
        stack += children
    tree = shard.take(order).append_column(
        "position", [np.arange(len(shard), dtype=np.int32)]
    )
    return tree.append_column("nearest", [nearest]).append_column(
        "farthest", [farthest]
    )


def _search_tree(
    tree: pa.Table, block: pa.Table, k: int, relaxation: float
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's neighbour list and the distance to its k-th neighbour."""
    if not len(tree):
        return _to_neighbour_lists(
            np.zeros((len(block), k), np.int64), np.full((len(block), k), -np.inf)
        )
    searcher = _TreeSearch(tree.sort_by("position"), block, k, relaxation)
    # The first pass follows each query's primary path to a leaf to get an initial pruning radius.
    all_queries = np.arange(len(block))
    for primary_only in (True, False):
        searcher.descend(
            0, len(tree), all_queries, np.ones(len(block), bool), primary_only
        )
    return searcher.neighbours()


def _to_neighbour_lists(
    ids: np.ndarray, scores: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_valid = np.isfinite(scores)
    pairs = pa.StructArray.from_arrays(
        [ids[is_valid], scores[is_valid]], ["vec_id", "score"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid.sum(axis=1)), pairs
    ), chord_distance(scores[:, -1])


class _TreeSearch:
    """Traverses one tree for a block of queries, tracking each query's top-k neighbours."""

    def __init__(
        self, tree: pa.Table, block: pa.Table, k: int, relaxation: float
    ) -> None:
        self._ids = tree["vec_id"].to_numpy()
        self._query_ids = block["vec_id"].to_numpy()
        self._vectors, self._norms = _vectors(tree["vector"])
        self._queries, self._query_norms = _vectors(block["vector"])
        self._nearest = tree["nearest"].to_numpy()
        self._farthest = tree["farthest"].to_numpy()
        self._relaxation = relaxation
        self._scores = np.full((len(block), k), -np.inf)
        self._found = np.zeros((len(block), k), np.int64)

    def descend(
        self,
        start: int,
        stop: int,
        queries: np.ndarray,
        on_primary_path: np.ndarray,
        primary_only: bool,
    ) -> None:
        """Search a subtree, scoring nodes on each query's primary path or else those off it."""
        children = _get_child_ranges(start, stop)
        node_rows = slice(start, start + 1 if children else stop)
        cosines = self._queries[queries] @ self._vectors[node_rows].T
        cosines /= np.outer(self._query_norms[queries], self._norms[node_rows])
        is_first_visit = on_primary_path == primary_only
        self._offer(queries[is_first_visit], start, cosines[is_first_visit])
        if not children:
            return
        distances = chord_distance(cosines[:, 0])
        is_near = distances <= self._farthest[start + 1]
        for (child_start, child_stop), routes_to_child in zip(
            children, (is_near, ~is_near)
        ):
            is_primary = on_primary_path & routes_to_child
            lower_bound = np.maximum(
                self._nearest[child_start] - distances,
                distances - self._farthest[child_start],
            )
            radius = chord_distance(self._scores[queries, -1])
            in_radius = (lower_bound - CHORD_TOLERANCE) * self._relaxation <= radius
            should_visit = is_primary if primary_only else is_primary | in_radius
            if should_visit.any():
                self.descend(
                    child_start,
                    child_stop,
                    queries[should_visit],
                    is_primary[should_visit],
                    primary_only,
                )

    def neighbours(self) -> tuple[pa.Array, np.ndarray]:
        return _to_neighbour_lists(self._found, self._scores)

    def _offer(self, queries: np.ndarray, start: int, cosines: np.ndarray) -> None:
        """Merge candidates into the top k, rescoring each pair so equal vectors tie exactly."""
        query_idx, row_idx = np.nonzero(
            cosines >= self._scores[queries, -1:] - _COSINE_TOLERANCE
        )
        query_idx = queries[query_idx]
        row_idx = row_idx + start
        is_not_self = self._query_ids[query_idx] != self._ids[row_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        dot_products = (self._queries[query_idx] * self._vectors[row_idx]).sum(axis=1)
        exact_scores = dot_products / (
            self._query_norms[query_idx] * self._norms[row_idx]
        )

        updated_queries = np.unique(query_idx)
        k = self._scores.shape[1]
        group_keys = np.append(np.repeat(updated_queries, k), query_idx)
        scores = np.append(self._scores[updated_queries], exact_scores)
        ids = np.append(self._found[updated_queries], self._ids[row_idx])
        order = np.lexsort((ids, -scores, group_keys))
        top_k = order[
            np.flatnonzero(changes(group_keys[order]))[:, None] + np.arange(k)
        ]
        self._scores[updated_queries], self._found[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
