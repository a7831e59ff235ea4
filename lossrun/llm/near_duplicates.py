"""Near-duplicate detection with HyperMinHash sketches of word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Assign nodes that match on a band of compressed registers to the same LSH bucket.
3. Within each bucket, link nodes into candidate clusters by collision-corrected Jaccard estimate.
4. Within each cluster, verify edges on the full shingle sets and compute connected components.

Texts that share a template land in the same buckets without being near duplicates. Such a skewed
group is kept whole in step 3 and split by its rarest shingles in step 4, which loses no edges. Any
group that is still skewed, such as a long chain of revisions, is verified bucket by bucket.

Shingles are compared by 64-bit hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from lossrun.llm.arrays import (
    to_binary_array,
    changes,
    factorize,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
)
from lossrun.llm.batches import (
    Columns,
    with_arrow_columns,
    store,
    unique_column_name,
    sanitize_utf8,
)
from lossrun.llm.components import connected_components
from lossrun.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    compute_sketches,
)
from lossrun.llm.linking import (
    link_overlapping_groups,
    link_whole_groups,
    find_spanning_edges,
)
from lossrun.llm.rare_shingles import possible_links
from lossrun.llm.words import split_words, window_hashes
from lossrun.sources.scratch import materialize

# A pair at the threshold misses all bands, or is underestimated, about once in a million times.
MAX_MISS_PROBABILITY = 2e-6
ESTIMATE_TOLERANCE_STDDEVS = 5

_SHINGLES_PER_BLOCK_ROW = 1024
_MATRIX_COLUMNS = 4096


def find_near_duplicates(
    docs: DataFrame,
    threshold_percent: int = 75,
    shingle_size: int = 5,
    block_rows: int = 256,
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id and kept.

    Documents are linked if their ASCII-lowercased word shingle sets have a Jaccard similarity of at
    least ``threshold_percent``. ``component_id`` is the minimum id in the connected component, and
    that document is kept. Each task compares blocks of about ``block_rows`` documents, or fewer if
    the documents are long.

    A text with fewer than ``shingle_size`` words forms one shingle, and long texts are not
    truncated. Null texts and texts without words are never linked. Neither are rows with a null id,
    which get a null component. Other rows that share an id share a component. Extra columns are
    ignored. Empty input yields empty output.
    """
    if not 0 < threshold_percent <= 100 or shingle_size < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and shingle_words be positive"
        )

    def sketch_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(texts, shingle_size)
        registers = compute_sketches(hashes, offsets).ravel()
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ],
            "registers": to_binary_array(registers, np.arange(len(offsets)) * BUCKETS),
        }

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    schema = "n_shingles long, digest binary, registers binary"
    sketches = store(
        with_arrow_columns(texts, sketch_shingles, schema, col("text")).drop("text")
    )
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    by_digest = linkable.groupBy("digest", "n_shingles")
    nodes = store(
        by_digest.agg(
            F.min("doc_id").alias("node"), first("registers").alias("registers")
        )
    )
    buckets = _find_lsh_buckets(nodes, threshold_percent / 100)
    candidate_clusters = connected_components(
        _find_candidate_edges(nodes, buckets, threshold_percent / 100, block_rows)
    )
    edges = _find_verified_edges(
        texts,
        nodes,
        buckets,
        candidate_clusters,
        threshold_percent,
        shingle_size,
        block_rows,
    )
    edges = edges.unionByName(_find_duplicate_id_edges(linkable, nodes))
    roots = nodes.select("digest", "node").join(
        connected_components(edges), "node", "left"
    )

    doc_id = col("doc_id")
    component = when(doc_id.isNotNull(), coalesce("root", "node", doc_id))
    return sketches.join(roots, "digest", "left").select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        doc_id.eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_percent: int = 75, shingle_size: int = 5
) -> DataFrame:
    """Remove near-duplicate rows from ``docs``, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id are
    kept. Only rows with duplicate ids are sorted.
    """
    components = find_near_duplicates(docs, threshold_percent, shingle_size)
    flagged_ids = store(
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    rank_col = unique_column_name(docs, "place")
    row_number = F.row_number().over(
        W.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    duplicate_id_docs = docs.join(
        materialize(flagged_ids.where("kept").select("doc_id")), "doc_id", "left_semi"
    )
    deduplicated = (
        duplicate_id_docs.withColumn(rank_col, row_number)
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    unique_docs = docs.where("doc_id IS NOT NULL").join(
        flagged_ids.select("doc_id"), "doc_id", "left_anti"
    )
    return (
        docs.where("doc_id IS NULL").unionByName(unique_docs).unionByName(deduplicated)
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ).take(words.numbers)
    hashes = window_hashes(word_hashes, shingle_size)
    hash_sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if stop - start >= shingle_size:
            sorted_hashes = np.sort(hashes[start : stop - shingle_size + 1])
            hash_sets.append(sorted_hashes[changes(sorted_hashes)])
        else:
            hash_sets.append(
                window_hashes(word_hashes[start:stop], max(stop - start, 1))
            )
    return np.concatenate(hash_sets), lengths_to_offsets(
        [len(hash_set) for hash_set in hash_sets]
    )


def choose_band_rows(threshold: float) -> int:
    """Return the largest band size that keeps misses at ``threshold`` within ``MAX_MISS_PROBABILITY``."""
    valid_sizes = (
        n
        for n in range(1, 17)
        if (1 - threshold**n) ** (BUCKETS // n) <= MAX_MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def _find_lsh_buckets(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the members (group, node) of each LSH bucket that holds more than one node."""
    band_rows = choose_band_rows(threshold)

    def compute_bands(registers: pa.Array) -> Columns:
        keys = band_keys(_decode_registers(registers), band_rows)
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        return {"bands": pa.ListArray.from_arrays(offsets, keys.ravel())}

    banded = with_arrow_columns(
        nodes, compute_bands, "bands array<long>", col("registers")
    )
    node_bands = store(banded.select("node", "bands")).select(
        "node", explode("bands").alias("band")
    )
    # Derive the bucket id from its members, so a bucket that recurs across bands is compared once.
    bucket_id = bit_xor(xxhash64("node")).alias("group")
    buckets = (
        node_bands.groupBy("band")
        .agg(bucket_id, count("*").alias("size"))
        .where("size > 1")
    )
    # Join from storage so that adaptive query execution can split a skewed bucket across tasks.
    return store(
        node_bands.join(store(buckets), "band").select("group", "node").distinct()
    )


def _find_candidate_edges(
    nodes: DataFrame, buckets: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return edges between nodes in a bucket whose Jaccard estimate is near or above the threshold."""
    min_estimate = (
        threshold
        - ESTIMATE_TOLERANCE_STDDEVS * (threshold * (1 - threshold) / BUCKETS) ** 0.5
    )

    def is_candidate(tile: pa.RecordBatch) -> np.ndarray:
        registers = _decode_registers(tile["registers"])
        estimates, num_filled = estimate_jaccard(
            registers, tile["n_shingles"].to_numpy()
        )
        # In a tiny set, two shingles colliding in a sketch bucket shift the estimate by a whole register.
        return estimates + 1 / num_filled >= min_estimate

    payloads = nodes.select("node", "n_shingles", "registers")
    members = buckets.withColumn("load", lit(1 / block_rows))
    return find_spanning_edges(members, payloads, is_candidate, link_whole_groups)


def _find_verified_edges(
    texts: DataFrame,
    nodes: DataFrame,
    buckets: DataFrame,
    candidate_clusters: DataFrame,
    threshold_percent: int,
    shingle_size: int,
    block_rows: int,
) -> DataFrame:
    """Return edges within each candidate cluster whose exact Jaccard similarity meets the threshold."""

    def is_similar(tile: pa.RecordBatch) -> np.ndarray:
        hashes, offsets = shingle_sets(tile["text"], shingle_size)
        intersections = _intersection_sizes(hashes, offsets)
        sizes = np.diff(offsets)
        return 100 * intersections >= threshold_percent * (
            sizes[:, None] + sizes - intersections
        )

    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(texts, shingle_size)
        return {"shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}

    def link_skewed_groups(skewed_members: DataFrame) -> DataFrame:
        skewed_texts = payloads.join(skewed_members, "node", "left_semi")
        shingles = with_arrow_columns(
            skewed_texts, compute_shingles, "shingles array<long>", col("text")
        ).drop("text")
        subgroups = _component_members(
            connected_components(possible_links(shingles, threshold_percent)),
            nodes,
            block_rows,
        )
        subgroups = _relabel_by_smallest_set(store(subgroups))
        return find_spanning_edges(subgroups, payloads, is_similar, link_per_bucket)

    def link_per_bucket(skewed_members: DataFrame) -> DataFrame:
        loads = (
            members.join(skewed_members, "node", "left_semi")
            .select("node", "load")
            .distinct()
        )
        return link_overlapping_groups(
            store(buckets.join(loads, "node")), payloads, is_similar
        )

    candidates = _component_members(candidate_clusters, nodes, block_rows).drop(
        "n_shingles"
    )
    node_texts = texts.withColumnRenamed("doc_id", "node")
    members = store(node_texts.join(candidates.hint("shuffle_hash"), "node"))
    payloads = members.select("node", "text").distinct()
    return find_spanning_edges(
        members.drop("text"), payloads, is_similar, link_skewed_groups
    )


def _find_duplicate_id_edges(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each duplicate id to the nodes of all its texts, which may have other ids."""
    duplicate_ids = materialize(sketches.groupBy("doc_id").count().where("count > 1"))
    doc_nodes = sketches.join(duplicate_ids, "doc_id", "left_semi").join(
        nodes, "digest"
    )
    return doc_nodes.select(col("doc_id").alias("node"), col("node").alias("root"))


def _component_members(
    components: DataFrame, nodes: DataFrame, block_rows: int
) -> DataFrame:
    """Return (node, group, n_shingles, load) for every component member, including roots."""
    endpoints = explode(array("node", "root")).alias("node")
    members = components.select(col("root").alias("group"), endpoints).distinct()
    load = greatest(col("n_shingles") / _SHINGLES_PER_BLOCK_ROW, lit(1)) / block_rows
    return members.join(nodes.select("node", "n_shingles", load.alias("load")), "node")


def _relabel_by_smallest_set(members: DataFrame) -> DataFrame:
    """Relabel each group with the node that has the fewest shingles, making that node a pivot.

    The smallest set adds the least to a shared template, so it has the most edges.
    """
    smallest = F.min(struct("n_shingles", "node"))["node"].alias("smallest")
    labelled = members.join(store(members.groupBy("group").agg(smallest)), "group")
    return store(labelled.select(col("smallest").alias("group"), "node", "load"))


def _decode_registers(registers: pa.Array) -> np.ndarray:
    return flatten_bytes(registers)[0].view("<u2").reshape(-1, BUCKETS)


def _intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes shared by each pair of different sets, using an incidence matrix product."""
    codes, _ = factorize(hashes)
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    rows = segment_ids(offsets)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    num_sets = len(offsets) - 1
    num_columns = np.count_nonzero(is_shared)
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (num_sets, min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
