"""Tests for the communication matrix distribution, exact shard sizes and uniform shuffling."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from lossrun.llm import queries, sharding
from lossrun.llm.hypergeometric import sample_hypergeometric
from lossrun.llm.sharding import (
    build_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    preserves_colliding_columns,
    table,
    with_colliding_columns,
)


def assert_round_robin_positions(rows, num_shards):
    positions = sorted((row.slot, row.shard) for row in rows)
    assert positions == [divmod(i, num_shards) for i in range(len(rows))]


def build_shard_matrix(spark, sizes, num_shards, seed=1):
    sizes_df = table(spark, enumerate(sizes), "partition long, count long")
    matrix = np.zeros((len(sizes), num_shards), np.int64)
    for partition, shard, count in build_communication_matrix(
        sizes_df, len(sizes), num_shards, seed
    ).collect():
        matrix[partition, shard] = count
    return matrix


def drawn(spark, good, bad, draws):
    params = [lit(value).cast("long") for value in (good, bad, draws)]
    return np.array(
        spark.range(20_000)
        .select(sample_hypergeometric(*params, col("id")))
        .toArrow()[0]
    )


def hypergeometric_pmf(k, good, bad, draws):
    return math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        ([], 4),
        ([1], 4),
        ([5, 0, 41, 2], 4),
        ([4 * 10**12, 3 * 10**9 + 1], 4),
        ([*range(40)], 70),
    ],
)
def test_matrix_has_exact_row_and_column_sums(spark, sizes, shards):
    matrix = build_shard_matrix(spark, sizes, shards)
    assert matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1 and (matrix >= 0).all()


@pytest.mark.parametrize("urn", [(5, 10, 6), (1, 900, 30), (700, 300, 950)])
def test_samples_follow_hypergeometric_distribution(spark, urn):
    observed = np.bincount(drawn(spark, *urn), minlength=urn[2] + 1) / 20_000
    assert observed == pytest.approx(
        [hypergeometric_pmf(k, *urn) for k in range(urn[2] + 1)], abs=0.01
    )


def test_large_population_samples_have_expected_mean_and_variance(spark):
    counts = drawn(spark, 10**13, 3 * 10**13, 2 * 10**13)
    standardized = (counts - 5 * 10**12) / math.sqrt(5 * 10**12 * 0.75 * 0.5)
    assert (standardized.mean(), standardized.std()) == pytest.approx((0, 1), abs=0.02)


def test_matrix_entries_follow_hypergeometric_distribution_across_levels(spark):
    observed = (
        np.bincount(build_shard_matrix(spark, [80] * 200, 40).ravel(), minlength=81)
        / 8_000
    )
    assert observed == pytest.approx(
        [hypergeometric_pmf(k, 400, 15_600, 80) for k in range(81)], abs=0.02
    )


def test_shuffle_matches_reference_using_same_matrix(spark):
    def seeded_hash(salt, *values):
        state = 42
        for chunk in (
            struct.pack("<q", 7),
            salt,
            *(struct.pack("<q", n) for n in values),
        ):
            state = xxhash.xxh64_intdigest(chunk, state)
        return state - (state >> 63 << 64)

    partitions = [[] for _ in range(12)]
    shards = [[] for _ in range(5)]
    for doc_id in sorted(range(999), key=lambda doc_id: seeded_hash(b"local", doc_id)):
        partitions[seeded_hash(b"partition", doc_id) % 12].append(doc_id)
    for partition, counts in enumerate(
        build_shard_matrix(spark, [*map(len, partitions)], 5, seed=7)
    ):
        for rank, (doc_id, shard) in enumerate(
            zip(partitions[partition], np.repeat(range(5), counts)), 1
        ):
            sort_key = seeded_hash(b"lane", partition, rank) % 3, seeded_hash(
                b"arrival", partition, rank
            )
            shards[shard].append((sort_key, doc_id))
    expected = [
        (doc_id, shard, slot)
        for shard, rows in enumerate(shards)
        for slot, (_, doc_id) in enumerate(sorted(rows))
    ]
    shuffled = shuffle_into_shards(
        spark.range(999).toDF("doc_id"), 5, seed=7, partitions=12
    )
    assert collect_sorted_by_id(shuffled) == sorted(expected)


def test_order_is_random_and_reproducible_by_seed(spark):
    def run_shuffle(seed, input_partitions):
        df = spark.range(4003, numPartitions=input_partitions).select(
            col("id").alias("doc_id")
        )
        return collect_sorted_by_id(shuffle_into_shards(df, 4, seed, partitions=20))

    rows = run_shuffle(1, 2)
    assert_round_robin_positions(rows, 4)
    assert rows == run_shuffle(1, 7) != run_shuffle(2, 2)
    assert np.abs(np.corrcoef(np.array(rows).T) - np.eye(3)).max() < 0.06
    same_shard_rate = np.mean([a.shard == b.shard for a, b in zip(rows, rows[1:])])
    assert same_shard_rate == pytest.approx(1 / 4, abs=0.03)


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    counts = [
        sharding.get_partition_count(row_count) for row_count in (0, 10**10, 10**13)
    ]
    assert counts == [1024, 100_000, 10**8]
    monkeypatch.setattr(sharding, "ROWS_PER_PARTITION", 2)
    docs = spark.range(3001).toDF("doc_id")
    rows = collect_sorted_by_id(shuffle_into_shards(docs, 4))
    assert_round_robin_positions(rows, 4)
    assert rows == collect_sorted_by_id(shuffle_into_shards(docs, 4, partitions=1501))


def test_sparse_matrix_scales_to_many_shards_and_partitions(spark):
    docs = spark.range(300).toDF("doc_id")
    assert_round_robin_positions(
        shuffle_into_shards(docs, 65_536, partitions=1024).collect(), 65_536
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 10**5]),
        (3, "one"),
        (3, "two"),
        (None, "no id"),
    ]
    docs = with_colliding_columns(
        table(spark, input_rows, "doc_id long, text string"), "slot"
    )
    write_shards(shuffle_into_shards(docs), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_round_robin_positions(rows, 16)
    assert Counter(row[:2] for row in rows) == Counter(
        input_rows
    ) and preserves_colliding_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents(spark, [])).collect() == []


def test_job_shards_all_documents_without_python_udfs_or_global_sort(
    spark, sample_folder
):
    result = queries.uniform_shards(spark, sample_folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "RDD", "rangepartitioning")
    )
    docs = collect_sorted_by_id(queries.read_table(spark, sample_folder, "documents"))
    texts = [doc.text.encode() for doc in docs]
    rows = collect_sorted_by_id(result)
    assert_round_robin_positions(rows, 16)
    assert [row[1:4] for row in rows] == [
        (len(t) + 1, zlib.crc32(t), "rows") for t in texts
    ]
