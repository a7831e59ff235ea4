"""Tests for vantage-point tree search against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from lossrun.llm import queries, vantage_search
from lossrun.llm.vantage_search import build_index, search
from tests.llm.samples import assert_matches_sql, table, with_colliding_columns

INPUT_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbors(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    for query in range(0, len(points), 25):
        cosines = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [n for n in np.argsort(-cosines, kind="stable") if n != query][:5]
        yield from ((query, rank, n, cosines[n]) for rank, n in enumerate(nearest, 1))


@pytest.fixture(scope="module", params=[3, 48])
def case(spark, request):
    points = np.random.default_rng(1).normal(size=(1500, request.param))
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()), INPUT_SCHEMA)
    return (
        build_index(vectors, 600),
        vectors.where("vec_id % 25 = 0"),
        list(reference_neighbors(points)),
    )


def test_search_without_relaxation_is_exact_with_duplicate_vectors(case):
    index, query_df, expected = case
    rows = sorted(map(tuple, search(index, query_df, block_rows=25).collect()))
    assert rows == [pytest.approx(row) for row in expected]


def test_higher_relaxation_lowers_recall_within_error_bound(case):
    index, query_df, expected = case
    recalls = []
    for factor in (3, 200):
        rows = sorted(search(index, query_df, relaxation=factor).collect())
        for row, expected_row in zip(rows, expected, strict=True):
            assert 1 - row.score <= factor**2 * max(1 - expected_row[3], 0) + 1e-9
        actual_pairs = {(row.query_id, row.vec_id) for row in rows}
        recalls.append(
            np.mean([(query, n) in actual_pairs for query, _, n, _ in expected])
        )
    assert recalls[0] >= 0.9 and recalls[1] < recalls[0]


def test_exact_search_prunes_most_shards_on_clustered_vectors(spark, monkeypatch):
    visit_counts = []

    def count_visits(index, visits, *args, original_visit=vantage_search._visit):
        visit_counts.append(visits.count())
        return original_visit(index, visits, *args)

    monkeypatch.setattr(vantage_search, "_visit", count_visits)
    rng = np.random.default_rng(2)
    points = rng.choice(rng.normal(size=(80, 12)), 4000) + rng.normal(
        0, 0.02, (4000, 12)
    )
    vectors = table(spark, enumerate(points.tolist()), INPUT_SCHEMA)
    index = build_index(vectors, shard_rows=100)
    rows = sorted(map(tuple, search(index, vectors.where("vec_id % 25 = 0")).collect()))
    assert rows == [pytest.approx(row) for row in reference_neighbors(points)]
    assert sum(visit_counts) / 160 < index.where("position = 0").count() / 5


def test_job_default_relaxation_achieves_90_percent_recall(spark, training_folder):
    exact_df = queries.nearest_neighbours(spark, training_folder, relaxation=1)[
        "query_id", "vec_id"
    ]
    approx_df = queries.nearest_neighbours(spark, training_folder)["query_id", "vec_id"]
    true_pairs = set(exact_df.collect())
    assert len(true_pairs & set(approx_df.collect())) >= 0.9 * len(true_pairs) > 0


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0]),
        (10, [1, 0]),
        (11, [1e300, 1e300]),
    ]
    rows += [(12, [0, 2]), (12, [0, 2]), (13, [1, 0, 0])]
    vectors = with_colliding_columns(
        table(spark, rows, INPUT_SCHEMA), "vector", "shard"
    )
    actual = sorted(search(build_index(vectors), vectors).collect())
    expected_pairs = [(10, 11), (10, 12), (11, 10), (11, 12), (12, 11), (12, 10)]
    assert [(row.query_id, row.vec_id) for row in actual] == expected_pairs
    assert actual[0].score == pytest.approx(0.5**0.5)


def test_empty_index_returns_no_rows(spark):
    empty_df = table(spark, [], INPUT_SCHEMA)
    for query_df in (empty_df, table(spark, [(1, [1.0])], INPUT_SCHEMA)):
        assert search(build_index(empty_df), query_df).collect() == []


def test_job_without_relaxation_matches_reference_sql(spark, sample_folder):
    result = queries.nearest_neighbours(spark, sample_folder, relaxation=1)
    assert_matches_sql(result, "exact_neighbours", sample_folder)
