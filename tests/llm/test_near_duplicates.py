"""Test sketches, linking and connected components against exact, brute-force references."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from lossrun.llm import hyperminhash, linking, near_duplicates, queries
from lossrun.llm.arrays import lengths_to_offsets
from lossrun.llm.components import connected_components
from lossrun.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lossrun.llm.rare_shingles import possible_links
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)


def reference_connected_components(n_nodes, links):
    roots = list(range(n_nodes))
    for pair in links:
        low, high = sorted(roots[node] for node in pair)
        roots = [low if root == high else root for root in roots]
    return roots


def reference_clusters(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = reference_connected_components(len(texts), links)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def build_sketches(hash_sets):
    sizes = np.array([len(hashes) for hashes in hash_sets])
    return (
        hyperminhash.compute_sketches(
            np.concatenate([np.sort(hashes) for hashes in hash_sets]),
            lengths_to_offsets(sizes),
        ),
        sizes,
    )


def random_hashes(*shape):
    return np.random.default_rng(1).integers(0, 2**64, shape, np.uint64)


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101011 << 42
    registers, _ = build_sketches([np.array([min_hash, min_hash | 1 << 55], np.uint64)])
    assert (
        registers[0, 7] == 4 << 10 | 0b1010101011 and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [40, 800, 40_000])
def test_jaccard_estimate_is_unbiased(size):
    pairs = [
        build_sketches([row[: size * 7 // 8], row[size // 8 :]])
        for row in random_hashes(40, size)
    ]
    estimates = [hyperminhash.estimate_jaccard(*pair)[0][0, 1] for pair in pairs]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)


def test_jaccard_estimate_corrects_for_random_collisions():
    registers, sizes = build_sketches(random_hashes(300, 3000))
    pairs = np.triu_indices(300, 1)
    collision_rate = (registers[:, None] == registers).mean(axis=2)[pairs].mean()
    assert (
        abs(hyperminhash.estimate_jaccard(registers, sizes)[0][pairs].mean())
        < collision_rate / 10
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    links = [*zip(path, path[1:]), *((99, node) for node in range(60, 99))]
    links += [rng.sample(range(100, 200), 2) for _ in range(70)]
    edges = table(
        spark, [(max(pair), min(pair)) for pair in links], "node long, root long"
    )
    expected = [
        pair
        for pair in enumerate(reference_connected_components(200, links))
        if pair[0] != pair[1]
    ]
    assert collect_sorted_by_id(connected_components(edges)) == expected


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A\tb c\nd e f g h",
        "p q r s t u",
    ]
    texts += [
        "p q r s t u v",
        "É b",
        "é b",
        generate_text(1, 50_000),
        generate_text(1, 45_000),
    ]
    rows = collect_sorted_by_id(find_near_duplicates(make_documents(spark, texts)))
    assert rows == reference_clusters(texts)
    assert [row.kept for row in rows[-8:]] == [
        True,
        False,
        True,
        True,
        True,
        True,
        True,
        False,
    ]


def test_groups_spanning_multiple_blocks_match_reference_clusters(spark):
    rng = random.Random(3)
    words = generate_text(3, 400).split()
    texts = []
    for i in range(90):
        edited = words[:100]
        for _ in range(rng.randint(1, 5)):
            edited[rng.randrange(100)] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [" ".join(words[start : start + 100]) for start in range(0, 150, 12)]
    rng.shuffle(texts)
    assert collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts), block_rows=16)
    ) == reference_clusters(texts)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_rare_shingles_connect_every_similar_pair(spark, percent):
    rng = random.Random(percent)
    shingle_pools = [range(12 * i, 12 * i + 12) for i in range(400)]
    shingle_sets = [
        set(rng.sample(pool, rng.randint(6, 11)))
        for pool in shingle_pools
        for _ in range(3)
    ]
    shingles_df = table(
        spark,
        list(enumerate(map(sorted, shingle_sets))),
        "node long, shingles array<long>",
    )
    roots = reference_connected_components(
        len(shingle_sets), possible_links(shingles_df, percent).collect()
    )
    is_connected = [
        roots[i] == roots[j]
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert is_connected and all(is_connected)


def test_shared_template_links_only_sets_with_few_unique_shingles(spark):
    unique_counts = [5, 25, 26, *[30] * 200]
    shingle_sets = [
        [*range(90), *range(100 * i, 100 * i + n_unique)]
        for i, n_unique in enumerate(unique_counts, 1)
    ]
    shingles_df = table(
        spark, list(enumerate(shingle_sets)), "node long, shingles array<long>"
    )
    assert possible_links(shingles_df, 75).collect() == [(1, 0)]


def test_splits_large_template_groups_without_losing_links(spark):
    rng, texts = random.Random(6), []
    for template, min_words in (
        (generate_text(6, 100), 20),
        (generate_text(7, 100), 8),
    ):
        for _ in range(120):
            unique_words = [
                f"own{len(texts)}x{i}" for i in range(rng.randint(min_words, 60))
            ]
            texts.append(" ".join([template, *unique_words]))
    texts += [f"{text} again" for text in texts[::9]]
    rng.shuffle(texts)
    with patch.object(
        near_duplicates, "possible_links", wraps=possible_links
    ) as possible_links_spy:
        rows = collect_sorted_by_id(
            find_near_duplicates(make_documents(spark, texts), block_rows=6)
        )
    assert possible_links_spy.called and rows == reference_clusters(texts)


def test_shuffled_text_count_scales_linearly_with_revision_chain_length(spark):
    def count_shuffled_texts(n_docs):
        ids = random.Random(7).sample(range(n_docs), n_docs)
        # Each revision shifts by five words, except for one larger shift that breaks the chain.
        starts = [5 * i + 12 * (i >= 100) for i in range(n_docs)]
        texts = [
            " ".join(f"w{n}" for n in range(start, start + 100)) for start in starts
        ]
        docs = table(spark, zip(ids, texts), "doc_id long, text string")
        with patch.object(
            linking, "map_batches", wraps=linking.map_batches
        ) as map_batches_spy:
            rows = collect_sorted_by_id(find_near_duplicates(docs, block_rows=64))
        expected = [min(ids[:100])] * 100 + [min(ids[100:])] * (n_docs - 100)
        assert [rows[doc_id].component_id for doc_id in ids] == expected
        input_dfs = [call.args[0] for call in map_batches_spy.call_args_list]
        return sum(df.count() for df in input_dfs if "text" in df.columns)

    assert count_shuffled_texts(2_000) < 2.3**2 * count_shuffled_texts(500)


def test_deduplicates_repeated_rows_and_keeps_null_ids(spark):
    text_a = generate_text(4, 50)
    text_b = generate_text(5, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_a),
        (3, text_b),
        (4, None),
    ]
    deduplicated = collect_sorted_by_id(
        drop_near_duplicates(
            with_colliding_columns(table(spark, rows, "doc_id long, text string"))
        )
    )
    assert [row.doc_id for row in deduplicated] == [
        None,
        None,
        1,
        3,
        4,
    ] and preserves_colliding_columns(deduplicated)


def test_id_with_two_texts_merges_both_clusters(spark):
    text_a = generate_text(8, 50)
    text_b = generate_text(9, 50)
    docs = table(
        spark,
        [(3, text_a), (4, text_b), (5, text_a), (5, text_b)],
        "doc_id long, text string",
    )
    assert [row.component_id for row in find_near_duplicates(docs).collect()] == [3] * 4


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_folder):
    result = queries.near_duplicates(spark, sample_folder)
    assert_matches_sql(result, "shingle_components", sample_folder)
