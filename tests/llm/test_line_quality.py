"""Test the linear-chain CRF against brute force, and the filter against SQL and held-out labels."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from lossrun.llm import crf, queries
from lossrun.llm.line_quality import PRIOR_MODEL, fit_line_model, label_lines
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

OFFSETS = np.array([0, 1, 7, 10])


def random_case(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    return model, rng.normal(size=(10, 3)), rng.integers(0, 2, 10)


def score_all_paths(model, features):
    return {
        path: features @ model.weights @ path
        + sum(model.transitions[pair] for pair in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_likelihood_match_brute_force(seed):
    model, features, labels = random_case(seed)
    path_scores = [
        score_all_paths(model, doc_features)
        for doc_features in np.split(features, OFFSETS[1:-1])
    ]
    best_labels = [
        label for scores in path_scores for label in max(scores, key=scores.get)
    ]
    assert crf.viterbi(model, features, OFFSETS).tolist() == best_labels
    loss = sum(
        np.logaddexp.reduce([*scores.values()]) - scores[tuple(path)]
        for scores, path in zip(path_scores, np.split(labels, OFFSETS[1:-1]))
    )
    assert crf.negative_log_likelihood(model, features, labels, OFFSETS)[
        0
    ] == pytest.approx(loss)


def test_fit_converges_to_local_minimum():
    prior, features, labels = random_case(0)
    prior_params = np.append(*prior)

    def loss(params):
        model = crf.LinearChainCRF(params[:3], params[3:].reshape(2, 2))
        nll = crf.negative_log_likelihood(model, features, labels, OFFSETS)[0]
        return nll + ((params - prior_params) ** 2).sum() / 2

    fitted_params = np.append(*crf.fit(features, labels, OFFSETS, prior, 1.0))
    for step in 0.02 * np.eye(7):
        assert (
            loss(fitted_params - step)
            > loss(fitted_params)
            < loss(fitted_params + step)
        )


def test_counts_and_base_rules_match_hand_computed_values(spark):
    duplicate_lines = "a b c d e\n\na b c d e\n \n \n"
    texts = [
        duplicate_lines + generate_text(1, 40),
        duplicate_lines + generate_text(1, 39),
        generate_text(2, 9),
        generate_text(2, 10),
        "é# <b> |",
    ]
    rows = collect_sorted_by_id(label_lines(make_documents(spark, texts), PRIOR_MODEL))
    assert [row.base_failed for row in rows] == [False, True, True, False, True]
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[0].n_dup_lines) == (50, 10, 1)
    assert (rows[4].n_words, rows[4].word_chars, rows[4].n_symbols) == (2, 7, 4)


def test_filters_documents_by_content_share(spark):
    menu = " | ".join(generate_text(3, 30).split())
    texts = [f"{menu}\n\n{generate_text(4, 120)}", f"{menu}\n{generate_text(5, 10)}"]
    rows = collect_sorted_by_id(label_lines(make_documents(spark, texts), PRIOR_MODEL))
    assert [(row.boilerplate_lines, row.kept) for row in rows] == [
        ([0], True),
        ([0], False),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (20, generate_text(6, 200_000)),
        (21, generate_text(7, 50)),
        (21, generate_text(7, 50)),
        (None, generate_text(8, 50)),
    ]
    docs = table(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *valid_rows],
        "doc_id long, text string",
        14,
    )
    rows = collect_sorted_by_id(
        label_lines(with_colliding_columns(docs, "kept"), PRIOR_MODEL)
    )
    assert [row.n_words for row in rows] == [
        len((row.text or "").encode().split()) for row in rows
    ]
    assert [row.doc_id for row in rows if row.kept] == [
        None,
        20,
        21,
        21,
    ] and preserves_colliding_columns(rows)


def test_fit_returns_prior_without_training_examples(spark):
    labels = table(spark, [(0, 1), (1, None), (None, 0)], "doc_id long, quality int")
    for docs in (
        make_documents(spark, []),
        make_documents(spark, [None, generate_text(1, 20)]),
    ):
        assert fit_line_model(docs, labels) is PRIOR_MODEL
    assert label_lines(make_documents(spark, []), PRIOR_MODEL).collect() == []


@pytest.fixture(scope="module")
def fitted(spark, training_folder):
    """Return a fitted model and the labelled documents held out from its training."""
    docs, labels = (
        queries.read_table(spark, training_folder, name)
        for name in ("documents", "labels")
    )
    held_out = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    return fit_line_model(docs, labels.where("doc_id % 2 = 0")), held_out


def test_fitted_model_flags_menus_and_footers_in_high_quality_documents(spark, fitted):
    model, held_out = fitted
    clean_docs = label_lines(held_out.where("quality = 1"), model).where(
        "boilerplate_lines = array()"
    )
    # Synthetic boilerplate lines.
    menu = "Home | About | Contact | Login | Privacy"
    footer = "© 2026 Example | Terms | Cookies"
    texts, expected_lines = [], []
    for i, lines in enumerate(row.text.split("\n") for row in clean_docs.collect()):
        menu_index = i % len(lines)
        texts.append(
            "\n".join([*lines[:menu_index], menu, *lines[menu_index:], footer])
        )
        expected_lines.append([menu_index, len(lines) + 1])
    rows = collect_sorted_by_id(label_lines(make_documents(spark, texts), model))
    assert (
        np.mean(
            [row.boilerplate_lines == lines for row, lines in zip(rows, expected_lines)]
        )
        > 0.9
    )

    first_doc = make_documents(spark, texts[:1])
    share = rows[0].content_share
    kept_flags = [
        label_lines(first_doc, model, threshold).first().kept
        for threshold in (share, share + 1e-9)
    ]
    assert share < 1 and kept_flags == [True, False]


def test_viterbi_breaks_ties_toward_content():
    zero_model = crf.LinearChainCRF(np.zeros(3), np.zeros((2, 2)))
    assert crf.viterbi(zero_model, np.ones((10, 3)), OFFSETS).all()


def test_held_out_predictions_match_labels(spark, fitted):
    model, held_out = fitted
    predictions = label_lines(held_out, model)
    keep_rates_df = (
        predictions.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
    header_footer_doc = make_documents(
        spark, [f"Kalo minu pe.\n{generate_text(1, 120)}\nKalo minu pe."]
    )
    row = label_lines(header_footer_doc, model).first()
    assert row.kept and row.boilerplate_lines == [4]


def test_job_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        queries.line_quality(spark, sample_folder), "word_statistics", sample_folder
    )
