"""Test Kneser-Ney models against the recursive definition, and predictions on held-out texts."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, pmod, xxhash64

from lossrun.llm import queries
from lossrun.llm.language_id import (
    CALIBRATION_FOLDS,
    fit_language_models,
    identify_language,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)

INPUT_SCHEMA = "text string, lang string"


def extract_trigrams(text):
    padded = "  " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    mass = (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    )
    return mass / sum(context_counts) if context_counts else lower_order_prob


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for seed in range(60)
        for lang in ("aa", "bb")
    ]
    edge_cases = [(None, "aa"), ("", "zz"), (generate_text(1, 60, "cc"), None), rows[0]]
    return with_colliding_columns(
        table(spark, rows + edge_cases, INPUT_SCHEMA), "gram", "n"
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training)


@pytest.mark.parametrize("max_grams", [500_000, 0], ids=["in arrays", "in the table"])
def test_cross_entropy_matches_reference_and_ties_break_by_name(spark, max_grams):
    train_texts = [generate_text(seed, 30) for seed in range(4)]
    rows = [(text, lang) for text in train_texts for lang in "yx"]
    identical_models = fit_language_models(
        table(spark, rows, INPUT_SCHEMA), order=3, max_grams=max_grams
    )
    counts = Counter(ngram for text in train_texts for ngram in extract_trigrams(text))
    for row in identify_language(
        make_documents(spark, [generate_text(9, 15), " Zq, KAlo!"]), identical_models
    ).collect():
        bits = [
            -math.log2(kneser_ney(counts, ngram))
            for ngram in extract_trigrams(row.text)
        ]
        assert row.cross_entropy == pytest.approx(sum(bits) / len(bits))
        assert row.lang_pred == "x"


@pytest.mark.parametrize(
    "foreign", [0, 1], ids=["halfway decides", "the quantile decides"]
)
def test_rejection_thresholds_match_reference(spark, foreign):
    rows = [
        (generate_text(seed, 12, lang), lang)
        for seed in range(60)
        for lang in ("aa", "bb")
    ]
    fold = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS))
    # Generate mislabelled texts so that the held-out fold contains outliers.
    mislabelled = table(
        spark,
        [(generate_text(seed, 12, "cc"), "aa") for seed in range(60)],
        INPUT_SCHEMA,
    )
    outliers = sorted(map(tuple, mislabelled.where(fold == 0).collect()))[:foreign]
    docs = table(spark, rows + outliers, INPUT_SCHEMA)
    rows_with_fold = docs.withColumn("fold", fold).collect()
    counts = {"aa": Counter(), "bb": Counter()}
    for row in rows_with_fold:
        counts[row.lang].update(extract_trigrams(row.text) if row.fold else [])
    surprisal = cache(lambda lang, ngram: -math.log2(kneser_ney(counts[lang], ngram)))

    def compute_cross_entropies(texts, lang):
        means = [
            np.mean([surprisal(lang, ngram) for ngram in extract_trigrams(text)])
            for text in texts
        ]
        return np.ceil(np.array(means) * 100) / 100

    fitted = fit_language_models(docs, order=3, false_rejections=0.05)
    for (lang, other_lang), calibration in zip(
        [("aa", "bb"), ("bb", "aa")], fitted.calibrations
    ):
        held_out = [
            row.text for row in rows_with_fold if row.lang == lang and not row.fold
        ]
        entropies = compute_cross_entropies(held_out, lang)
        other_entropies = compute_cross_entropies(held_out, other_lang)
        quantile = np.quantile(entropies, 0.95)
        midpoint = (np.median(entropies) + np.median(other_entropies)) / 2
        assert (quantile > midpoint) == (foreign > 0 and lang == "aa")
        assert calibration == pytest.approx(
            (np.median(entropies), max(quantile, midpoint))
        )


def test_identifies_known_languages_and_rejects_unknown_language(spark, models):
    texts = [generate_text(99, 40, lang) for lang in ("aa", "bb", "cc")]
    rows = collect_sorted_by_id(identify_language(make_documents(spark, texts), models))
    assert [language.name for language in models.languages] == ["aa", "bb"]
    assert [row.lang_pred for row in rows[:2]] == ["aa", "bb"] and rows[
        2
    ].lang_pred != "und"
    assert [row.rejected for row in rows] == [False, False, True]
    assert all(row.rejected == (row.score < 0.5) for row in rows)


def test_handles_edge_case_rows(spark, models):
    mostly_bb_text = generate_text(1, 20_000, "aa") + generate_text(2, 150_000, "bb")
    docs = with_colliding_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, mostly_bb_text], 11), "score"
    )
    rows = collect_sorted_by_id(identify_language(docs, models))
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 4]
    assert all(
        row.rejected and row.score == 0 for row in rows if row.lang_pred == "und"
    )
    assert all(0 <= row.score <= 1 for row in rows) and preserves_colliding_columns(
        rows
    )
    assert rows[-1].lang_pred == "bb"


def test_models_exceeding_per_task_ngram_limit_give_same_results(
    spark, training, models
):
    capped_models = fit_language_models(training, max_grams=600)
    capped_size, full_size = (
        sum(len(language.direct.hashes) for language in m.languages)
        for m in (capped_models, models)
    )
    assert (
        500 < capped_size <= 600 < full_size == capped_models.characters.stored.count()
    )
    assert capped_models.calibrations == models.calibrations

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(99, 400, lang) for lang in ("aa", "bb", "cc", "aa")),
    ]
    docs = with_colliding_columns(
        make_documents(spark, texts), "number", "more", "entropies", "gram", "n"
    )
    rows, expected = (
        collect_sorted_by_id(identify_language(docs, m))
        for m in (capped_models, models)
    )
    assert [row.asDict() for row in rows] == [
        pytest.approx(row.asDict()) for row in expected
    ]
    assert (
        rows[0].__fields__ == expected[0].__fields__
        and rows[0].entropies == "entropies"
    )
    assert identify_language(make_documents(spark, []), capped_models).collect() == []


def test_empty_models_reject_only_texts_without_letters(spark, models):
    empty_models = fit_language_models(table(spark, [], INPUT_SCHEMA))
    rows = collect_sorted_by_id(
        identify_language(make_documents(spark, ["some words", "42"]), empty_models)
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
    assert identify_language(make_documents(spark, []), models).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, training_folder):
    docs = queries.read_table(spark, training_folder, "documents")
    held_out = (
        queries.language_id(spark, training_folder)
        .where("held_out")
        .join(docs, "doc_id")
    )
    is_correct = (col("lang") == col("lang_pred")) & ~col("rejected")
    assert held_out.agg(avg(is_correct.cast("int"))).first()[0] > 0.97


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_folder, tmp_path):
    docs = queries.read_table(spark, sample_folder, "documents")
    corrupted_lang = expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows, expected = (
        collect_sorted_by_id(queries.language_id(spark, folder))
        for folder in (tmp_path, sample_folder)
    )
    assert [row.asDict() for row in rows] == [
        pytest.approx(row.asDict()) for row in expected
    ]
