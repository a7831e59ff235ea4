"""Test fitted models for optimality conditions, holdout accuracy and degenerate inputs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, median, sequence, when

from lossrun import plans
from lossrun.config import NEWER_CLAIMS_FROM
from lossrun.models.relativities import FACTORS, fit_relativities
from lossrun.models.review_targets import (
    TARGET_COLUMN,
    refit_risk_weights,
    score_newer_claims,
)
from lossrun.models.settlement_time import forecast_newer_claims
from lossrun.operators.star import Star
from tests.builders import collect_by_key, claim, make_df, make_star


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_target_model_matches_or_beats_risk_score_auc_on_holdout(
    spark, training_folder
):
    scored = plans.review_target_model(spark, training_folder).toPandas()
    assert scored.target_probability.between(0, 1).all()
    labelled = scored.dropna()
    baseline_auc = area_under_curve(
        labelled.fraud_risk_score.astype(float), labelled[TARGET_COLUMN]
    )
    assert (
        area_under_curve(labelled.target_probability, labelled[TARGET_COLUMN])
        >= baseline_auc
    )
    assert labelled.target_probability.mean() == pytest.approx(
        labelled[TARGET_COLUMN].mean(), abs=0.025
    )


def test_settlement_model_beats_median_baseline_on_holdout(spark, training_folder):
    claims = Star.open(spark, training_folder).claims
    median_df = claims.where(col("report_date") < NEWER_CLAIMS_FROM).agg(
        median("settlement_days")
    )
    settled = plans.settlement_days_model(spark, training_folder).toPandas().dropna()
    mae = (settled.predicted_days - settled.settlement_days).abs().mean()
    assert mae <= 0.8 * (settled.settlement_days - median_df.first()[0]).abs().mean()
    assert (
        settled.expected_breach == (settled.predicted_days > settled.sla_target_days)
    ).all()


@pytest.mark.parametrize(
    ("predict", "column", "outcome"),
    [
        (score_newer_claims, "target_probability", TARGET_COLUMN),
        (forecast_newer_claims, "predicted_days", "settlement_days"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    awkward_star, predict, column, outcome
):
    split_date = date(2025, 9, 1)
    claims = awkward_star.claims
    is_holdout = col("report_date") >= split_date
    predictions = collect_by_key(predict(claims, split_date), "claim_id", column)
    assert len(predictions) == claims.where(is_holdout).count()
    assert all(0 <= value < 1_000 for value in predictions.values())
    relabelled_df = claims.withColumn(
        outcome, when(is_holdout, 1).otherwise(col(outcome))
    )
    assert collect_by_key(
        predict(relabelled_df, split_date), "claim_id", column
    ) == pytest.approx(predictions)


@pytest.mark.parametrize(
    ("flags", "expected"), [([], 0.0), ([1, 1], 1.0), ([0, 1], 0.5)]
)
def test_model_predicts_mean_on_uninformative_training_data(spark, flags, expected):
    rows = [claim(number, **{TARGET_COLUMN: flag}) for number, flag in enumerate(flags)]
    claims = make_df(
        spark,
        "fact_claims",
        [*rows, claim(9, report_date="2026-02-02", region_key=None)],
    )
    assert (
        score_newer_claims(claims, NEWER_CLAIMS_FROM).first().target_probability
        == expected
    )


@pytest.mark.parametrize("folder", ["training_folder", "awkward_folder"])
def test_refitted_weights_maximize_likelihood(request, spark, folder):
    folder = request.getfixturevalue(folder)
    enriched_df = Star.open(spark, folder).claims_with(
        "claim_type", "channel", "region"
    )
    claims = enriched_df.where(col(TARGET_COLUMN).isin(0, 1)).toPandas()
    features = pd.DataFrame(
        {
            "intercept": 1,
            "delay": claims.reporting_delay_days.clip(upper=24).fillna(0),
            "prior": claims.prior_claims_count.clip(upper=4).fillna(0),
            "theft": claims.claim_type == "Theft",
            "fire": claims.claim_type == "Fire",
            "large_loss": claims.claim_amount.astype(float) >= 250_000,
            "channel": claims.channel.isin(["Digital", "Direct"]),
            "new_policy": claims.policy_tenure_months < 9,
            "region": claims.region.isin(["Aldermark", "KirraVale-Tessock"]),
        }
    )
    fitted = (
        plans.risk_weight_refit(spark, folder)
        .toPandas()
        .set_index("term")
        .loc[features.columns]
    )
    design_matrix = features.to_numpy(float)
    probabilities = 1 / (1 + np.exp(-design_matrix @ fitted.weight.to_numpy()))
    hessian = design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
    newton_step = np.linalg.solve(
        hessian, design_matrix.T @ (claims[TARGET_COLUMN] - probabilities)
    )
    assert np.abs(newton_step).max() < 1e-6
    assert np.allclose(fitted.odds_ratio, np.exp(fitted.weight))
    assert set(fitted.training_claims) == {len(claims)}


@pytest.mark.parametrize(
    "flags", [[], [0, 0], [0, 1]], ids=["none", "alike", "separable"]
)
def test_refit_returns_all_terms_when_no_optimum_exists(spark, flags):
    rows = [
        claim(n, prior_claims_count=n, **{TARGET_COLUMN: flag})
        for n, flag in enumerate(flags)
    ]
    counts = collect_by_key(
        refit_risk_weights(make_star(spark, rows)), "term", "training_claims"
    )
    assert len(counts) == 9 and set(counts.values()) == {len(flags)}


def assert_fitted_totals_match_actual(star: Star, relativities_df) -> None:
    relativities = relativities_df.toPandas()
    claims = (
        star.claims_with(*FACTORS, how="inner").where("claim_amount > 0").toPandas()
    )
    claims["loss_year"] = [str(day.year) for day in claims.loss_date]
    claims["actual"] = claims.claim_amount.astype(float)
    claims["fitted"] = relativities.query("factor == 'base'").relativity.item()
    for factor in FACTORS:
        factor_levels = (
            relativities[relativities.factor == factor]
            .set_index("member_label")
            .sort_index()
        )
        assert factor_levels.claims.to_dict() == claims[factor].value_counts().to_dict()
        assert factor_levels.relativity[factor_levels.claims.idxmax()] == 1
        claims["fitted"] *= claims[factor].map(factor_levels.relativity)
    for factor in FACTORS:
        totals = claims.groupby(factor)[["fitted", "actual"]].sum()
        assert np.allclose(totals.fitted, totals.actual, rtol=1e-6, atol=0)


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_relativities_reproduce_actual_totals_per_factor_level(request, spark, folder):
    folder = request.getfixturevalue(folder)
    assert_fitted_totals_match_actual(
        Star.open(spark, folder), plans.severity_relativities(spark, folder)
    )


@pytest.mark.parametrize(
    "others",
    [
        [],
        [{"product_key": 7, "claim_type_key": 2, "claim_amount": 900}],
        [
            {"region_key": 2, "claim_amount": "0.01"},
            {"region_key": 3, "claim_amount": 10**9},
        ],
    ],
    ids=["one cell", "factors coincide", "far apart"],
)
def test_relativities_reproduce_actual_totals_on_degenerate_data(spark, others):
    star = make_star(
        spark,
        [claim(0), *[claim(n, **overrides) for n, overrides in enumerate(others, 1)]],
    )
    assert_fitted_totals_match_actual(star, fit_relativities(star))


def test_settlement_model_fits_an_effect_for_each_of_5000_handlers(spark):
    template_df = make_df(
        spark, "fact_claims", [claim(0), claim(1, report_date="2026-02-02")]
    )
    claims = template_df.withColumn(
        "handler_key", explode(sequence(lit(1), lit(5_000)))
    )
    is_slow = col("handler_key") % 2 == 1
    claims = claims.withColumn("settlement_days", when(is_slow, 99).otherwise(9))
    forecasts = forecast_newer_claims(claims, NEWER_CLAIMS_FROM).groupBy(
        "settlement_days"
    )
    ranges_df = forecasts.agg(array(F.min("predicted_days"), F.max("predicted_days")))
    predicted_ranges = dict(ranges_df.collect())
    baseline_days = 1000**0.5 - 1
    assert (
        predicted_ranges[9][1] < baseline_days - 1
        and predicted_ranges[99][0] > baseline_days + 1
    )
