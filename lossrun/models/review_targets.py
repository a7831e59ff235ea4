"""Fit a scoring model, risk rule weights and a score calibration on past review outcomes."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, floor, lit

from lossrun.functions.arithmetic import clip, ratio
from lossrun.functions.claims import is_large_loss, is_target
from lossrun.models.additive import AdditiveModel, fit_additive
from lossrun.operators.enrichment import PRIOR_CLAIMS_CAP, risk_terms
from lossrun.operators.frames import alias_columns
from lossrun.operators.star import Star
from lossrun.schemas import DOUBLE, TEXT, schema_of
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import constant_table

TARGET_COLUMN = "synthetic_fraud_target_flag"

# Reporting delays are capped at this many days, as longer delays carry no additional signal.
REPORTING_DELAY_CAP = 24

# Too small to affect the weights; it only keeps the fit solvable when terms are collinear.
NUMERICAL_RIDGE = 1e-12


def _filter_labelled_claims(claims: DataFrame) -> DataFrame:
    return claims.where(col(TARGET_COLUMN).isin(0, 1))


def fit_target_model(claims: DataFrame) -> AdditiveModel:
    """Fit a logistic model of the review outcome on features known when a claim is reported."""
    features = {
        **{
            key: col(key)
            for key in ("product_key", "region_key", "claim_type_key", "channel_key")
        },
        "is_large_loss": is_large_loss(),
        "delay_step": floor(
            clip(col("reporting_delay_days"), 0, REPORTING_DELAY_CAP) / 3
        ),
        "prior_claims": clip(col("prior_claims_count"), 0, PRIOR_CLAIMS_CAP),
        "tenure_quarter": floor(clip(col("policy_tenure_months"), 0, 12) / 3),
    }
    return fit_additive(
        _filter_labelled_claims(claims), features, col(TARGET_COLUMN), "binomial"
    )


def score_newer_claims(claims: DataFrame, since: date) -> DataFrame:
    """Score claims reported on or after ``since`` with a model trained on the earlier claims."""
    is_newer = col("report_date") >= since
    model = fit_target_model(claims.where(~is_newer))
    scored_df = model.predict(claims.where(is_newer), "target_probability")
    return scored_df.select(
        "claim_id", "target_probability", TARGET_COLUMN, "fraud_risk_score"
    )


def refit_risk_weights(star: Star) -> DataFrame:
    """Fit maximum-likelihood weights for the existing risk terms, keeping the score explainable.

    The weights are null if all labels are identical, since no model can be fitted.
    """
    terms = risk_terms(REPORTING_DELAY_CAP)
    features = {f"{name}_term": value for name, value in terms.items()}
    aggregated_df = materialize(
        _filter_labelled_claims(star.claims_with("claim_type", "channel", "region"))
        .groupBy(*alias_columns(features))
        .agg(count("*").alias("claims"), avg(TARGET_COLUMN).alias("label"))
    )
    claim_count, min_rate, max_rate = aggregated_df.agg(
        F.sum("claims"), F.min("label"), F.max("label")
    ).first()

    weights: list[float | None] = [None] * (len(terms) + 1)
    if min_rate != max_rate:
        training_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(aggregated_df)
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="claims", regParam=NUMERICAL_RIDGE, tol=1e-5
        ).fit(training_df)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    elif claim_count and 0 < min_rate < 1:
        weights = [math.log(min_rate / (1 - min_rate)), *[0.0] * len(terms)]

    rows = zip(["intercept", *terms], weights, strict=True)
    return constant_table(
        star.spark, rows, schema_of(term=TEXT, weight=DOUBLE)
    ).withColumns(
        {
            "odds_ratio": exp("weight"),
            "training_claims": lit(claim_count or 0).cast("long"),
        }
    )


def calibrate_scores(claims: DataFrame) -> DataFrame:
    """Calibrate risk scores to non-decreasing target rates using isotonic regression."""
    score_counts_df = materialize(
        _filter_labelled_claims(claims)
        .dropna(subset=["fraud_risk_score"])
        .groupBy("fraud_risk_score")
        .agg(count("*").alias("claims"), count_if(is_target()).alias("targets"))
    )
    training_df = score_counts_df.withColumns(
        {
            "features": col("fraud_risk_score").cast("double"),
            "label": ratio("targets", "claims"),
        }
    )
    model = IsotonicRegression(weightCol="claims", predictionCol="calibrated_rate").fit(
        training_df
    )
    return model.transform(training_df).drop("features", "label")
