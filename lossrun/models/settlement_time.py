"""Predict how long a claim will take to settle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, log1p

from lossrun.functions.arithmetic import clip
from lossrun.models.additive import AdditiveModel, fit_additive

FEATURE_COLUMNS = (
    "claim_complexity",
    "severity_key",
    "documentation_missing_flag",
    "product_key",
    "claim_type_key",
    "handler_key",
    "supplier_key",
)


def fit_settlement_model(claims: DataFrame) -> AdditiveModel:
    """Fit a linear model of ``log(1 + settlement_days)``.

    The log transform makes effects multiplicative and limits the influence of very slow claims.
    """
    log_days = log1p(clip(col("settlement_days"), lowest=0))
    return fit_additive(
        claims, {name: col(name) for name in FEATURE_COLUMNS}, log_days, "gaussian"
    )


def forecast_newer_claims(claims: DataFrame, since: date) -> DataFrame:
    """Predict settlement days and SLA breaches for claims reported on or after ``since``."""
    is_newer = col("report_date") >= since
    model = fit_settlement_model(claims.where(~is_newer))
    predicted_days = clip(expm1("log_days"), lowest=0.0)
    return model.predict(claims.where(is_newer), "log_days").select(
        "claim_id",
        predicted_days.alias("predicted_days"),
        "settlement_days",
        "sla_target_days",
        (predicted_days > col("sla_target_days")).alias("expected_breach"),
    )
