"""Business rules for open, aged, large-loss, high-risk and referred claims."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit

from lossrun.config import (
    AGED_DAYS,
    FINISHED_STATUSES,
    HIGH_RISK_KEY,
    LARGE_LOSS_AMOUNT,
    Bands,
)
from lossrun.functions import ColumnOrName, column
from lossrun.functions.logic import is_true
from lossrun.functions.text import matches_any_label

# Minimum fraud risk scores for referral: one for any claim and a lower one for large losses.
REFERRAL_SCORE = 70
LARGE_LOSS_REFERRAL_SCORE = 58


def band_key(value: ColumnOrName, bands: Bands) -> Column:
    """Return the key of the band containing ``value``, or null for null input."""
    return sum(((column(value) > limit).cast("int") for limit in bands.limits), lit(1))


def band_label(key: ColumnOrName, bands: Bands) -> Column:
    """Return the label for a band key, or null for an unknown key."""
    return get(lit([None, *bands.labels]), key)


def band_label_for_value(value: ColumnOrName, bands: Bands) -> Column:
    """Return the label of the band containing ``value``, or null for null input."""
    return band_label(band_key(value, bands), bands)


def is_flag_set(flag_name: str) -> Column:
    """True if the 0/1 column is 1."""
    return col(flag_name) == 1


def is_open() -> Column:
    """True if the status dimension marks the claim's status as open."""
    return is_flag_set("open_status_flag")


def is_aged(days: int = AGED_DAYS) -> Column:
    """True for a claim that has been open for at least ``days``."""
    return is_open() & (col("open_claim_age_days") >= days)


def has_status(label: str) -> Column:
    """True if the claim's canonical status is exactly ``label``."""
    return col("claim_status") == label


def is_finished() -> Column:
    """True if the raw source-system status matches a terminal status; never null."""
    return matches_any_label("claim_status", FINISHED_STATUSES)


def is_large_loss() -> Column:
    """True at or above the large-loss threshold, although that exact amount is banded as High."""
    return col("claim_amount") >= LARGE_LOSS_AMOUNT


def is_high_risk() -> Column:
    """True if the claim is in one of the two highest risk bands."""
    return col("risk_key") >= HIGH_RISK_KEY


def is_target() -> Column:
    """True if the claim's synthetic fraud label (its review outcome) is positive."""
    return is_flag_set("synthetic_fraud_target_flag")


def is_referred() -> Column:
    """True if the fraud risk score meets the referral threshold for the claim size; never null."""
    score = col("fraud_risk_score")
    is_large_loss_referral = is_large_loss() & (score >= LARGE_LOSS_REFERRAL_SCORE)
    return is_true((score >= REFERRAL_SCORE) | is_large_loss_referral)


def incurred_difference() -> Column:
    """Return total incurred minus the paid and reserve amounts, or null if any is null."""
    return col("total_incurred") - col("paid_amount") - col("reserve_amount")
