"""Business rules that derive classifications, reserves and scores from a claim's base facts."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from lossrun.config import (
    AS_OF,
    COMPLEXITY_BANDS,
    REVIEW_PRIORITIES,
    RISK_BANDS,
    SEVERITY_BANDS,
    SLA_TARGET_DAYS,
)
from lossrun.functions import ColumnOrName
from lossrun.functions.arithmetic import clip, or_zero, sigmoid
from lossrun.functions.claims import (
    band_key,
    band_label_for_value,
    is_finished,
    is_large_loss,
    is_referred,
)
from lossrun.functions.logic import any_of, flag, map_lookup
from lossrun.functions.text import matches_any_label
from lossrun.operators.frames import alias_columns
from lossrun.operators.lifecycle import with_lifecycle
from lossrun.operators.ranking import first_n_per_group
from lossrun.operators.vocabulary import Vocabularies
from lossrun.schemas import CLEAN_FACT, MONEY, SCORE

# Criteria that each add a complexity point. A large loss also adds one.
COMPLEXITY_AMOUNT_THRESHOLD = 100_000
COMPLEX_CLAIM_TYPES = ("Fire", "Liability", "Flood", "Weather")
COMPLEX_PRODUCTS = ("Agricultural",)

# An open claim's reserve is the uplifted approved amount less payments, floored at a fraction of
# the claim amount.
RESERVE_UPLIFT = Decimal("1.02")
COMPLEX_RESERVE_UPLIFT = Decimal("1.08")
COMPLEX_POINTS_THRESHOLD = 3
RESERVE_FLOOR = Decimal("0.12")

PRIOR_CLAIMS_CAP = 6

# Coefficients of the additive risk rule, in log odds.
RISK_INTERCEPT = -3.35
RISK_WEIGHTS = {
    "delay": 0.115,
    "prior": 0.31,
    "theft": 0.72,
    "fire": 0.35,
    "large_loss": 0.43,
    "channel": 0.28,
    "new_policy": 0.37,
    "region": 0.22,
}
RISK_PRIOR_CLAIMS_CAP = 4
RISK_CHANNELS = ("Digital", "Direct")
RISK_REGIONS = ("Aldermark", "KirraVale-Tessock")
NEW_POLICY_MONTHS = 9
SCORE_SHIFT = 1.6
SCORE_LIMITS = (1.0, 99.8)
PROPENSITY_LIMITS = (0.006, 0.72)


def with_severity_band(claims: DataFrame) -> DataFrame:
    """Add ``severity_band`` by bucketing the claim amount."""
    return claims.withColumn(
        "severity_band", band_label_for_value("claim_amount", SEVERITY_BANDS)
    )


def with_complexity(claims: DataFrame) -> DataFrame:
    """Add ``complexity_points`` and the corresponding band, ``claim_complexity``."""
    criteria = [
        col("claim_amount") >= COMPLEXITY_AMOUNT_THRESHOLD,
        is_large_loss(),
        matches_any_label("claim_type", COMPLEX_CLAIM_TYPES),
        matches_any_label("product", COMPLEX_PRODUCTS),
    ]
    scored_df = claims.withColumn("complexity_points", sum(map(flag, criteria)))
    return scored_df.withColumn(
        "claim_complexity", band_label_for_value("complexity_points", COMPLEXITY_BANDS)
    )


def with_prior_claims(
    claims: DataFrame,
    order: Sequence[ColumnOrName] | None = None,
    cap: int = PRIOR_CLAIMS_CAP,
) -> DataFrame:
    """Add ``prior_claims_count``, the number of earlier claims on the policy, up to ``cap``.

    ``order`` defaults to loss date. Only a policy's first ``cap`` claims need ranking, since all
    later ones get the cap. This avoids skew from fleet policies with many claims.
    """
    order = order or [asc_nulls_last("loss_date"), "claim_id"]
    policy_claims_df = claims.where(isnotnull("policy_id"))
    earliest_df = first_n_per_group(policy_claims_df, ["policy_id"], order, cap, "_nth")
    default_count = when(isnull("policy_id"), 0).otherwise(cap)
    return (
        claims.join(earliest_df.select("claim_id", "_nth"), "claim_id", "left")
        .withColumn("prior_claims_count", coalesce(col("_nth") - 1, default_count))
        .drop("_nth")
    )


def with_sla(claims: DataFrame) -> DataFrame:
    """Add ``sla_target_days``, ``observed_days`` and ``sla_met_flag``.

    Apply after ``with_complexity`` and ``with_cycle_days``. Rejected claims and recently opened
    claims count as meeting the SLA, because they have not exceeded the target.
    """
    target_days = map_lookup(col("claim_complexity"), SLA_TARGET_DAYS, "int")
    observed_days = coalesce("settlement_days", "open_claim_age_days")
    sla_df = claims.withColumns(
        {"sla_target_days": target_days, "observed_days": observed_days}
    )
    is_met = col("observed_days") <= col("sla_target_days")
    return sla_df.withColumn("sla_met_flag", flag(is_met))


def with_reserve(claims: DataFrame) -> DataFrame:
    """Add decimal ``reserve_amount`` and ``total_incurred``. Apply after ``with_complexity``."""
    is_complex = col("complexity_points") >= COMPLEX_POINTS_THRESHOLD
    uplift = when(is_complex, COMPLEX_RESERVE_UPLIFT).otherwise(RESERVE_UPLIFT)
    paid = or_zero("paid_amount")
    outstanding = greatest(
        or_zero("approved_amount") * uplift - paid,
        or_zero("claim_amount") * RESERVE_FLOOR,
    )
    reserve = when(is_finished(), 0).otherwise(F.round(outstanding, 2))
    reserved_df = claims.withColumn("reserve_amount", reserve.try_cast(MONEY))
    return reserved_df.withColumn(
        "total_incurred", (paid + col("reserve_amount")).try_cast(MONEY)
    )


def risk_terms(max_delay_days: int | None = None) -> dict[str, Column]:
    """Return the eight numeric features of the risk rule. Missing values default to 0."""
    return {
        "delay": or_zero(clip(col("reporting_delay_days"), highest=max_delay_days)),
        "prior": or_zero(
            clip(col("prior_claims_count"), highest=RISK_PRIOR_CLAIMS_CAP)
        ),
        "theft": flag(matches_any_label("claim_type", ["Theft"])),
        "fire": flag(matches_any_label("claim_type", ["Fire"])),
        "large_loss": flag(is_large_loss()),
        "channel": flag(matches_any_label("channel", RISK_CHANNELS)),
        "new_policy": flag(col("policy_tenure_months") < NEW_POLICY_MONTHS),
        "region": flag(matches_any_label("region", RISK_REGIONS)),
    }


def with_risk_score(claims: DataFrame, noise: ColumnOrName | None = None) -> DataFrame:
    """Add the risk rule's ``propensity`` and ``rule_score``.

    The score prioritizes claims for review and is not evidence of fraud. Apply after
    ``with_cycle_days`` and ``with_prior_claims``. ``noise`` is added to the score's log odds.
    """
    weighted_terms = (term * RISK_WEIGHTS[name] for name, term in risk_terms().items())
    log_odds = col("_log_odds")
    scores = {
        "propensity": clip(sigmoid(log_odds), *PROPENSITY_LIMITS),
        "rule_score": _rule_score(
            log_odds if noise is None else log_odds + or_zero(noise)
        ),
    }
    log_odds_df = claims.withColumn(
        "_log_odds", sum(weighted_terms, lit(RISK_INTERCEPT))
    )
    return log_odds_df.withColumns(scores).drop("_log_odds")


def explain_risk_score(claims: DataFrame) -> DataFrame:
    """Return one row per claim and non-zero risk term, ranked by descending contribution.

    A claim with no such terms gets a single ``none`` row. The prerequisites are the same as for
    ``with_risk_score``. Terms are ranked by sorting an array within each claim's row.
    """
    contributions = {
        name: (term * Decimal(str(RISK_WEIGHTS[name]))).cast("decimal(12,3)")
        for name, term in risk_terms().items()
    }

    def build_reason(name: str, contribution: Column) -> Column:
        return struct((-contribution).alias("negated"), lit(name).alias("term"))

    terms = array(*[build_reason(name, col(name)) for name in contributions])
    nonzero_terms = sort_array(F.filter(terms, lambda x: x["negated"] != 0))
    placeholder = array(build_reason("none", lit(0).cast("decimal(12,3)")))
    reasons = when(
        any_of(col(name) != 0 for name in contributions), nonzero_terms
    ).otherwise(placeholder)
    log_odds = sum(map(col, contributions), lit(Decimal(str(RISK_INTERCEPT))))
    exploded_df = claims.select("claim_id", *alias_columns(contributions)).select(
        "claim_id",
        log_odds.alias("log_odds"),
        posexplode(reasons).alias("place", "reason"),
    )
    log_odds_without_term = col("log_odds") + col("reason.negated")
    return exploded_df.select(
        "claim_id",
        "reason.term",
        (-col("reason.negated")).alias("contribution"),
        (col("place") + 1).alias("reason_rank"),
        _rule_score(col("log_odds")).alias("rule_score"),
        _rule_score(log_odds_without_term).alias("score_without_term"),
    )


def _rule_score(log_odds: Column) -> Column:
    return F.round(clip(100 * sigmoid(log_odds + SCORE_SHIFT), *SCORE_LIMITS), 1).cast(
        SCORE
    )


def with_risk_triage(claims: DataFrame) -> DataFrame:
    """Add ``risk_band``, ``review_priority`` and ``fraud_referral_flag`` from the risk score."""
    return claims.withColumns(
        {
            "risk_band": band_label_for_value("fraud_risk_score", RISK_BANDS),
            "review_priority": band_label_for_value(
                "fraud_risk_score", REVIEW_PRIORITIES
            ),
            "fraud_referral_flag": flag(is_referred()),
        }
    )


def with_dimension_keys(claims: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add dimension keys for each label and both bands. An unknown label gives a null key."""
    dimension_keys = {
        vocabulary.dimension.key: vocabulary.key_of_text(name)
        for name, vocabulary in vocabularies.items()
    }
    return claims.withColumns(
        {
            **dimension_keys,
            "severity_key": band_key("claim_amount", SEVERITY_BANDS),
            "risk_key": band_key("fraud_risk_score", RISK_BANDS),
        }
    )


def derive_fact(
    claims: DataFrame, vocabularies: Vocabularies, as_of: date = AS_OF
) -> DataFrame:
    """Compute all derived fact columns from base facts with one row per claim."""
    derived_df = (
        claims.transform(with_prior_claims)
        .transform(with_lifecycle, as_of)
        .transform(with_complexity)
        .transform(with_sla)
        .transform(with_reserve)
        .transform(with_risk_triage)
        .transform(with_dimension_keys, vocabularies)
    )
    available_columns = set(derived_df.columns)
    return derived_df.select(
        *[name for name in CLEAN_FACT.names if name in available_columns]
    )
