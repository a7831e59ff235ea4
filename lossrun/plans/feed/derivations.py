"""Apply business rules to each claim's latest message, individually or as a full fact build."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import enrichment
from lossrun.operators.duplicates import latest_messages
from lossrun.operators.lifecycle import censor_dates, with_cycle_days, with_lifecycle
from lossrun.operators.vocabulary import Vocabularies, load_vocabularies
from lossrun.schemas import CHANNEL, CLAIM_TYPE, PRODUCT, REGION, RISK, SEVERITY, STATUS
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables

# Dimensions that the feed references by label rather than by key.
LABELLED_DIMENSIONS = (PRODUCT, REGION, CLAIM_TYPE, CHANNEL, STATUS)


def _load_current_claims(spark: SparkSession, folder: str) -> DataFrame:
    return latest_messages(Tables(spark, folder)["claim_feed"])


def _load_feed_vocabularies(spark: SparkSession, folder: str) -> Vocabularies:
    return load_vocabularies(Tables(spark, folder), LABELLED_DIMENSIONS)


def severity_and_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming claim by severity band and handling complexity."""
    claims = _load_current_claims(spark, folder)
    enriched = enrichment.with_complexity(enrichment.with_severity_band(claims))
    return enriched.select(
        "claim_id", "severity_band", "complexity_points", "claim_complexity"
    )


def prior_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Count the prior claims on each claim's policy, up to a cap."""
    enriched = enrichment.with_prior_claims(_load_current_claims(spark, folder))
    return enriched.select("claim_id", "policy_id", "loss_date", "prior_claims_count")


def lifecycle_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Censor claim dates at the as-of date and derive durations, age, date keys and batch."""
    return with_lifecycle(_load_current_claims(spark, folder)).select(
        "claim_id",
        "loss_date",
        "report_date",
        "assignment_date",
        "assessment_date",
        "decision_date",
        "settlement_date",
        "reporting_delay_days",
        "assignment_days",
        "assessment_days",
        "decision_days",
        "settlement_days",
        "open_claim_age_days",
        "loss_date_key",
        "report_date_key",
        "settlement_date_key",
        "ingestion_batch",
    )


def sla_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each claim's SLA target from its complexity and flag whether it is met."""
    claims = with_cycle_days(censor_dates(_load_current_claims(spark, folder)))
    enriched = enrichment.with_sla(enrichment.with_complexity(claims))
    return enriched.select(
        "claim_id", "sla_target_days", "observed_days", "sla_met_flag"
    )


def case_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each claim's case reserve and total incurred cost."""
    enriched = enrichment.with_reserve(
        enrichment.with_complexity(_load_current_claims(spark, folder))
    )
    return enriched.select("claim_id", "reserve_amount", "total_incurred")


def rule_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each claim for review priority with the additive risk rule."""
    claims = enrichment.with_prior_claims(_load_current_claims(spark, folder))
    scored = enrichment.with_risk_score(with_cycle_days(censor_dates(claims)))
    return scored.select("claim_id", "propensity", "rule_score")


def risk_score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signals contributing to each claim's rule score, and the score without each."""
    claims = enrichment.with_prior_claims(_load_current_claims(spark, folder))
    return enrichment.explain_risk_score(with_cycle_days(censor_dates(claims)))


def risk_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the risk band, review priority and referral flag from the feed's risk score."""
    triaged = enrichment.with_risk_triage(_load_current_claims(spark, folder))
    return triaged.select(
        "claim_id",
        "fraud_risk_score",
        "risk_band",
        "review_priority",
        "fraud_referral_flag",
    )


def dimension_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the labels on incoming claims to dimension keys."""
    enriched = enrichment.with_dimension_keys(
        _load_current_claims(spark, folder), _load_feed_vocabularies(spark, folder)
    )
    return enriched.select(
        "claim_id", *[dim.key for dim in (*LABELLED_DIMENSIONS, SEVERITY, RISK)]
    )


def feed_to_fact_build(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build a claims fact from raw feed messages and write it partitioned by loss month."""
    fact = enrichment.derive_fact(
        _load_current_claims(spark, folder), _load_feed_vocabularies(spark, folder)
    )
    outputs = Outputs.for_job(spark, "feed_to_fact_build", out)
    outputs.write_by_loss_month("feed_claims", fact)
    return outputs.read_table("feed_claims", fact.schema).select(*fact.columns)
