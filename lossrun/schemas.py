"""Schemas for every table that the library reads or publishes."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SCORE = DecimalType(5, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *schema_of(**columns)])


FACT_CLAIMS = schema_of(
    claim_id=TEXT,
    policy_id=TEXT,
    loss_date=DATE,
    report_date=DATE,
    assignment_date=DATE,
    assessment_date=DATE,
    decision_date=DATE,
    settlement_date=DATE,
    product_key=LONG,
    region_key=LONG,
    claim_type_key=LONG,
    handler_key=LONG,
    channel_key=LONG,
    supplier_key=LONG,
    status_key=LONG,
    severity_key=INT,
    risk_key=INT,
    claim_amount=MONEY,
    approved_amount=MONEY,
    paid_amount=MONEY,
    reserve_amount=MONEY,
    total_incurred=MONEY,
    fraud_risk_score=SCORE,
    fraud_referral_flag=INT,
    synthetic_fraud_target_flag=INT,
    reopened_flag=INT,
    complaint_flag=INT,
    documentation_missing_flag=INT,
    sla_target_days=INT,
    settlement_days=INT,
    sla_met_flag=INT,
    reporting_delay_days=INT,
    prior_claims_count=INT,
    policy_tenure_months=INT,
    claim_complexity=TEXT,
    open_claim_age_days=INT,
    ingestion_batch=TEXT,
)

CLEAN_FACT = extend_schema(
    FACT_CLAIMS,
    review_priority=TEXT,
    loss_date_key=INT,
    report_date_key=INT,
    settlement_date_key=INT,
    assignment_days=INT,
    assessment_days=INT,
    decision_days=INT,
    lifecycle_stage=TEXT,
)

EXTRACT_COLUMNS = (
    *FACT_CLAIMS.names,
    "product",
    "region",
    "claim_type",
    "handler",
    "channel",
    "supplier",
    "claim_status",
    "severity_band",
    "risk_band",
    "review_priority",
)

CLAIMS_RAW = schema_of(raw_row_id=LONG, **dict.fromkeys(EXTRACT_COLUMNS, TEXT))

CLAIM_CORRECTIONS = schema_of(
    correction_id=LONG,
    raw_row_id=LONG,
    claim_id=TEXT,
    column_name=TEXT,
    issue_type=TEXT,
    severity=TEXT,
    original_value=TEXT,
    corrected_value=TEXT,
    resolution=TEXT,
)

QUALITY_ISSUES = schema_of(
    issue_id=TEXT,
    claim_id=TEXT,
    issue_type=TEXT,
    severity=TEXT,
    original_value=TEXT,
    corrected_value=TEXT,
    resolution=TEXT,
)

CLAIM_FEED = schema_of(
    message_id=LONG,
    claim_id=TEXT,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    policy_id=TEXT,
    loss_date=DATE,
    report_date=DATE,
    assignment_date=DATE,
    assessment_date=DATE,
    decision_date=DATE,
    settlement_date=DATE,
    product=TEXT,
    region=TEXT,
    claim_type=TEXT,
    channel=TEXT,
    claim_status=TEXT,
    handler_key=LONG,
    supplier_key=LONG,
    claim_amount=MONEY,
    approved_amount=MONEY,
    paid_amount=MONEY,
    policy_tenure_months=INT,
    fraud_risk_score=SCORE,
    note=TEXT,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table. Its first column is the join key to claims and its second is the label."""

    table: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def label(self) -> str:
        return self.schema.names[1]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]


PRODUCT = Dimension(
    "dim_product",
    schema_of(product_key=LONG, product=TEXT, product_description=TEXT, portfolio=TEXT),
)
REGION = Dimension(
    "dim_region",
    schema_of(
        region_key=LONG,
        region=TEXT,
        operating_zone=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
)
CLAIM_TYPE = Dimension(
    "dim_claim_type", schema_of(claim_type_key=LONG, claim_type=TEXT, cause_group=TEXT)
)
HANDLER = Dimension(
    "dim_handler",
    schema_of(
        handler_key=LONG,
        handler=TEXT,
        team=TEXT,
        experience_band=TEXT,
        monthly_capacity=INT,
    ),
)
CHANNEL = Dimension(
    "dim_channel", schema_of(channel_key=LONG, channel=TEXT, channel_group=TEXT)
)
SUPPLIER = Dimension(
    "dim_supplier",
    schema_of(
        supplier_key=LONG, supplier=TEXT, supplier_type=TEXT, home_region_key=LONG
    ),
)
STATUS = Dimension(
    "dim_status",
    schema_of(
        status_key=LONG,
        claim_status=TEXT,
        stage_group=TEXT,
        status_order=INT,
        open_status_flag=INT,
    ),
)
SEVERITY = Dimension(
    "dim_severity",
    schema_of(
        severity_key=INT,
        severity_band=TEXT,
        severity_order=INT,
        severity_definition=TEXT,
    ),
)
RISK = Dimension(
    "dim_risk",
    schema_of(risk_key=INT, risk_band=TEXT, risk_order=INT, risk_definition=TEXT),
)

# Data stewards maintain the governed dimensions; the two band dimensions are derived from config.
GOVERNED_DIMENSIONS = (PRODUCT, REGION, CLAIM_TYPE, HANDLER, CHANNEL, SUPPLIER, STATUS)
DIMENSIONS = (*GOVERNED_DIMENSIONS, SEVERITY, RISK)

TABLE_SCHEMAS = {
    "fact_claims": FACT_CLAIMS,
    "quality_issues": QUALITY_ISSUES,
    "claims_raw": CLAIMS_RAW,
    "claim_corrections": CLAIM_CORRECTIONS,
    "claim_feed": CLAIM_FEED,
    **{dimension.table: dimension.schema for dimension in GOVERNED_DIMENSIONS},
}

# Portfolio-wide rankings, published alongside the fact table so that readers avoid a global sort.
RANKING_SCHEMAS = {
    "risk_ranking": schema_of(
        claim_id=TEXT,
        fraud_risk_score=SCORE,
        risk_position=LONG,
        risk_rank_percentile=DOUBLE,
    ),
    "review_queue": schema_of(
        claim_id=TEXT,
        fraud_risk_score=SCORE,
        synthetic_fraud_target_flag=INT,
        queue_position=LONG,
    ),
}
