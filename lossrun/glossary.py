"""Definitions and lineage of the star schema's columns, for the data dictionary."""

from typing import NamedTuple


class ColumnDoc(NamedTuple):
    """Documentation for a column. ``derived`` is true if it is computed from other columns."""

    derived: bool
    definition: str
    source_logic: str


_DEFINITIONS = {
    "claim_id": "The claim's number.",
    "policy_id": "The policy under which the claim is made.",
    "loss_date": "The day of the loss.",
    "report_date": "The day on which the insurer was told.",
    "assignment_date": "The day on which a handler took the claim.",
    "assessment_date": "The day on which the damage was assessed.",
    "decision_date": "The day on which the claim was accepted or refused.",
    "settlement_date": "The day on which the claim was paid out.",
    "product_key": "The key of an insurance product.",
    "region_key": "The key of a region.",
    "claim_type_key": "The key of a cause of loss.",
    "handler_key": "The key of a claims handler.",
    "channel_key": "The key of a way of reporting claims.",
    "supplier_key": "The key of a repairer, assessor or other supplier.",
    "status_key": "The key of a lifecycle status.",
    "severity_key": "The size band, from 1 (Low) to 4 (Large Loss).",
    "risk_key": "The risk band, from 1 (Low) to 4 (Critical).",
    "claim_amount": "The amount claimed.",
    "approved_amount": "The amount that the insurer has agreed to.",
    "paid_amount": "The amount paid so far.",
    "reserve_amount": "The amount set aside for further payments.",
    "total_incurred": "The expected final cost.",
    "fraud_risk_score": "A score up to 100 that orders human review and proves nothing.",
    "fraud_referral_flag": "1 if the claim was referred for review.",
    "synthetic_fraud_target_flag": "1 if the review outcome, a training label, is positive.",
    "reopened_flag": "1 if the claim was opened again after it had been finished.",
    "complaint_flag": "1 if the customer complained.",
    "documentation_missing_flag": "1 if documents had to be asked for.",
    "sla_target_days": "The days within which the claim should be settled.",
    "settlement_days": "The days that settling took.",
    "sla_met_flag": "1 if the claim has kept within its service target.",
    "reporting_delay_days": "The days that passed before the insurer was told.",
    "prior_claims_count": "The number of earlier claims on the policy.",
    "policy_tenure_months": "The policy's age at the time of the loss.",
    "claim_complexity": "How demanding the claim is to handle.",
    "open_claim_age_days": "The days for which the claim has been open.",
    "ingestion_batch": "The month in which the claim was loaded.",
    "issue_id": "The number of a confirmed defect.",
    "issue_type": "The rule that the defective cell broke.",
    "severity": "How much the defect matters, from Low to Critical.",
    "original_value": "The cell as it was delivered.",
    "corrected_value": "The cell after the fix.",
    "resolution": "The steward's remark on the fix.",
    "product": "The product's name.",
    "product_description": "What the product covers.",
    "portfolio": "The book of business that the product belongs to.",
    "region": "The region's governed name.",
    "operating_zone": "The group of regions that is managed together.",
    "latitude": "The region's position on the map, in degrees north.",
    "longitude": "The region's position on the map, in degrees east.",
    "claim_type": "The cause of loss.",
    "cause_group": "The family of related causes.",
    "handler": "The handler's name in reports.",
    "team": "The handler's team.",
    "experience_band": "The handler's seniority.",
    "monthly_capacity": "The new claims that the handler can take in a month.",
    "channel": "How the claim was reported.",
    "channel_group": "The family of related channels.",
    "supplier": "The supplier's name.",
    "supplier_type": "The service that the supplier gives.",
    "home_region_key": "The key of the region in which the supplier is based.",
    "claim_status": "The status's governed name.",
    "stage_group": "The lifecycle stage that the status belongs to.",
    "status_order": "The place of the status in lists and charts.",
    "open_status_flag": "1 if claims in this status still need work.",
}

_DERIVATIONS = {
    "severity_key": "The band of claim_amount.",
    "risk_key": "The band of fraud_risk_score.",
    "reserve_amount": "The unpaid part of approved_amount with an uplift, while the claim is open.",
    "total_incurred": "paid_amount plus reserve_amount.",
    "fraud_risk_score": "Weights on delay, history, cause, size, channel, tenure and region.",
    "fraud_referral_flag": "Limits on fraud_risk_score, lower for a large loss.",
    "sla_target_days": "Set by claim_complexity.",
    "settlement_days": "settlement_date minus report_date.",
    "sla_met_flag": "settlement_days, or else open_claim_age_days, against sla_target_days.",
    "reporting_delay_days": "report_date minus loss_date.",
    "claim_complexity": "Points for claim_amount, claim type and product.",
    "open_claim_age_days": "The as-of date minus report_date; 0 once the claim is finished.",
    "issue_id": "The confirmed manifest entries, counted in order of entry.",
}

_SOURCES = {
    "fact_claims": "Delivered by the claims system.",
    "quality_issues": "Copied from the stewards' manifest.",
}


def describe_column(table: str, column: str) -> ColumnDoc:
    """Return a column's documentation, with a placeholder definition if it is undocumented."""
    source = _SOURCES.get(table, "Maintained by the data stewards.")
    definition = _DEFINITIONS.get(column, "Not yet documented.")
    return ColumnDoc(
        column in _DERIVATIONS, definition, _DERIVATIONS.get(column, source)
    )
