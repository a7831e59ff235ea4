"""Batch jobs. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Jobs that write outputs also accept ``out``, the output folder. It defaults to a new folder under
``spark.checkpoint.dir``.
"""

from lossrun.plans.audit.builds import build_diff
from lossrun.plans.audit.disclosure import data_dictionary, sensitive_text_scan
from lossrun.plans.audit.integrity import (
    constraint_violations,
    financial_reconciliation,
    orphan_keys,
    quality_scorecard,
    star_violations,
)
from lossrun.plans.audit.release import (
    data_qa_report,
    metric_reconciliation,
    rebuild_fingerprints,
)
from lossrun.plans.extract.build import clean_fact_build
from lossrun.plans.extract.delivery import (
    extract_summary,
    raw_csv_round_trip,
    schema_inference,
    typed_csv_load,
)
from lossrun.plans.extract.repair import (
    correction_merge,
    restore_labels,
    rule_based_repair,
    standardize_labels,
)
from lossrun.plans.extract.staging import clean_staging, quarantine_split, raw_staging
from lossrun.plans.extract.validation import (
    correction_coverage,
    defect_injection_recall,
    detect_issues,
    extract_validation,
    validation_summary,
)
from lossrun.plans.feed.derivations import (
    case_reserves,
    dimension_key_lookup,
    feed_to_fact_build,
    lifecycle_as_of,
    prior_claims,
    risk_score_reasons,
    risk_triage,
    rule_risk_score,
    severity_and_complexity,
    sla_outcome,
)
from lossrun.plans.feed.history import claim_status_history
from lossrun.plans.portfolio.cost import (
    incurred_waterfall,
    policy_experience,
    root_cause_drill,
    segment_exposure,
    severity_change_drivers,
    severity_percentiles,
    severity_relativities,
)
from lossrun.plans.portfolio.handling import (
    aged_reserve_worklist,
    backlog_ageing,
    backlog_history,
    handler_capacity_load,
    handler_peer_indices,
    handler_scorecard,
    settlement_days_model,
    stage_durations,
    supplier_scorecard,
)
from lossrun.plans.portfolio.summary import executive_findings, portfolio_metrics
from lossrun.plans.reports.pages import (
    report_claims_operations,
    report_data_quality,
    report_executive_overview,
    report_financial_performance,
    report_handler_performance,
    report_refresh_all_pages,
    report_regional,
    report_risk_review,
    report_root_cause,
)
from lossrun.plans.reports.slicers import (
    ad_hoc_measure_query,
    kpi_subtotals,
    role_scoped_kpis,
    sliced_kpis,
    slicer_combinations,
    slicer_values,
)
from lossrun.plans.review.queue import (
    approx_review_cutoffs,
    investigation_queue,
    review_capacity_scenarios,
    review_schedule_carryover,
    risk_percentile,
)
from lossrun.plans.review.scoring import (
    review_target_model,
    risk_weight_refit,
    score_calibration,
    score_drift_monitor,
    score_threshold_curve,
)
from lossrun.plans.warehouse.dimensions import dimension_discovery
from lossrun.plans.warehouse.drill_through import sql_drill_through
from lossrun.plans.warehouse.handover import star_csv_handover
from lossrun.plans.warehouse.incremental import incremental_refresh
from lossrun.plans.warehouse.publishing import (
    claims_wide_export,
    defect_exposure,
    star_schema_publish,
)
from lossrun.plans.warehouse.refresh import full_refresh
from lossrun.plans.warehouse.upsert import fact_upsert
from lossrun.plans.warehouse.verdict import release_verdict

__all__ = [
    "ad_hoc_measure_query",
    "aged_reserve_worklist",
    "approx_review_cutoffs",
    "backlog_ageing",
    "backlog_history",
    "build_diff",
    "case_reserves",
    "claim_status_history",
    "claims_wide_export",
    "clean_fact_build",
    "clean_staging",
    "constraint_violations",
    "correction_coverage",
    "correction_merge",
    "data_dictionary",
    "data_qa_report",
    "defect_exposure",
    "defect_injection_recall",
    "detect_issues",
    "dimension_discovery",
    "dimension_key_lookup",
    "executive_findings",
    "extract_summary",
    "extract_validation",
    "fact_upsert",
    "feed_to_fact_build",
    "financial_reconciliation",
    "full_refresh",
    "handler_capacity_load",
    "handler_peer_indices",
    "handler_scorecard",
    "incremental_refresh",
    "incurred_waterfall",
    "investigation_queue",
    "kpi_subtotals",
    "lifecycle_as_of",
    "metric_reconciliation",
    "orphan_keys",
    "policy_experience",
    "portfolio_metrics",
    "prior_claims",
    "quality_scorecard",
    "quarantine_split",
    "raw_csv_round_trip",
    "raw_staging",
    "rebuild_fingerprints",
    "release_verdict",
    "report_claims_operations",
    "report_data_quality",
    "report_executive_overview",
    "report_financial_performance",
    "report_handler_performance",
    "report_refresh_all_pages",
    "report_regional",
    "report_risk_review",
    "report_root_cause",
    "restore_labels",
    "review_capacity_scenarios",
    "review_schedule_carryover",
    "review_target_model",
    "risk_percentile",
    "risk_score_reasons",
    "risk_triage",
    "risk_weight_refit",
    "role_scoped_kpis",
    "root_cause_drill",
    "rule_based_repair",
    "rule_risk_score",
    "schema_inference",
    "score_calibration",
    "score_drift_monitor",
    "score_threshold_curve",
    "segment_exposure",
    "sensitive_text_scan",
    "settlement_days_model",
    "severity_and_complexity",
    "severity_change_drivers",
    "severity_percentiles",
    "severity_relativities",
    "sla_outcome",
    "sliced_kpis",
    "slicer_combinations",
    "slicer_values",
    "sql_drill_through",
    "stage_durations",
    "standardize_labels",
    "star_csv_handover",
    "star_schema_publish",
    "star_violations",
    "supplier_scorecard",
    "typed_csv_load",
    "validation_summary",
]
