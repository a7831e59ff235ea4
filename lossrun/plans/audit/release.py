"""Quality gates that validate a release and record a pass/fail verdict."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from lossrun.analytics.portfolio import portfolio_snapshot
from lossrun.config import AS_OF, DEFAULT_CALENDAR, Calendar
from lossrun.operators.fingerprints import compute_fingerprint
from lossrun.operators.frames import union_all
from lossrun.operators.integrity import reconcile_metrics, run_release_checks
from lossrun.operators.star import Star
from lossrun.plans.extract.delivery import export_csv
from lossrun.schemas import TABLE_SCHEMAS
from lossrun.session import run_concurrently
from lossrun.sources.csv import read_typed_csv
from lossrun.sources.outputs import PASS, Outputs
from lossrun.sources.tables import Tables

HEADLINE_METRICS = (
    "claims",
    "open_claims",
    "high_risk_claims",
    "total_incurred",
    "outstanding_reserve",
    "average_severity",
    "sla_compliance",
    "median_settlement_days",
    "detected_issues",
    "raw_rows",
)
FINGERPRINTED_TABLES = ("claims_raw", "quality_issues", "fact_claims")

# Maximum rows per file for rewritten tables, so that their file layout differs from the originals.
REWRITE_ROWS_PER_FILE = 500_000


def write_release_checks(star: Star, outputs: Outputs) -> DataFrame:
    """Run the release checks, write the report and record a verdict with pass and fail counts."""
    report_df = outputs.save_json("release_checks", run_release_checks(star))
    checks = [row.asDict() for row in report_df.collect()]
    passed_count = sum(check["status"] == PASS for check in checks)
    counts = {
        "checks_passed": passed_count,
        "checks_failed": len(checks) - passed_count,
    }
    outputs.record_verdict(passed_count == len(checks), **counts, checks=checks)
    return report_df


def data_qa_report(
    spark: SparkSession, folder: str, out: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the release checks on the fact table and issue log, and record results with evidence."""
    star = Star.open(spark, folder, Calendar(min(DEFAULT_CALENDAR.start, as_of), as_of))
    return write_release_checks(star, Outputs.for_job(spark, "data_qa_report", out))


def metric_reconciliation(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Reconcile ten published metrics against values recomputed from exported CSV files."""
    tables = Tables(spark, folder)
    outputs = Outputs.for_job(spark, "metric_reconciliation", out)

    def round_trip_csv(name: str) -> DataFrame:
        return read_typed_csv(
            spark, export_csv(tables, name, outputs), TABLE_SCHEMAS[name]
        )

    published_df, claims_df, issues_df = run_concurrently(
        spark,
        lambda: outputs.save_json(
            "metrics", portfolio_snapshot(Star(tables)).select(*HEADLINE_METRICS)
        ),
        partial(round_trip_csv, "fact_claims"),
        partial(round_trip_csv, "quality_issues"),
    )
    csv_star = Star(
        {
            "fact_claims": claims_df,
            "quality_issues": issues_df,
            "dim_status": tables["dim_status"],
        }
    )
    comparison_df = reconcile_metrics(
        published_df, portfolio_snapshot(csv_star).select(*HEADLINE_METRICS)
    )
    report_df = outputs.save_json("reconciliation", comparison_df)
    unreconciled = sorted(
        row.metric for row in report_df.where(~col("reconciled")).collect()
    )
    outputs.record_verdict(not unreconciled, unreconciled=unreconciled)
    return report_df


def rebuild_fingerprints(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rewrite the extract, issue log and fact table in a new row order and compare fingerprints."""
    tables = Tables(spark, folder)
    outputs = Outputs.for_job(spark, "rebuild_fingerprints", out)

    def rewrite_and_fingerprint(name: str) -> DataFrame:
        df = tables[name]
        reordered_df = df.sortWithinPartitions(xxhash64(df.columns[0]))
        outputs.write_table(name, reordered_df, rows_per_file=REWRITE_ROWS_PER_FILE)
        fingerprint_after = (
            compute_fingerprint(outputs.read_table(name, df.schema))
            .select("fingerprint")
            .scalar()
        )
        return compute_fingerprint(df).select(
            lit(name).alias("table_name"),
            "row_count",
            col("fingerprint").alias("fingerprint_before"),
            fingerprint_after.alias("fingerprint_after"),
        )

    fingerprint_dfs = run_concurrently(
        spark,
        *[partial(rewrite_and_fingerprint, name) for name in FINGERPRINTED_TABLES],
    )
    is_stable = col("fingerprint_before") == col("fingerprint_after")
    return outputs.save_json(
        "fingerprints", union_all(fingerprint_dfs).withColumn("stable", is_stable)
    )
