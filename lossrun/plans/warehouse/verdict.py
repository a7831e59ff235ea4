"""Gate the release of the star schema on a single pass/fail verdict for the whole refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lossrun.operators.corrections import DUPLICATE_ROW, audit_corrections
from lossrun.operators.integrity import run_release_checks
from lossrun.plans.warehouse.publishing import publish_star
from lossrun.plans.warehouse.refresh import Refresh
from lossrun.schemas import DOUBLE, TEXT, schema_of
from lossrun.session import run_concurrently
from lossrun.sources.outputs import FAIL, PASS
from lossrun.sources.tables import constant_table

_CHECK_SCHEMA = schema_of(check_name=TEXT, observed=DOUBLE, status=TEXT)


def validate_and_publish(refresh: Refresh) -> DataFrame:
    """Validate and build the star schema, and publish it to ``release`` only if all checks pass.

    Every check runs even if others fail. A failed run leaves the previous release unchanged.
    """
    outputs = refresh.outputs
    refresh.run_through("build")
    missing_target_count, integrity_checks = run_concurrently(
        outputs.spark,
        lambda: _count_unmatched_patches(*refresh.read_delivery()),
        lambda: run_release_checks(refresh.candidate())
        .select(*_CHECK_SCHEMA.names)
        .collect(),
    )
    checks = [
        _check_zero_failures(
            "missed_defects", refresh.verdict_of("validation")["unconfirmed"]
        ),
        _check_zero_failures("missing_targets", missing_target_count),
        _check_zero_failures(
            "held_back_claims", refresh.verdict_of("build")["held_back"]
        ),
        *integrity_checks,
    ]
    failed_count = sum(status == FAIL for *_, status in checks)
    if not failed_count:
        publish_star(refresh.candidate(), outputs.within("release"))
    outputs.record_verdict(
        not failed_count,
        checks_passed=len(checks) - failed_count,
        checks_failed=failed_count,
        checks=[dict(zip(_CHECK_SCHEMA.names, check, strict=True)) for check in checks],
    )
    report = constant_table(
        outputs.spark,
        [*checks, _check_zero_failures("whole_run", failed_count)],
        _CHECK_SCHEMA,
    )
    return report.withColumn("released", lit(not failed_count))


def release_verdict(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run a refresh, record one pass/fail verdict for a scheduler, and publish only if it passes."""
    return validate_and_publish(Refresh.open(spark, folder, out))


def _check_zero_failures(name: str, failure_count: int) -> tuple[str, float, str]:
    return name, float(failure_count), FAIL if failure_count else PASS


def _count_unmatched_patches(extract: DataFrame, corrections: DataFrame) -> int:
    patch_ids = corrections.where(col("issue_type") != DUPLICATE_ROW).select(
        "correction_id"
    )
    is_unmatched = col("outcome").isin("no_row", "row_removed", "no_column")
    unmatched_df = audit_corrections(extract, corrections).where(is_unmatched)
    return unmatched_df.join(patch_ids, "correction_id", "left_semi").count()
