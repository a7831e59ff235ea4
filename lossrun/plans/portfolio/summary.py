"""Portfolio metrics and executive findings for management reporting."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.analytics.findings import build_findings
from lossrun.analytics.portfolio import portfolio_snapshot, with_scenarios
from lossrun.analytics.review import capacity_lift
from lossrun.operators.star import Star
from lossrun.sources.outputs import Outputs


def write_metrics(
    star: Star, scenarios: DataFrame, outputs: Outputs, raw_row_count: int | None = None
) -> DataFrame:
    """Write the portfolio snapshot as one JSON document with nested capacity scenarios."""
    return outputs.save_json(
        "portfolio_metrics",
        with_scenarios(portfolio_snapshot(star, raw_row_count), scenarios),
    )


def portfolio_metrics(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the one-row snapshot of volume, cost, service, risk and data quality."""
    star = Star.open(spark, folder)
    outputs = Outputs.for_job(spark, "portfolio_metrics", out)
    return write_metrics(star, capacity_lift(star.claims), outputs).drop(
        "capacity_scenarios"
    )


def executive_findings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Derive the eight management findings with their evidence and write them as JSON."""
    outputs = Outputs.for_job(spark, "executive_findings", out)
    return outputs.save_json("findings", build_findings(Star.open(spark, folder)))
