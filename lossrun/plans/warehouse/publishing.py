"""Publish the star schema for SQL users and downstream tools."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lossrun.analytics.defect_exposure import exposure_by_defect
from lossrun.analytics.operations import handler_metrics
from lossrun.analytics.review import (
    expand_by_capacity,
    queue_positions,
    ranked_queue,
    risk_ranking,
)
from lossrun.analytics.slicing import flatten
from lossrun.analytics.trends import monthly_figures
from lossrun.config import ALL
from lossrun.functions.dates import year_month
from lossrun.operators.frames import union_all
from lossrun.operators.star import Star
from lossrun.plans.warehouse.layout import ISSUE_LAYOUT, fact_layout, ranking_layout
from lossrun.plans.warehouse.sql_access import write_catalog_script
from lossrun.schemas import RANKING_SCHEMAS
from lossrun.session import run_concurrently
from lossrun.sources.outputs import Outputs
from lossrun.sources.releases import Layout, Release, Releases
from lossrun.sources.tables import Tables

QUEUE_VIEW = "vw_investigation_priority"

_RANKINGS = {
    "risk_ranking": (risk_ranking, "risk_position"),
    "review_queue": (queue_positions, "queue_position"),
}


def publish_star(star: Star, outputs: Outputs) -> Star:
    """Publish a release and return the stored star schema, as ``Star.open`` reads it in any session."""
    return Star(Tables.of(publish_release(star, outputs)), star.calendar)


def publish_release(star: Star, outputs: Outputs) -> Release:
    """Atomically publish the fact table, its rankings, any issue log and the ten dimensions.

    Readers see the previous release until the commit, and continue to see it if any write fails.
    """
    outputs.check_free("fact_claims.parquet")
    layout = fact_layout(star.claims.count(), star.calendar.months)
    claims_with_month = star.claims.withColumn("loss_month", year_month("loss_date"))
    with new_release(Releases(outputs.spark, outputs.folder)) as release:
        run_concurrently(
            outputs.spark,
            partial(release.write, "fact_claims", claims_with_month, layout),
            partial(write_rankings, release, star.claims, layout),
            partial(write_dimensions, release, star),
            *[
                partial(write_issues, release, issues)
                for issues in _get_issue_tables(star).values()
            ],
        )
    return release


def publish_folder(
    spark: SparkSession, folder: str, job: str, out: str | None
) -> Release:
    """Publish the star schema in ``folder`` to the outputs of ``job``."""
    sources = Tables(spark, folder)
    outputs = Outputs.for_job(spark, job, out, map(sources.path, sources))
    return publish_release(Star(sources), outputs)


@contextmanager
def new_release(releases: Releases, after: int | None = None) -> Iterator[Release]:
    """Yield a draft release to write tables to, then commit it with their SQL definitions."""
    with releases.draft(after) as release:
        release.notes.update(rows={}, loads={})
        yield release
        release.notes["rows"]["fact_claims"] = release.notes["rows"]["review_queue"]
        release.notes["fact"] = release.stamp("fact_claims")
        write_catalog_script(release)


def write_rankings(release: Release, claims: DataFrame, layout: Layout) -> None:
    """Write both portfolio-wide rankings to a draft release, bucketed like the fact table."""

    def write_ranking(name: str) -> None:
        rank_fn, position_col = _RANKINGS[name]
        ranked, release.notes["rows"][name] = rank_fn(claims)
        release.write(
            name,
            ranked[RANKING_SCHEMAS[name].names],
            ranking_layout(layout, position_col),
        )

    run_concurrently(
        release.spark, *[partial(write_ranking, name) for name in _RANKINGS]
    )


def write_dimensions(release: Release, star: Star) -> None:
    """Write the ten dimension tables to a draft release."""
    writes = [partial(release.write, *table) for table in star.all_dimensions().items()]
    run_concurrently(release.spark, *writes)


def write_issues(
    release: Release, issues: DataFrame, shared: Mapping[str, str] | None = None
) -> None:
    """Write ``issues`` to a draft's issue log, reusing the ``shared`` partitions of earlier releases."""
    issues_with_release = issues.withColumn(
        ISSUE_LAYOUT.partition_by, lit(release.number)
    )
    release.write("quality_issues", issues_with_release, ISSUE_LAYOUT, shared)


def register_views(star: Star, with_queue: bool = True) -> None:
    """Register the star schema's tables and its monthly, handler and investigation views as temp views.

    A published star schema uses its stored rankings. Otherwise the ranking for the investigation
    view is computed once, eagerly, or the view is skipped if ``with_queue`` is false.
    """
    views = {
        "fact_claims": star.stored_claims,
        **_get_issue_tables(star),
        **star.all_dimensions(),
        "vw_monthly_claims_performance": monthly_figures(star.claims),
        "vw_handler_balanced_scorecard": handler_metrics(star),
    }
    if (queue := star.ranking("review_queue")) is not None:
        views[QUEUE_VIEW] = expand_by_capacity(queue, star.stored_rows("review_queue"))
        views["risk_ranking"] = star.ranking("risk_ranking")
    elif with_queue:
        views[QUEUE_VIEW] = ranked_queue(star.claims)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _get_issue_tables(star: Star) -> dict[str, DataFrame]:
    return {"quality_issues": star.issues} if "quality_issues" in star.tables else {}


def _publish_for_sql(
    spark: SparkSession, folder: str, job: str, out: str | None
) -> Star:
    star = Star(Tables.of(publish_folder(spark, folder, job, out)))
    register_views(star)
    return star


def defect_exposure(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the star schema and report the cost and review workload affected by each defect type."""
    return exposure_by_defect(_publish_for_sql(spark, folder, "defect_exposure", out))


def star_schema_publish(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the star schema, register its views, and summarize the data by table and loss month."""
    star = _publish_for_sql(spark, folder, "star_schema_publish", out)
    table_name_col = lit("fact_claims").alias("table_name")
    fact_df = star.stored_claims.select(table_name_col, "loss_month", "total_incurred")
    dimension_dfs = [
        star.release.read(name)
        .select(lit(name), lit(ALL))
        .toDF("table_name", "loss_month")
        for name in star.release.tables
        if name.startswith("dim_")
    ]
    return (
        union_all([fact_df, *dimension_dfs])
        .groupBy("table_name", "loss_month")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_incurred").alias("total_incurred"),
        )
    )


def claims_wide_export(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export a denormalized table with one row per claim, including its labels and issue count."""
    outputs = Outputs.for_job(spark, "claims_wide_export", out)
    return outputs.save_table("claims_wide", flatten(Star.open(spark, folder)))
