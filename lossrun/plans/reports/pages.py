"""Build the eight report pages individually, or refresh them all for every role."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lossrun.analytics import pages
from lossrun.measures.claim_totals import build_shared_aggregates
from lossrun.measures.context import ROLE_NAME, Context, Filters
from lossrun.operators.frames import union_all
from lossrun.operators.star import Star
from lossrun.session import run_concurrently
from lossrun.sources.outputs import Outputs


def report_executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Build the executive page: volume, cost, service and risk by month, product, region and status."""
    return pages.executive_overview(Star.open(spark, folder))


def report_claims_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the operations page: settlement times, service level, ageing and waiting queues."""
    return pages.claims_operations(Star.open(spark, folder))


def report_risk_review(spark: SparkSession, folder: str) -> DataFrame:
    """Build the risk page per capacity scenario: risk mix, workload, precision, recall and lift."""
    return pages.risk_review(Star.open(spark, folder))


def report_financial_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the financial page: incurred, paid, reserves, large losses and year-on-year growth."""
    return pages.financial_performance(Star.open(spark, folder))


def report_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Build the regional page, including its map data."""
    return pages.regional(Star.open(spark, folder))


def report_handler_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the handler page: caseload, service, quality and the balanced score."""
    return pages.handler_performance(Star.open(spark, folder))


def report_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Build the root-cause page: year-on-year breakdowns of five selectable metrics."""
    return pages.root_cause(Star.open(spark, folder))


def report_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Build the data-quality page: issue counts, completeness and the quality score."""
    return pages.data_quality(Star.open(spark, folder))


def refresh_pages(
    star: Star, outputs: Outputs, slicers: Filters | None = None
) -> DataFrame:
    """Write each page partitioned by role and return all pages unpivoted into one DataFrame.

    All roles are computed together, so adding a role needs no extra scan of the fact table.
    Five pages also share aggregates computed in a single scan.
    """
    context = Context(slicers or {})
    aggregates = build_shared_aggregates(star, [ROLE_NAME, *pages.SHARED_KEYS], context)

    def refresh_page(name: str) -> DataFrame:
        page_kwargs = (
            {"cells": aggregates} if name in pages.SHARED_AGGREGATE_PAGES else {}
        )
        page = pages.PAGES[name](star, context, [ROLE_NAME], **page_kwargs)
        saved = outputs.save_table(name, page, [ROLE_NAME])
        return pages.unpivot_page(saved, [ROLE_NAME]).select(
            lit(name).alias("page"), "*"
        )

    page_dfs = run_concurrently(
        star.spark, *[partial(refresh_page, name) for name in pages.PAGES]
    )
    outputs.write_note("slicers", dict(context.filters))
    return union_all(page_dfs)


def report_refresh_all_pages(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    slicers: Filters | None = None,
) -> DataFrame:
    """Refresh and write all eight pages for each role, applying any slicer filters."""
    outputs = Outputs.for_job(spark, "report_refresh_all_pages", out)
    return refresh_pages(Star.open(spark, folder), outputs, slicers)
