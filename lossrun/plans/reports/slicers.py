"""Evaluate measures by slicer selection, role and hierarchy level."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.analytics import slicing
from lossrun.measures.catalogue import MEASURES
from lossrun.measures.context import Between, Context, Filters
from lossrun.measures.summary import Measures, subtotal_levels, summarize
from lossrun.operators.star import Star

_YEAR_BOUNDARY_FILTER = {"year_month": Between("2024-11", "2025-02")}
_AGRICULTURAL_FILTER = {"product": ["Agricultural"]}
_THREE_REGIONS_FILTER = {"region": ["Aldermark", "Fennmoor", "Sörvane"]}
_HIGH_RISK_FILTER = {"risk_band": ["High", "Critical"]}

# Selections that exercise each slicer, their intersection and an empty result.
STANDARD_SELECTIONS: dict[str, Filters] = {
    "unfiltered": {},
    "year_2025": {"calendar_year": [2025]},
    "year_turn": _YEAR_BOUNDARY_FILTER,
    "agricultural": _AGRICULTURAL_FILTER,
    "three_regions": _THREE_REGIONS_FILTER,
    "high_risk": _HIGH_RISK_FILTER,
    "combined": {
        **_YEAR_BOUNDARY_FILTER,
        **_AGRICULTURAL_FILTER,
        **_THREE_REGIONS_FILTER,
        **_HIGH_RISK_FILTER,
    },
    "future_month": {"year_month": ["2027-01"]},
}


def ad_hoc_measure_query(
    spark: SparkSession,
    folder: str,
    measures: Measures = MEASURES,
    by: tuple[str, ...] = ("calendar_year", "region"),
    context: Context | None = None,
) -> DataFrame:
    """Aggregate measures at any grain, with subtotals (default: all, by year and region)."""
    summary = summarize(
        Star.open(spark, folder), measures, subtotal_levels(by), context
    )
    return summary.withColumnRenamed("level", "depth")


def sliced_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the headline KPIs for each standard slicer selection."""
    return slicing.compare_selections(Star.open(spark, folder), STANDARD_SELECTIONS)


def role_scoped_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute claim and data-quality measures over the rows visible to each role."""
    return slicing.role_views(Star.open(spark, folder))


def slicer_values(spark: SparkSession, folder: str) -> DataFrame:
    """List each slicer's values in display order, with claim counts."""
    return slicing.slicer_options(Star.open(spark, folder))


def slicer_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the executive KPI cards for every single-select combination of the four slicers."""
    return slicing.slicer_cube(Star.open(spark, folder))


def kpi_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up volume, policy and handler measures by zone, region, product and claim type."""
    return slicing.hierarchy_subtotals(Star.open(spark, folder))
