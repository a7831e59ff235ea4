"""Headline measures by slicer selection, role and hierarchy level."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    when,
)

from lossrun.analytics.pages import EXECUTIVE_CARDS
from lossrun.config import ALL, BLANK, ROLE_REGIONS
from lossrun.functions.arithmetic import or_zero, ratio
from lossrun.functions.dates import explode_months, month_index, year_month
from lossrun.measures.catalogue import Measure
from lossrun.measures.context import ROLE_NAME, Context, Filters, matches_filters
from lossrun.measures.issue_totals import raw_row_count
from lossrun.measures.summary import summarize
from lossrun.operators.frames import union_all
from lossrun.operators.grouping import cube_levels, rollup_levels
from lossrun.operators.star import Star
from lossrun.schemas import DIMENSIONS, INT, TEXT, schema_of
from lossrun.sources.tables import constant_table

HIERARCHY = ("operating_zone", "region", "product", "claim_type")

# Sort column for each dimension label that is not displayed alphabetically.
DISPLAY_ORDER = {
    "claim_status": "status_order",
    "severity_band": "severity_order",
    "risk_band": "risk_order",
    "month_name": "month_number",
    "month_short": "month_number",
}

_POLICIES = Measure("policies", "Claiming Policies", lambda totals: totals("policies"))


def compare_selections(star: Star, selections: Mapping[str, Filters]) -> DataFrame:
    """Compute the headline measures for each named slicer selection in one fact table scan."""
    attributes = {name for filters in selections.values() for name in filters}
    matching_scenarios = array(
        *[when(matches_filters(filters), name) for name, filters in selections.items()]
    )
    claims = Context().select(star, star.claims, attributes)
    selected = claims.withColumn("scenario", explode(matching_scenarios)).dropna(
        subset=["scenario"]
    )

    measures = [
        "claims",
        "open_claims",
        "total_incurred",
        "average_severity",
        "sla_compliance",
    ]
    summary = summarize(star.with_claims(selected), measures, [["scenario"]]).drop(
        "level"
    )
    scenarios = constant_table(
        star.spark, [[name] for name in selections], schema_of(scenario=TEXT)
    )
    return scenarios.join(summary, "scenario", "left").fillna(
        0, ["claims", "open_claims"]
    )


def role_views(star: Star) -> DataFrame:
    """Compute the claim and issue metrics visible to each role, in total and by region."""
    count_measures = ["claims", "issues", "invalid_claims"]
    levels = [[ROLE_NAME], [ROLE_NAME, "region"]]
    summary = summarize(star, ["total_incurred", *count_measures], levels)
    total_row_keys = constant_table(
        star.spark,
        [(0, role, ALL) for role in ROLE_REGIONS],
        schema_of(level=INT, role_name=TEXT, region=TEXT),
    )
    return (
        summary.join(total_row_keys, total_row_keys.columns, "full")
        .fillna(0, count_measures)
        .select(
            ROLE_NAME, "region", "claims", "total_incurred", "issues", "invalid_claims"
        )
        .withColumn("raw_rows", raw_row_count(star))
        .withColumn("data_quality_score", 1 - ratio("issues", "raw_rows"))
    )


def slicer_options(star: Star) -> DataFrame:
    """List each slicer's options with their display positions and claim counts."""
    dimension_options = [
        star.dimension(dimension).select(
            lit(dimension.label).alias("slicer"),
            col(dimension.key).cast("long").alias("key"),
            col(dimension.label).alias("label"),
            expr(DISPLAY_ORDER.get(dimension.label, "0")).alias("place"),
        )
        for dimension in DIMENSIONS
    ]
    month_starts = explode_months(star.calendar.start, star.calendar.as_of).alias(
        "month"
    )
    calendar = star.spark.range(1, numPartitions=1).select(month_starts)
    month_options = calendar.select(
        lit("month").alias("slicer"),
        month_index("month").cast("long").alias("key"),
        year_month("month").alias("label"),
    )

    # Group by slicer index, which is cheaper than grouping by slicer name.
    slicer_keys = {
        **{dim.label: dim.key for dim in DIMENSIONS},
        "month": month_index("loss_date"),
    }
    counts = (
        star.claims.select(
            posexplode(array(*slicer_keys.values())).alias("number", "key")
        )
        .groupBy("number", "key")
        .count()
        .withColumn("slicer", get(lit(list(slicer_keys)), "number"))
    )
    position = row_number().over(Window.partitionBy("slicer").orderBy("place", "label"))
    return (
        union_all([*dimension_options, month_options])
        .join(counts, ["slicer", "key"], "left")
        .select(
            "slicer",
            "label",
            position.alias("display_position"),
            or_zero("count").alias("claims"),
        )
    )


def sort_for_display(star: Star, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a summary with subtotals first, numeric keys by value and labels in display order."""
    joined, sort_columns = summary, []
    for key in keys:
        sort_key = col(key).try_cast("double")
        if key in DISPLAY_ORDER:
            dimension = next(
                df for df in star.all_dimensions().values() if key in df.columns
            )
            sort_lookup = dimension.groupBy(key).agg(
                F.min(DISPLAY_ORDER[key]).alias(f"_{key}_place")
            )
            joined = joined.join(sort_lookup, key, "left")
            sort_key = col(f"_{key}_place")
        sort_columns += [
            col(key) != ALL,
            col(key) == BLANK,
            sort_key.asc_nulls_last(),
            key,
        ]
    return joined.orderBy(*sort_columns, "level").select(*summary.columns)


def slicer_cube(star: Star) -> DataFrame:
    """Compute the executive KPIs for each non-empty single-select combination of four slicers."""
    levels = cube_levels(["year_month", "product", "region", "risk_band"])
    kpis = summarize(star, EXECUTIVE_CARDS, levels).where(col("claims") > 0)
    return kpis.drop("level").withColumnRenamed("year_month", "loss_month")


def hierarchy_subtotals(star: Star, path: Sequence[str] = HIERARCHY) -> DataFrame:
    """Compute volume, policy and handler measures at each rollup level of ``path``.

    Each subtotal is computed from its underlying claims rather than summed from child rows.
    """
    measures = [
        "claims",
        "open_claims",
        "settled_claims",
        "rejected_claims",
        _POLICIES,
        "active_handlers",
        "claims_per_policy",
        "claims_per_handler",
        "total_claim_amount",
        "total_approved",
    ]
    subtotals = summarize(star, measures, rollup_levels(path)).where(col("claims") > 0)
    return subtotals.withColumnRenamed("level", "depth")


def decompose(
    star: Star, metric: str, path: Sequence[str] = ("product", "claim_type")
) -> DataFrame:
    """Compute the selected metric at each level of a drill-down path."""
    measures = {"metric_value": "selected_metric_value"}
    rollup = summarize(star, measures, rollup_levels(path), Context(metric=metric))
    return rollup.withColumnRenamed("level", "depth")


def flatten(star: Star) -> DataFrame:
    """Denormalize the star schema to one row per claim, with dimension labels and issue count."""
    labels = [
        "product",
        "region",
        "operating_zone",
        "claim_type",
        "cause_group",
        "handler",
        "team",
        "channel",
        "channel_group",
        "supplier",
        "supplier_type",
        "claim_status",
        "stage_group",
        "open_status_flag",
        "severity_band",
        "risk_band",
    ]
    # Add labels after the shuffle join so that dimension keys are shuffled instead of labels.
    with_issue_counts = star.claims.join(
        star.issues.groupBy("claim_id").count(), "claim_id", "left"
    )
    fact_columns = ["claim_id", "loss_date", "claim_amount", "total_incurred"]
    return star.describe(with_issue_counts, labels).select(
        *fact_columns, *labels, or_zero("count").alias("issues")
    )
