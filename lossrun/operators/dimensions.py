"""Build dimension tables from configuration or from the keys and labels in an extract."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct

from lossrun.config import DEFAULT_CALENDAR, RISK_BANDS, SEVERITY_BANDS, Calendar
from lossrun.functions.arithmetic import or_zero
from lossrun.functions.cells import parse_cell
from lossrun.functions.dates import CALENDAR_COLUMNS, explode_days
from lossrun.functions.logic import first_match, explode_records
from lossrun.functions.text import blank_to_null, strip
from lossrun.operators.frames import alias_columns, union_all
from lossrun.schemas import GOVERNED_DIMENSIONS, LONG, RISK, SEVERITY, Dimension
from lossrun.sources.tables import constant_table

BAND_DIMENSIONS = {
    SEVERITY.table: (SEVERITY, SEVERITY_BANDS),
    RISK.table: (RISK, RISK_BANDS),
}


def build_calendar(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    days_df = spark.range(1, numPartitions=1).select(
        explode_days(calendar).alias("day")
    )
    return days_df.select(
        *alias_columns(
            {name: date_part("day") for name, date_part in CALENDAR_COLUMNS.items()}
        )
    )


def build_band_dimension(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the severity or risk dimension."""
    return constant_table(spark, build_band_members(dimension), dimension.schema)


def build_band_members(dimension: Dimension) -> list[tuple]:
    """Build a band dimension's rows, keyed from 1, with definitions from the configured limits."""
    _, bands = BAND_DIMENSIONS[dimension.table]
    lower_bounds = [None, *[f"above {limit:,}" for limit in bands.limits]]
    upper_bounds = [*[f"up to {limit:,}" for limit in bands.limits], None]
    return [
        (key, label, key, " and ".join(filter(None, bounds)).capitalize())
        for key, (label, *bounds) in enumerate(
            zip(bands.labels, lower_bounds, upper_bounds, strict=True), 1
        )
    ]


def get_observed_members(extract_df: DataFrame) -> DataFrame:
    """Return each dimension key in the extract with its row count and most frequent label.

    Raw values are aggregated first, so only distinct values are parsed and trimmed.
    """
    key_label_pairs = explode_records(
        {
            "table_name": dimension.table,
            "key": col(dimension.key),
            "label": col(dimension.label),
        }
        for dimension in GOVERNED_DIMENSIONS
    )
    raw_counts_df = (
        extract_df.select(key_label_pairs).groupBy("table_name", "key", "label").count()
    )
    key = parse_cell("key", LONG)
    label = blank_to_null(strip("label"))
    label_counts_df = raw_counts_df.groupBy(
        "table_name", key.alias("member_key"), label.alias("label")
    ).agg(F.sum("count").alias("uses"))
    most_frequent_label = min_by(
        "label", struct(isnull("label"), -col("uses"), "label")
    )
    return (
        label_counts_df.groupBy("table_name", "member_key")
        .agg(
            most_frequent_label.alias("observed_label"),
            F.sum("uses").alias("extract_rows"),
        )
        .dropna(subset=["member_key"])
    )


def compare_members(
    observed_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join observed and governed members, classifying each as new, unused, relabelled or known."""
    governed_df = union_all(
        tables[dimension.table].select(
            lit(dimension.table).alias("table_name"),
            col(dimension.key).alias("member_key"),
            col(dimension.label).alias("governed_label"),
        )
        for dimension in GOVERNED_DIMENSIONS
    )
    member_state = first_match(
        [
            (isnull("governed_label"), "new"),
            (isnull("extract_rows"), "unused"),
            (col("observed_label") != col("governed_label"), "relabelled"),
        ],
        "known",
    )
    joined_df = governed_df.join(observed_df, ["table_name", "member_key"], "full")
    return joined_df.withColumns(
        {"extract_rows": or_zero("extract_rows"), "member_state": member_state}
    )
