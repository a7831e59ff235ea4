"""Export the full star schema as CSV files, with a load schema for downstream tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from lossrun.operators.frames import union_all
from lossrun.operators.profiling import (
    compute_control_totals,
    get_model_types,
    get_type_overrides,
)
from lossrun.operators.star import Star
from lossrun.plans.extract.delivery import read_inferred_csv
from lossrun.session import run_concurrently
from lossrun.sources.csv import max_rows_per_unsplit_file
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import Tables


def export_tables(tables: Mapping[str, DataFrame], outputs: Outputs) -> None:
    """Write each table as CSV under its name, formatting numbers without scientific notation."""

    def export_table(name: str) -> None:
        double_columns = [
            column for column, dtype in tables[name].dtypes if dtype == "double"
        ]
        df = tables[name].withColumns(
            {column: _format_plain_decimal(column) for column in double_columns}
        )
        outputs.write_csv(name, df, max_rows_per_unsplit_file(df))

    run_concurrently(outputs.spark, *[partial(export_table, name) for name in tables])


def star_csv_handover(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, reload it with inferred types and return control totals."""
    sources = Tables(spark, folder)
    star = Star(sources)
    outputs = Outputs.for_job(
        spark, "star_csv_handover", out, map(sources.path, sources)
    )
    tables = {"fact_claims": star.claims, "quality_issues": star.issues}
    for name, dim_df in star.all_dimensions().items():
        tables[name] = dim_df.drop("severity_definition", "risk_definition")
    export_tables(tables, outputs)

    load_tasks = [
        partial(
            read_inferred_csv, spark, outputs.path(name), get_type_overrides(df.columns)
        )
        for name, df in tables.items()
    ]
    loaded = dict(zip(tables, run_concurrently(spark, *load_tasks), strict=True))
    outputs.write_note(
        "load_schema", {name: get_model_types(df) for name, df in loaded.items()}
    )
    return union_all(
        compute_control_totals(df).select(lit(name).alias("table_name"), "*")
        for name, df in loaded.items()
    )


def _format_plain_decimal(column: str) -> Column:
    """Format a double as a string, avoiding Spark's scientific notation for extreme values."""
    string_col = col(column).cast("string")
    return when(string_col.contains("E"), format_string("%.30f", column)).otherwise(
        string_col
    )
