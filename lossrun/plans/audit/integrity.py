"""Recurring data integrity reports for the fact table, the extract and the dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lossrun.functions.text import blank_to_null
from lossrun.operators.constraints import (
    count_unknown_keys,
    count_violations,
    dimension_constraints,
    fact_constraints,
)
from lossrun.operators.frames import get_string_columns, union_all
from lossrun.operators.integrity import (
    find_failed_checks,
    find_orphans,
    reconcile_financials,
)
from lossrun.operators.staging import cast_to_fact_types
from lossrun.operators.star import Star
from lossrun.schemas import FACT_CLAIMS, GOVERNED_DIMENSIONS, REGION, SUPPLIER
from lossrun.sources.tables import Tables

_CHECKED_COLUMNS = (
    "claim_id",
    "loss_date",
    "report_date",
    "settlement_date",
    "claim_amount",
    "paid_amount",
    "reserve_amount",
    "total_incurred",
)


def _with_table_name(table_name: str, report_df: DataFrame) -> DataFrame:
    return report_df.select(lit(table_name).alias("table_name"), "*")


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures of the six standard quality checks in the fact table and incoming extract."""
    tables = Tables(spark, folder)
    tables_to_check = {
        "fact_claims": tables["fact_claims"],
        "claims_raw": cast_to_fact_types(
            tables["claims_raw"].select(*_CHECKED_COLUMNS)
        ),
    }
    return union_all(
        _with_table_name(name, find_failed_checks(df))
        for name, df in tables_to_check.items()
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the extract rows that would violate each fact table constraint."""
    raw_df = Tables(spark, folder)["claims_raw"].select(*FACT_CLAIMS.names)
    return count_violations(cast_to_fact_types(raw_df), fact_constraints())


def star_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each constraint in the stored fact and dimension tables."""
    tables = Tables(spark, folder)
    claims_df = tables["fact_claims"]
    normalized_df = claims_df.withColumns(
        {name: blank_to_null(name) for name in get_string_columns(claims_df)}
    )
    fk_violations_df = count_unknown_keys(find_orphans(Star(tables)))
    violations_df = count_violations(normalized_df, fact_constraints()).unionByName(
        fk_violations_df
    )
    fact_report_df = _with_table_name("fact_claims", violations_df)
    dim_report_dfs = [
        _with_table_name(
            dim.table, count_violations(tables[dim.table], dimension_constraints(dim))
        )
        for dim in GOVERNED_DIMENSIONS
    ]
    home_regions_df = (
        tables[SUPPLIER.table].select(col("home_region_key").alias(REGION.key)).dropna()
    )
    region_violations_df = home_regions_df.join(
        tables[REGION.table], REGION.key, "left_anti"
    ).agg(
        lit("foreign_key").alias("constraint_type"),
        lit("home_region_key").alias("column_name"),
        count("*").alias("violations"),
    )
    return union_all(
        [
            fact_report_df,
            *dim_report_dfs,
            _with_table_name(SUPPLIER.table, region_violations_df),
        ]
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the fact table's orphaned foreign keys, with the claim count and cost for each."""
    return find_orphans(Star.open(spark, folder))


def financial_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile incurred with paid plus reserve per load batch.

    Also reports the claim with the largest discrepancy in each batch.
    """
    return reconcile_financials(Star.open(spark, folder).claims)
