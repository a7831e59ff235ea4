"""Reconcile the governed dimensions with the values found in extracts."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.dimensions import compare_members, get_observed_members
from lossrun.sources.tables import Tables


def dimension_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the dimension members observed in the extract with the governed dimensions."""
    tables = Tables(spark, folder)
    return compare_members(get_observed_members(tables["claims_raw"]), tables)
