"""Row- and cell-level diffs between two versions of a keyed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from lossrun.config import ALL
from lossrun.functions.logic import first_match


def cell_differences(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``key``, column_name, change_type, old_value and new_value of every difference.

    A row present in only one table is reported once, as ``added`` or ``removed``. Otherwise each
    ``changed`` cell is reported with its values cast to string. Comparisons are null-safe, and a
    column missing from one table is treated as null. ``key`` must be unique in both tables.
    """
    value_columns = [
        name
        for name in dict.fromkeys([*old_df.columns, *new_df.columns])
        if name != key
    ]

    def pack_as_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(col(key).alias(f"{side}_key"), struct("*").alias(side))

    def to_string_array(df: DataFrame, side: str) -> Column:
        cells = [
            f"{side}.`{name}`" if name in df.columns else "NULL"
            for name in value_columns
        ]
        return expr(f"array({', '.join(f'string({cell})' for cell in cells)})").alias(
            side
        )

    join_condition = col("old_key").eqNullSafe(col("new_key"))
    joined_df = pack_as_struct(old_df, "old").join(
        pack_as_struct(new_df, "new"), join_condition, "full"
    )
    if old_df.dtypes == new_df.dtypes:
        joined_df = joined_df.where(~col("old").eqNullSafe(col("new")))
    change_type = first_match(
        [(isnull("old"), "added"), (isnull("new"), "removed")], "changed"
    )
    changes_df = joined_df.select(
        coalesce("old_key", "new_key").alias("key"),
        change_type.alias("change_type"),
        to_string_array(old_df, "old"),
        to_string_array(new_df, "new"),
    )

    all_indices = sequence(lit(0), lit(len(value_columns) - 1))
    changed_indices = F.filter(
        all_indices, lambda i: ~get("old", i).eqNullSafe(get("new", i))
    )
    indices = when(col("change_type") == "changed", changed_indices).otherwise(
        lit([None])
    )
    return changes_df.withColumn("place", explode(indices)).select(
        col("key").alias(key),
        coalesce(get(lit(value_columns), "place"), lit(ALL)).alias("column_name"),
        "change_type",
        get("old", "place").alias("old_value"),
        get("new", "place").alias("new_value"),
    )
