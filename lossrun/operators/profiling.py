"""Profile tables without sampling: type inference, a data dictionary and extract counts."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    unix_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lossrun.config import ALL, AS_OF
from lossrun.functions.arithmetic import or_zero, rounded_ratio, sum_where
from lossrun.functions.cells import BOOLEAN_PATTERN, NUMBER, parse_claim_column
from lossrun.functions.logic import first_match, map_lookup, explode_records
from lossrun.functions.text import blank_to_null, matches_pattern, is_digit, strip
from lossrun.glossary import describe_column
from lossrun.operators.corrections import DUPLICATE_ROW
from lossrun.operators.frames import alias_columns, get_string_columns, union_all
from lossrun.operators.integrity import is_issue_rate_in_range
from lossrun.schemas import DATE, DOUBLE, FACT_CLAIMS, LONG, MONEY, TEXT, schema_of
from lossrun.sources.tables import constant_table

# Maps Spark types to the reporting model's type names.
_MODEL_TYPES = (
    (IntegralType, "int64"),
    (DecimalType, "decimal"),
    (FractionalType, "double"),
    (BooleanType, "boolean"),
    ((DateType, TimestampType, TimestampNTZType), "dateTime"),
)

# The Spark type used to load each model type.
_LOAD_TYPES = {
    "int64": LONG,
    "decimal": MONEY,
    "double": DOUBLE,
    "boolean": BooleanType(),
    "dateTime": DATE,
    "string": TEXT,
}

# Columns whose names match these patterns get the given model type, whatever type is inferred.
_OVERRIDE_PATTERNS = {
    "dateTime": ".*_date",
    "decimal": ".*_amount|total_incurred",
    "double": "fraud_risk_score|settlement_days|latitude|longitude",
}

_CELL_KINDS = ("blank", "integer", "fraction", "boolean", "text")


def get_type_overrides(columns: Iterable[str]) -> dict[str, str]:
    """Return the model type for each column whose name matches an override pattern."""
    pairs = product(columns, _OVERRIDE_PATTERNS.items())
    return {
        name: model_type
        for name, (model_type, pattern) in pairs
        if re.fullmatch(pattern, name)
    }


MODEL_OVERRIDES = get_type_overrides(FACT_CLAIMS.names)


def infer_types(
    extract: DataFrame, overrides: Mapping[str, str] = MODEL_OVERRIDES
) -> DataFrame:
    """Return each string column's cell counts by kind, inferred type and type after overrides."""
    cell = col("cell")
    is_integer = ~cell.contains(".") & strip(cell).try_cast("bigint").isNotNull()
    kind_index = _CELL_KINDS.index
    # Check the most common kinds first. Up to 18 digits always fit in a long, so skip try_cast.
    cell_kind = first_match(
        [
            (
                is_digit(cell) | matches_pattern(cell, "[+-]?[0-9]{1,18}+"),
                kind_index("integer"),
            ),
            (
                ~matches_pattern(cell, f"{NUMBER}|{BOOLEAN_PATTERN}|"),
                kind_index("text"),
            ),
            (matches_pattern(cell, NUMBER) & is_integer, kind_index("integer")),
            (matches_pattern(cell, NUMBER), kind_index("fraction")),
            (matches_pattern(cell, BOOLEAN_PATTERN), kind_index("boolean")),
        ],
        kind_index("blank"),
    )
    columns = get_string_columns(extract)
    kind_counts = (
        extract.select(posexplode(array(*columns)).alias("place", "cell"))
        .groupBy("place", cell_kind.alias("kind"))
        .count()
        .select(get(lit(columns), "place").alias("column_name"), "kind", "count")
    )

    def count_cells(*kinds: str) -> Column:
        return or_zero(sum_where(col("kind").isin(*map(kind_index, kinds)), "count"))

    non_blank_count = count_cells("integer", "fraction", "boolean", "text")
    inferred_type = first_match(
        [
            (non_blank_count == 0, "string"),
            (non_blank_count == count_cells("integer"), "int64"),
            (non_blank_count == count_cells("integer", "fraction"), "double"),
            (non_blank_count == count_cells("boolean"), "boolean"),
        ],
        "string",
    )
    aggregations = {
        "blank_cells": count_cells("blank"),
        "integer_cells": count_cells("integer"),
        "number_cells": count_cells("integer", "fraction"),
        "other_cells": count_cells("boolean", "text"),
        "inferred_type": inferred_type,
        "model_type": coalesce(
            map_lookup(col("column_name"), overrides, "string"), inferred_type
        ),
    }
    name_rows = [[name] for name in columns]
    column_names_df = constant_table(
        extract.sparkSession, name_rows, schema_of(column_name=TEXT)
    )
    return (
        union_all([kind_counts, column_names_df])
        .groupBy("column_name")
        .agg(*alias_columns(aggregations))
    )


def infer_schema(
    extract: DataFrame, overrides: Mapping[str, str] = MODEL_OVERRIDES
) -> StructType:
    """Infer the Spark schema for loading the extract's string columns."""
    model_types = dict(
        infer_types(extract, overrides).select("column_name", "model_type").collect()
    )
    return schema_of(
        **{name: _LOAD_TYPES[model_types[name]] for name in get_string_columns(extract)}
    )


def get_model_types(table: DataFrame) -> dict[str, str]:
    """Map each column to its reporting model type name."""
    return {field.name: _model_type(field.dataType) for field in table.schema}


def compute_control_totals(table: DataFrame) -> DataFrame:
    """Compute per-column control totals that a consumer can use to verify completeness.

    All totals are derived from one set of value counts, so the table is scanned once.
    """
    model_types = get_model_types(table)
    value_counts = _value_counts(table)
    column_names_df = constant_table(
        table.sparkSession, zip(model_types), schema_of(column_name=TEXT)
    )
    model_type = col("model_type")
    frequency = col("count")

    def cell_if_type(*type_names: str) -> Column:
        return when(model_type.isin(*type_names), col("cell"))

    decimal_sum = F.sum(
        cell_if_type("int64", "decimal").cast("decimal(21,2)")
        * frequency.cast("decimal(15,0)")
    )
    double_sum = F.sum(cell_if_type("double").cast("double") * frequency)
    aggregations = {
        "row_count": or_zero(F.sum(frequency)),
        "filled_cells": or_zero(sum_where(isnotnull("cell"), frequency)),
        "distinct_values": count("cell"),
        "number_sum": coalesce(decimal_sum.cast("double"), double_sum),
        "date_min": F.min(cell_if_type("dateTime").cast("date")),
        "date_max": F.max(cell_if_type("dateTime").cast("date")),
        "text_length": F.sum(length(cell_if_type("string")) * frequency),
    }
    type_lookup = map_lookup(col("column_name"), model_types, "string")
    typed_counts = union_all([value_counts, column_names_df]).withColumn(
        "model_type", type_lookup
    )
    return typed_counts.groupBy("column_name", "model_type").agg(
        *alias_columns(aggregations)
    )


def _value_counts(table: DataFrame) -> DataFrame:
    """Return the ``count`` per ``column_name`` and ``cell``, the value as a string (null if empty).

    Integers and dates are grouped as numbers, so only their distinct values are cast to string.
    """
    integer_columns = [
        field.name for field in table.schema if isinstance(field.dataType, IntegralType)
    ]
    date_columns = [field.name for field in table.schema if field.dataType == DATE]
    other_columns = [
        name for name in table.columns if name not in (*integer_columns, *date_columns)
    ]
    numeric_exprs = [
        *[lit(0)] * len(other_columns),
        *map(col, integer_columns),
        *map(unix_date, date_columns),
    ]
    string_exprs = [*[col(name).cast("string") for name in other_columns], lit("")]
    arrays_df = table.select(
        array(*[expr.cast("long") for expr in numeric_exprs]).alias("numbers"),
        array(*string_exprs).alias("texts"),
    )
    # A non-outer explode would add an empty-array filter that evaluates every cell again.
    exploded = arrays_df.select(
        "texts", posexplode_outer("numbers").alias("place", "number")
    ).select(
        "place",
        "number",
        get("texts", least("place", lit(len(other_columns)))).alias("text"),
    )
    column_name = get(lit([*other_columns, *integer_columns, *date_columns]), "place")
    cell = first_match(
        [
            (column_name.isin(integer_columns), col("number").cast("string")),
            (
                column_name.isin(date_columns),
                date_from_unix_date("number").cast("string"),
            ),
        ],
        nullif("text", lit("")),
    )
    counts = exploded.groupBy(exploded.columns).count()
    return counts.select(column_name.alias("column_name"), cell.alias("cell"), "count")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a data dictionary with each column's type, null count, example and documentation.

    The example is the first non-null value in order of the first column. Each table is scanned once.
    """
    profiles = union_all(_profile_table(name, table) for name, table in tables.items())
    column_metadata = constant_table(
        profiles.sparkSession,
        [
            (
                name,
                field.name,
                _model_type(field.dataType),
                *describe_column(name, field.name),
            )
            for name, table in tables.items()
            for field in table.schema
        ],
        schema_of(
            table_name=TEXT,
            column_name=TEXT,
            data_type=TEXT,
            derived=BooleanType(),
            definition=TEXT,
            source_logic=TEXT,
        ),
    )
    return profiles.join(
        broadcast(column_metadata), ["table_name", "column_name"]
    ).select(
        "table_name",
        "column_name",
        "data_type",
        "null_count",
        (col("null_count") > 0).alias("has_nulls"),
        "example",
        "derived",
        "definition",
        "source_logic",
    )


def _model_type(data_type: DataType) -> str:
    return next(
        (
            name
            for spark_type, name in _MODEL_TYPES
            if isinstance(data_type, spark_type)
        ),
        "string",
    )


def _profile_table(table_name: str, table: DataFrame) -> DataFrame:
    sort_key = col(table.columns[0])

    def example_value(field: StructField) -> Column:
        value = min_by(field.name, when(isnotnull(field.name), sort_key))
        if _model_type(field.dataType) == "double":
            return when(value.isNotNull(), format_string("%.4f", value))
        return value.cast("string")

    column_stats = arrays_zip(
        lit(table.columns).alias("column_name"),
        array(*[count_if(isnull(name)) for name in table.columns]).alias("null_count"),
        array(*map(example_value, table.schema)).alias("example"),
    )
    return table.agg(column_stats.alias("all")).select(
        lit(table_name).alias("table_name"), inline("all")
    )


def describe_delivery(
    extract: DataFrame, corrections: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Summarize an extract and its manifest in one row: counts, issue rate and loss date range."""
    loss_date = parse_claim_column("loss_date")
    extract_stats = extract.agg(
        count("*").alias("raw_rows"),
        count_distinct(blank_to_null("claim_id")).alias("claims"),
        F.min(loss_date).alias("date_min"),
        F.max(loss_date).alias("date_max"),
    )
    manifest_counts = corrections.agg(
        array(count("*"), count_distinct("raw_row_id"))
    ).scalar()
    issue_count = col("logged")[0]
    affected_row_count = col("logged")[1]
    return extract_stats.withColumn("logged", manifest_counts).select(
        lit(as_of).alias("as_of_date"),
        "raw_rows",
        "claims",
        issue_count.alias("issue_events"),
        affected_row_count.alias("affected_rows"),
        rounded_ratio(issue_count, "claims", 6).alias("issue_rate"),
        is_issue_rate_in_range(issue_count, "claims").alias("rate_in_range"),
        "date_min",
        "date_max",
    )


def summarize_validation(
    extract: DataFrame, duplicate_keys: DataFrame, verified_manifest: DataFrame
) -> DataFrame:
    """Summarize a validation run as ``metric``, ``label`` and ``metric_value`` rows.

    ``duplicate_keys`` is the result of ``find_duplicate_keys`` on the extract.
    """

    def explode_overall_metrics(metrics: Mapping[str, Column]) -> Column:
        return explode_records(
            {"metric": name, "label": ALL, "metric_value": value.cast("double")}
            for name, value in metrics.items()
        )

    extract_counts = extract.agg(count("*").alias("size")).withColumn(
        "surplus", duplicate_keys.agg(or_zero(F.sum(col("copies") - 1))).scalar()
    )
    extract_metrics = {
        "raw_rows": col("size"),
        "unique_claim_ids": col("size") - col("surplus"),
        "duplicate_raw_rows": col("surplus"),
    }

    row_count = count("*")
    is_confirmed = col("confirmed")
    manifest_metrics = {
        "logged_issue_events": row_count,
        "detected_issue_events": count_if(is_confirmed),
        "missed_issue_events": count_if(~is_confirmed),
        "duplicate_issue_events": count_if(
            is_confirmed & (col("issue_type") == DUPLICATE_ROW)
        ),
        "detection_rate": coalesce(
            rounded_ratio(count_if(is_confirmed), row_count, 6), lit(1.0)
        ),
    }
    breakdowns = (
        verified_manifest.where(is_confirmed)
        .select(
            col("issue_type").alias("issues_by_type"),
            col("severity").alias("issues_by_severity"),
        )
        .unpivot([], None, "metric", "label")
        .groupBy("metric", "label")
        .agg(row_count.cast("double").alias("metric_value"))
    )
    return union_all(
        [
            extract_counts.select(explode_overall_metrics(extract_metrics)),
            verified_manifest.select(explode_overall_metrics(manifest_metrics)),
            breakdowns,
        ]
    )
