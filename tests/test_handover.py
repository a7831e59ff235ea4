"""Tests for exporting and loading wide tables as CSV, using synthetic malformed values."""

from datetime import date

from pyspark.sql.functions import col, explode, lit

from lossrun.functions.cells import parse_cell, parse_cells
from lossrun.operators.profiling import compute_control_totals, infer_types
from lossrun.plans.extract.delivery import read_inferred_csv
from lossrun.plans.warehouse.handover import export_tables
from lossrun.schemas import DATE, DOUBLE, INT, LONG, MONEY, schema_of
from lossrun.sources.outputs import Outputs
from tests.builders import collect_by_key, claim, make_df
from tests.physical_plans import (
    MAX_COMPILED_METHOD_BYTES,
    STATIC_SHUFFLE_JOINS,
    largest_method_bytes,
    session_with,
)


def test_exported_files_do_not_exceed_max_partition_bytes(spark, tmp_path):
    session = session_with(
        spark.newSession(), {"spark.sql.files.maxPartitionBytes": "20000"}
    )
    export_tables(
        {"numbers": session.range(6_000, numPartitions=1)}, Outputs(session, tmp_path)
    )
    assert max(path.stat().st_size for path in tmp_path.glob("numbers/*.csv")) <= 20_000
    assert (
        read_inferred_csv(session, str(tmp_path / "numbers")).distinct().count()
        == 6_000
    )


def test_fact_load_and_control_totals_stay_within_codegen_method_limit(spark, tmp_path):
    claims = make_df(spark, "fact_claims", [claim(1), claim(2)])
    export_tables({"claims": claims.fillna(1)}, Outputs(spark, tmp_path))
    session = session_with(spark.newSession(), STATIC_SHUFFLE_JOINS)
    totals = compute_control_totals(
        read_inferred_csv(session, str(tmp_path / "claims"))
    )
    assert largest_method_bytes(totals) <= MAX_COMPILED_METHOD_BYTES


def test_control_totals_distinguish_zero_null_and_empty_string(spark):
    df = spark.sql(
        "FROM VALUES (0, DATE '1970-01-01', ''), (NULL, DATE '1969-12-31', 'ab'), (0, NULL, NULL)"
    )
    metric_columns = (
        "row_count",
        "filled_cells",
        "distinct_values",
        "number_sum",
        "date_min",
    )
    assert collect_by_key(
        compute_control_totals(df), "column_name", *metric_columns
    ) == {
        "col1": (3, 2, 1, 0, None),
        "col2": (3, 2, 2, None, date(1969, 12, 31)),
        "col3": (3, 1, 1, None, None),
    }


def test_infer_types_handles_padding_and_int64_overflow(spark):
    cases = {
        **dict.fromkeys(["7", "\xa0-12\t", f" {2**63 - 1}", "0" * 30], "int64"),
        **dict.fromkeys([str(2**63), " 1.0"], "double"),
        **dict.fromkeys(["", " ", "-", "1 2", "1e3"], "string"),
        "TRUE\n": "boolean",
    }
    df = spark.range(1).select(
        *[lit(cell).alias(f"c{n}") for n, cell in enumerate(cases)]
    )
    expected = {f"c{n}": type_name for n, type_name in enumerate(cases.values())}
    assert collect_by_key(infer_types(df), "column_name", "inferred_type") == expected


def test_parse_cells_matches_parse_cell_for_each_column(spark):
    cells = [
        None,
        "",
        "7",
        "/",
        ":",
        "-0",
        "39.0",
        "1.005",
        " 5\n",
        "5\n",
        "1e3",
        "9" * 19,
    ]
    cells += [
        "2147483648",
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "2025",
        " 2025-01-05",
    ]
    schema = schema_of(a=INT, b=LONG, c=MONEY, d=DOUBLE, e=DATE)
    cells_df = spark.range(1).select(explode(lit(cells)).alias("cell"))
    raw_df = cells_df.select(*[col("cell").alias(name) for name in schema.names])
    expected_df = raw_df.select(
        *[parse_cell(field.name, field.dataType) for field in schema]
    )
    assert raw_df.withColumns(parse_cells(schema)).collect() == expected_df.collect()
