"""Builders for small test tables. Tests override only the values they care about."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from lossrun.config import DEFAULT_CALENDAR, Calendar
from lossrun.operators.star import Star
from lossrun.operators.vocabulary import Vocabulary
from lossrun.schemas import GOVERNED_DIMENSIONS, TABLE_SCHEMAS

_MEMBERS = {
    "dim_product": [
        (1, "Private Car", None, "Household"),
        (7, "Agricultural", "Farms", "Trade"),
    ],
    "dim_region": [
        (1, "Aldermark", "Heartland", -40.5, -133.25),
        (2, "KirraVale-Tessock", "Seaboard", -44.75, None),
        (3, "North Quill", "Heartland", -47.0, -129.0),
        (4, "Sörvane", None, -43.5, -131.0),
        (5, "Fennmoor", "Uplands", -42.0, -130.0),
    ],
    "dim_claim_type": [
        (1, "Road Crash", "Traffic"),
        (2, "Fire", "Hazard"),
        (3, "Theft", "Crime"),
    ],
    "dim_handler": [
        (1, "Desk 1", "Cedar", "Lead", 2),
        (2, "Desk 2", "Cedar", None, 0),
        (3, "Desk 3", "Garnet", "Trainee", None),
        (4, "Desk 4", "Garnet", "Lead", 5),
    ],
    "dim_channel": [
        (1, "Agency", "Others"),
        (2, "Direct", "In Person"),
        (3, "Digital", "Remote"),
    ],
    "dim_supplier": [
        (1, "Towing 1", "Towing", 1),
        (2, "Yard 2", None, None),
        (3, "Yard 3", None, 9),
    ],
    "dim_status": [
        (1, "Registered", "Notification", 1, 1),
        (2, "Settled", "Finished", 5, 0),
        (3, "Awaiting Documents", "Waiting", 2, 1),
        (4, "Rejected", "Finished", 6, 0),
        (5, "Closed", "Finished", 6, 0),
        (6, "Awaiting Supplier", "Waiting", 3, 1),
        (7, "Under Investigation", "Inquiry", 4, 1),
    ],
}
DIMENSION_ROWS = {
    table: [dict(zip(TABLE_SCHEMAS[table].names, member)) for member in members]
    for table, members in _MEMBERS.items()
}
VOCABULARIES = {
    dim.label: Vocabulary(dim, {member[0]: member[1] for member in _MEMBERS[dim.table]})
    for dim in GOVERNED_DIMENSIONS
}


def claim(number: int, **overrides) -> dict:
    """Build a fact table row for a valid, open claim."""
    dimension_keys = {dim.key: 1 for dim in GOVERNED_DIMENSIONS}
    loss_date = overrides.get("loss_date", "2025-03-10")
    return {
        "claim_id": f"C{number:04d}",
        "policy_id": f"P{number:04d}",
        "loss_date": loss_date,
        "report_date": loss_date,
        **dimension_keys,
        "severity_key": 1,
        "risk_key": 1,
        "claim_amount": 100,
        "paid_amount": 0,
        "reserve_amount": 100,
        "total_incurred": 100,
        **overrides,
    }


def raw_row(number: int, **cells) -> dict:
    """Build a valid raw extract row."""
    string_values = {name: str(value) for name, value in claim(number).items()}
    labels = {name: vocabulary.members[1] for name, vocabulary in VOCABULARIES.items()}
    return {
        "raw_row_id": number,
        **string_values,
        **labels,
        "ingestion_batch": "2025-03",
        **cells,
    }


def correction(
    number: int, row_id: int, column: str, issue_type: str, value: str = "<blank>"
) -> dict:
    """Build a correction manifest entry."""
    return {
        "correction_id": number,
        "raw_row_id": row_id,
        "claim_id": f"C{row_id:04d}",
        "column_name": column,
        "issue_type": issue_type,
        "severity": "High",
        "original_value": "<blank>",
        "corrected_value": value,
    }


def message(
    number: int, claim_id: str, changed_at: str = "2025-03-10 08:00", **overrides
) -> dict:
    """Build a feed message with no arrival delay."""
    timestamps = {"changed_at": changed_at, "received_at": changed_at}
    return {"message_id": number, "claim_id": claim_id, **timestamps, **overrides}


def _convert(value, data_type: DataType):
    if isinstance(data_type, DecimalType) and value is not None:
        return Decimal(str(value))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``. Dates and amounts may be strings."""
    schema = TABLE_SCHEMAS[name]
    records = [
        {f.name: _convert(row.get(f.name), f.dataType) for f in schema} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_star(
    spark: SparkSession, claims, issues=(), calendar: Calendar = DEFAULT_CALENDAR
) -> Star:
    """Build a star schema from the given claims and issues plus the test dimensions."""
    tables = {**DIMENSION_ROWS, "fact_claims": claims, "quality_issues": issues}
    return Star(
        {name: make_df(spark, name, rows) for name, rows in tables.items()}, calendar
    )


def write_tables(folder: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write the given tables, the test dimensions and the rest empty; ``None`` skips a table."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, DIMENSION_ROWS.get(name, []))
        if rows is not None:
            pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each unique ``key`` to one column's value, or a tuple of several."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values
