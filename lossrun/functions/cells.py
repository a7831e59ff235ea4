"""Strict parsing of string cells into numbers, dates and booleans.

A plain cast is too permissive: it accepts ``1e3`` as an amount and ``2025`` as a date. Here a cell
must match the documented format before it is cast, and anything else parses as null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lossrun.functions import ColumnOrName, column
from lossrun.functions.logic import isolate_codegen
from lossrun.functions.text import PADDING_PATTERN, is_digit
from lossrun.schemas import FACT_CLAIMS

NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++)?"
BOOLEAN_PATTERN = r"(?i:true|false)"

# The accepted regex for each type family. The capture group holds the part to cast.
_TYPE_PATTERNS = (
    (IntegralType, r"([+-]?[0-9]++)(?:\.0++)?"),
    (FractionalType, f"({NUMBER})"),
    (DateType, r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"),
    (BooleanType, f"({BOOLEAN_PATTERN})"),
)


def parse_cell(cell: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``cell`` as ``data_type``, returning null if it is blank, malformed or overflows.

    Integers must be whole (``39.0`` is 39), decimals round half away from zero, dates must be valid
    and formatted as ``yyyy-MM-dd``, and strings are returned unchanged.
    """
    if isinstance(data_type, StringType):
        return column(cell)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            extracted = regexp_extract(
                cell, rf"\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z", 1
            )
            return nullif(extracted, lit("")).try_cast(data_type.simpleString())
    raise TypeError(f"Cells can't be read as {data_type.simpleString()}")


def parse_cells(schema: StructType) -> dict[str, Column]:
    """Return a parsing expression for each non-string column in ``schema``, keyed by name."""
    fields = [field for field in schema if not isinstance(field.dataType, StringType)]
    return {field.name: _parse_cell_fast(field) for field in fields}


def parse_claim_column(name: str) -> Column:
    """Parse the extract column ``name`` using its type in the claims fact schema."""
    return parse_cell(name, FACT_CLAIMS[name].dataType)


def _parse_cell_fast(field: StructField) -> Column:
    """Optimize ``parse_cell`` for wide rows: most cells need no trimming and are cast directly."""
    cell = col(field.name)
    data_type = field.dataType
    slow_path = parse_cell(cell, data_type)
    if isinstance(data_type, IntegralType):
        can_cast_directly = is_digit(cell) | cell.rlike(r"\A[0-9]++\z")
    else:
        pattern = next(
            regex
            for type_class, regex in _TYPE_PATTERNS
            if isinstance(data_type, type_class)
        )
        can_cast_directly = cell.rlike(rf"\A{pattern}\z")
    fast_path = cell.try_cast(data_type.simpleString())
    return isolate_codegen(when(can_cast_directly, fast_path).otherwise(slow_path))
