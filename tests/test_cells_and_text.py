"""Tests for cell parsing and label matching. The corrupted text is synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import BooleanType

from lossrun.functions.cells import parse_cell
from lossrun.functions.text import WHITE_SPACE, is_blank, matches_any_label, normalize
from lossrun.schemas import DATE, INT, LONG, MONEY


def evaluate(spark, column_fn, cases: dict) -> dict:
    df = spark.range(1).select(explode(lit(list(cases))).alias("cell"))
    return dict(df.select("cell", column_fn("cell")).collect())


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            INT,
            {
                "39.0": 39,
                " +7\t": 7,
                "007": 7,
                "7.5": None,
                "5.": None,
                "2147483648": None,
            },
        ),
        (
            LONG,
            {
                "2147483648": 2**31,
                "1e3": None,
                "\N{ARABIC-INDIC DIGIT THREE}": None,
                None: None,
            },
        ),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.0049": Decimal("1.00"),
            },
        ),
        (
            MONEY,
            {
                "12,500.00": None,
                ".5": None,
                "9" * 17: None,
                "9" * 16 + ".995": None,
                "": None,
            },
        ),
        (
            DATE,
            {
                "\xa02024-02-29\n": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-5": None,
            },
        ),
        (
            DATE,
            {
                "2025": None,
                "2025-01-05 08:00": None,
                "0000-01-01": None,
                "\x012025-01-05": None,
            },
        ),
        (BooleanType(), {" TRUE": True, "false": False, "yes": None, "1": None}),
    ],
)
def test_parse_cell_accepts_only_documented_formats(spark, data_type, cases):
    assert evaluate(spark, lambda cell: parse_cell(cell, data_type), cases) == cases


def test_unicode_whitespace_is_blank_and_trimmed(spark):
    blank_cases = {
        **dict.fromkeys([*WHITE_SPACE, "", None], True),
        "\x1f": False,
        "\N{ZERO WIDTH SPACE}": False,
    }
    assert evaluate(spark, is_blank, blank_cases) == blank_cases
    padded_cases = {f"{space}5{space}": 5 for space in WHITE_SPACE}
    assert (
        evaluate(spark, lambda cell: parse_cell(cell, INT), padded_cases)
        == padded_cases
    )


def test_normalize_trims_before_removing_control_characters(spark):
    cases = {
        " Fire\t": "Fire",
        "Fire \x01": "Fire ",
        "\x02": "",
        "  ": None,
        "a  \x9fb": "a  b",
    }
    assert evaluate(spark, normalize, cases) == cases


def test_label_matching_ignores_case_and_padding_and_resolves_aliases(spark):
    cases = {" SÖRVANE": True, "kvt\xa0": True, "Sorvane": False, None: False}
    labels = ["Sörvane", "KirraVale-Tessock"]
    assert evaluate(spark, lambda cell: matches_any_label(cell, labels), cases) == cases
