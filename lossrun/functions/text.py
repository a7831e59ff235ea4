"""Blank detection, whitespace handling and label matching for manually entered text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    when,
)

from lossrun.config import BLANK, LABEL_ALIASES
from lossrun.functions import ColumnOrName, column
from lossrun.functions.logic import is_true

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
PADDING_PATTERN = r"\p{IsWhite_Space}*+"
CONTROL_CHARACTER_PATTERN = r"[\x00-\x1F\x7F-\x9F]"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs in place."""
    return btrim(text, lit(WHITE_SPACE))


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """True if ``text`` fully matches, ignoring padding. Much faster than using ``strip`` first."""
    return null_to_empty(text).rlike(
        rf"\A{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}\z"
    )


def is_digit(text: ColumnOrName) -> Column:
    """True for a single digit. Avoids the cost of a regex for most flag and key values."""
    return (octet_length(text) == 1) & (column(text) >= "0") & (column(text) <= "9")


def is_blank(text: ColumnOrName) -> Column:
    """True for null, empty and whitespace-only strings."""
    return matches_pattern(text, "")


def is_padded(text: ColumnOrName) -> Column:
    """True if ``text`` has leading or trailing whitespace."""
    return is_true(strip(text) != column(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values and their padding unchanged."""
    return when(~is_blank(text), column(text))


def normalize(text: ColumnOrName) -> Column:
    """Strip whitespace, convert empty strings to null, then remove control characters."""
    return regexp_replace(nullif(strip(text), lit("")), CONTROL_CHARACTER_PATTERN, "")


def fold(text: ColumnOrName) -> Column:
    """Strip and lowercase ``text`` for label comparison."""
    return lower(strip(text))


def normalized_spellings(label: str) -> list[str]:
    """Return the case-folded forms of a canonical label and its aliases."""
    folded = label.strip(WHITE_SPACE).lower()
    aliases = [
        alias
        for alias, canonical in LABEL_ALIASES.items()
        if canonical.lower() == folded
    ]
    return [folded, *map(str.lower, aliases)]


def matches_any_label(text: ColumnOrName, labels: Iterable[str]) -> Column:
    """True if ``text`` matches a label or its alias, ignoring case and padding; never null."""
    spellings = [
        spelling for label in labels for spelling in normalized_spellings(label)
    ]
    return is_true(fold(text).isin(spellings))


def caption(category: ColumnOrName) -> Column:
    """Format a category as a report label, using ``BLANK`` for null."""
    return coalesce(column(category).cast("string"), lit(BLANK))
