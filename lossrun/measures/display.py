"""Display formats for measure values in reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, replace, when

from lossrun.config import CURRENCY


@dataclass(frozen=True)
class DisplayFormat:
    """A number format that multiplies by ``scale`` and rounds half away from zero.

    The minus sign is placed before the prefix.
    """

    places: int
    grouped: bool = False
    prefix: str = ""
    suffix: str = ""
    scale: int = 1

    def text(self, value: Column) -> Column:
        """Format the value as a string. Nulls stay null; values that round to zero have no sign."""
        rounded = F.round(value.cast("decimal(34,10)") * self.scale, self.places)
        digits = format_number(F.abs(rounded), self.places)
        digits = digits if self.grouped else replace(digits, lit(","))
        sign = when(rounded < 0, "-").otherwise("")
        return concat(sign, lit(self.prefix), digits, lit(self.suffix))


COUNT = DisplayFormat(0, grouped=True)
INTEGER = DisplayFormat(0)
ONE_DECIMAL = DisplayFormat(1)
INDEX = DisplayFormat(2)
NUMBER = DisplayFormat(2, grouped=True)
AMOUNT = DisplayFormat(0, grouped=True, prefix=f"{CURRENCY} ")
AMOUNT_WITH_CENTS = DisplayFormat(2, grouped=True, prefix=f"{CURRENCY} ")
PERCENT = DisplayFormat(1, suffix="%", scale=100)
PERCENTAGE_POINTS = DisplayFormat(1, suffix=" pp")
MULTIPLIER = DisplayFormat(2, suffix="×")
