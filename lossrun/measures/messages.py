"""Message formatting for the three executive headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, when

from lossrun.config import AGED_DAYS

UP_ARROW = "▲"
DOWN_ARROW = "▼"

# Digits beyond this precision are floating-point error and must not affect signs or rounding ties.
_RELIABLE_DECIMAL_PLACES = 10


def _format_magnitude(value: Column) -> Column:
    return format_string(
        "%.1f", F.round(F.round(F.abs(value), _RELIABLE_DECIMAL_PLACES), 1)
    )


def _format_headline(
    change: Column, rising: str, falling: str, unavailable: str
) -> Column:
    magnitude = _format_magnitude(change)
    return (
        when(change.isNull(), unavailable)
        .when(
            F.round(change, _RELIABLE_DECIMAL_PLACES) >= 0,
            format_string(rising, magnitude),
        )
        .otherwise(format_string(falling, magnitude))
    )


def severity_message(yearly_growth: Column) -> Column:
    """Format the severity headline, e.g. ``▲ Severity 9.0% YoY``."""
    return _format_headline(
        100 * yearly_growth,
        rising=f"{UP_ARROW} Severity %s%% YoY",
        falling=f"{DOWN_ARROW} Severity %s%% YoY",
        unavailable="Severity comparison unavailable",
    )


def sla_message(points: Column) -> Column:
    """Format the SLA headline, e.g. ``▼ SLA compliance -1.2 pp``."""
    return _format_headline(
        points,
        rising=f"{UP_ARROW} SLA compliance +%s pp",
        falling=f"{DOWN_ARROW} SLA compliance -%s pp",
        unavailable="SLA comparison unavailable",
    )


def backlog_message(aged_claims: Column, aged_share: Column) -> Column:
    """Format the backlog headline, e.g. ``▲ 30+ day backlog: 1,234 claims (75.0%)``.

    The percentage is left blank when there are no open claims.
    """
    share_text = when(
        aged_share.isNotNull(), concat(_format_magnitude(100 * aged_share), lit("%"))
    )
    template = f"{UP_ARROW} {AGED_DAYS}+ day backlog: %,d claims (%s)"
    return format_string(template, aged_claims, share_text.otherwise(""))
