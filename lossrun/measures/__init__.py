"""Compute named business measures for any grouping, filter, role and date role.

>>> summarize(star, ["Total Claims", "Claims YoY %"], rollup_levels(["calendar_year", "region"]))
"""

from lossrun.measures.catalogue import ANALYSIS_METRICS, MEASURES, Measure, find_measure
from lossrun.measures.context import Between, Context
from lossrun.measures.summary import summarize
from lossrun.operators.grouping import cube_levels, rollup_levels

__all__ = [
    "ANALYSIS_METRICS",
    "MEASURES",
    "Between",
    "Context",
    "Measure",
    "cube_levels",
    "find_measure",
    "rollup_levels",
    "summarize",
]
