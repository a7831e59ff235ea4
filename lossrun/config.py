"""Business settings: the reporting calendar, band thresholds, label aliases and roles."""

from dataclasses import dataclass
from datetime import date

AS_OF = date(2026, 8, 31)

# Models are trained on claims reported before this date and score the remaining claims.
NEWER_CLAIMS_FROM = date(2026, 1, 1)


@dataclass(frozen=True)
class Calendar:
    """The reporting date range, inclusive of both ends."""

    start: date = date(2024, 1, 1)
    as_of: date = AS_OF

    def __post_init__(self) -> None:
        if self.start > self.as_of:
            raise ValueError(
                f"The calendar starts on {self.start}, after its end {self.as_of}"
            )

    @property
    def months(self) -> int:
        """The number of calendar months in the range, including partial months."""
        return (
            12 * (self.as_of.year - self.start.year)
            + self.as_of.month
            - self.start.month
            + 1
        )


@dataclass(frozen=True)
class Bands:
    """Ordered bins for a numeric value. Limits are inclusive upper bounds; keys are 1-based."""

    labels: tuple[str, ...]
    limits: tuple[int, ...]


DEFAULT_CALENDAR = Calendar()

# Bands for the claim amount, risk score and complexity points.
SEVERITY_BANDS = Bands(
    ("Low", "Moderate", "High", "Large Loss"), (25_000, 100_000, 250_000)
)
RISK_BANDS = Bands(("Low", "Moderate", "High", "Critical"), (30, 55, 75))
REVIEW_PRIORITIES = Bands(("Routine", "Monitor", "Priority", "Immediate"), (55, 70, 85))
COMPLEXITY_BANDS = Bands(("Standard", "Moderate", "Complex", "Specialist"), (1, 2, 3))

# Maximum days from report to settlement, by claim complexity.
SLA_TARGET_DAYS = {"Standard": 35, "Moderate": 55, "Complex": 80, "Specialist": 110}

LARGE_LOSS_AMOUNT = 250_000
HIGH_RISK_KEY = 3
AGED_DAYS = 30
OVERDUE_DAYS = 60

# What-if scenarios for the percentage of the portfolio that investigators can review.
REVIEW_CAPACITIES = (5, 10, 15, 20)
DEFAULT_REVIEW_CAPACITY = 10

# Expected range of issues per claim in a normal delivery, as percentages.
EXPECTED_ISSUE_PERCENT = (2, 4)

SETTLED_STATUSES = ("Settled", "Closed")
FINISHED_STATUSES = ("Settled", "Closed", "Rejected")

# Maps source-system spellings to canonical labels.
LABEL_ALIASES = {
    "KVT": "KirraVale-Tessock",
    "North-Quill": "North Quill",
    "Awaiting docs": "Awaiting Documents",
}

# Regions visible to each role. None means unrestricted, including unknown regions.
ROLE_REGIONS = {
    "Executive": None,
    "Regional Manager": ("Aldermark", "Westhollow Coast", "KirraVale-Tessock"),
}

# Company names that must not appear in published text.
DENIED_TERMS = ("Brindlewock Mutual", "Oxcombe & Thrale")

# Report labels for subtotals and for missing or unknown categories.
ALL = "All"
BLANK = "(Blank)"

# Currency symbol prefixed to monetary amounts in reports.
CURRENCY = "R"
