"""Drill through from a report selection to its claims using only SQL on a published star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lossrun.config import DEFAULT_REVIEW_CAPACITY
from lossrun.plans.warehouse.publishing import publish_folder
from lossrun.plans.warehouse.sql_access import create_sql_session
from lossrun.schemas import REGION, STATUS

# All selections share one scan, and the review queue is joined with a bucketed join.
_DRILL_THROUGH_SQL = """
WITH chosen AS (
    SELECT *, array_compact(array({names})) AS selections FROM fact_claims WHERE {any_selection}
)
SELECT
    explode(selections) AS selection,
    chosen.claim_id,
    loss_date,
    region,
    claim_status,
    claim_amount,
    chosen.fraud_risk_score,
    queue_position,
    selected_for_review,
    handler_name,
    open_workload,
    months.average_severity AS month_average_severity
FROM chosen
LEFT JOIN vw_investigation_priority AS queue
    ON queue.claim_id = chosen.claim_id AND capacity_pct = :capacity
LEFT JOIN dim_region USING (region_key)
LEFT JOIN dim_status USING (status_key)
LEFT JOIN vw_handler_balanced_scorecard USING (handler_key)
LEFT JOIN vw_monthly_claims_performance AS months
    ON months.loss_year = year(loss_date) AND months.loss_month = month(loss_date)
"""


@dataclass(frozen=True)
class Selection:
    """Filter claims by region, status and an exclusive score threshold, each of them optional."""

    regions: Sequence[str] = ()
    statuses: Sequence[str] = ()
    score_above: int | Decimal | None = None

    def condition(self, parameters: dict[str, Any]) -> str:
        """Return this filter's SQL predicate and add its bind values to ``parameters``.

        Labels are resolved to keys with scalar subqueries, which push down to the Parquet reader.
        """

        def bind_param(value: Any) -> str:
            parameters[name := f"value_{len(parameters)}"] = value
            return f":{name}"

        clauses = []
        for dim, labels in ((REGION, self.regions), (STATUS, self.statuses)):
            lookup_sql = f"SELECT {dim.key} FROM {dim.table} WHERE {dim.label} ="
            clauses.append(
                " OR ".join(
                    f"{dim.key} = ({lookup_sql} {bind_param(label)})"
                    for label in labels
                )
            )
        if self.score_above is not None:
            clauses.append(
                f"fraud_risk_score > CAST({bind_param(self.score_above)} AS decimal(5,2))"
            )
        return " AND ".join(f"({clause})" for clause in clauses if clause) or "true"


STANDARD_DRILL_FILTERS = {
    "region": Selection(regions=["Aldermark"]),
    "region_status": Selection(
        ["Fennmoor"], ["Awaiting Documents", "Awaiting Supplier"]
    ),
    "score": Selection(score_above=85),
}


def drill_through(
    session: SparkSession,
    selections: Mapping[str, Selection],
    capacity: int = DEFAULT_REVIEW_CAPACITY,
) -> DataFrame:
    """Return each named selection's claims with queue position, handler and monthly metrics.

    ``session`` must have run a release's ``catalog.sql``. The three portfolio-wide views are
    left-joined, so a claim with no match in a view is still returned.
    """
    if not selections:
        raise ValueError("Give at least one selection")
    parameters = {
        "capacity": capacity,
        **{f"name_{i}": name for i, name in enumerate(selections)},
    }
    predicates = [selection.condition(parameters) for selection in selections.values()]
    query = _DRILL_THROUGH_SQL.format(
        names=", ".join(
            f"if({predicate}, :name_{i}, NULL)"
            for i, predicate in enumerate(predicates)
        ),
        any_selection=" OR ".join(f"({predicate})" for predicate in predicates),
    )
    return session.sql(query, parameters)


def sql_drill_through(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the star schema and query the three standard selections from a new SQL session."""
    release = publish_folder(spark, folder, "sql_drill_through", out)
    return drill_through(
        create_sql_session(spark, release.root, release.number), STANDARD_DRILL_FILTERS
    )
