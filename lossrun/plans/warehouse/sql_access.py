"""Table and view DDL stored with each release, for SQL-only clients.

Each release includes a ``catalog.sql`` script that creates a database for the release and switches
to it, so a session sees a consistent snapshot. The script needs neither this library nor a server:
``spark-sql -i catalog.sql`` is enough. With a persistent catalog, it only needs to run once for all
sessions.
"""

from pyspark.sql import SparkSession

from lossrun.config import REVIEW_CAPACITIES
from lossrun.operators.ranking import ceil_percent_of
from lossrun.sources import files
from lossrun.sources.releases import Release, Releases

CATALOG_SCRIPT_NAME = "catalog.sql"

_STATEMENT_TERMINATOR = ";\n\n"

MONTHLY_VIEW_SQL = """\
SELECT
    year(month) AS loss_year,
    month(month) AS loss_month,
    claims,
    total_incurred,
    average_severity,
    average_settlement_days,
    sla_compliance,
    lag(claims, 12) OVER in_order AS claims_prior_year,
    lag(total_incurred, 12) OVER in_order AS incurred_prior_year,
    sum(claims) OVER last_twelve AS rolling_12m_claims,
    CAST(sum(total_incurred) OVER last_twelve AS decimal(28,2)) AS rolling_12m_incurred
FROM (
    SELECT
        trunc(loss_date, 'month') AS month,
        count(*) AS claims,
        sum(total_incurred) AS total_incurred,
        try_divide(double(sum(claim_amount)), count(claim_amount)) AS average_severity,
        avg(settlement_days) AS average_settlement_days,
        avg(sla_met_flag) AS sla_compliance
    FROM fact_claims
    GROUP BY trunc(loss_date, 'month')
)
WINDOW in_order AS (ORDER BY month), last_twelve AS (ORDER BY month ROWS 11 PRECEDING)"""

HANDLER_VIEW_SQL = """\
SELECT handler_key, handler AS handler_name, team AS team_name, figures.* EXCEPT (handler_key)
FROM (
    SELECT
        handler_key,
        count(*) AS claims_handled,
        count_if(open_status_flag = 1) AS open_workload,
        try_divide(double(sum(claim_amount)), count(claim_amount)) AS average_claim_value,
        avg(settlement_days) AS settlement_days,
        avg(sla_met_flag) AS sla_compliance,
        avg(reopened_flag) AS reopen_rate,
        avg(complaint_flag) AS complaint_rate
    FROM fact_claims JOIN dim_status USING (status_key)
    GROUP BY handler_key
) AS figures
JOIN dim_handler USING (handler_key)"""

QUEUE_VIEW_SQL = """\
SELECT
    capacity_pct,
    claim_id,
    fraud_risk_score,
    queue_position,
    synthetic_fraud_target_flag,
    int(queue_position <= places) AS selected_for_review
FROM review_queue LATERAL VIEW explode(map({places})) AS capacity_pct, places"""


def write_catalog_script(release: Release) -> None:
    """Write the DDL script that defines a draft release's tables and the three views over them."""
    claim_count = release.notes["rows"]["review_queue"]
    capacity_limits = ", ".join(
        f"{pct}, {ceil_percent_of(claim_count, pct)}L" for pct in REVIEW_CAPACITIES
    )
    views = {
        "vw_monthly_claims_performance": MONTHLY_VIEW_SQL,
        "vw_handler_balanced_scorecard": HANDLER_VIEW_SQL,
        "vw_investigation_priority": QUEUE_VIEW_SQL.format(places=capacity_limits),
    }
    statements = [
        *release.definitions(*sorted(release.tables)),
        f"USE {release.database}",
        *[
            f"CREATE VIEW IF NOT EXISTS {name} AS\n{query}"
            for name, query in views.items()
        ],
    ]
    script = "".join(statement + _STATEMENT_TERMINATOR for statement in statements)
    files.write_text(release.spark, release.outputs.path(CATALOG_SCRIPT_NAME), script)


def create_sql_session(
    spark: SparkSession, folder: str, number: int | None = None
) -> SparkSession:
    """Create a session and run the catalog script of release ``number`` (default: the current one)."""
    releases = Releases(spark, folder)
    script = files.read_text(
        spark, releases[number or releases.count()].outputs.path(CATALOG_SCRIPT_NAME)
    )
    session = spark.newSession()
    for statement in filter(None, script.split(_STATEMENT_TERMINATOR)):
        session.sql(statement)
    return session
