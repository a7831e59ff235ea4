"""Incrementally load the next extract into a published star schema as a new release.

Only the loss month partitions affected by the extract are rewritten. The other partitions, and all
existing issues, are reused from the previous release. Each release records the loads it contains,
so the commit that makes a load visible also prevents it from being applied twice.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, isnotnull, isnull

from lossrun.analytics.roll_forward import claim_movements, roll_forward
from lossrun.functions.dates import year_month
from lossrun.operators.defects import continue_issue_ids
from lossrun.operators.frames import union_all
from lossrun.operators.star import Star
from lossrun.plans.portfolio.summary import write_metrics
from lossrun.plans.review.queue import write_scenarios
from lossrun.plans.warehouse.layout import fact_layout
from lossrun.plans.warehouse.publishing import (
    new_release,
    publish_release,
    write_dimensions,
    write_issues,
    write_rankings,
)
from lossrun.plans.warehouse.refresh import Refresh
from lossrun.session import run_concurrently
from lossrun.sources.outputs import FAIL, Outputs
from lossrun.sources.releases import Release, Releases
from lossrun.sources.scratch import materialize
from lossrun.sources.sizing import hint_hash_join_if_small
from lossrun.sources.tables import Tables

# Subfolder that holds the releases; ``release_verdict`` uses the same one.
RELEASE_FOLDER = "release"
ROLL_FORWARD = "roll_forward"

_FACT, _ISSUES = "fact_claims", "quality_issues"


def load_extract_incrementally(
    refresh: Refresh, opening: Star, load: str | None = None
) -> DataFrame:
    """Merge the refresh's clean claims and confirmed issues into the current release in its outputs.

    If no release exists yet, ``opening`` is published first. The load name defaults to one derived
    from the delivered files. Validation results and quarantined claims are stored in ``loads/NAME``,
    from which an interrupted run resumes. Returns the load's stored roll-forward. A load that is
    already in the release is not reapplied, regardless of its age.
    """
    load = load or refresh.delivery_name
    outputs = refresh.outputs
    load_outputs = refresh.outputs.within("loads")
    releases = Releases(outputs.spark, outputs.path(RELEASE_FOLDER))
    current_release = releases.current() or publish_release(
        opening, outputs.within(RELEASE_FOLDER)
    )
    if load not in current_release.notes["loads"]:
        outputs.record_verdict(False, load=load, reason="The load hasn't finished")
        load_outputs.write_note(load, {"source": refresh.source})
        load_refresh = refresh.into(load_outputs.within(load))
        load_refresh.run_through("build")
        verdicts = {
            stage: load_refresh.verdict_of(stage) for stage in ("validation", "build")
        }
        all_passed = all(verdict["verdict"] != FAIL for verdict in verdicts.values())
        load_refresh.outputs.record_verdict(all_passed, **verdicts)
        current_release = upsert_into_release(
            current_release, load_refresh.candidate(), load
        )
    load_release = releases[current_release.notes["loads"][load]]
    outputs.record_verdict(True, load=load, release=load_release.number)
    return load_release.read(ROLL_FORWARD)


def upsert_into_release(earlier: Release, incoming: Star, load: str) -> Release:
    """Upsert the incoming claims into ``earlier`` by claim ID and commit the result as a new release.

    It contains the incoming dimensions, recomputed rankings and metrics, and the load's claim
    movements.
    """
    spark, calendar = earlier.spark, incoming.calendar
    opening_star = Star(Tables.of(earlier), calendar)
    with new_release(Releases(spark, earlier.root), after=earlier.number) as release:
        release.notes["loads"] = {**earlier.notes["loads"], load: release.number}
        run_concurrently(
            spark,
            lambda: _merge_claims(earlier, incoming, release),
            lambda: _append_issues(earlier, incoming.issues, release),
            lambda: write_dimensions(release, incoming),
        )
        merged_tables = {name: release.read(name) for name in (_FACT, _ISSUES)}
        closing_star = Star(ChainMap(merged_tables, incoming.tables), calendar)
        report = roll_forward(
            opening_star, release.read("claim_movements"), closing_star
        )
        outputs = release.outputs
        run_concurrently(
            spark,
            lambda: write_rankings(
                release, closing_star.claims, release.tables[_FACT].layout
            ),
            lambda: write_metrics(
                closing_star, write_scenarios(closing_star.claims, outputs), outputs
            ),
            lambda: release.write(ROLL_FORWARD, report),
        )
    return release


def incremental_refresh(
    spark: SparkSession, folder: str, out: str | None = None, load: str | None = None
) -> DataFrame:
    """Load the next extract into the published star schema and return the roll-forward by loss month."""
    out = Outputs.for_job(spark, "incremental_refresh", out).folder
    return load_extract_incrementally(
        Refresh.open(spark, folder, out), Star.open(spark, folder), load
    )


def _merge_claims(earlier: Release, incoming: Star, release: Release) -> None:
    """Write the claim movements and the merged fact table to the draft release.

    Stored claims are bucketed on the join key, so the joins shuffle only the incoming side. Full
    stored rows are joined only to the IDs being replaced, so that join doesn't need to sort them.
    """
    stored_claims = earlier.read(_FACT)
    fact_table = earlier.tables[_FACT]
    release.write("claim_movements", claim_movements(stored_claims, incoming.claims))
    movements = release.read("claim_movements")
    old_months, new_months, insert_count = movements.agg(
        collect_set("old_month"),
        collect_set("new_month"),
        count_if(isnull("old_month")),
    ).first()
    affected_months, layout = {*old_months, *new_months}, fact_table.layout

    # Changing the bucket count prevents partition reuse, so rebucket only once it needs to double.
    target_layout = fact_layout(
        earlier.notes["rows"][_FACT] + insert_count, incoming.calendar.months
    )
    if target_layout.buckets >= 2 * layout.buckets:
        affected_months, layout = (
            affected_months | set(fact_table.partitions),
            target_layout,
        )
    affected_claims = stored_claims.where(
        col("loss_month").isin(sorted(affected_months))
    )
    replaced_ids = materialize(
        movements.where(isnotnull("old_month")).select("claim_id")
    )
    replaced_ids = hint_hash_join_if_small(replaced_ids, fact_table.layout.buckets)
    unchanged_claims = affected_claims.join(replaced_ids, "claim_id", "left_anti")
    incoming_claims = incoming.claims.withColumn("loss_month", year_month("loss_date"))
    shared = {
        month: version
        for month, version in fact_table.partitions.items()
        if month not in affected_months
    }
    release.write(
        _FACT,
        union_all([unchanged_claims, incoming_claims]).select(stored_claims.columns),
        layout,
        shared,
    )


def _append_issues(earlier: Release, issues: DataFrame, release: Release) -> None:
    if _ISSUES in earlier.tables:
        renumbered_issues = continue_issue_ids(issues, earlier.read(_ISSUES))
        write_issues(release, renumbered_issues, earlier.tables[_ISSUES].partitions)
    else:
        write_issues(release, issues)
