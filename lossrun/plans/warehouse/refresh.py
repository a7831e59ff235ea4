"""Full refresh pipeline, from raw extract to validated star schema, in restartable stages.

Each stage writes to a subfolder named after it and finishes by writing a completion marker
(``receipt``). The marker records the stage's input version, so rerunning a stage or receiving a new
delivery invalidates all downstream stages without deleting anything.
"""

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lossrun.analytics.findings import build_findings
from lossrun.config import DEFAULT_CALENDAR, Calendar
from lossrun.functions.arithmetic import or_zero, sum_where
from lossrun.operators.cleaning import (
    QUARANTINED,
    LISTED_DUPLICATE,
    OTHER_DUPLICATE,
    PUBLISHED,
    build_fact,
)
from lossrun.operators.defects import verify_manifest
from lossrun.operators.duplicates import find_duplicate_keys
from lossrun.operators.star import Star
from lossrun.plans.audit.release import write_release_checks
from lossrun.plans.extract.build import (
    LENIENT_GATE,
    SCREENED_ROWS,
    Gate,
    screen_and_report,
)
from lossrun.plans.extract.delivery import Delivery
from lossrun.plans.extract.validation import (
    SUMMARY_OUTPUT,
    load_rules,
    write_issue_log,
    write_summary,
)
from lossrun.plans.portfolio.summary import write_metrics
from lossrun.plans.review.queue import write_scenarios
from lossrun.plans.warehouse.handover import export_tables
from lossrun.plans.warehouse.publishing import publish_star
from lossrun.plans.warehouse.upsert import compute_load_name
from lossrun.schemas import DOUBLE, GOVERNED_DIMENSIONS, QUALITY_ISSUES, TEXT, schema_of
from lossrun.session import run_concurrently
from lossrun.sources import files
from lossrun.sources.outputs import FAIL, PASS, Outputs
from lossrun.sources.releases import Releases
from lossrun.sources.tables import Tables

STAGES = ("validation", "build", "star", "metrics", "checks")

_CONFIRMED_ENTRIES = "confirmed_entries"

log = logging.getLogger(__name__)


class StageNotReady(RuntimeError):
    """Raised when a required upstream stage hasn't completed on the current inputs."""


@dataclass(frozen=True)
class Refresh:
    """Pipeline that processes one extract into ``outputs``. ``source`` is a fingerprint of the inputs.

    ``read_delivery`` returns the extract and its manifest, and is called only if a stage needs them.
    ``delivery_name`` is derived only from the extract and manifest files.
    """

    read_delivery: Callable[[], tuple[DataFrame, DataFrame]]
    dimensions: Mapping[str, DataFrame]
    outputs: Outputs
    source: str
    calendar: Calendar = DEFAULT_CALENDAR
    gate: Gate = LENIENT_GATE
    delivery_name: str = "extract"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        out: str | None = None,
        delivery: Delivery | None = None,
        calendar: Calendar = DEFAULT_CALENDAR,
        gate: Gate = LENIENT_GATE,
    ) -> "Refresh":
        """Create a refresh from the tables in ``folder``, using ``delivery``'s CSV extract if given."""
        tables = Tables(spark, folder)
        input_paths = [
            tables.path(dimension.table) for dimension in GOVERNED_DIMENSIONS
        ]
        raw_tables = ("claims_raw", "claim_corrections")
        delivery_paths = delivery.paths if delivery else [*map(tables.path, raw_tables)]
        input_paths += delivery_paths

        @cache
        def read_delivery() -> tuple[DataFrame, DataFrame]:
            return (
                delivery.read(spark)
                if delivery
                else (tables[raw_tables[0]], tables[raw_tables[1]])
            )

        fingerprints = [f"{path}: {files.stamp(spark, path)}" for path in input_paths]
        outputs = Outputs.for_job(spark, "full_refresh", out, input_paths)
        source = "; ".join([*fingerprints, str(calendar), str(gate)])
        return cls(
            read_delivery,
            tables,
            outputs,
            source,
            calendar,
            gate,
            compute_load_name(spark, *delivery_paths),
        )

    def into(self, outputs: Outputs) -> "Refresh":
        """Return a copy of this refresh that writes its stages to ``outputs``."""
        return replace(self, outputs=outputs)

    def run(self) -> DataFrame:
        """Run all incomplete stages, record the overall verdict, and return the row reconciliation."""
        self.run_through(STAGES[-1])
        verdicts = {
            stage: self.verdict_of(stage).get("verdict", PASS) for stage in STAGES
        }
        self.outputs.record_verdict(FAIL not in verdicts.values(), stages=verdicts)
        return self.ledger()

    def run_through(self, last: str) -> None:
        """Run the incomplete stages in order, up to and including ``last``.

        The run is marked as failed until the caller records a final verdict, so an interrupted run
        doesn't leave the previous run's verdict in place.
        """
        self.outputs.record_verdict(False, reason="The run hasn't finished")
        for stage in STAGES[: STAGES.index(last) + 1]:
            if not self.is_complete(stage):
                self.run_stage(stage)

    def verdict_of(self, stage: str) -> dict[str, Any]:
        """Return the stage's verdict and supporting details, or an empty dict if it records none."""
        return self.outputs.within(stage).read_note("verdict")

    def run_stage(self, stage: str) -> None:
        """Run one stage, overwriting its previous outputs."""
        input_version = self._basis(stage)
        if input_version is None:
            upstream_stage = STAGES[STAGES.index(stage) - 1]
            raise StageNotReady(
                f"Stage {stage} needs the current outputs of stage {upstream_stage}"
            )
        stage_runners: dict[str, Callable[[Outputs], None]] = {
            "validation": self._validate,
            "build": self._build,
            "star": self._publish,
            "metrics": self._measure,
            "checks": self._check,
        }
        outputs = self.outputs.within(stage)
        log.info("Running stage %s into %s", stage, outputs.folder)
        outputs.write_note("receipt", {"state": "running"})
        stage_runners[stage](outputs)
        output_names = files.list_names(outputs.spark, outputs.folder)
        if release := Releases(outputs.spark, outputs.folder).current():
            table_paths = map(release.path, release.tables)
            output_names += [
                path.removeprefix(f"{release.root}/") for path in table_paths
            ]
        completed_outputs = list(filter(outputs.is_complete, output_names))
        marker = {
            "state": "complete",
            "basis": input_version,
            "run": uuid4().hex,
            "outputs": completed_outputs,
        }
        outputs.write_note("receipt", marker)

    def is_complete(self, stage: str) -> bool:
        """Return whether the stage has completed on the current inputs and its outputs still exist."""
        return self._completed_run(stage) is not None

    def ledger(self) -> DataFrame:
        """Reconcile row counts by load batch. The four disposition counts sum to the raw row count."""
        if not self.is_complete("build"):
            raise StageNotReady("The ledger needs the current outputs of stage build")
        issue_counts = (
            self._read("validation", _CONFIRMED_ENTRIES).groupBy("raw_row_id").count()
        )
        screened_df = self._read("build", SCREENED_ROWS).join(
            issue_counts, "raw_row_id", "left"
        )
        disposition = col("disposition")
        return screened_df.groupBy(col("delivered_batch").alias("ingestion_batch")).agg(
            count("*").alias("raw_rows"),
            count_if(disposition == LISTED_DUPLICATE).alias("listed_duplicates"),
            count_if(disposition == OTHER_DUPLICATE).alias("other_duplicates"),
            count_if(disposition == QUARANTINED).alias("held_back"),
            count_if(disposition == PUBLISHED).alias("published"),
            or_zero(F.sum("count")).alias("confirmed_issues"),
            sum_where(disposition == PUBLISHED, "total_incurred").alias(
                "total_incurred"
            ),
        )

    def candidate(self) -> Star:
        """Return the unpublished star schema, with the built fact table and its confirmed issues."""
        built_tables = {
            "fact_claims": build_fact(self._read("build", SCREENED_ROWS)),
            "quality_issues": self._read("validation", _CONFIRMED_ENTRIES)[
                QUALITY_ISSUES.names
            ],
        }
        return Star(ChainMap(built_tables, self.dimensions), self.calendar)

    def star(self) -> Star:
        """Return the published star schema, including its issue log."""
        return Star.open(self.outputs.spark, self.outputs.path("star"), self.calendar)

    def _validate(self, outputs: Outputs) -> None:
        extract, corrections = self.read_delivery()
        duplicate_keys, rules = run_concurrently(
            outputs.spark,
            lambda: find_duplicate_keys(extract),
            lambda: load_rules(self.dimensions, self.calendar.as_of),
        )
        verified_manifest = verify_manifest(extract, corrections, rules, duplicate_keys)
        entries = write_issue_log(verified_manifest, outputs)
        run_concurrently(
            outputs.spark,
            lambda: write_summary(extract, duplicate_keys, entries, outputs),
            lambda: outputs.write_table(_CONFIRMED_ENTRIES, entries.where("confirmed")),
        )

    def _build(self, outputs: Outputs) -> None:
        as_of = self.calendar.as_of
        screen_and_report(
            *self.read_delivery(), self.dimensions, outputs, as_of, self.gate
        )

    def _publish(self, outputs: Outputs) -> None:
        star = publish_star(self.candidate(), outputs)
        export_tables(star.all_dimensions(), outputs.within("csv"))

    def _measure(self, outputs: Outputs) -> None:
        star = self.star()
        schema = schema_of(metric=TEXT, metric_value=DOUBLE)
        summary = self.outputs.within("validation").read_json(SUMMARY_OUTPUT, schema)
        scenarios, raw_rows_metric = run_concurrently(
            outputs.spark,
            lambda: write_scenarios(star.claims, outputs),
            lambda: summary.where(col("metric") == "raw_rows").first(),
        )
        run_concurrently(
            outputs.spark,
            lambda: write_metrics(
                star, scenarios, outputs, int(raw_rows_metric.metric_value)
            ),
            lambda: outputs.save_json("findings", build_findings(star, scenarios)),
        )

    def _check(self, outputs: Outputs) -> None:
        write_release_checks(self.star(), outputs)

    def _read(self, stage: str, name: str) -> DataFrame:
        return self.outputs.within(stage).read_table(name)

    def _basis(self, stage: str) -> str | None:
        """Return the stage's current input version, or None if its upstream stage is incomplete."""
        stage_index = STAGES.index(stage)
        return (
            self._completed_run(STAGES[stage_index - 1]) if stage_index else self.source
        )

    def _completed_run(self, stage: str) -> str | None:
        outputs = self.outputs.within(stage)
        marker = outputs.read_note("receipt")
        if marker.get("state") != "complete" or marker["basis"] != self._basis(stage):
            return None
        return (
            marker["run"] if all(map(outputs.is_complete, marker["outputs"])) else None
        )


def full_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the validation, build, publish, metrics and check stages, and reconcile raw row counts."""
    return Refresh.open(spark, folder, out).run()
