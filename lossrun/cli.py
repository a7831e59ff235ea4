"""The command line. A command that records a failed verdict exits with status 1."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lossrun import plans, streaming
from lossrun.analytics.slicing import decompose, sort_for_display
from lossrun.config import (
    AS_OF,
    DEFAULT_CALENDAR,
    DEFAULT_REVIEW_CAPACITY,
    ROLE_REGIONS,
    Calendar,
)
from lossrun.measures import ANALYSIS_METRICS, MEASURES, Between, Context, summarize
from lossrun.measures.summary import subtotal_levels
from lossrun.operators.star import DATE_ROLES, Star
from lossrun.plans.audit.builds import (
    BUILT_TABLES,
    StoredBuild,
    compare_builds,
    compare_releases,
)
from lossrun.plans.extract.build import BuildRejected, Gate, build_from_delivery
from lossrun.plans.extract.delivery import Delivery
from lossrun.plans.extract.validation import validate_delivery
from lossrun.plans.reports.pages import refresh_pages
from lossrun.plans.warehouse.drill_through import Selection, drill_through
from lossrun.plans.warehouse.incremental import load_extract_incrementally
from lossrun.plans.warehouse.publishing import QUEUE_VIEW, register_views
from lossrun.plans.warehouse.refresh import STAGES, Refresh, StageNotReady
from lossrun.plans.warehouse.sql_access import CATALOG_SCRIPT_NAME, create_sql_session
from lossrun.plans.warehouse.verdict import validate_and_publish
from lossrun.session import build_session
from lossrun.sources.csv import BrokenFile
from lossrun.sources.outputs import FAIL, Outputs
from lossrun.sources.releases import Releases

JOBS = {
    name: getattr(module, name)
    for module in (plans, streaming)
    for name in module.__all__
}

_VALIDATION_JOBS = (
    "build_diff",
    "clean_fact_build",
    "data_qa_report",
    "extract_validation",
    "full_refresh",
    "metric_reconciliation",
    "release_verdict",
)
_EXPECTED_ERRORS = (
    BrokenFile,
    BuildRejected,
    StageNotReady,
    FileNotFoundError,
    FileExistsError,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and show or store its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        _print_catalogue()
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lossrun").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = args.command(spark, args)
    except _EXPECTED_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1
    except ValueError as mistake:
        parser.error(str(mistake))

    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
    verdict = _read_verdict(spark, args)
    if verdict:
        print(f"Verdict: {verdict}")
    return int(verdict == FAIL)


def _read_verdict(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """The verdict of the command, or of its one stage, if it is of a kind that judges."""
    judges = (_validate, _build, _refresh, _release, _check)
    if (
        args.command not in judges
        and getattr(args, "job", None) not in _VALIDATION_JOBS
    ):
        return None
    outputs = Outputs(spark, args.out)
    stage = getattr(args, "stage", None)
    return (
        (outputs.within(stage) if stage else outputs)
        .read_note("verdict")
        .get("verdict")
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job by name."""
    job = JOBS[args.job]
    if args.job in _VALIDATION_JOBS:
        args.out = Outputs.for_job(spark, args.job, args.out).folder
    given = {name: value for name in ("out", "load") if (value := getattr(args, name))}
    if unknown := sorted(given.keys() - inspect.signature(job).parameters.keys()):
        raise ValueError(
            f"{args.job} takes no --{unknown[0]}; store its result with --save"
        )
    return job(spark, args.tables, **given)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Confirm a manifest against a CSV extract and write the issue log."""
    return validate_delivery(
        spark, _delivery_from_args(args), args.tables, args.out, args.as_of
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the claims fact from a CSV extract and its manifest."""
    gate = Gate(args.strict, args.expected_claims)
    return build_from_delivery(
        spark, _delivery_from_args(args), args.tables, args.out, args.as_of, gate
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run the refresh stages that aren't complete, or one chosen stage."""
    refresh = _open_refresh(spark, args)
    return refresh.run_stage(args.stage) if args.stage else refresh.run()


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, build and check an extract, and release its star only if all checks pass."""
    return validate_and_publish(_open_refresh(spark, args))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge an extract into the released star, which starts as the fact among the tables."""
    opening = Star.open(spark, args.tables, _calendar_from_args(args))
    return load_extract_incrementally(_open_refresh(spark, args), opening, args.load)


def _releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a published star's releases, or make an earlier one current again."""
    releases = Releases(spark, args.tables)
    if args.restore:
        releases.restore(args.restore)
    for release in map(releases.__getitem__, range(1, releases.count() + 1)):
        claims = release.notes["rows"]["fact_claims"]
        loads = len(release.notes["loads"])
        print(
            f"{release.number}: {claims:,} claims, {loads} loads, {release.outputs.path(CATALOG_SCRIPT_NAME)}"
        )
    for folder in releases.unused_versions(args.keep):
        print(f"Not needed by the last {args.keep} releases: {folder}")


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Name the rows and cells in which a stored build differs from an earlier one."""
    if args.earlier:
        folders = args.earlier, args.tables
        return compare_builds(
            *[StoredBuild.open(spark, each, args.table) for each in folders]
        )
    releases = Releases(spark, args.tables)
    return compare_releases(
        releases[args.earlier_release], releases[releases.count()], args.table
    )


def _claims(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a published star's claims by region, status or score, with their context."""
    selection = Selection(args.region, args.status, args.score_above)
    return drill_through(create_sql_session(spark, args.tables), {"": selection}).drop(
        "selection"
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the release checks on a fact and its issue log."""
    return plans.data_qa_report(spark, args.tables, args.out, args.as_of)


def _pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store all report pages for each role."""
    star = Star.open(spark, args.tables, _calendar_from_args(args))
    return refresh_pages(star, Outputs(spark, args.out), dict(args.where))


def _measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute named measures, with subtotals."""
    context = Context(
        dict(args.where), args.role, args.date_role, args.capacity, args.metric
    )
    star = Star.open(spark, args.tables, _calendar_from_args(args))
    levels = subtotal_levels(args.by)
    summary = summarize(star, args.measures, levels, context, as_text=args.as_text)
    return sort_for_display(star, summary, args.by)


def _drill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Break one metric down along a path of attributes."""
    star = Star.open(spark, args.tables, _calendar_from_args(args))
    return sort_for_display(star, decompose(star, args.metric, args.path), args.path)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the star's tables and views in Spark SQL."""
    star = Star.open(spark, args.tables, _calendar_from_args(args))
    register_views(star, with_queue=QUEUE_VIEW in args.statement.lower())
    return spark.sql(args.statement)


def _open_refresh(spark: SparkSession, args: argparse.Namespace) -> Refresh:
    delivery = _delivery_from_args(args) if args.extract or args.corrections else None
    gate = Gate(args.strict, args.expected_claims)
    return Refresh.open(
        spark, args.tables, args.out, delivery, _calendar_from_args(args), gate
    )


def _delivery_from_args(args: argparse.Namespace) -> Delivery:
    if not (args.extract and args.corrections):
        raise ValueError("Give both --extract and --corrections")
    return Delivery(args.extract, args.corrections, args.line_breaks)


def _calendar_from_args(args: argparse.Namespace) -> Calendar:
    return Calendar(args.calendar_start, args.as_of)


def parse_filter(text: str) -> tuple[str, list[str] | Between]:
    """Read ``name=a,b`` as a choice of values, and ``name=a..b`` as a range."""
    name, _, choice = text.partition("=")
    if not choice:
        raise argparse.ArgumentTypeError(
            f"Write a filter as name=a,b or name=a..b, not {text!r}"
        )
    first, is_range, last = choice.partition("..")
    return name, Between(first, last) if is_range else choice.split(",")


def _print_catalogue() -> None:
    print("Jobs:")
    for name, job in sorted(JOBS.items()):
        print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")
    print("Measures:")
    for measure in MEASURES:
        print(f"  {measure.name:30}{measure.title}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lossrun", description="Insurance claims analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the jobs and measures.").set_defaults(
        command=None
    )

    def add(command: Command, *groups: Callable[[argparse.ArgumentParser], None]):
        options = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for add_group in (_common_options, *groups):
            add_group(options)
        return options

    run = add(_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--out", help="folder for the job's own outputs")
    run.add_argument("--load", help="name under which the job records this extract")
    add(_validate, _out_option, _as_of_option, _delivery_options)
    add(_build, _out_option, _as_of_option, _delivery_options, _gate_options)
    refresh = add(
        _refresh, _out_option, _calendar_options, _delivery_options, _gate_options
    )
    refresh.add_argument("--stage", choices=STAGES)
    add(_release, _out_option, _calendar_options, _delivery_options, _gate_options)
    load = add(_load, _out_option, _calendar_options, _delivery_options, _gate_options)
    load.add_argument(
        "--load", help="name under which the release records this extract"
    )
    add(_releases, _release_options)
    add(_diff, _diff_options)
    add(_claims, _selection_options)
    add(_check, _out_option, _as_of_option)
    add(_pages, _out_option, _calendar_options, _filter_option)
    add(_sql, _calendar_options).add_argument("statement")
    drill = add(_drill, _calendar_options)
    drill.add_argument("metric", choices=ANALYSIS_METRICS)
    drill.add_argument("path", nargs="+", metavar="ATTRIBUTE")

    measure = add(_measure, _calendar_options, _filter_option)
    measure.add_argument(
        "measures", nargs="+", metavar="MEASURE", help="a name or a title"
    )
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument(
        "--as-text", action="store_true", help="format values as reports do"
    )
    measure.add_argument("--role", choices=ROLE_REGIONS)
    measure.add_argument("--date-role", choices=DATE_ROLES, default="loss")
    measure.add_argument(
        "--capacity", nargs="+", type=int, default=[DEFAULT_REVIEW_CAPACITY]
    )
    measure.add_argument("--metric", choices=ANALYSIS_METRICS, default="Total Incurred")
    return parser


def _common_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--tables", required=True, help="folder of Parquet tables")
    options.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options.add_argument(
        "--save", help="store the whole result as Parquet at this new path"
    )
    options.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )


def _out_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--out", required=True, help="folder for the outputs")


def _as_of_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--as-of", type=date.fromisoformat, default=AS_OF)


def _calendar_options(options: argparse.ArgumentParser) -> None:
    _as_of_option(options)
    first_day = DEFAULT_CALENDAR.start
    options.add_argument("--calendar-start", type=date.fromisoformat, default=first_day)


def _delivery_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--extract", help="CSV file or folder with the claims extract")
    options.add_argument(
        "--corrections", help="CSV file or folder with the stewards' manifest"
    )
    options.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no delivered cell spans lines, which saves a pass over large files",
    )


def _gate_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--strict", action="store_true", help="write no fact if anything is amiss"
    )
    options.add_argument("--expected-claims", type=int)


def _release_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--restore", type=int, metavar="NUMBER", help="release to go back to"
    )
    options.add_argument(
        "--keep", type=int, default=2, help="releases whose folders are needed"
    )


def _diff_options(options: argparse.ArgumentParser) -> None:
    earlier = options.add_mutually_exclusive_group(required=True)
    earlier.add_argument("--earlier", help="folder of the earlier build")
    earlier.add_argument(
        "--earlier-release", type=int, help="earlier release of the same star"
    )
    options.add_argument("--table", choices=BUILT_TABLES, default="fact_claims")


def _selection_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--region", nargs="+", default=[])
    options.add_argument("--status", nargs="+", default=[])
    options.add_argument("--score-above", type=Decimal)


def _filter_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--where",
        type=parse_filter,
        action="append",
        default=[],
        metavar="NAME=A,B|NAME=A..B",
    )
