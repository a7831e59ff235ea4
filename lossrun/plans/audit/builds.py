"""Cell-level diffs between stored builds of the fact table."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lossrun.operators.differences import cell_differences
from lossrun.operators.hash_tree import (
    NODE_SCHEMA,
    HashTree,
    build_tree,
    find_differing_key_ranges,
    find_differing_leaves,
)
from lossrun.plans.warehouse.refresh import Refresh
from lossrun.schemas import CLEAN_FACT, QUALITY_ISSUES
from lossrun.session import run_concurrently
from lossrun.sources import files
from lossrun.sources.csv import land_csv
from lossrun.sources.outputs import Outputs
from lossrun.sources.releases import Release, Releases
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import Tables

# Schemas of the tables a build produces. The first column of each is its key.
BUILT_TABLES = {"fact_claims": CLEAN_FACT, "quality_issues": QUALITY_ISSUES}


@dataclass(frozen=True)
class StoredBuild:
    """One table of a build, with its hash tree."""

    rows: DataFrame
    key: str
    tree: HashTree

    @classmethod
    def of(cls, rows: DataFrame, table: str) -> "StoredBuild":
        """Create an instance from stored rows by computing their hash tree."""
        key = BUILT_TABLES[table].names[0]
        nodes_df, leaf_bits = build_tree(rows, key)
        return cls(rows, key, HashTree(materialize(nodes_df, ["bits"]), leaf_bits))

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, table: str = "fact_claims"
    ) -> "StoredBuild":
        """Load a table from a published star schema, a folder of Parquet tables or a CSV build.

        Reuses a stored hash tree if it matches the current files, and computes one otherwise.
        """
        outputs = Outputs(spark, folder)
        if release := Releases(spark, folder).current():
            return cls.of(
                _read_partitions(release, table, release.tables[table].partitions),
                table,
            )
        if not files.exists(spark, path := outputs.path(f"{table}.parquet")):
            files.require_exists(spark, outputs.path(table), f"table {table}")
            return cls.of(
                land_csv(spark, outputs.path(table), BUILT_TABLES[table]), table
            )
        df = spark.read.parquet(path)
        metadata = outputs.read_note(f"{table}.tree")
        if metadata.get("stamp") != files.stamp(spark, path):
            return cls.of(df, table)
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(outputs.path(f"{table}.tree"))
        return cls(
            df, BUILT_TABLES[table].names[0], HashTree(nodes_df, metadata["leaf_bits"])
        )


def compare_builds(earlier: StoredBuild, later: StoredBuild) -> DataFrame:
    """Return the added rows, removed rows and changed cells between two builds.

    Rows under differing hash tree leaves are compared by hash, and only the mismatches are joined.
    If the builds are identical, their rows are not scanned.
    """
    differing_leaves = find_differing_leaves(earlier.tree, later.tree)
    candidate_dfs = [
        (
            differing_leaves.restrict(build.rows, build.key)
            if differing_leaves
            else build.rows.limit(0)
        )
        for build in (earlier, later)
    ]
    if differing_leaves:
        key_ranges = find_differing_key_ranges(
            *candidate_dfs, earlier.key, differing_leaves.bits
        )
        candidate_dfs = [
            key_ranges.restrict(build.rows, build.key) for build in (earlier, later)
        ]
    return cell_differences(*candidate_dfs, earlier.key)


def compare_releases(
    earlier: Release, later: Release, table: str = "fact_claims"
) -> DataFrame:
    """Run ``compare_builds`` on two releases, skipping the partitions they share."""
    earlier_partitions, later_partitions = (
        release.tables[table].partitions.items() for release in (earlier, later)
    )
    changed_partitions = {value for value, _ in earlier_partitions ^ later_partitions}
    changed_dfs = (
        _read_partitions(release, table, changed_partitions)
        for release in (earlier, later)
    )
    return compare_builds(*[StoredBuild.of(df, table) for df in changed_dfs])


def store_with_tree(rows: DataFrame, table: str, outputs: Outputs) -> None:
    """Write a build table along with a hash tree computed from the written data."""
    stored_df = outputs.save_table(f"{table}.parquet", rows)
    nodes_df, leaf_bits = build_tree(stored_df, BUILT_TABLES[table].names[0])
    outputs.write_table(f"{table}.tree", nodes_df, ["bits"])
    stamp = files.stamp(outputs.spark, outputs.path(f"{table}.parquet"))
    outputs.write_note(f"{table}.tree", {"leaf_bits": leaf_bits, "stamp": stamp})


def build_diff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """List every cell changed by the corrections and verify that the build is reproducible.

    The verdict passes if two runs produce identical fact tables and issue logs.
    """
    tables = Tables(spark, folder)
    outputs = Outputs.for_job(spark, "build_diff", out, map(tables.path, tables))
    extract_df = tables["claims_raw"]
    corrections_df = tables["claim_corrections"]
    corrections_by_build = {
        "uncorrected": corrections_df.limit(0),
        "first": corrections_df,
        "second": corrections_df,
    }

    def run_build(name: str) -> None:
        refresh = Refresh(
            lambda: (extract_df, corrections_by_build[name]),
            tables,
            outputs.within(name),
            name,
        )
        for stage in ("validation", "build"):
            refresh.run_stage(stage)
        built_tables = refresh.candidate().tables
        write_tasks = [
            partial(store_with_tree, built_tables[table], table, refresh.outputs)
            for table in BUILT_TABLES
        ]
        run_concurrently(spark, *write_tasks)

    def diff_table(earlier: str, later: str, table: str) -> DataFrame:
        builds = (
            StoredBuild.open(spark, outputs.path(name), table)
            for name in (earlier, later)
        )
        return compare_builds(*builds)

    outputs.record_verdict(False, reason="The run hasn't finished")
    run_concurrently(
        spark, *[partial(run_build, name) for name in corrections_by_build]
    )
    corrections_diff_df, fact_diff_df, issues_diff_df = run_concurrently(
        spark,
        partial(diff_table, "uncorrected", "first", "fact_claims"),
        *[partial(diff_table, "first", "second", table) for table in BUILT_TABLES],
    )
    checks = {
        "same_fact": fact_diff_df.isEmpty(),
        "same_issue_log": issues_diff_df.isEmpty(),
    }
    outputs.record_verdict(all(checks.values()), **checks)
    return corrections_diff_df.select(
        lit("corrections").alias("comparison"), "*"
    ).union(fact_diff_df.select(lit("rebuild"), "*"))


def _read_partitions(
    release: Release, table: str, partition_values: Iterable[str]
) -> DataFrame:
    partition_col = release.tables[table].layout.partition_by
    return (
        release.read(table)
        .where(col(partition_col).isin(sorted(partition_values)))
        .drop(partition_col)
    )
