"""Tests for build diffs: hash trees find the differing key ranges, then cells are compared."""

import json

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from lossrun.cli import main
from lossrun.operators.differences import cell_differences
from lossrun.operators.hash_tree import ROWS_PER_LEAF, find_differing_leaves
from lossrun.plans.audit import builds
from lossrun.plans.audit.builds import StoredBuild, compare_builds, store_with_tree
from lossrun.schemas import CLEAN_FACT, FACT_CLAIMS
from lossrun.sources.outputs import Outputs
from tests.builders import claim, correction, make_df, raw_row, write_tables
from tests.physical_plans import fact_scans


def claims(spark, count: int):
    return spark.range(count).select(
        format_string("C%d", "id").alias("claim_id"),
        (col("id") % 7).cast("decimal(18,2)").alias("paid_amount"),
    )


def stored(df, folder) -> StoredBuild:
    store_with_tree(df, "fact_claims", Outputs(df.sparkSession, folder))
    return StoredBuild.open(df.sparkSession, str(folder))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> StoredBuild:
    return stored(claims(spark, 50_000), tmp_path_factory.mktemp("original"))


def test_single_cell_change_is_reported_and_joins_only_one_leaf(original, tmp_path):
    updated = col("paid_amount") + (col("claim_id") == "C777").cast("int")
    later = stored(
        original.rows.withColumn("paid_amount", updated.cast("decimal(18,2)")), tmp_path
    )
    leaves = find_differing_leaves(original.tree, later.tree)
    assert leaves.nodes.count() == 1
    assert leaves.restrict(later.rows, "claim_id").count() < 2 * ROWS_PER_LEAF
    assert compare_builds(original, later).collect() == [
        ("C777", "paid_amount", "changed", "0.00", "1.00")
    ]


def test_scattered_changes_join_few_unchanged_rows(original, tmp_path, monkeypatch):
    join_input_counts = []

    def count_and_compare(earlier, later, key):
        join_input_counts.extend([earlier.count(), later.count()])
        return cell_differences(earlier, later, key)

    monkeypatch.setattr(builds, "cell_differences", count_and_compare)
    updated = col("paid_amount") + col("claim_id").endswith("17").cast("int")
    later = stored(
        original.rows.withColumn("paid_amount", updated.cast("decimal(18,2)")), tmp_path
    )
    assert compare_builds(original, later).count() == 500
    assert max(join_input_counts) < 1_000


def test_equal_builds_with_different_layouts_are_not_scanned(original, tmp_path):
    reordered = original.rows.repartition(3).select("paid_amount", "claim_id")
    differences = compare_builds(original, stored(reordered, tmp_path))
    assert differences.collect() == fact_scans(differences) == []


def test_compares_hash_trees_of_different_depths(spark, original, tmp_path):
    smaller = stored(claims(spark, 32_000), tmp_path)
    assert smaller.tree.leaf_bits < original.tree.leaf_bits
    changes = (
        compare_builds(original, smaller).groupBy("change_type", "column_name").count()
    )
    assert changes.collect() == [("removed", "All", 18_000)]


def test_stale_hash_tree_is_ignored_after_overwrite(spark, tmp_path):
    earlier = stored(claims(spark, 3), tmp_path / "earlier")
    stored(claims(spark, 3), tmp_path / "later")
    Outputs(spark, tmp_path / "later").write_table(
        "fact_claims.parquet", claims(spark, 4)
    )
    later = StoredBuild.open(spark, str(tmp_path / "later"))
    assert compare_builds(earlier, later).collect() == [
        ("C3", "All", "added", None, None)
    ]


def test_compares_csv_builds(spark, tmp_path):
    missing_cols = {
        name: lit("") for name in CLEAN_FACT.names if name not in FACT_CLAIMS.names
    }
    for name, paid in (("earlier", 5), ("later", 7.5)):
        fact = make_df(spark, "fact_claims", [claim(1), claim(2, paid_amount=paid)])
        Outputs(spark, tmp_path / name).write_csv(
            "fact_claims", fact.withColumns(missing_cols)
        )
    earlier, later, diff_path = (
        str(tmp_path / name) for name in ("earlier", "later", "saved")
    )
    assert (
        main(["diff", "--earlier", earlier, "--tables", later, "--save", diff_path])
        == 0
    )
    expected_row = ("C0002", "paid_amount", "changed", "5.00", "7.50")
    assert spark.read.parquet(diff_path).collect() == [expected_row]


def test_cell_differences_compares_exactly_and_reports_strings(spark):
    earlier = [claim(1, policy_id=None), claim(2, policy_id="p "), claim(3), claim(4)]
    later = [
        claim(1, policy_id=""),
        claim(2, policy_id="P", decision_date="2025-04-01"),
        claim(4),
    ]
    earlier, later = (make_df(spark, "fact_claims", rows) for rows in (earlier, later))
    later_with_note = later.withColumn(
        "note", when(col("claim_id") == "C0004", "new column")
    )
    assert sorted(cell_differences(earlier, later_with_note, "claim_id").collect()) == [
        ("C0001", "policy_id", "changed", None, ""),
        ("C0002", "decision_date", "changed", None, "2025-04-01"),
        ("C0002", "policy_id", "changed", "p ", "P"),
        ("C0003", "All", "removed", None, None),
        ("C0004", "note", "changed", None, "new column"),
    ]


def test_rebuild_mismatch_writes_fail_verdict(spark, tmp_path, monkeypatch):
    def store_with_mismatch(df, table, outputs, store=store_with_tree):
        should_corrupt = table == "quality_issues" and outputs.folder.endswith("second")
        store(
            df.withColumn("severity", lit("Low")) if should_corrupt else df,
            table,
            outputs,
        )

    monkeypatch.setattr(builds, "store_with_tree", store_with_mismatch)
    corrections = [correction(1, 1, "channel", "Whitespace", "Agency")]
    rows = [raw_row(1, channel=" Agency")]
    folder = write_tables(
        tmp_path / "tables", claims_raw=rows, claim_corrections=corrections
    )
    assert (
        main(["run", "build_diff", "--tables", folder, "--out", str(tmp_path / "out")])
        == 1
    )
    verdict = json.loads((tmp_path / "out" / "verdict.json").read_text())
    assert verdict == {"verdict": "FAIL", "same_fact": True, "same_issue_log": False}
