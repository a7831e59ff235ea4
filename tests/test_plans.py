"""Test the physical plan properties that jobs rely on to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, spark_partition_id, when

from lossrun import plans
from lossrun.measures import MEASURES, Context, rollup_levels, summarize
from lossrun.operators import distinct
from lossrun.operators.corrections import audit_corrections, corrections_without_target
from lossrun.operators.defects import build_cell_rules, verify_manifest
from lossrun.operators.duplicates import with_duplicate_stats
from lossrun.operators.star import Star
from lossrun.plans.warehouse.publishing import QUEUE_VIEW, register_views
from lossrun.session import temporary_settings
from lossrun.sources.scratch import materialize
from tests.builders import VOCABULARIES, correction, make_df, raw_row
from tests.comparison import assert_meets_specification, written_frames
from tests.physical_plans import executed_frames, fact_scans, plan_of


@pytest.mark.parametrize(
    "job",
    [
        plans.segment_exposure,
        plans.report_executive_overview,
        plans.report_regional,
        plans.report_handler_performance,
        plans.report_root_cause,
        plans.sliced_kpis,
        plans.slicer_combinations,
        plans.supplier_scorecard,
        plans.orphan_keys,
    ],
)
def test_report_scans_fact_table_once_with_column_pruning(spark, sample_folder, job):
    (scan,) = fact_scans(job(spark, sample_folder))
    assert int(re.search(r"Output \[(\d+)\]", scan)[1]) <= 12


def test_current_prior_year_and_running_totals_share_one_scan(awkward_star):
    measures = ["Total Claims", "Claims PY", "Incurred YTD", "Rolling 12M Claims"]
    with written_frames() as frames:
        frames.append(summarize(awkward_star, measures, [["calendar_year", "region"]]))
    assert sum(len(fact_scans(df)) for df in frames) == 1


def test_reserve_worklist_scans_fact_table_once(spark, sample_folder):
    with written_frames() as frames:
        frames.append(plans.aged_reserve_worklist(spark, sample_folder))
    assert sum(len(fact_scans(df)) for df in frames) == 1


def test_day_percentiles_add_one_column_pruned_scan(spark, sample_folder):
    scans = fact_scans(plans.report_claims_operations(spark, sample_folder))
    assert sorted(int(re.search(r"Output \[(\d+)\]", scan)[1]) for scan in scans) == [
        4,
        6,
    ]


def test_joins_only_required_dimensions_and_pushes_down_month_filter(awkward_star):
    context = Context({"year_month": ["2025-02"]})
    result = summarize(awkward_star, ["claims_yoy"], [["region"]], context)
    assert set(re.findall(r"(dim_\w+)\.parquet", plan_of(result))) == {"dim_region"}
    assert "GreaterThanOrEqual(loss_date,2024-02-01)" in fact_scans(result)[0]


@pytest.mark.parametrize(
    "job",
    [
        plans.clean_staging,
        plans.risk_triage,
        plans.prior_claims,
        plans.aged_reserve_worklist,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_folder, job):
    plan = plan_of(job(spark, sample_folder))
    window_count = len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE))
    assert len(re.findall(r"row_number\(\), \d+, Partial", plan)) == window_count > 0


def test_hot_key_duplicates_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr("lossrun.sources.sizing.BROADCAST_BYTES", 0)
    key = when(col("id") % 3 == 0, "hot").otherwise(
        format_string("C%d", col("id") % 9_000)
    )
    df = spark.range(24_000).select(
        col("id").alias("raw_row_id"), key.alias("claim_id")
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_settings):
        stats_df = with_duplicate_stats(df).withColumn("task", spark_partition_id())
        partitions = (
            stats_df.groupBy("task")
            .agg(count("*").alias("size"), F.max("copies"))
            .collect()
        )
    assert (
        len(partitions) == 8
        and max(partition.size for partition in partitions) < 24_000 / 6
    )


@pytest.mark.parametrize(
    "join_entries",
    [
        audit_corrections,
        lambda extract, corrections: verify_manifest(
            extract, corrections, build_cell_rules(VOCABULARIES)
        ),
        lambda extract, corrections: corrections_without_target(
            corrections, extract, ["region"]
        ),
    ],
    ids=["audit", "verification", "missing targets"],
)
def test_skewed_corrections_use_adaptive_skew_join(spark, join_entries):
    extract = make_df(spark, "claims_raw", map(raw_row, range(200)))
    skewed_row_ids = [*range(200), *[7] * 3_000]
    corrections = [
        correction(n, row_id, "region", "Missing Region")
        for n, row_id in enumerate(skewed_row_ids)
    ]
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_settings):
        result = join_entries(extract, make_df(spark, "claim_corrections", corrections))
        result.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(result)


@pytest.fixture(scope="module")
def published_folder(spark, awkward_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("published"))
    plans.star_schema_publish(spark, awkward_folder, folder)
    return folder


@pytest.mark.parametrize(
    ("slicer", "measure", "months"),
    [
        ({"year_month": ["2025-02"]}, "claims", ["2025-02", "2025-02"]),
        ({"year_month": ["2025-02"]}, "claims_py", ["2024-02", "2025-02"]),
        ({"calendar_year": [2025]}, "total_paid", ["2025-01", "2025-12"]),
        ({"calendar_year": [2025]}, "issues", ["2025-01", "2025-12"]),
    ],
)
def test_date_slicers_prune_month_partitions_of_published_star(
    spark, awkward_star, published_folder, slicer, measure, months
):
    result = summarize(
        Star.open(spark, published_folder), [measure], context=Context(slicer)
    )
    (scan,) = fact_scans(result)
    assert (
        re.findall(r"\d{4}-\d\d", re.search("PartitionFilters: .*", scan)[0]) == months
    )
    assert (
        result.first()
        == summarize(awkward_star, [measure], context=Context(slicer)).first()
    )


def test_new_session_reuses_published_ranking(
    spark, awkward_folder, published_folder, monkeypatch
):
    monkeypatch.delattr("lossrun.operators.ranking.materialize")
    new_session = spark.newSession()
    register_views(Star.open(new_session, published_folder))
    assert "Sort" not in plan_of(new_session.table(QUEUE_VIEW))
    assert_meets_specification(
        new_session.table(QUEUE_VIEW), "investigation_queue", awkward_folder
    )
    page = plans.report_risk_review(new_session, published_folder)
    assert_meets_specification(page, "report_risk_review", awkward_folder)
    assert not new_session.sql(
        "FROM quality_issues JOIN risk_ranking USING (claim_id)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("folder", "context", "scans"),
    [
        ("awkward_folder", Context(), 3),
        ("published_folder", Context({"region": ["Fennmoor"]}), 2),
    ],
)
def test_computing_all_measures_takes_at_most_three_scans(
    spark, request, folder, context, scans
):
    star = Star.open(spark, request.getfixturevalue(folder))
    levels = rollup_levels(["calendar_year", "region"])
    with executed_frames() as frames:
        frames.append(summarize(star, MEASURES, levels, context))
    assert sum(len(fact_scans(df)) for df in frames) == scans


def test_policy_subtotals_merge_bitmaps_instead_of_shuffling_rows_per_level(
    awkward_star,
):
    levels = rollup_levels(["operating_zone", "region", "product"])
    result = summarize(awkward_star, ["Claims per Policy"], levels)
    exchanges = [
        node for node in plan_of(result).split("\n\n") if ") Exchange\n" in node
    ]
    policy_exchanges = [node for node in exchanges if "_policy#" in node]
    assert "bitmap_or_agg" in plan_of(result) and not any(
        "_bits" in node for node in exchanges
    )
    assert len(policy_exchanges) == 2 and not any(
        "level#" in node for node in policy_exchanges
    )


def test_refreshing_all_pages_scans_fact_columns_six_times(
    spark, published_folder, tmp_path
):
    with written_frames() as frames:
        plans.report_refresh_all_pages(spark, published_folder, str(tmp_path))
    scans = [scan for df in frames for scan in fact_scans(df)]
    assert len([scan for scan in scans if "ReadSchema: struct<>" not in scan]) == 6


def test_distinct_policy_count_partitions_scale_with_fact_size(
    spark, awkward_star, monkeypatch
):
    monkeypatch.setattr(distinct, "COPIES_PER_LANE", 1_000)
    levels = [["role_name", "region"], ["role_name", "product"]]

    def count_partitions(num_claims: int) -> int:
        df = spark.range(num_claims).selectExpr(
            "sha2(string(id), 256) AS policy_id",
            "id % 3 AS region_key",
            "id % 2 AS product_key",
        )
        star = awkward_star.with_claims(
            materialize(awkward_star.claims.unionByName(df, True))
        )
        plan = plan_of(summarize(star, ["Claims per Policy"], levels))
        return int(re.search(r"_lane#\d+.*, (\d+)\), REPARTITION_BY_NUM", plan)[1])

    baseline_partitions = count_partitions(5_000)
    assert (
        baseline_partitions >= 20 and count_partitions(50_000) > 5 * baseline_partitions
    )
