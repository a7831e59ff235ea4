"""On a published star schema, slicers skip row groups and joins avoid shuffling large tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, explode, expr, lit

from lossrun.analytics.defect_exposure import exposure_by_defect
from lossrun.cli import main
from lossrun.measures import Between, Context, summarize
from lossrun.operators.star import Star
from lossrun.plans.warehouse import layout
from lossrun.plans.warehouse.drill_through import STANDARD_DRILL_FILTERS, drill_through
from lossrun.plans.warehouse.publishing import publish_star
from lossrun.plans.warehouse.sql_access import create_sql_session
from lossrun.sources.outputs import Outputs
from tests.physical_plans import (
    STATIC_SHUFFLE_JOINS,
    is_joined_without_shuffle,
    count_scanned_rows,
    session_with,
)


@pytest.fixture(scope="module")
def source(spark, training_folder) -> Star:
    """Put four copies of the sample claims in one loss month, so files have many row groups."""
    star = Star.open(spark, training_folder)
    replicated_df = star.claims.withColumn("copy", explode(lit(["", "b", "c", "d"])))
    overrides = {
        "claim_id": concat("claim_id", "copy"),
        "loss_date": expr("DATE '2025-03-10'"),
    }
    return star.with_claims(replicated_df.withColumns(overrides).drop("copy"))


@pytest.fixture(scope="module")
def folder(spark, source, tmp_path_factory):
    folder = tmp_path_factory.mktemp("star")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "CLAIMS_IN_ONE_BUCKET", 20_000)
        publish_star(source, Outputs(spark, folder))
    return folder


@pytest.fixture(scope="module")
def star(spark, folder) -> Star:
    return Star.open(
        session_with(spark.newSession(), STATIC_SHUFFLE_JOINS), str(folder)
    )


def test_region_statistics_allow_skipping_most_row_groups(folder):
    footers = [
        pq.read_metadata(path) for path in folder.rglob("loss_month=*/*.parquet")
    ]
    column_index = footers[0].schema.names.index("region_key")
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    column_stats = [
        row_group.column(column_index).statistics for row_group in row_groups
    ]
    keys = {stats.min for stats in column_stats}
    scan_ratios = [
        sum(stats.min <= key <= stats.max for stats in column_stats) / len(column_stats)
        for key in keys
    ]
    assert len(footers) == 2 and sum(scan_ratios) / len(scan_ratios) < 0.2


@pytest.mark.parametrize(
    ("context", "needless_share"),
    [
        (Context({"region": ["Fennmoor"]}), 0.1),
        (Context({"risk_band": ["Critical"]}), 0.05),
        (Context({"fraud_risk_score": Between(85, 100)}), 0.15),
        (Context({"claim_status": ["Awaiting Documents"]}), 0.5),
        (Context({"region": ["Fennmoor"], "open_status_flag": [1]}), 0.1),
        (Context(role="Regional Manager"), 0.15),
        (Context({"region": ["Fennmoor", None]}), 1),
    ],
    ids=["region", "risk", "score", "status", "two slicers", "role", "blank"],
)
def test_slicer_scans_few_non_matching_rows(source, star, context, needless_share):
    result_df = summarize(star, ["claims", "total_paid"], context=context)
    (scanned_rows,), (row,) = (
        count_scanned_rows(result_df, "fact_claims"),
        result_df.collect(),
    )
    assert (
        0
        < row.claims
        <= scanned_rows
        <= row.claims + needless_share * star.stored_rows("fact_claims")
    )
    assert row == summarize(source, ["claims", "total_paid"], context=context).first()


def test_issue_joins_do_not_shuffle_claims_or_rankings(source, star):
    exposure_df = exposure_by_defect(star)
    assert is_joined_without_shuffle(exposure_df, "fact_claims")
    assert is_joined_without_shuffle(exposure_df, "risk_ranking")
    by_region_df, expected_df = (
        summarize(model, ["issues"], [["region"]]) for model in (star, source)
    )
    assert is_joined_without_shuffle(by_region_df, "fact_claims")
    assert sorted(by_region_df.collect()) == sorted(expected_df.collect())


def test_sql_filter_on_dimension_label_skips_data(
    spark, source, star, folder, tmp_path
):
    session = session_with(
        create_sql_session(spark, str(folder)), {"spark.sql.adaptive.enabled": "false"}
    )
    detail_df = drill_through(
        session, {"waiting": STANDARD_DRILL_FILTERS["region_status"]}
    )
    assert (
        0
        < min(count_scanned_rows(detail_df, "fact_claims"))
        < 0.15 * star.stored_rows("fact_claims")
    )

    filter_args = ["--region", "Fennmoor", "No' where", "--score-above", "70.5"]
    assert (
        main(
            [
                "claims",
                "--tables",
                str(folder),
                *filter_args,
                "--save",
                str(tmp_path / "rows"),
            ]
        )
        == 0
    )
    expected_df = source.claims_with("region").where(
        "region = 'Fennmoor' AND fraud_risk_score > 70.5"
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == expected_df.count() > 0
