"""Test row numbering, top-N, percentiles and deduplication against plain Python results."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    input_file_name,
    lit,
    when,
)

from lossrun.analytics.review import capacity_lift
from lossrun.functions.logic import any_of
from lossrun.operators import distinct, selection
from lossrun.operators.duplicates import keep_first, with_duplicate_stats
from lossrun.operators.grouping import aggregate_by_level, cube_levels
from lossrun.operators.percentiles import exact_percentiles
from lossrun.operators.ranking import (
    add_global_row_number,
    ceil_percent_of,
    percent_rank,
    top_n_per_group,
    top_n_distinct_values,
)
from lossrun.operators.review import (
    PERCENTILE_ORDER,
    QUEUE_ORDER,
    build_capacity_filters,
)
from lossrun.operators.selection import SortKey, find_keys_at_positions
from lossrun.schemas import SCORE
from lossrun.session import temporary_settings
from tests.builders import collect_by_key, claim, make_df, raw_row
from tests.comparison import written_frames
from tests.physical_plans import executed_frames, plan_of

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_global_row_numbers_are_exact_when_one_value_spans_partitions(spark):
    value = when(col("id") % 3 == 0, 40).otherwise(col("id") * 7 % 101)
    df = spark.range(3_000, numPartitions=5).withColumn("value", value)
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df, row_count = add_global_row_number(df, [desc("value"), "id"])
    expected = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert row_count == 3_000
    assert collect_by_key(numbered_df, "position", "id") == {
        n: row.id for n, row in enumerate(expected, 1)
    }
    assert (
        numbered_df.where("value = 40").select(input_file_name()).distinct().count() > 1
    )


def test_ceil_percent_of_rounds_up_without_float_error():
    assert (ceil_percent_of(100, 7), ceil_percent_of(101, 7)) == (7, 8)


def test_percent_rank_ranges_from_zero_to_one(spark):
    ranks = [
        dict(spark.range(n).select("id", percent_rank("id", lit(n))).collect())
        for n in (1, 3)
    ]
    assert ranks == [{0: 0.0}, {0: 0.0, 1: 0.5, 2: 1.0}]


def test_top_n_keeps_ties_at_last_rank(spark):
    df = spark.range(1).select(explode(lit([9, 8, 7, 7, 7, 6])).alias("value"), "id")
    assert top_n_per_group(df, ["id"], [desc("value")], 3, "rank").count() == 5
    top_values_df = top_n_distinct_values(df, ["id"], "value", 4, "rank")
    assert collect_by_key(top_values_df, "value", "rank") == {9: 1, 8: 2, 7: 3}


def test_capacity_filters_select_top_of_queue(awkward_star):
    def sort_key(row):
        values = (row.fraud_risk_score, row.claim_amount)
        return (
            *[Decimal("inf") if value is None else -value for value in values],
            row.claim_id,
        )

    claims = awkward_star.claims
    queue = [row.claim_id for row in sorted(claims.collect(), key=sort_key)]
    filters = build_capacity_filters(claims, QUEUE_ORDER, [0, 1, 20, 33, 98, 100])
    selected_df = claims.agg(
        *[
            collect_set(when(condition, claims.claim_id))
            for condition in filters.values()
        ]
    )
    for capacity, ids in zip(filters, selected_df.first()):
        assert set(ids) == set(queue[: len(queue) * capacity // 100])


@pytest.mark.parametrize("sample_rows", [40, 10_000])
def test_keys_at_positions_match_full_sort_with_nulls_and_duplicates(
    spark, monkeypatch, sample_rows
):
    monkeypatch.setattr(selection, "SAMPLE_ROWS", sample_rows)
    df = spark.range(1_500).selectExpr(
        "if(id % 3 = 0, 40, nullif(id * 7 % 101, 5)) AS number",
        "if(id % 6 = 0, NULL, concat(char(200 + id % 9), id)) AS text",
    )
    order = [SortKey("number", False), SortKey("text", True)]
    expected = df.orderBy(*[key.ordering() for key in order]).collect()
    actual = find_keys_at_positions(df, order, [0, 1, 500, 800, 1_500, 1_501])
    assert {n: row[:2] for n, row in actual.items()} == {
        n: expected[n - 1] for n in (1, 500, 800, 1_500)
    }


def test_cutoff_on_skewed_score_takes_few_passes_without_sort_or_write(spark):
    claims = spark.range(300_000).selectExpr(
        "format_string('C%d', id * 7919 % 300000) AS claim_id",
        "CAST(if(id % 3 = 0, 95, id % 100) AS decimal(5,2)) AS fraud_risk_score",
        "CAST(id % 5 AS decimal(18,2)) AS claim_amount",
    )
    no_codegen_fallback = temporary_settings(
        spark, {"spark.sql.codegen.fallback": "false"}
    )
    with (
        no_codegen_fallback
    ), executed_frames() as executed, written_frames() as written:
        filters = build_capacity_filters(claims, QUEUE_ORDER, [5, 10, 15, 20])
    assert not written and 3 < len(executed) < 7
    assert not any("Sort" in plan_of(df) for df in executed)
    assert claims.agg(*map(count_if, filters.values())).first() == (
        15_000,
        30_000,
        45_000,
        60_000,
    )


@pytest.mark.parametrize(
    "levels", [cube_levels(["a", "b"]), [["a"], [], ["b"], ["a"]], [[]]]
)
def test_bitmap_distinct_count_matches_count_distinct(spark, monkeypatch, levels):
    monkeypatch.setattr(distinct, "PAGE_BITS", 16)
    value_expr = "nullif(if(id % 3 = 0, 0, id % 1009), 7) AS value"
    df = spark.range(5_000).selectExpr(
        "nullif(id % 4, 1) AS a", "id % 7 AS b", value_expr
    )
    actual_df = distinct.count_distinct_by_level(df, levels, "value", "values")
    expected_df = aggregate_by_level(
        df, levels, count_distinct("value").alias("values")
    )
    assert sorted(actual_df.collect()) == sorted(
        expected_df.select(actual_df.columns).collect()
    )


def test_queue_and_percentile_orders_break_ties_differently(spark):
    rows = [
        claim(number, fraud_risk_score=50, claim_amount=100 - number)
        for number in range(10)
    ]
    claims = make_df(spark, "fact_claims", rows)
    for order, expected in ((QUEUE_ORDER, "C0000"), (PERCENTILE_ORDER, "C0009")):
        selected_df = claims.where(build_capacity_filters(claims, order, [10])[10])
        assert [row.claim_id for row in selected_df.collect()] == [expected]


def test_capacity_lift_matches_known_target_counts(spark):
    position = col("id")
    target_counts_by_start = {
        0: 644,
        3_750: 488,
        7_500: 434,
        11_250: 450,
        15_000: 4_668,
    }
    is_target = any_of(
        position.between(start, start + n - 1)
        for start, n in target_counts_by_start.items()
    )
    claims = spark.range(75_000).withColumns(
        {
            "claim_id": format_string("C%05d", position),
            "fraud_risk_score": (99 - floor(position / 1_000)).cast(SCORE),
            "claim_amount": lit(100),
            "synthetic_fraud_target_flag": is_target.cast("int"),
        }
    )
    scenarios = capacity_lift(claims).withColumn("lift", F.round("lift_vs_random", 2))
    assert collect_by_key(
        scenarios, "capacity_pct", "selected_claims", "captured_targets", "lift"
    ) == {
        5: (3_750, 644, 1.93),
        10: (7_500, 1_132, 1.69),
        15: (11_250, 1_566, 1.56),
        20: (15_000, 2_016, 1.51),
    }


def test_exact_percentiles_match_numpy_quantiles(spark):
    rng = random.Random(3)
    groups = {
        "four": [1, 2, 3, 4],
        "one": [5],
        "hot": [250] * 300 + [round(rng.lognormvariate(6, 2), 2) for _ in range(601)],
        "close": [round(1_000_000 + rng.random(), 2) for _ in range(50)],
        None: [-900, -0.01, 0, 0, 0.01, 10**15],
    }
    rows = [
        claim(0, policy_id=key, claim_amount=a)
        for key, amounts in groups.items()
        for a in amounts
    ]
    claims = make_df(
        spark, "fact_claims", [*rows, claim(0, policy_id="none", claim_amount=None)]
    )
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    result = exact_percentiles(claims, ["policy_id"], "claim_amount", quantiles)
    assert collect_by_key(result, "policy_id", *quantiles) == {
        key: pytest.approx(
            tuple(np.quantile(amounts, list(quantiles.values()))), rel=1e-12
        )
        for key, amounts in groups.items()
    }


@pytest.mark.parametrize(
    ("broadcast_bytes", "hot_keys"), [(0, 0), (0, 1), (0, 9), (1 << 20, 1)]
)
def test_duplicate_stats_match_across_join_strategies(
    spark, monkeypatch, broadcast_bytes, hot_keys
):
    monkeypatch.setattr("lossrun.sources.sizing.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("lossrun.operators.duplicates.HOT_KEYS", hot_keys)
    ids = ["hot"] * 20 + ["3", "3", "pair", "pair", "single", "", None, " "]
    extract = make_df(
        spark,
        "claims_raw",
        [raw_row(n, claim_id=claim_id) for n, claim_id in enumerate(ids)],
    )
    keys = [claim_id or "" for claim_id in ids]
    expected = {n: (Counter(keys)[key], keys.index(key)) for n, key in enumerate(keys)}
    stats_df = with_duplicate_stats(extract)
    assert collect_by_key(stats_df, "raw_row_id", "copies", "first_row_id") == expected


def test_deduplication_keeps_lowest_row_id_regardless_of_input_order(spark):
    extract = make_df(
        spark, "claims_raw", [raw_row(row_id, claim_id="C") for row_id in (7, 2, 9)]
    )
    deduplicated_df = keep_first(extract, "claim_id", ["raw_row_id"])
    assert collect_by_key(deduplicated_df, "claim_id", "raw_row_id") == {"C": 2}
