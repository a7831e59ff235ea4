"""Tests for fingerprints, the data dictionary, reconciliation and the sensitive text scan."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lossrun import plans
from lossrun.operators.fingerprints import compute_fingerprint
from lossrun.operators.frames import union_all
from lossrun.operators.integrity import reconcile_metrics
from lossrun.operators.sensitive_text import scan_text
from lossrun.schemas import TEXT, schema_of
from lossrun.sources.outputs import Outputs
from lossrun.sources.tables import constant_table
from tests.builders import collect_by_key, make_df, message


def test_fingerprint_ignores_row_order_and_detects_other_changes(spark):
    original = [("a", None), ("b", "c")]
    variants = {
        "original": original,
        "reordered": original[::-1],
        "case": [("A", None), ("b", "c")],
        "padding": [("a ", None), ("b", "c")],
        "null to empty": [("a", ""), ("b", "c")],
        "moved": [(None, "a"), ("b", "c")],
        "swapped between rows": [("a", "c"), ("b", None)],
        "removed": original[:1],
        "second copy": [*original, original[0]],
        "third copy": [*original, *original[:1] * 2],
        "other third copy": [*original, *original[1:] * 2],
        "empty": [],
    }
    schema = schema_of(left=TEXT, right=TEXT)
    fingerprints_df = union_all(
        compute_fingerprint(constant_table(spark, rows, schema)).withColumn(
            "variant", lit(name)
        )
        for name, rows in variants.items()
    )
    by_variant = collect_by_key(fingerprints_df, "variant", "fingerprint")
    assert by_variant.pop("reordered") == by_variant["original"]
    assert len(set(by_variant.values())) == len(by_variant)


def test_fingerprints_are_stable_after_rewrite(spark, awkward_folder, tmp_path):
    result = plans.rebuild_fingerprints(spark, awkward_folder, str(tmp_path))
    expected = {
        "claims_raw": (500, True),
        "quality_issues": (120, True),
        "fact_claims": (700, True),
    }
    assert collect_by_key(result, "table_name", "row_count", "stable") == expected
    before = pq.read_table(f"{awkward_folder}/fact_claims.parquet")[
        "claim_id"
    ].to_pylist()
    after = pq.read_table(tmp_path / "fact_claims")["claim_id"].to_pylist()
    assert after != before and sorted(after) == sorted(before)


def test_data_dictionary_describes_every_column(spark, awkward_folder):
    entries = plans.data_dictionary(spark, awkward_folder).collect()
    tables = {
        name: pq.read_table(f"{awkward_folder}/{name}.parquet") for name, *_ in entries
    }
    assert len(tables) == 9
    assert len(entries) == sum(table.num_columns for table in tables.values())
    dtypes = {
        "int": "int64",
        "dec": "decimal",
        "dou": "double",
        "dat": "dateTime",
        "str": "string",
    }
    for entry in entries:
        table = tables[entry.table_name]
        column = table.sort_by(table.column_names[0])[entry.column_name]
        first = column.drop_null()[0].as_py()
        assert entry.example == (
            f"{first:.4f}" if isinstance(first, float) else str(first)
        )
        assert (entry.null_count, entry.has_nulls) == (
            column.null_count,
            column.null_count > 0,
        )
        assert entry.data_type == dtypes[str(column.type)[:3]]
        assert entry.definition != "Not yet documented."


def test_metrics_reconcile_only_within_tolerance(spark):
    pairs = {
        "close": (10.0, 10.015),
        "apart": (10.0, 10.03),
        "large": (1e12, 1e12 + 900),
        "both_null": (None, None),
        "one_null": (None, 0.0),
    }
    published, recomputed = (
        spark.range(1).select(
            *[lit(pair[side]).alias(name) for name, pair in pairs.items()]
        )
        for side in (0, 1)
    )
    actual = collect_by_key(
        reconcile_metrics(published, recomputed), "metric", "reconciled"
    )
    assert actual == {name: name not in ("apart", "one_null") for name in pairs}


def test_failed_release_checks_write_fail_verdict(spark, awkward_folder, tmp_path):
    report = plans.data_qa_report(spark, awkward_folder, str(tmp_path))
    verdict = Outputs(spark, tmp_path).read_note("verdict")
    assert verdict["verdict"] == "FAIL"
    assert (verdict["checks_passed"], verdict["checks_failed"]) == (1, 5)
    assert report.count() == 6 and all(check["evidence"] for check in verdict["checks"])


def test_email_detection_matches_reference_regex(spark):
    # Synthetic email fragments, plus one long string that would stall a backtracking regex.
    email_regex = re.compile(
        r"\b[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\b", re.IGNORECASE
    )
    rng = random.Random(5)
    fragments = ["a", "Bc", "7", ".", "-", "_", "+", "@", "@x", " ", ".de", ","]
    notes = [
        "".join(rng.choices(fragments, k=rng.randrange(3, 10))) for _ in range(4_000)
    ]
    expected = {n: "email" for n, note in enumerate(notes) if email_regex.search(note)}
    rows = [
        message(n, "F", note=note)
        for n, note in enumerate([*notes, "a." * 200_000 + " @"])
    ]
    findings = scan_text(make_df(spark, "claim_feed", rows), ["message_id"], ["note"])
    assert len(expected) > 50
    assert collect_by_key(findings, "message_id", "finding") == expected
