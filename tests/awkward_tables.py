"""Randomly generated edge-case tables: nulls, ties, boundary values, unknown keys and hot keys.

All text here, including the corrupted cells, email addresses and tokens, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from lossrun.operators.injection import DEFECT_PLAN
from lossrun.schemas import EXTRACT_COLUMNS, FACT_CLAIMS
from tests.builders import VOCABULARIES, correction

EDGE_CASE_DATES = [
    "2023-02-28",
    "2023-12-31",
    "2024-01-01",
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
    "2024-12-31",
    "2025-02-28",
    "2025-08-31",
    "2025-09-01",
    "2026-08-31",
    "2026-09-01",
    "2027-01-15",
]
AMOUNTS = [
    "-50",
    "0",
    "0.01",
    "100.25",
    "25000",
    "25000.01",
    "100000",
    "250000",
    "250000.01",
    None,
]
SCORES = [
    "-3",
    "1",
    "9.99",
    "10",
    "30",
    "55",
    "58",
    "70",
    "70",
    "75",
    "85",
    "99.8",
    "120",
    None,
]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "\t\xa0",
    "\x02",
    "0",
    "-0.001",
    "-12.5",
    "+7",
    " 39.0 ",
    "7.5",
    "1.005",
    "5.",
    ".5",
    "1e3",
    "12,500.00",
    "2147483648",
    "999999999999999999999999",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "TRUE",
    "n/a",
    "2025-02-30",
    "0000-01-01",
    "2025-1-5",
    "2020-01-01",
    "\N{EM SPACE}2026-09-01\n",
    "2025-03-10 08:00",
    'say "so",\r\nthen \\"stop\\',
    "KVT",
    " north-quill",
    "SÖRVANE",
    "Ald\x07ermark",
    "Aldermark \x01",
    "Awaiting docs",
    "fire",
    " Direct",
    "<blank>",
]
NOTES = [
    None,
    None,
    "nothing to see",
    "x" * 30_000 + " write to Some.One@Example.ORG.",
    "not@address and @@",
    "saved in d:\\USERS\\someone\\file",
    "c:\\Users\\ is only the parent",
    "token ghp_" + "a1" * 10,
    "too short sk-" + "a" * 19 + " and GHP_" + "a" * 30,
    "github_pat_" + "a_" * 10 + "\nfrom xBRINDLEWOCK mutualx",
]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for the five non-dimension tables, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = [_random_raw_row(rng, row_id) for row_id in range(1, 501)]
    return {
        "fact_claims": [_random_claim(rng, i) for i in range(1, 701)],
        "quality_issues": [_random_issue(rng, i) for i in range(120)],
        "claims_raw": rng.sample(raw_rows, len(raw_rows)),
        "claim_corrections": [
            _random_correction(rng, 3 * i, raw_rows) for i in range(400)
        ],
        "claim_feed": _random_feed(rng),
    }


def _maybe_null(rng: random.Random, value, null_rate: float = 0.1):
    return None if rng.random() < null_rate else value


def _skewed_choice(rng: random.Random, hot_value, other_value):
    return hot_value if rng.random() < 1 / 3 else other_value


def _random_amount(rng: random.Random) -> str | None:
    return _skewed_choice(rng, rng.choice(AMOUNTS), f"{rng.lognormvariate(10, 2):.2f}")


def _random_dates(rng: random.Random) -> dict:
    random_date = date(2024, 1, 1) + timedelta(rng.randrange(974))
    loss_date = _skewed_choice(
        rng, date.fromisoformat(rng.choice(EDGE_CASE_DATES)), random_date
    )
    if (loss_date.year, loss_date.month) == (2024, 6):
        loss_date = loss_date.replace(month=7)
    report_date = loss_date + timedelta(rng.choice([-2, 0, 0, 1, 3, 30, 400]))
    milestones = [
        "assignment_date",
        "assessment_date",
        "decision_date",
        "settlement_date",
    ]
    milestone_dates = {
        name: _maybe_null(rng, report_date + timedelta(rng.randrange(-35, 120)), 0.3)
        for name in milestones
    }
    return {"loss_date": loss_date, "report_date": report_date, **milestone_dates}


def _random_claim(rng: random.Random, number: int) -> dict:
    paid = _random_amount(rng)
    reserve = _random_amount(rng)
    offset = Decimal(rng.choice(["0", "0", "0", "0.01", "-0.01", "0.02", "-0.02"]))
    dimension_keys = {
        vocab.dimension.key: rng.choice(
            [*list(vocab.members)[:-1] * 6, *vocab.members, 900, None]
        )
        for vocab in VOCABULARIES.values()
    }
    columns = FACT_CLAIMS.names
    return {
        **{
            name: rng.choice([0, 0, 0, 1, 1, 2, None])
            for name in columns
            if name.endswith("_flag")
        },
        **{
            name: _maybe_null(
                rng, rng.choice([-1, 0, 3, 8, 9, 29, 30, 59, 60, rng.randrange(200)])
            )
            for name in columns
            if name.endswith(("_days", "_count", "_months"))
        },
        **_random_dates(rng),
        **dimension_keys,
        "region_key": rng.choice([1, 1, 1, 2, 2, 3, 4, 900, None]),
        "claim_id": {1: "", 2: " "}.get(number, f"C{number:04d}"),
        "policy_id": _skewed_choice(
            rng, "FLEET", rng.choice([None, "", *[f"P{rng.randrange(150)}"] * 8])
        ),
        "severity_key": rng.choice([1, 2, 3, 4, 1, 2, 3, 4, 0, -1, None]),
        "risk_key": rng.choice([1, 2, 3, 4, 1, 2, 3, 4, 5, None]),
        "claim_amount": _random_amount(rng),
        "approved_amount": _random_amount(rng),
        "paid_amount": paid,
        "reserve_amount": reserve,
        "total_incurred": _maybe_null(
            rng, Decimal(paid or 0) + Decimal(reserve or 0) + offset
        ),
        "fraud_risk_score": _skewed_choice(rng, "85", rng.choice(SCORES)),
        "claim_complexity": rng.choice(["Standard", "Complex", "", "(Blank)", None]),
        "ingestion_batch": rng.choice(["2024-01", "2024-02", "2025-07", "late", None]),
    }


def _random_issue(rng: random.Random, number: int) -> dict:
    return {
        "issue_id": f"DQ-{number}",
        "claim_id": _skewed_choice(rng, "C0007", f"C{rng.randrange(800):04d}"),
        "issue_type": rng.choice([*DEFECT_PLAN, "Stale Tenure"]),
        "severity": rng.choice(["Low", "High"]),
        "original_value": "<blank>",
        "corrected_value": "x",
        "resolution": rng.choice([None, "", "All", "fixed", "long " * 500]),
    }


def _random_raw_row(rng: random.Random, row_id: int) -> dict:
    values = _random_claim(rng, 600 + row_id)
    for name, vocab in VOCABULARIES.items():
        values[name] = rng.choice(list(vocab.members.values()))
    values["claim_id"] = rng.choice(
        [*[values["claim_id"]] * 6, "HOT", "HOT", f"C{row_id % 20:04d}"]
    )
    cells = {
        name: None if values.get(name) is None else str(values[name])
        for name in EXTRACT_COLUMNS
    }
    corrupted = {
        name: rng.choice(EDGE_CASE_CELLS) for name in cells if rng.random() < 0.08
    }
    return {
        "raw_row_id": row_id,
        **cells,
        "risk_band": rng.choice(["true", " False"]),
        **corrupted,
    }


def _random_correction(
    rng: random.Random, correction_id: int, raw_rows: list[dict]
) -> dict:
    row = rng.choice(raw_rows)
    edge_case_columns = [
        name for name in EXTRACT_COLUMNS if row[name] in EDGE_CASE_CELLS
    ]
    common_columns = [
        "claim_id",
        "region",
        "claim_amount",
        "report_date",
        "ingestion_batch",
        "total_incurred",
    ]
    column = rng.choice(
        [*edge_case_columns, *common_columns * 2, "Region", "raw_row_id", "old_region"]
    )
    value = rng.choice(raw_rows).get(column) if column in EXTRACT_COLUMNS else "1"
    row_id = rng.choice([*[row["raw_row_id"]] * 6, 11, 11, 9_999])
    issue_types = [
        name for name in DEFECT_PLAN if row_id != 11 or name != "Duplicate Row"
    ]
    issue_type = rng.choice([*issue_types, "Stale Tenure"])
    return correction(
        correction_id, row_id, column, issue_type, _maybe_null(rng, value) or "<blank>"
    )


def _random_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in range(600):
        changed_at = datetime(2025, 3, 28, 23, 59, 59) + timedelta(
            hours=12 * rng.randrange(8)
        )
        delay = rng.choice([-0.5, 0, 59.9, 86_400, 86_400.9, 86_401, 3_000_000])
        labels = {
            name: rng.choice(
                [*list(vocab.members.values()) * 8, *EDGE_CASE_CELLS[-9:], None, ""]
            )
            for name, vocab in VOCABULARIES.items()
        }
        claim_row = _random_claim(rng, message_id)
        messages.append(
            {
                **claim_row,
                **{
                    name: _maybe_null(rng, claim_row[name])
                    for name in ("loss_date", "report_date")
                },
                **{
                    name: _skewed_choice(rng, text and f"\xa0{text.upper()} ", text)
                    for name, text in labels.items()
                },
                "message_id": message_id,
                "claim_id": _skewed_choice(rng, "F0", str(rng.randrange(300))),
                "changed_at": changed_at,
                "received_at": changed_at + timedelta(seconds=delay),
                "note": rng.choice(NOTES),
            }
        )
    with_duplicates = [*messages, *rng.choices(messages, k=80)]
    return rng.sample(with_duplicates, len(with_duplicates))
