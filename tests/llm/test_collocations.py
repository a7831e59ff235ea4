"""Test phrase counts and collocations against a brute-force reference. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import pytest

from lossrun.llm import phrase_counts, queries
from lossrun.llm.collocations import find_collocations, rank_collocations
from lossrun.llm.phrase_counts import count_phrases
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    table,
    with_colliding_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COUNTS_SCHEMA = "lang string, phrase string, count long"


def make_corpus(spark, rows, partitions=3):
    return table(spark, rows, "text string, lang string", partitions)


def reference_counts(rows, min_count, max_words):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(counts, top_k):
    by_language = {}
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        containing_counts = [
            freq
            for (other_lang, other), freq in counts.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if (
            len(words) > 1
            and sum(100 * freq >= 50 * count for freq in containing_counts) == 1
        ):
            splits = [
                (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
            )
            row = (
                phrase,
                count,
                left,
                right,
                counts[lang, ""],
                10**6 * count * count // (left * right),
            )
            by_language.setdefault(lang, []).append(row)
    for lang, rows in by_language.items():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top_k], 1))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    words = [
        "the",
        "The",
        "New York",
        "new york city",
        "É",
        "é",
        "a\x00",
        "\x1c",
        "￿",
        "😀",
        "%2B",
    ]
    words += [f"w{i}" for i in range(60)]
    separators = [" "] * 9 + ["\t", "  ", ", ", ".", "\r\n", " ; ", "\x0b", "\xa0"]

    def random_text():
        sampled_words = rng.choices(
            words, [1 / rank for rank in range(2, len(words) + 2)], k=40
        )
        return "".join(word + rng.choice(separators) for word in sampled_words)

    langs = ["en", "en", "en", None, "und", "", "a b\n+é"]
    rows = [(random_text(), rng.choice(langs)) for _ in range(200)]
    return [
        *rows,
        *rows[:5],
        *((text, "en") for text in EDGE_CASE_TEXTS * 3),
        ("go on " * 10**5, "long"),
    ]


@pytest.mark.parametrize(
    ("shards", "max_words", "schedule_bytes"),
    [(3, 3, 1 << 20), (1, 4, 7), (2, 2, 1), (2, 1, 64)],
)
def test_counts_are_exact_for_any_shard_count_and_schedule_size(
    spark, odd_rows, shards, max_words, schedule_bytes
):
    counts = count_phrases(
        make_corpus(spark, odd_rows), 3, max_words, shards, schedule_bytes
    ).collect()
    assert sorted((row[:2], row[2]) for row in counts) == sorted(
        reference_counts(odd_rows, 3, max_words).items()
    )


def test_phrase_lengths_interleave_and_each_phrase_is_counted_for_one_cycle(
    spark, monkeypatch
):
    stops_by_phrase = {}

    def scan_spy(shard, cycle, *args, scan=phrase_counts._scan):
        blocks = scan(shard, cycle, *args)
        for block in blocks.collect():
            for line in block.lines.decode().splitlines():
                stops_by_phrase.setdefault(line.removesuffix("en").strip(), []).append(
                    cycle.stop
                )
        return blocks

    monkeypatch.setattr(phrase_counts, "_scan", scan_spy)
    monkeypatch.setattr(phrase_counts, "estimated_bytes", lambda _: 1 << 20)
    rows = [(f"a b c. a b c. x y. a rare{i}", "en") for i in range(3)]
    count_phrases(make_corpus(spark, rows, 1), min_count=2, shards=3)
    assert (
        stops_by_phrase["a"] == stops_by_phrase["x"] == [0, 1, 2]
        and "a rare1" not in stops_by_phrase
    )
    assert (
        stops_by_phrase["a b"],
        stops_by_phrase["x y"],
        stops_by_phrase["a b c"],
    ) == ([1, 2, 3], [2, 3, 4], [2, 3, 4])


def test_collocations_match_reference_ranking(spark, odd_rows):
    docs = with_colliding_columns(
        make_corpus(spark, odd_rows), "phrase", "shard", "tag", "count"
    )
    actual = find_collocations(docs, min_count=3, top=25, shards=2).collect()
    assert sorted(actual) == sorted(
        reference_collocations(reference_counts(odd_rows, 3, 3), 25)
    )


def test_scores_do_not_overflow_and_subsumption_threshold_is_inclusive(spark):
    base_count = 3 * 10**13 + 1
    counts = {
        "": 20 * base_count,
        "x": 4 * base_count,
        "y": 5 * base_count,
        "z": 4 * base_count,
        "x y z": base_count,
    }
    counts |= {"x y": 2 * base_count, "y z": 2 * base_count + 1}
    counts_df = table(spark, [("en", *item) for item in counts.items()], COUNTS_SCHEMA)
    expected = reference_collocations(
        {("en", phrase): count for phrase, count in counts.items()}, 9
    )
    rows = sorted(rank_collocations(counts_df).collect())
    assert rows == list(expected) and [row.phrase for row in rows] == ["y z", "x y z"]


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), (" . ", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert find_collocations(make_corpus(spark, rows), shards=1).collect() == []


def test_job_matches_reference_sql(spark, training_folder):
    result = queries.phrase_collocations(spark, training_folder)
    assert_matches_sql(result, "phrase_scores", training_folder)
