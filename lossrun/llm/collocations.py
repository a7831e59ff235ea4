"""Collocation extraction: find frequent phrases whose parts rarely occur separately."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from lossrun.llm.phrase_counts import count_phrases
from lossrun.operators.ranking import first_n_per_group

SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    top: int = 2000,
    absorb_percent: int = 50,
    shards: int = 3,
) -> DataFrame:
    """Return the ``top`` collocations per language, as ranked by ``rank_collocations``.

    Null text is treated as empty and a null language as ``und``. Long texts are not truncated,
    duplicate rows are counted each time, and columns other than ``text`` and ``lang`` are ignored.
    Empty input produces an empty result.
    """
    return rank_collocations(
        count_phrases(docs, min_count, max_words, shards), top, absorb_percent
    )


def rank_collocations(
    counts: DataFrame, top: int = 2000, absorb_percent: int = 50
) -> DataFrame:
    """Rank the collocations in the materialized output of ``count_phrases``.

    Returns lang, rank, phrase, a, l, r, n and score. ``a`` is the phrase count, ``n`` is the total
    word count, and ``l`` and ``r`` are the counts of the parts left and right of a split point.
    The score is the minimum of a^2 / (l * r) over all split points, in integer millionths, with
    ties going to the first split point. A phrase is dropped if a single longer phrase accounts for
    at least ``absorb_percent`` percent of its occurrences. Equal scores are ranked by ``a``
    descending and then by phrase in byte order.
    """
    words = split("phrase", " ")
    num_words = size(words)

    def subphrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, start, length), " ")

    def alias_counts(phrase_col: str, count_col: str) -> DataFrame:
        return counts.withColumnsRenamed({"phrase": phrase_col, "count": count_col})

    candidates = alias_counts("phrase", "a").where(col("phrase").contains(" "))
    # Checking one-word extensions is enough, since no longer extension can be more frequent.
    subphrases = explode(
        array(subphrase(1, num_words - 1), subphrase(2, num_words - 1))
    ).alias("phrase")
    extensions = candidates.select("lang", subphrases, "a").groupBy("lang", "phrase")
    max_extension_counts = extensions.agg(F.max("a").alias("longer"))
    unabsorbed = candidates.join(
        max_extension_counts, ["lang", "phrase"], "left"
    ).where(isnull("longer") | (100 * col("longer") < absorb_percent * col("a")))

    k = col("k")
    splits = unabsorbed.withColumn("k", explode(sequence(lit(1), num_words - 1)))
    # Each join is followed by a shuffle, so AQE can split partitions skewed by a common word.
    split_counts = (
        splits.withColumns(
            {"head": subphrase(1, k), "tail": subphrase(k + 1, num_words - k)}
        )
        .join(alias_counts("head", "l"), ["lang", "head"])
        .join(alias_counts("tail", "r"), ["lang", "tail"])
    )
    min_split = F.min(
        struct(association_score("a", "l", "r").alias("score"), "k", "l", "r")
    )
    scored = (
        split_counts.groupBy("lang", "phrase", "a")
        .agg(min_split.alias("cut"))
        .select("*", "cut.*")
    )
    totals = alias_counts("nothing", "n").where(col("nothing") == "")
    return (
        _top_n_per_language(scored, top, pools=math.isqrt(counts.count() // top) + 1)
        .join(totals, "lang")
        .select("lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def association_score(joint_col: str, left_col: str, right_col: str) -> Column:
    """Score a split point, using decimals because products of large counts overflow 64 bits."""
    joint, left, right = (
        col(name).cast("decimal(19,0)") for name in (joint_col, left_col, right_col)
    )
    return call_function("div", SCORE_SCALE * joint * joint, left * right)


def _top_n_per_language(scored: DataFrame, top: int, pools: int) -> DataFrame:
    """Rank within salted buckets first, so that no task sorts all phrases of a large language."""
    order = [desc("score"), desc("a"), "phrase"]
    salted = scored.withColumn("pool", pmod(xxhash64("phrase"), lit(pools)))
    top_per_bucket = first_n_per_group(salted, ["lang", "pool"], order, top, "rank")
    return first_n_per_group(top_per_bucket, ["lang"], order, top, "rank")
