"""Score n-grams whose contexts are too rare to broadcast.

Each distinct n-gram is scored once by joining its suffixes with the stored weights, from the last
character up to the full length. An n-gram has at most one extension per character, so the join keys
are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    rint,
    struct,
    substring,
    transform,
    try_element_at,
)

from lossrun.llm.batches import store, unique_column_name
from lossrun.sources.sizing import broadcast_if_small

# Unigrams back off to a uniform distribution over all Unicode code points.
NUM_CODE_POINTS = 0x110000

# Bits are summed as fixed-point integers, so the total does not depend on row order.
_UNITS_PER_BIT = 1 << 24


def add_rare_ngram_bits(
    df: DataFrame,
    score_col: str,
    weights: DataFrame,
    languages: Sequence[str],
    order: int,
) -> DataFrame:
    """Add the cost of the n-grams in ``rare`` to ``bits``, both fields of the struct ``score_col``.

    ``weights`` has columns (lang, gram, context, direct, backoff). ``bits`` has one element per
    language, in the order of ``languages``.
    """
    row_id_col, rare_col, rare_bits_col = (
        unique_column_name(df, name) for name in ("number", "rare", "more")
    )
    column_updates = {
        row_id_col: monotonically_increasing_id(),
        rare_col: col(score_col)["rare"],
        score_col: col(score_col).dropFields("rare"),
    }
    indexed_df = store(df.withColumns(column_updates))
    ngram_counts = indexed_df.select(row_id_col, inline(rare_col))
    probabilities = _compute_ngram_probabilities(
        store(ngram_counts.select("gram").distinct()), weights, languages, order
    )
    cost_units = transform(
        "chances", lambda p: rint(-log2(p) * _UNITS_PER_BIT).cast("long")
    )
    costs = store(probabilities.select("gram", cost_units.alias("units")))

    def sum_bits(lang_index: int) -> Column:
        return F.sum(col("n") * col("units")[lang_index]) / _UNITS_PER_BIT

    def add_rare_bits(bits: Column, lang_index: Column) -> Column:
        return bits + coalesce(col(rare_bits_col)[lang_index], lit(0.0))

    totals = array(*map(sum_bits, range(len(languages)))).alias(rare_bits_col)
    bits_by_row = (
        ngram_counts.join(broadcast_if_small(costs), "gram")
        .groupBy(row_id_col)
        .agg(totals)
    )
    updated_score = col(score_col).withField(
        "bits", transform(col(score_col)["bits"], add_rare_bits)
    )
    return (
        indexed_df.join(bits_by_row, row_id_col, "left")
        .withColumn(score_col, updated_score)
        .drop(row_id_col, rare_col, rare_bits_col)
    )


def _compute_ngram_probabilities(
    ngrams: DataFrame, weights: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Compute ``chances``, the per-language probability of each ``gram``'s last character."""

    def collect_weights_by_language(key_col: str, weight_col: str) -> DataFrame:
        weight_map = map_from_entries(collect_set(struct("lang", weight_col)))
        return store(weights.groupBy(key_col).agg(weight_map.alias(weight_col)))

    def interpolate(language: Column, lang_index: Column) -> Column:
        lower_order_prob = coalesce(col("lower")[lang_index], lit(1 / NUM_CODE_POINTS))
        backoff = coalesce(try_element_at("backoff", language), lit(1.0))
        return lower_order_prob * backoff + coalesce(
            try_element_at("direct", language), lit(0.0)
        )

    direct_weights = collect_weights_by_language("gram", "direct")
    backoff_weights = collect_weights_by_language("context", "backoff")
    probabilities = None
    for length in range(1, order + 1):
        suffixes = ngrams.select(
            substring("gram", -length, length).alias("gram")
        ).distinct()
        if probabilities is None:
            suffixes = suffixes.withColumn("lower", lit(None).cast("array<double>"))
        else:
            lower_order_df = probabilities.toDF("shorter", "lower")
            suffixes = suffixes.join(
                lower_order_df, substring("gram", 2, order) == col("shorter")
            )
        probabilities = (
            suffixes.withColumn("context", substring("gram", 1, length - 1))
            .join(direct_weights.where(F.length("gram") == length), "gram", "left")
            .join(
                backoff_weights.where(F.length("context") == length - 1),
                "context",
                "left",
            )
            .select(
                "gram", transform(lit(list(languages)), interpolate).alias("chances")
            )
        )
    return probabilities
