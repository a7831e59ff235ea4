"""Estimate the separate effects of product, claim type, region and loss year on claim size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, year

from lossrun.config import ALL
from lossrun.operators.star import Star
from lossrun.schemas import DOUBLE, LONG, TEXT, schema_of
from lossrun.sources.tables import constant_table

FACTORS = ("product", "claim_type", "region", "loss_year")

MAX_ITERATIONS = 1_000_000
BALANCE_TOLERANCE = 1e-12

_RESULT_SCHEMA = schema_of(
    factor=TEXT, member_label=TEXT, claims=LONG, relativity=DOUBLE
)


def fit_relativities(star: Star) -> DataFrame:
    """Fit a base amount and one multiplier for each member of each factor.

    For every member, the fitted amounts sum to the actual claim amounts. Within each factor, the
    member with the most claims is the reference and has relativity 1.

    The fit needs only the count and sum for each combination of members. Spark computes those
    aggregates, so the number of rows collected depends on the dimensions and years rather than on
    the number of claims.
    """
    aggregated_rows = (
        star.claims_with(*FACTORS, how="inner")
        .where(col("claim_amount") > 0)
        .withColumn("loss_year", year("loss_date"))
        .groupBy(*FACTORS)
        .agg(F.count("*"), F.sum("claim_amount").cast("double"))
        .withColumn("loss_year", format_string("%04d", "loss_year"))
        .orderBy(*FACTORS)
        .collect()
    )
    if not aggregated_rows:
        return constant_table(star.spark, [("base", ALL, 0, None)], _RESULT_SCHEMA)

    *factor_columns, claim_counts, amounts = map(
        np.array, zip(*aggregated_rows, strict=True)
    )
    labels, member_indices = zip(
        *[np.unique(column, return_inverse=True) for column in factor_columns],
        strict=True,
    )
    multipliers = _fit_minimum_bias(member_indices, claim_counts, amounts)

    base, rows = 1.0, []
    for factor, names, indices, factor_multipliers in zip(
        FACTORS, labels, member_indices, multipliers, strict=True
    ):
        counts = np.bincount(indices, claim_counts)
        reference_multiplier = factor_multipliers[counts.argmax()]
        base *= reference_multiplier
        rows += [
            (factor, str(name), int(count), float(multiplier / reference_multiplier))
            for name, count, multiplier in zip(
                names, counts, factor_multipliers, strict=True
            )
        ]
    return constant_table(
        star.spark,
        [*rows, ("base", ALL, int(claim_counts.sum()), base)],
        _RESULT_SCHEMA,
    )


def _fit_minimum_bias(
    member_indices: tuple[np.ndarray, ...],
    claim_counts: np.ndarray,
    amounts: np.ndarray,
) -> list[np.ndarray]:
    """Run Bailey's minimum-bias iteration, rescaling one factor at a time until convergence."""
    actual = [np.bincount(indices, amounts) for indices in member_indices]
    multipliers = [np.ones_like(sums) for sums in actual]
    fitted = claim_counts.astype(float)
    for _ in range(MAX_ITERATIONS):
        max_imbalance = 0.0
        for indices, sums, factor_multipliers in zip(
            member_indices, actual, multipliers, strict=True
        ):
            adjustment = sums / np.bincount(indices, fitted)
            factor_multipliers *= adjustment
            fitted *= adjustment[indices]
            max_imbalance = max(max_imbalance, np.abs(adjustment - 1).max())
        if max_imbalance < BALANCE_TOLERANCE:
            return multipliers
    raise RuntimeError("The relativities don't settle; two factors nearly coincide")
