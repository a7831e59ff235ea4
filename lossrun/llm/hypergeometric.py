"""Sample random contingency tables with fixed margins using native Spark expressions.

A table gives the number of items that a uniform permutation moves from each part to each target.
Sampling is hierarchical, starting with a few coarse groups of parts and targets. Conditional on
those counts, each cell is an independent subproblem of the same form, so cells are refined in
parallel and empty cells are skipped.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lossrun.sources.scratch import materialize

# Each group splits into 2**LEVEL_BITS subgroups at the next level.
LEVEL_BITS = 5

# Acceptance probability exceeds 1/5, so all attempts fail in fewer than 1 in 10^15 draws.
_MAX_ATTEMPTS = 160

# The width of the ratio-of-uniforms hat function is slope * standard deviation + base.
_HAT_SLOPE = 2 * math.sqrt(2 / math.e)
_HAT_BASE = 3 - 2 * math.sqrt(3 / math.e)

# Error of Stirling's approximation to lgamma(z), precomputed for small z where the series is inaccurate.
_STIRLING_ERRORS = [
    math.lgamma(z) - (z - 0.5) * math.log(z) + z - math.log(2 * math.pi) / 2
    for z in range(1, 33)
]


def random_contingency_table(
    parts: DataFrame, targets: DataFrame, shape: tuple[int, int], seed: int
) -> DataFrame:
    """Sample a table and return its nonzero cells (part, target, count), materialized.

    ``parts`` (part, count) and ``targets`` (target, count) are margins with equal totals, indexed
    from 0 and bounded by ``shape``. Both are scanned once per level. Randomness comes from keyed
    hashes, so the result is deterministic given the margins and the seed.
    """
    row_levels, col_levels = (
        max(math.ceil((size - 1).bit_length() / LEVEL_BITS), 1) for size in shape
    )

    def coarsen_margin(
        counts: DataFrame, axis: str, other_axis: str, levels_up: int
    ) -> DataFrame:
        group = shiftright(col(axis).cast("long"), levels_up * LEVEL_BITS).alias(axis)
        root_group = lit(0).cast("long").alias(other_axis)
        return counts.groupBy(group).agg(root_group, F.sum("count").alias("count"))

    prev_cells = [
        coarsen_margin(targets, "target", "part", up)
        for up in reversed(range(col_levels))
    ]
    for row_level in range(row_levels):
        cells = coarsen_margin(parts, "part", "target", row_levels - 1 - row_level)
        for col_level in range(col_levels):
            salt = xxhash64(lit(seed).cast("long"), lit(row_level), lit(col_level))
            prev_cells[col_level] = cells = materialize(
                _refine_cells(cells, prev_cells[col_level], salt)
            )
    return cells


def sample_hypergeometric(
    good: Column, bad: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of good items in ``draws`` draws without replacement, seeded by ``key``.

    Uses the ratio-of-uniforms method (Stadlober, 1989), whose cost is independent of the counts.
    """

    def sample(params: Column) -> Column:
        good, bad, draws = (
            params[name].cast("double") for name in ("good", "bad", "draws")
        )
        total = good + bad
        mean = draws * good / total
        variance = mean * bad * (total - draws) / (total * (total - 1))
        width = _HAT_SLOPE * sqrt(variance + 0.5) + _HAT_BASE
        mode = floor((draws + 1) * (good + 1) / (total + 2))

        def try_sample(attempt: Column) -> Column:
            u, v = (_bits_to_uniform(xxhash64(key, attempt, lit(n))) for n in range(2))

            def accept_or_null(candidate: Column) -> Column:
                step = candidate - mode
                falling = array(mode + 1, bad - draws + mode + 1)
                rising = array(good - mode + 1, draws - mode + 1)
                log_ratio = -_sum_log_gamma_differences(
                    falling, step
                ) - _sum_log_gamma_differences(rising, -step)
                in_support = candidate.between(params["least"], params["most"])
                return when(in_support, when(2 * log(u) <= log_ratio, candidate))

            return _let(floor(mean + 0.5 + width * (v - 0.5) / u), accept_or_null)

        attempts = sequence(lit(1), lit(_MAX_ATTEMPTS))
        null_long = lit(None).cast("long")
        accepted = aggregate(
            attempts, null_long, lambda acc, n: coalesce(acc, try_sample(n))
        )
        return when(params["least"] == params["most"], params["most"]).otherwise(
            coalesce(accepted, mode)
        )

    lower = greatest(draws - bad, lit(0))
    upper = least(good, draws)
    return _let(
        _named_struct(good=good, bad=bad, draws=draws, least=lower, most=upper), sample
    )


def _refine_cells(
    finer_parts: DataFrame, finer_targets: DataFrame, salt: Column
) -> DataFrame:
    """Sample cells refined along both axes, given the cells refined along each axis alone."""

    def key_by_parent(cells: DataFrame, axis: str, other_axis: str) -> DataFrame:
        child = struct(col(axis).alias("number"), "count").alias(f"{axis}s")
        return cells.select(shiftright(axis, LEVEL_BITS).alias(axis), other_axis, child)

    children = key_by_parent(finer_parts, "part", "target").unionByName(
        key_by_parent(finer_targets, "target", "part"), allowMissingColumns=True
    )
    # Blocks are small but expensive to sample, so stop AQE from coalescing their partitions.
    num_partitions = int(children.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    margins = [
        array_sort(collect_list(name)).alias(name) for name in ("parts", "targets")
    ]
    blocks = (
        children.repartition(num_partitions, "part", "target")
        .groupBy("part", "target")
        .agg(*margins)
    )
    sampled = _block(
        col("parts.count"), col("targets.count"), xxhash64(salt, "part", "target")
    )
    by_part = blocks.select(
        "targets", inline(arrays_zip("parts", sampled.alias("sent")))
    )
    cells = by_part.select("parts.number", inline(arrays_zip("targets", "sent")))
    nonzero_cells = cells.where("sent > 0").select("number", "targets.number", "sent")
    return nonzero_cells.toDF("part", "target", "count")


def _block(row_totals: Column, capacities: Column, key: Column) -> Column:
    """Sample a small table as an array of rows, each drawn from the remaining column capacities."""

    def add_row(state: Column, row_total: Column) -> Column:
        def update_state(row: Column) -> Column:
            remaining = zip_with(
                state["rooms"], row, lambda capacity, count: capacity - count
            )
            return _named_struct(rooms=remaining, rows=array_append(state["rows"], row))

        return _let(
            _sample_row(
                row_total, state["rooms"], xxhash64(key, F.size(state["rows"]))
            ),
            update_state,
        )

    initial = struct(capacities, array()).cast(
        "struct<rooms: array<long>, rows: array<array<long>>>"
    )
    return aggregate(row_totals, initial, add_row)["rows"]


def _sample_row(row_total: Column, capacities: Column, key: Column) -> Column:
    def add_cell(state: Column, capacity: Column) -> Column:
        def update_state(count: Column) -> Column:
            cells = array_append(state["cells"], count)
            return _named_struct(
                unsent=state["unsent"] - count, beyond=remaining_capacity, cells=cells
            )

        remaining_capacity = state["beyond"] - capacity
        cell_key = xxhash64(key, F.size(state["cells"]))
        return _let(
            sample_hypergeometric(
                capacity, remaining_capacity, state["unsent"], cell_key
            ),
            update_state,
        )

    total_capacity = aggregate(capacities, lit(0).cast("long"), lambda acc, x: acc + x)
    schema = "struct<unsent: long, beyond: long, cells: array<long>>"
    return aggregate(
        capacities, struct(row_total, total_capacity, array()).cast(schema), add_cell
    )["cells"]


def _sum_log_gamma_differences(starts: Column, step: Column) -> Column:
    """Sum lgamma(z + step) - lgamma(z) over ``starts``, without losing precision for very large z."""

    def stirling_error(z: Column) -> Column:
        lookup = from_json(lit(str(_STIRLING_ERRORS)), "array<double>")
        series = (1 - 1 / (30 * z * z)) / (12 * z)
        return when(z > len(_STIRLING_ERRORS), series).otherwise(
            get(lookup, z.cast("int") - 1)
        )

    def add_difference(acc: Column, z: Column) -> Column:
        leading_term = (z - 0.5) * log1p(step / z) + step * (log(z + step) - 1)
        return acc + leading_term + stirling_error(z + step) - stirling_error(z)

    return aggregate(starts, lit(0.0), add_difference)


def _bits_to_uniform(bits: Column) -> Column:
    """Map random bits to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(bits, 12) + 0.5) / 2.0**52


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
