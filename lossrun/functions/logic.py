"""Null-aware boolean, conditional and lookup expressions."""

import json
import operator
import zlib
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    crc32,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

_ENTRIES_PER_BUCKET = 8


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column) -> Column:
    """True where ``condition`` is false or null."""
    return ~is_true(condition)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, else 0."""
    return is_true(condition).cast("int")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true, else ``default``."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with semicolons; an empty string if none are true."""
    return concat_ws(
        ";", *[when(condition, name) for name, condition in conditions.items()]
    )


def map_lookup(key: Column, mapping: Mapping[Any, Any], value_type: str) -> Column:
    """Look up ``key`` in a small constant mapping; null if absent. Keys are compared as strings."""
    map_literal = from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return try_element_at(map_literal, key.cast("string"))


def hashed_map_lookup(
    key: Column, mapping: Mapping[Any, Any], value_type: str
) -> Column:
    """Like ``map_lookup`` for any size of mapping: hash buckets avoid Spark's linear map scan."""
    buckets: list[dict] = [{} for _ in range(len(mapping) // _ENTRIES_PER_BUCKET + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(str(entry_key).encode()) % len(buckets)][entry_key] = value
    hash_table = from_json(lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")
    key_str = key.cast("string")
    return try_element_at(
        get(hash_table, (crc32(key_str) % len(buckets)).cast("int")), key_str
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per record. Records must share keys; values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def isolate_codegen(expr: Column) -> Column:
    """Compile a nullable expression into its own generated method without changing its value.

    Use this when a stage has dozens of long expressions. Whole-stage codegen fuses them into one
    method, which the JVM won't JIT-compile above 8,000 bytes. Repeating the expression triggers
    subexpression elimination, which evaluates it once in a small, separate method.
    """
    return coalesce(expr, expr)
