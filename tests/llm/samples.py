"""Sample documents and helpers for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lossrun.sources.tables import constant_table
from lossrun.specifications import load_specification
from tests.comparison import assert_same_rows

SYLLABLES = {
    "aa": "ka lo mi nu pe ta ri so ve du".split(),
    "bb": "sch tz öl berg ung pf keit ä ver ich".split(),
    "cc": "да ни ко ст ра ло ми же ту бы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !!",
    "a\x00b \x1c c d e \u0085f",
    "naïve İstanbul ΣΊΣΥΦΟΣ 漢字かな 👩‍👩‍👧 é \U0010ffff",
    "  two  spaces \n\n and a ▁ mark, <s> and <|endoftext|> too ",
    "x" * 3000,
    "ab " * 700,
]

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "result",
    "found",
    "id",
    "tag",
    "row",
    "rank",
    "partition",
    "place",
    "document",
    "node",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, with a line break after every fourth sentence."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            word + (" " if position % 10 else ". " if position % 40 else ".\n")
        )
    return "".join(parts).rstrip()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema, with the given number of partitions."""
    return constant_table(spark, rows, StructType.fromDDL(schema_ddl)).repartition(
        partitions
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string", partitions)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each holding its own name as a literal."""
    return df.withColumns(
        {name: lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def preserves_colliding_columns(rows: list) -> bool:
    """Return whether the ``COLLIDING_COLUMNS`` from ``with_colliding_columns`` are unchanged."""
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def assert_matches_sql(result: DataFrame, spec_name: str, folder: str) -> None:
    """Assert that ``result`` matches a DuckDB SQL specification on the columns it returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        relation = connection.sql(load_specification(spec_name))
        columns = relation.columns
        expected = relation.fetchall()
    assert_same_rows(result.select(columns).collect(), expected)
