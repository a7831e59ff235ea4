"""Reference DuckDB SQL that specifies each job's expected output independently of Spark.

Each query is a ``.sql`` file next to its job and reads from views named after the tables. A
``${name}`` placeholder expands to the text of another query. Tests compare job output against
these queries.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_specification(name: str) -> bool:
    """Return whether a reference query called ``name`` exists."""
    return name in _files()


def load_specification(name: str) -> str:
    """Load the reference query ``name``, recursively expanding its placeholders."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_specification(match[1]), sql)
