"""Detect sensitive text that must not be published. The matched text is never returned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lower, when

from lossrun.config import DENIED_TERMS
from lossrun.functions.logic import any_of

# Patterns for email addresses, Windows user directories and three access token formats.
# The email pattern is tried once per run of local-part characters, not at every word boundary
# within the run, to avoid quadratic matching time on long runs that contain no address.
_EMAIL_LOCAL_CHAR = r"[A-Z0-9._%+-]"
EMAIL_PATTERN = rf"(?i)(?<!{_EMAIL_LOCAL_CHAR})(?>{_EMAIL_LOCAL_CHAR}*?\b{_EMAIL_LOCAL_CHAR}++)@[A-Z0-9.-]+\.[A-Z]{{2,}}\b"
USER_PATH_PATTERN = r"(?i)[A-Z]:\\Users\\[^\\\s]"
CREDENTIAL_PATTERN = r"(?:ghp_|sk-)[A-Za-z0-9]{20}|github_pat_[A-Za-z0-9_]{20}"


def scan_text(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    denied_terms: Sequence[str] = DENIED_TERMS,
) -> DataFrame:
    """Scan the text columns and return one row per distinct ``keys`` and ``finding`` type."""
    text_cols = [col(name) for name in columns]
    detectors = {
        "deny_term": lambda text: any_of(
            lower(text).contains(term.lower()) for term in denied_terms
        ),
        "email": lambda text: text.contains("@") & text.rlike(EMAIL_PATTERN),
        "user_path": lambda text: text.contains(":\\") & text.rlike(USER_PATH_PATTERN),
        "credential": lambda text: text.rlike(CREDENTIAL_PATTERN),
    }
    findings = array(
        *[
            when(any_of(map(detect, text_cols)), name)
            for name, detect in detectors.items()
        ]
    )
    return (
        df.where(any_of(text.isNotNull() for text in text_cols))
        .select(*keys, explode(findings).alias("finding"))
        .dropna(subset=["finding"])
        .distinct()
    )
