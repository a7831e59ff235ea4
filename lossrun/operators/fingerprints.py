"""Table content fingerprints that are independent of row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, lit, sha2, xxhash64


def row_hash(df: DataFrame) -> Column:
    """Return a non-cryptographic hash of all columns, to detect accidental changes, not tampering.

    ``xxhash64`` skips nulls, so each value is followed by a null indicator.
    """
    return xxhash64(
        *[
            hash_input
            for name in sorted(df.columns)
            for hash_input in (name, isnull(name))
        ]
    )


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and ``fingerprint``, computed in a single scan.

    Row hashes are summed as exact decimals; with XOR, two identical rows would cancel out.
    """
    row_count = count("*")
    hash_sum = F.sum(row_hash(df).cast("decimal(28,0)"))
    digest = sha2(
        concat_ws("|", lit(",".join(sorted(df.columns))), row_count, hash_sum), 256
    )
    return df.agg(row_count.alias("row_count"), digest.alias("fingerprint"))


def have_same_content(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two tables have the same fingerprint."""
    left_fingerprint, right_fingerprint = (
        compute_fingerprint(left_df).union(compute_fingerprint(right_df)).collect()
    )
    return left_fingerprint == right_fingerprint
