"""Skew-tolerant streaming deduplication: detect the keys first seen in each micro-batch.

``dropDuplicates`` would send all rows of a hot key to one task. Instead, the state holds a running
row count per key, and a key is new if the current batch accounts for its entire count. Both counts
are partially aggregated before their shuffles, and a batch reads state only for its own keys. There
is no watermark, so late rows are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit


def count_occurrences(stream: DataFrame) -> DataFrame:
    """Convert (key, value) rows into an update-mode stream for ``summarize_occurrences``.

    Each micro-batch holds the running count of every key it updates, plus its own input rows, each
    with a count of -1.
    """
    counts_df = stream.groupBy("key").agg(
        F.min("value").alias("value"), count("*").alias("rows")
    )
    return counts_df.unionByName(
        stream.select("key", "value", lit(-1).cast("long").alias("rows"))
    )


def summarize_occurrences(batch_df: DataFrame) -> DataFrame:
    """Return each ``key`` in the batch with its running minimum ``value`` and ``is_new`` flag."""
    is_new = F.sum("rows") == 0
    return batch_df.groupBy("key").agg(
        F.min("value").alias("value"), is_new.alias("is_new")
    )
