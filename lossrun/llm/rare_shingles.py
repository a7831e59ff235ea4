"""Prefix filtering to split large groups of similar texts, such as pages sharing a template.

Sketches can't distinguish such texts, but their rarest shingles can (Xiao et al., 2008). Each set
is sorted by shingle frequency, rarest first. Two sets have no overlap before their first shared
shingle, so the remaining suffix lengths bound their overlap, and therefore the size of any set that
could meet the similarity threshold. Template shingles sort last, where this bound prunes the most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from lossrun.llm.batches import store


def possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate edges (node, root) connecting all sets at least ``percent`` similar.

    ``sets`` has columns (node, shingles). The edges may include false positives. For each of its
    rare shingles, a set is linked only to the smallest set containing that shingle, so the work is
    linear in the number of shingles.
    """
    prefixes = _get_prefix_shingles(sets, percent)
    hubs = prefixes.groupBy("shingle").agg(
        F.min(struct("size", "node")).alias("hub"), F.max("room").alias("most_room")
    )
    # Materialize before joining so that adaptive query execution can split skewed shingles.
    joined = prefixes.join(store(hubs.where("hub.size <= most_room")), "shingle")
    candidates = joined.where(
        "hub.size <= room AND size <= most_room AND hub.node != node"
    )
    endpoints = ("node", "hub.node")
    return candidates.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).distinct()


def _get_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the shingles that could be a set's first match with a similar set of size <= ``room``."""
    set_columns = {
        "number": monotonically_increasing_id(),
        "size": F.size("shingles").cast("long"),
    }
    indexed_sets = store(sets.withColumns(set_columns))
    exploded = indexed_sets.select(
        "node", *set_columns, explode("shingles").alias("shingle")
    )
    shared_shingles = store(
        exploded.groupBy("shingle").agg(count("*").alias("uses")).where("uses > 1")
    )

    frequency_window = W.partitionBy("number").orderBy(desc("uses"), "shingle")
    ranked = exploded.join(shared_shingles, "shingle").withColumn(
        "rest", row_number().over(frequency_window)
    )
    suffix_length = col("rest").cast("long")
    size = col("size")
    max_match_size = (floor(suffix_length * (100 + percent) / percent) - size).alias(
        "room"
    )
    return store(
        ranked.where(100 * suffix_length >= percent * size).select(
            "shingle", "node", size, max_match_size
        )
    )
