"""Pairwise set intersection sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    pmod,
    sort_array,
    xxhash64,
)

from chartlake.operators.keyed import join_on

BLOCK_SIZE = 256


def count_common_members(
    memberships: DataFrame,
    member_keys: Sequence[str],
    set_column: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return exact (``set_a``, ``set_b``, ``common``) for overlapping sets, with ``set_a < set_b``.

    ``memberships`` has one row per member and set. Members that belong to the same sets are
    aggregated first, so each combination of sets is exploded once rather than once per member.
    When a member belongs to many sets, they are hashed into blocks and each pair of blocks is
    processed as a separate tile, so no single member can inflate an array or skew a task.
    """
    set_counts = memberships.groupBy(*member_keys).count().filter(col("count") > 1)
    block_id = pmod(xxhash64(set_column), ceil(col("count") / block_size))
    blocks = (
        join_on(memberships, set_counts, member_keys)
        .groupBy(*member_keys, block_id.alias("block"))
        .agg(sort_array(collect_list(set_column)).alias("sets"))
    )
    right_blocks = blocks.withColumnsRenamed(
        {"block": "later_block", "sets": "later_sets"}
    )
    num_partitions = memberships.sparkSession.sparkContext.defaultParallelism
    tiles = (
        join_on(blocks, right_blocks, member_keys)
        .filter(col("block") <= col("later_block"))
        .groupBy("sets", "later_sets")
        .count()
        .repartition(num_partitions)
    )
    left_set, right_set = col("one"), col("other")
    set_pairs = (
        tiles.withColumn("two_blocks", col("sets") != col("later_sets"))
        .withColumn("one", explode("sets"))
        .withColumn("other", explode("later_sets"))
        .filter(col("two_blocks") | (left_set < right_set))
    )
    pair_key = [
        least(left_set, right_set).alias("set_a"),
        greatest(left_set, right_set).alias("set_b"),
    ]
    return set_pairs.groupBy(*pair_key).agg(F.sum("count").alias("common"))
