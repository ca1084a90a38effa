"""Join strategies for data with heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Class tables have a few dozen rows. One above this size is no longer treated as small.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

# Salted join settings: hot key limit, target rows per shard, and shard limit per key.
MAX_HOT_KEYS = 10_000
ROWS_PER_SHARD = 10_000
MAX_SHARDS = 16_384

# A Bloom filter broadcasts at most this many 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**19


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's estimate of a table's size without triggering a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise let Spark choose the join."""
    return F.broadcast(table) if estimated_bytes(table) <= max_bytes else table


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys`` and non-matches.

    Each key sets one bit of a Bloom filter. There are no false negatives, but hash collisions cause
    false positives, so the first DataFrame still has to be joined.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    word_index = F.shiftright(key_hash, 6).bitwiseAND(BLOOM_FILTER_WORDS - 1)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with few rows per key.

    Broadcasts the table if it is within the session's broadcast threshold, and otherwise falls
    back to `salted_join`.

    Args:
        df: The large, possibly skewed side.
        table: The lookup side.
        on: The join key columns, which have the same names on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if estimated_bytes(table) <= _broadcast_threshold(table):
        return df.join(F.broadcast(table), list(on), how)
    return salted_join(df, table, on, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join like `lookup_join`, using a shuffle that salts hot keys to spread them across tasks.

    Only the `MAX_HOT_KEYS` most frequent keys are salted, which bounds the broadcast key list.
    Every other key holds less than ``1 / MAX_HOT_KEYS`` of the rows and is joined as usual, so the
    result matches a plain join. Finding the hot keys takes an extra pass over the key columns.
    """
    # Structs with null fields compare as equal, so skewed null keys are salted too.
    join_key = F.struct(*on)
    hot_keys = F.broadcast(
        df.groupBy(*on)
        .count()
        .filter(F.col("count") > rows_per_shard)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            join_key.alias("_hot_key"),
            F.least(F.ceil(F.col("count") / rows_per_shard), F.lit(MAX_SHARDS)).alias(
                "_shards"
            ),
        )
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    # Unlike a random salt, this one is deterministic across task retries. Including the partition
    # ID spreads large numbers of identical rows across shards.
    salt = F.xxhash64(*df.columns, F.spark_partition_id())
    salted_df = df.join(hot_keys, join_key == F.col("_hot_key"), "left").select(
        *df.columns, F.pmod(salt, num_shards).alias("_shard")
    )
    replicated_df = table.join(hot_keys, join_key == F.col("_hot_key"), "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_shard")
    )
    return salted_df.join(replicated_df, [*on, "_shard"], how).drop("_shard")
