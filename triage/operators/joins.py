"""Equi-joins that stay balanced when one key holds a large share of the rows.

Message exports carry placeholder ids (a bulk import under one id), so a plain
shuffle join would send all of those rows to one task. The join below counts
rows per key on the large side (one partially aggregated pass over the key
column only), splits off the hot keys, and joins them separately:

* cold keys: an ordinary shuffle join, left to the optimizer;
* hot keys: the other side's rows for them are broadcast when their count is
  within a checked bound, otherwise both sides are salted so that a hot key is
  spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01          # a key holding at least this share of rows is hot
BROADCAST_ROWS = 100_000  # largest number of rows broadcast for hot keys
SALT_BUCKETS = 64         # tasks a hot key is spread over when salting


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the non-null rows (at most 1/share keys)."""
    keys = big.select(key).where(F.col(key).isNotNull())
    total = keys.count()
    if total == 0:
        return []
    threshold = max(1, int(total * share))
    hot = (keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= F.lit(threshold)).select(key))
    return [r[0] for r in hot.limit(int(1 / share) + 1).collect()]


def skew_aware_join(big: DataFrame, other: DataFrame, key: str,
                    share: float = HOT_SHARE, broadcast_rows: int = BROADCAST_ROWS,
                    salt_buckets: int = SALT_BUCKETS, distinct: bool = False) -> DataFrame:
    """Inner join on ``key`` (nulls never match) with hot keys handled apart.

    The result equals ``big.join(other, key, 'inner')`` row for row, or its distinct
    rows. These are found within each part, where rows already lie together by key, so
    that cold rows aren't shuffled again.
    """
    hot = hot_keys(big, key, share)
    if not hot:
        joined = big.join(other, key, "inner")
        return joined.dropDuplicates() if distinct else joined
    is_hot = F.col(key).isin(hot)
    cold = big.where(~is_hot).join(other.where(~is_hot), key, "inner")
    big_hot = big.where(is_hot)
    other_hot = other.where(is_hot)
    n_other_hot = other_hot.count()
    if n_other_hot <= broadcast_rows:
        hot_part = big_hot.join(F.broadcast(other_hot), key, "inner")
    else:
        salted_big = big_hot.withColumn(
            "_salt", F.pmod(F.xxhash64(*big_hot.columns), F.lit(salt_buckets)))
        salted_other = other_hot.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).cast("long"))
        hot_part = salted_big.join(salted_other, [key, "_salt"], "inner").drop("_salt")
    if distinct:
        cold, hot_part = cold.dropDuplicates(), hot_part.dropDuplicates()
    return cold.unionByName(hot_part)
