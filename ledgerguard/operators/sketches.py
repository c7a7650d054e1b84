"""Estimates that avoid a full exact pass where a bounded error is enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def hash_draw(key: Column, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) per key: the same key and seed
    always give the same value, whatever the partitioning."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_UNIT)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows drawn independently with probability ``fraction``, decided by a
    hash of ``key`` so that reruns draw the same rows."""
    if fraction >= 1.0:
        return df
    return df.filter(hash_draw(F.col(key), seed) < F.lit(fraction))


def heavy_keys(rows: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Rows are first counted per hash bucket, which costs no more than one small
    row per bucket and task.  A bucket holds at least as many rows as each of
    its keys, so only the keys of the few buckets that reach the share are
    counted one by one, and none is missed.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(int(16 / min_share)))
    sizes = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.agg(F.sum("_n").alias("_total"))
    least = F.lit(min_share) * F.col("_total")
    full = sizes.join(F.broadcast(total)).where(F.col("_n") >= least).select("_bucket", "_total")
    return (
        rows.select(key, bucket.alias("_bucket"))
        .join(F.broadcast(full), "_bucket")
        .groupBy(key, "_total")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= least)
        .select(key, (F.col("_n") / F.col("_total")).alias("estimated_share"))
    )
