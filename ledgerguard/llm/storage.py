"""Intermediate tables in the cluster's shared folder, and running totals over them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.session import run_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    A lost executor then costs a re-read, not a recomputation, and Spark knows
    the table's size when it chooses how to join it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_global_start(df: DataFrame, name: str, length: str) -> DataFrame:
    """Turn starts within a partition into starts within the whole table.

    ``df`` is a stored table with the columns ``part`` (the writing task) and
    ``start`` (what that task wrote before the row).  The first pass sums each
    partition, the second adds the totals of all partitions before it; only
    one row per partition takes part in the running total.  Adds ``total``,
    the length of everything.
    """
    ends = df.groupBy("part").agg(F.max(F.col("start") + F.col(length)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = store(
        ends.select(
            "part",
            F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"),
            F.sum("size").over(everything).alias("total"),
        ),
        f"{name}_bases",
    )
    return df.join(bases, "part").withColumn("start", F.col("start") + F.col("base")).drop("base")


#: Bits of a :func:`bit_filter`.
FILTER_BITS = 1 << 23


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """One bit for each value of ``hash % FILTER_BITS``, set where one of ``hashes`` (long) falls.

    Its size is fixed, whatever the number of hashes, so every task can be told.
    It only rules rows out; a join decides about the others.
    """
    slot = F.pmod(column, F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    found = hashes.groupBy(F.floor(slot / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)
