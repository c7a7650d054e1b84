"""Assign documents to shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
SHARDS = 64


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """Which shard owns each slot of a table with a prime number of slots.

    Every shard has its own order of preference over all slots, an arithmetic
    progression drawn from its name.  The shards take turns, each claiming the
    first slot on its list that is still free.  So each gets an equal part to
    within one slot, and adding or removing a shard leaves nearly all slots of
    the others as they were.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and there must be at least one")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime of at least the number of shards")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def assign_shards(df: DataFrame, key: list[Column], shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name from ``shards``) to every row by the hash of ``key``.

    The lookup table has ``slots`` rows whatever the size of ``df``, so it is
    always broadcast and each row is placed in constant time, without a
    shuffle.  Rows with equal keys, NULL included, go to the same shard; give a
    key that tells rows apart (such as an id) to keep a hot group spread out.
    Columns of ``df`` that are named ``slot`` or ``shard`` are replaced.
    """
    names = F.array(*(F.lit(s) for s in shards))
    owners = ",".join(map(str, fill_table(shards, slots)))
    table = df.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")
    ).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")
    return df.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(df: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write rows that have a ``shard`` to one folder per shard below the new folder ``path``.

    A slot always goes to the same one of a shard's files.
    """
    spread = F.pmod(F.col("slot"), F.lit(files_per_shard))
    df.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """To which of 64 training shards does each document go?"""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"))
    names = [f"shard-{i:05d}" for i in range(SHARDS)]
    return assign_shards(docs, [F.col("doc_id")], names).select("doc_id", "slot", "shard")
