"""Idempotent per-batch writes and a commit log of published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def stored_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """One micro-batch's rows, written to its own folder and read back by ``spark``.

    A stream turns adaptive execution off for all that is derived from its
    micro-batches; what is derived from these rows has it again, so that joins
    and shuffles fit their real sizes.
    """
    write_batch(df, root, batch_id)
    return spark.read.schema(df.schema).parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every batch written under ``root`` (empty when none was)."""
    try:
        return spark.read.schema(schema).parquet(root).drop("batch_id")
    except Exception as err:  # a stream with no batch yet has no folder
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def publish(spark: SparkSession, log: str, batch_id: int, **facts: int | None) -> None:
    """Record that batch ``batch_id`` finished writing all of its tables,
    with integer facts about it (NULL allowed)."""
    schema = ", ".join(["batch_id long"] + [f"{k} long" for k in facts])
    spark.createDataFrame([(batch_id, *facts.values())], schema).write.mode("append").parquet(log)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


LOG = "_commits"


def read_log(spark: SparkSession, path: str, after: int | None = None, upto: int | None = None) -> list:
    """The rows of a log with one small row per batch, for batches after ``after`` up to ``upto``."""
    try:
        log = spark.read.parquet(path)
    except Exception as err:  # a stream that has not written yet has no log
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return []
        raise
    if after is not None:
        log = log.filter(F.col("batch_id") > after)
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    return log.collect()


def published_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest batch id published under ``root`` before ``batch_id``, or None.

    A batch replayed after a failure starts from the version published
    before it, so it computes the same output again."""
    try:
        log = spark.read.parquet(f"{root}/{LOG}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return log.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
