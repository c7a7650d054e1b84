"""Stateless guards on arriving rows, with accepted rows passed on and
rejected rows quarantined (each exactly once, across restarts)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerguard.streaming.sinks import write_batch


def stream_guard(
    stream: DataFrame,
    guard: Callable[[DataFrame], DataFrame],
    accepted_path: str,
    rejected_path: str,
    checkpoint: str,
    accepted_cols: list[str] | None = None,
    dedup_key: str | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Judge every arriving row with ``guard`` (a function adding
    ``accepted`` and ``reason``), append accepted rows to ``accepted_path``
    and rejected ones with their reason to ``rejected_path``.

    With ``dedup_key``, a row whose key was already seen in this or an
    earlier micro-batch is dropped; the seen keys live in the checkpoint and
    never expire.
    """
    if dedup_key:
        stream = stream.dropDuplicates([dedup_key])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a guard may look at it more than once
        judged = guard(batch).persist()
        ok = judged.filter(F.col("accepted"))
        write_batch(ok.select(*accepted_cols) if accepted_cols else ok, accepted_path, batch_id)
        write_batch(judged.filter(~F.col("accepted")), rejected_path, batch_id)
        judged.unpersist()
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def dedup_stream(stream: DataFrame, key: str, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Pass each distinct ``key`` on once, to a Parquet table; seen keys are
    kept in the checkpoint without expiry, so very late repeats are dropped."""
    writer = (
        stream.dropDuplicates([key])
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
