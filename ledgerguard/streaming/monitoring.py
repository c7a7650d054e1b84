"""Hourly monitoring counts over a stream of judged status requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerguard.operators.transitions import INVALID_TRANSITION, NOT_FOUND
from ledgerguard.streaming.sinks import LOG, publish, published_before
from ledgerguard.streaming.state import COMPACT_EVERY, StreamState

HOUR = ["window_start", "channel"]
COUNTS = ["requests", "accepted", "not_found", "invalid"]
SCHEMA = "window_start timestamp_ntz, channel string, requests long, accepted long, not_found long, invalid long"


def _counts(root: str, spark) -> StreamState:
    state = StreamState(spark, root, counts=HOUR)
    state.begin(counts=spark.createDataFrame([], SCHEMA))
    return state


def hourly_verdicts(requests: DataFrame, judge: Callable[[DataFrame], DataFrame], root: str, checkpoint: str,
                    time_col: str = "requested_at", trigger_once: bool = True,
                    compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Count arriving requests per hour and channel, split by verdict.

    ``judge`` adds ``accepted`` and ``reason`` to the rows of a micro-batch.  Counts
    never expire, so a late row still counts in its own hour.
    """
    spark = requests.sparkSession
    state = _counts(root, spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = published_before(spark, root, batch_id)
        batch = batch.persist()
        counts = judge(batch).groupBy(F.date_trunc("hour", time_col).cast("timestamp_ntz").alias(HOUR[0]), HOUR[1]).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
            F.count(F.when(F.col("reason") == NOT_FOUND, F.lit(1))).alias("not_found"),
            F.count(F.when(F.col("reason") == INVALID_TRANSITION, F.lit(1))).alias("invalid"),
        ).persist()
        # Old counts of the same hours are added; those of their other channels are written again as they are.
        both = state.read("counts", prev, counts).unionByName(counts)
        state.write("counts", both.groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in COUNTS]), batch_id)
        state.compact(prev, batch_id, compact_every)
        counts.unpersist()
        batch.unpersist()
        publish(spark, f"{root}/{LOG}", batch_id)

    writer = requests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def latest_counts(spark, root: str) -> DataFrame:
    """The newest counts of every hour and channel."""
    return _counts(root, spark).read("counts", published_before(spark, root, 1 << 62))
