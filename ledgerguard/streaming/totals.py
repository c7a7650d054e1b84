"""Invoice lines and totals kept current from a line change stream.

The stream keeps two tables in hash buckets: the state of every line, and of
every invoice its total and the exact sum of its lines.  Each micro-batch reads
the lines and invoices that it names, judges its changes in seq order, and
writes the lines and invoices that changed:

1. A repeated seq, or one not above the last change applied to its line in an
   earlier batch, is skipped.
2. Each changed line leaves its old invoice's sum and joins its new one's.  A
   touched invoice's total becomes its sum, so earlier drift on it is repaired.
3. The batch id is published last.  A batch replayed after a failure starts
   from what was published before it, so it writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerguard.functions.exprs import MONEY_SUM
from ledgerguard.operators import changes as C
from ledgerguard.operators.audits import sum_by_key
from ledgerguard.operators.totals import money_cast
from ledgerguard.streaming.sinks import LOG, publish, published_before
from ledgerguard.streaming.state import COMPACT_EVERY, StreamState

LINE_ID, KEY = "invoice_line_id", "invoice_id"


def _state(spark: SparkSession, bills: DataFrame, lines: DataFrame, root: str, amount: Column) -> StreamState:
    """The stream's tables, stored from ``bills`` and ``lines`` when it first starts."""
    state = StreamState(spark, root, lines=[LINE_ID], invoices=[KEY])
    nothing = F.lit(0).cast(MONEY_SUM)
    state.begin(
        lines=lines.withColumn("present", F.lit(True)).withColumn("last_seq", F.lit(None).cast("long")),
        invoices=bills.select(KEY, "total", F.lit(False).alias("touched"))
        .join(sum_by_key(lines, KEY, amount, "line_sum"), KEY, "left")
        .withColumn("line_sum", F.coalesce("line_sum", nothing).cast(MONEY_SUM)),
    )
    return state


def stream_totals(
    changes: DataFrame,
    bills: DataFrame,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    amount: Column,
    trigger_once: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the billing lines and totals current from a change stream.

    Writes the changed rows of ``<root>/lines`` and ``<root>/invoices`` per batch
    and the commit log ``<root>/_commits``.  Every ``compact_every`` batches the
    changes are folded into a new stored version.
    """
    spark = changes.sparkSession
    line_cols = lines.columns
    state = _state(spark, bills, lines, root, amount)
    total_type = bills.schema["total"].dataType

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = published_before(spark, root, batch_id)
        feed = batch.withColumn("_id", F.coalesce(F.col(f"after.{LINE_ID}"), F.col(f"before.{LINE_ID}"))).persist()
        current = state.read("lines", prev, feed.select(F.col("_id").alias(LINE_ID))).persist()
        seen = current.select(F.col(LINE_ID).alias("_id"), F.col("last_seq").alias("_last"))
        fresh = feed.join(seen, "_id", "left").filter(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
        present = current.filter(F.col("present")).select(*line_cols)
        judged = C.judge_feed(present, fresh.drop("_id", "_last"), LINE_ID).persist()
        last = (
            judged.filter(F.col("applied"))
            .groupBy("_id")
            .agg(
                F.max_by(F.struct(F.col("op").alias("_op"), F.col("after").alias("_after")), F.col("seq")).alias("_l"),
                F.max("seq").alias("last_seq"),
            )
        )
        written = state.write("lines", last.select(
            F.col("_id").alias(LINE_ID),
            *[F.col(f"_l._after.{c}").alias(c) for c in line_cols if c != LINE_ID],
            (F.col("_l._op") != C.DELETE).alias("present"),
            "last_seq",
        ), batch_id)

        left = current.join(written.select(LINE_ID), LINE_ID, "left_semi").filter(F.col("present"))
        moves = left.select(KEY, (-amount).alias("_d")).unionByName(
            written.filter(F.col("present")).select(KEY, amount.alias("_d"))
        )
        moved = moves.groupBy(KEY).agg(F.sum("_d").alias("_moved"))
        named = C.touched_keys(judged, KEY).select(KEY, F.lit(True).alias("_named"))
        # A late change may take a line from an invoice that it doesn't name: that one's sum moves, its total stays.
        changed = moved.join(named, KEY, "full").persist()
        line_sum = (F.col("line_sum") + F.coalesce("_moved", F.lit(0))).cast(MONEY_SUM)
        totals = state.read("invoices", prev, changed).join(changed, KEY).withColumn("line_sum", line_sum).withColumns({
            "total": F.when(F.col("_named"), money_cast(F.col("line_sum"), total_type)).otherwise(F.col("total")),
            "touched": F.col("touched") | F.coalesce("_named", F.lit(False)),
        })
        state.write("invoices", totals, batch_id)
        state.compact(prev, batch_id, compact_every)
        for df in (feed, current, judged, changed):
            df.unpersist()
        publish(spark, f"{root}/{LOG}", batch_id)

    writer = changes.dropDuplicates(["seq"]).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def current_totals(spark: SparkSession, bills: DataFrame, lines: DataFrame, root: str, amount: Column) -> DataFrame:
    """Every bill with its current total and whether any batch touched it."""
    state = _state(spark, bills, lines, root, amount)
    return state.read("invoices", published_before(spark, root, 1 << 62)).select(KEY, "total", "touched")
