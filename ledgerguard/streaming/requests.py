"""Shopper insert and e-mail requests judged as they arrive.

The stream keeps the shoppers, and who holds which e-mail, in hash buckets.  Each
micro-batch reads the shoppers that it names and those who hold an e-mail that it
asks for, and judges its requests against them with the batch rules; no other
shopper can matter.  It writes its verdicts, its quarantine, and the rows it
changed under its batch id, and publishes the batch last, with the highest seq
judged so far; a replayed batch reads only what was published before it.  A
request whose seq is below the highest seq judged in an earlier batch is
``LATE`` and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerguard.operators import requests as R
from ledgerguard.operators.changes import insert_rows
from ledgerguard.streaming.sinks import LOG, publish, published_before, read_log, stored_batch, write_batch
from ledgerguard.streaming.state import COMPACT_EVERY, StreamState

LATE = "LATE"


def stream_requests(
    requests: DataFrame,
    shoppers: DataFrame,
    root: str,
    checkpoint: str,
    key: str = "customer_id",
    value: str = "email",
    seq: str = "seq",
    trigger_once: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Judge a stream of insert and update requests; verdicts go to
    ``<root>/verdicts``, rejected requests to ``<root>/quarantine`` and the
    changed shopper rows to ``<root>/shoppers``."""
    spark = requests.sparkSession
    cols = shoppers.columns
    state = StreamState(spark, root, shoppers=[key], holders=[value, key])

    def holdings(rows: DataFrame, held: bool) -> DataFrame:
        return rows.where(F.col(value).isNotNull()).select(value, key, F.lit(held).alias("held"))

    state.begin(shoppers=shoppers, holders=holdings(shoppers, True))

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = published_before(spark, root, batch_id)
        high = None if prev is None else read_log(spark, f"{root}/{LOG}", after=prev - 1, upto=prev)[0]["max_seq"]
        batch = stored_batch(spark, batch, f"{root}/requests", batch_id)
        late = batch.filter(F.col(seq) < F.lit(high)) if high is not None else batch.limit(0)
        timely = batch.filter(F.col(seq) >= F.lit(high)) if high is not None else batch
        current = state.read("shoppers", prev, timely).persist()
        holders = state.read("holders", prev, timely).where("held").select(key, value)
        base = current.select(key, value).unionByName(holders).dropDuplicates([key])
        judged = timely.select(seq, "op", key, value).join(R.judge_requests(base, timely, key, value).drop("message"), seq)
        judged = judged.unionByName(
            late.select(seq, "op", key, value, F.lit(False).alias("accepted"), F.lit(LATE).alias("reason"))
        )
        write_batch(judged.select(seq, "op", key, "accepted", "reason"), f"{root}/verdicts", batch_id)
        verdicts = spark.read.parquet(f"{root}/verdicts/batch_id={batch_id}")
        accepted = timely.join(verdicts.filter(F.col("accepted")).select(seq), seq, "left_semi")
        grown = insert_rows(current, accepted.filter(F.col("op") == R.INSERT))
        last_value = accepted.filter(F.col("op") == R.UPDATE).groupBy(key).agg(
            F.max_by(F.struct(value), F.col(seq)).alias("_last")
        )
        touched = state.write("shoppers", (
            grown.join(accepted.select(key).distinct(), key, "left_semi").join(last_value, key, "left")
            .withColumn(value, F.when(F.col("_last").isNotNull(), F.col("_last")[value]).otherwise(F.col(value)))
            .select(*cols)
        ), batch_id)
        before = current.join(touched.select(key), key, "left_semi")
        # An e-mail given up and taken back within the batch is still held.
        moved = holdings(before, False).unionByName(holdings(touched, True))
        state.write("holders", moved.groupBy(value, key).agg(F.max("held").alias("held")), batch_id)
        write_batch(batch.join(verdicts.filter(~F.col("accepted")).select(seq, "reason"), seq), f"{root}/quarantine",
                    batch_id)
        state.compact(prev, batch_id, compact_every)
        top = timely.agg(F.max(seq)).first()[0]
        current.unpersist()
        publish(spark, f"{root}/{LOG}", batch_id, max_seq=max((x for x in (high, top) if x is not None), default=None))

    writer = requests.dropDuplicates([seq]).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
