"""Status requests judged as they arrive, against each key's last accepted state.

The stream keeps each key's last accepted status and the last seq judged for it
in hash buckets.  Each micro-batch reads the keys that it names.  A request whose
seq is below the key's last judged one is ``LATE`` and changes nothing; the
others are replayed with the batch replay, which splits a hot key into pieces.
Verdicts and changed states are written under the batch id and the batch is
published last, so a replayed batch writes the same output.  States never
expire: forgetting a final state would reopen it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerguard.operators.transitions import NOT_FOUND, replay_transitions
from ledgerguard.streaming.sinks import LOG, publish, published_before, write_batch
from ledgerguard.streaming.state import COMPACT_EVERY, StreamState

LATE = "LATE"


def verdict_schema(key_type: T.DataType, key: str = "key") -> T.StructType:
    return T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField(key, key_type),
            T.StructField("state_before", T.StringType()),
            T.StructField("new_status", T.StringType()),
            T.StructField("accepted", T.BooleanType()),
            T.StructField("reason", T.StringType()),
            T.StructField("state_after", T.StringType()),
        ]
    )


def stream_transitions(
    requests: DataFrame,
    initial: DataFrame,
    rules: DataFrame,
    root: str,
    checkpoint: str,
    key: str = "invoice_id",
    seq: str = "seq",
    new: str = "new_status",
    state: str = "status",
    trigger_once: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Judge a stream of requests per key in seq order; verdicts go to
    ``<root>/verdicts`` and key states to ``<root>/states``.

    ``initial`` (static) gives each key's first state; a key missing from it
    gets ``NOT_FOUND``.  Repeated seqs are judged once, even across batches.
    """
    spark = requests.sparkSession
    states = StreamState(spark, root, states=[key])
    states.begin(states=initial.select(
        key, F.col(state).alias("status"), F.lit(True).alias("found"), F.lit(None).cast("long").alias("last_seq")
    ))

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = published_before(spark, root, batch_id)
        reqs = batch.select(seq, key, new).persist()
        current = states.read("states", prev, reqs).persist()
        tagged = reqs.join(current.select(key, "status", "last_seq"), key, "left")
        late = tagged.filter(F.col("last_seq").isNotNull() & (F.col(seq) < F.col("last_seq"))).select(
            seq, key, F.col("status").alias("state_before"), new, F.lit(False).alias("accepted"),
            F.lit(LATE).alias("reason"), F.col("status").alias("state_after"),
        )
        timely = tagged.filter(F.col("last_seq").isNull() | (F.col(seq) >= F.col("last_seq"))).select(seq, key, new)
        judged = replay_transitions(
            timely, current.filter(F.col("found")).select(key, "status"), rules, key=key, seq=seq, new=new,
            state="status",
        ).drop("message")
        verdicts = judged.unionByName(late)
        write_batch(verdicts, f"{root}/verdicts", batch_id)
        done = spark.read.parquet(f"{root}/verdicts/batch_id={batch_id}").filter(F.col("reason").isNull() | (F.col("reason") != LATE))
        states.write("states", done.groupBy(key).agg(
            F.max_by("state_after", F.col(seq)).alias("status"),
            F.max(seq).alias("last_seq"),
            F.max(F.when(F.col("reason") == NOT_FOUND, F.lit(0)).otherwise(F.lit(1))).cast("boolean").alias("found"),
        ), batch_id)
        states.compact(prev, batch_id, compact_every)
        current.unpersist()
        reqs.unpersist()
        publish(spark, f"{root}/{LOG}", batch_id)

    writer = requests.dropDuplicates([seq]).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
