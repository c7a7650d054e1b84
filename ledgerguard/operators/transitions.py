"""State-transition rules: judge status changes against a declared diagram.

A change is allowed when the new state equals the current one (both
non-NULL, even a state the rules do not know) or when one rule leads
directly from the current state to the new one.  A NULL on either side is
rejected, NULL to NULL included.  States compare as exact text.

``validate_transitions`` judges independent (old, new) pairs with one join to
the rule table.  ``replay_transitions`` judges ordered attempts per key
against the last *accepted* state, which is a fold and not a window: after a
rejected attempt the next one is judged from the state before it.  The
attempts are cut, in order, into pieces of about equal row counts, so that a
key holding a large share of them is replayed by many tasks:

1. for each key that spans several pieces, every piece is summed up as the
   moves it makes: which state it leads to from each state that it leaves;
2. the moves are applied in order, one row per key and piece, to find the
   state in which each piece really starts;
3. every piece is replayed once from there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerguard.operators.common import as_list
from ledgerguard.operators.guards import require_all_accepted
from ledgerguard.operators.scans import PIECE, cut_pieces

INVALID_TRANSITION = "INVALID_TRANSITION"
NOT_FOUND = "NOT_FOUND"


def allowed(old, new, rule_hit) -> F.Column:
    """The verdict for one pair; never NULL."""
    same = old.isNotNull() & new.isNotNull() & (old == new)
    return same | F.coalesce(rule_hit, F.lit(False))


def _refusal(old: str, new: str) -> F.Column:
    return F.format_string(
        "transition from %s to %s is not allowed",
        F.coalesce(F.col(old), F.lit("NULL")), F.coalesce(F.col(new), F.lit("NULL")),
    )


def validate_transitions(
    pairs: DataFrame, rules: DataFrame, old: str = "old_status", new: str = "new_status", strict: bool = False
) -> DataFrame:
    """``pairs`` plus ``accepted``, ``reason`` and ``message`` (naming both
    states of a rejected pair), judging each pair on its own.

    ``rules`` holds ``from_state`` and ``to_state``, already restricted to
    one table and column.  With ``strict``, any rejection raises instead.
    """
    edges = (
        rules.select(F.col("from_state").alias("_from"), F.col("to_state").alias("_to"))
        .distinct()
        .withColumn("_rule", F.lit(True))
    )
    j = pairs.join(edges, (F.col(old) == F.col("_from")) & (F.col(new) == F.col("_to")), "left")
    judged = (
        j.withColumn("accepted", allowed(F.col(old), F.col(new), F.col("_rule")))
        .drop("_from", "_to", "_rule")
        .withColumn("reason", F.when(~F.col("accepted"), F.lit(INVALID_TRANSITION)))
        .withColumn("message", F.when(~F.col("accepted"), _refusal(old, new)))
    )
    return require_all_accepted(judged) if strict else judged


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The moves of each key and piece, from rows in replay order.

    Start states that have reached the same state stay together from then on,
    so ``at`` keeps one list of start states per state reached.
    """
    group, at, left, schema = None, {}, set(), None

    def moves() -> pa.RecordBatch:
        pairs = [(start, end) for end, starts in at.items() for start in starts]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*group, pairs), schema)], schema=schema)

    for batch in batches:
        schema = schema or pa.schema([
            batch.schema.field("_key"), batch.schema.field(PIECE), pa.field("_moves", pa.map_(pa.string(), pa.string()))
        ])
        for key, piece, new, sources in zip(*(batch[c].to_pylist() for c in ("_key", PIECE, "_new", "_sources"))):
            if (key, piece) != group:
                if group:
                    yield moves()
                group, at, left = (key, piece), {}, set()
            joined = at.pop(new, [])
            for source in sources or ():
                joined += at.pop(source, [])
                if source not in left:
                    left.add(source)
                    joined.append(source)
            if joined:
                at[new] = joined
    if group:
        yield moves()


def _replayer(schema: pa.Schema):
    """Replay the rows of each key, in order, from the ``_start`` of its first row in the piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = state = None
        for batch in batches:
            before, after, accepted = [], [], []
            columns = (batch[c].to_pylist() for c in ("_key", PIECE, "_start", "_new", "_sources"))
            for key, piece, start, new, sources in zip(*columns):
                if (key, piece) != group:
                    group, state = (key, piece), start
                ok = state is not None and new is not None and (state == new or state in (sources or ()))
                before.append(state)
                state = new if ok else state
                after.append(state)
                accepted.append(ok)
            yield pa.RecordBatch.from_arrays(
                [batch["_seq"], batch["_key"], pa.array(before, pa.string()), batch["_new"], pa.array(accepted, pa.bool_()),
                 pa.array(after, pa.string())],
                schema=schema,
            )

    return run


def _real_starts(attempts: DataFrame, key_type: T.DataType) -> DataFrame:
    """The state in which each piece of a key starts, for keys that span several pieces.

    Such a key is the first or last one of each of its pieces, so there are at
    most two rows per piece, here and in the result.
    """
    ends = attempts.groupBy(PIECE).agg(F.array_distinct(F.array(F.min("_key"), F.max("_key"))).alias("_keys"))
    split = ends.select(F.explode("_keys").alias("_key")).groupBy("_key").count().where("count > 1").select("_key")
    moves = attempts.join(F.broadcast(split), "_key").sortWithinPartitions("_key", "_seq").mapInArrow(
        _sum_up,
        T.StructType([
            T.StructField("_key", key_type), T.StructField(PIECE, T.IntegerType()),
            T.StructField("_moves", T.MapType(T.StringType(), T.StringType())),
        ]),
    )
    first = attempts.join(F.broadcast(split), "_key").groupBy("_key").agg(F.first("_init").alias("_init"))
    steps = moves.groupBy("_key").agg(
        F.array_sort(F.collect_list(F.struct(PIECE, F.map_entries("_moves").alias("_moves")))).alias("_steps")
    )

    def step(done, piece):
        state = done["state"]
        moved = F.coalesce(F.try_element_at(F.map_from_entries(piece["_moves"]), F.coalesce(state, F.lit(""))), state)
        here = F.struct(piece[PIECE].alias(PIECE), state.alias("_real"))
        return F.struct(F.when(state.isNotNull(), moved).alias("state"), F.concat(done["starts"], F.array(here)).alias("starts"))

    none = F.array().cast(f"array<struct<{PIECE}:int,_real:string>>")
    walked = F.aggregate("_steps", F.struct(F.col("_init").alias("state"), none.alias("starts")), step)
    return steps.join(first, "_key").select("_key", F.inline(walked["starts"]))


def replay_transitions(
    requests: DataFrame,
    initial: DataFrame,
    rules: DataFrame,
    key: str | Sequence[str],
    seq: str = "seq",
    new: str = "new_status",
    state: str | F.Column = "status",
    pieces: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Judge each key's requests in ``seq`` order against its last accepted state.

    ``requests`` holds one row per ``seq`` with ``key`` and ``new``;
    ``initial`` one row per key with its starting ``state``.  Returns ``seq``,
    ``key``, ``state_before``, ``new``, ``accepted``, ``reason``,
    ``state_after`` and ``message``.  A request for a key missing from
    ``initial`` is ``NOT_FOUND`` with NULL states; a rule with a NULL state
    matches nothing.  With ``strict``, any rejection raises instead.

    ``key`` may be several columns.  ``initial`` is then matched by those of them
    that it has, and ``state`` may be an expression over its columns and the key;
    a rule that has some of them holds for the keys with the same values.
    """
    keys = as_list(key)
    scope = [c for c in keys if c in rules.columns]
    sources = (
        rules.select("from_state", F.col("to_state").alias("_new"), *scope).dropna().groupBy("_new", *scope)
        .agg(F.collect_set("from_state").alias("_sources"))
    )
    known = [c for c in keys if c in initial.columns]
    asked = (
        requests.select(F.col(seq).cast("long").alias("_seq"), *keys, F.col(new).alias("_new"))
        .join(initial.withColumn("_found", F.lit(True)), known, "left")
        .withColumn("_init", F.col(state) if isinstance(state, str) else state)
        .join(sources, ["_new", *scope], "left")
        .select("_seq", (F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)).alias("_key"), "_new", "_init", "_found", "_sources")
    )
    attempts = cut_pieces(asked, "_key", "_seq", pieces=pieces)
    key_type = asked.schema["_key"].dataType
    found = attempts.where("_found")
    starts = _real_starts(found, key_type).withColumnsRenamed({"_key": "_split", PIECE: "_at"})
    # Rows stay in their pieces: both this join and the sort leave partitions as they are.
    located = found.join(
        F.broadcast(starts), (F.col("_key") == F.col("_split")) & (F.col(PIECE) == F.col("_at")), "left"
    ).withColumn("_start", F.coalesce("_real", "_init"))
    verdicts = T.StructType([
        T.StructField("_seq", T.LongType()), T.StructField("_key", key_type), T.StructField("state_before", T.StringType()),
        T.StructField("_new", T.StringType()), T.StructField("accepted", T.BooleanType()),
        T.StructField("state_after", T.StringType()),
    ])
    judged = (
        located.select("_seq", "_key", PIECE, "_start", "_new", "_sources")
        .sortWithinPartitions("_key", "_seq")
        .mapInArrow(_replayer(to_arrow_schema(verdicts)), verdicts)
        .withColumn("reason", F.when(~F.col("accepted"), F.lit(INVALID_TRANSITION)))
        .withColumn("message", F.when(~F.col("accepted"), _refusal("state_before", "_new")))
    )
    nothing = F.lit(None).cast("string")
    missing = attempts.where("_found is null").select(
        "_seq", "_key", "_new", nothing.alias("state_before"), F.lit(False).alias("accepted"), nothing.alias("state_after"),
        F.lit(NOT_FOUND).alias("reason"),
        F.format_string(f"{', '.join(keys)} %s does not exist", F.coalesce(F.col("_key").cast("string"), F.lit("NULL"))).alias("message"),
    )
    out = judged.unionByName(missing).select(
        F.col("_seq").alias(seq), *([F.col("_key").alias(keys[0])] if len(keys) == 1 else [F.col("_key")[c].alias(c) for c in keys]),
        "state_before", F.col("_new").alias(new),
        "accepted", "reason", "state_after", "message",
    )
    return require_all_accepted(out) if strict else out


def latest_per_key(requests: DataFrame, key: str, seq: str, cols: list[str]) -> DataFrame:
    """The columns of the highest-``seq`` request of each key.

    ``max_by`` is a partial aggregate, so a key with many requests is reduced
    map-side before the shuffle.
    """
    return requests.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_latest")
    ).select(key, *[F.col("_latest")[c].alias(c) for c in cols])


__all__ = [
    "INVALID_TRANSITION",
    "NOT_FOUND",
    "allowed",
    "latest_per_key",
    "replay_transitions",
    "validate_transitions",
]
