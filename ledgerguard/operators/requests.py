"""Required and unique rules for an ordered feed of insert and update requests.

An insert is rejected ``REQUIRED`` when its value is blank, ``DUPLICATE``
when any row holds the value and ``DUPLICATE_KEY`` when its key exists.
An update is rejected ``NOT_FOUND`` when its key is absent, ``REQUIRED``
when its value is blank and ``DUPLICATE`` when a row with another key
holds the value; an accepted update frees the key's old value.  Any other
operation is ``INVALID_OP``.  Each request sees the accepted requests
before it, so a rejected request reserves nothing.

Requests are judged in parallel, in rounds.  Each round takes a guess of which
requests are accepted, works out what every key and value looked like before
each request, and judges all of them by that.  The first request is right after
one round, and every request is once those it depends on are, so a round that
changes no verdict ends the replay with the verdicts of a one-at-a-time run.
The feed is cut by seq into pieces of about equal row counts, and keys and
values are scanned piece by piece, so one that a large share of all requests
name is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import is_blank
from ledgerguard.operators.common import first_per_key
from ledgerguard.operators.graph import connected_components
from ledgerguard.operators.guards import require_all_accepted
from ledgerguard.operators.scans import PIECE, cut_pieces
from ledgerguard.session import materialize

INSERT, UPDATE = "INSERT", "UPDATE"
REQUIRED, DUPLICATE, DUPLICATE_KEY = "REQUIRED", "DUPLICATE", "DUPLICATE_KEY"
NOT_FOUND, INVALID_OP = "NOT_FOUND", "INVALID_OP"


def _carried(requests: DataFrame, by: str, summary: F.Column, fold, name: str) -> DataFrame:
    """What the earlier pieces hand on to each piece of a key or value."""
    earlier = Window.partitionBy(by).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    ends = requests.groupBy(by, PIECE).agg(summary.alias("_end"))
    return ends.select(by, PIECE, fold("_end").over(earlier).alias(name)).where(F.col(name).isNotNull())


def _judge_by_guess(asked: DataFrame) -> DataFrame:
    """One round: judge every request as if those marked ``_ok`` were the accepted ones."""
    accepted = F.when(F.col("_ok"), F.col("_value"))
    before = Window.partitionBy("_key", PIECE).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    last = _carried(
        asked, "_key", F.max_by("_value", F.when(F.col("_ok"), F.col("_seq"))), lambda c: F.last(c, ignorenulls=True), "_carry"
    )
    known = (
        asked.withColumn("_in", F.last(accepted, ignorenulls=True).over(before)).join(last, ["_key", PIECE], "left")
        .withColumn("_taken", F.coalesce("_in", "_carry"))
        .withColumn("_exists", F.col("_stored") | F.col("_taken").isNotNull())
        .withColumn("_own", F.coalesce("_taken", "_stored_value"))
        .drop("_in", "_carry", "_taken")
    )
    # An accepted request takes its value, and an update gives up the one its key had.
    freed = known.where(F.col("_ok") & (F.col("_op") == UPDATE) & F.col("_own").isNotNull()).select(
        F.col("_own").alias("_value"), "_seq", PIECE, F.lit(-1).alias("_holders")
    )
    events = known.withColumn("_holders", F.col("_ok").cast("int")).unionByName(freed, allowMissingColumns=True)
    sooner = Window.partitionBy("_value", PIECE).orderBy("_seq").rangeBetween(Window.unboundedPreceding, -1)
    held = _carried(events, "_value", F.sum("_holders"), F.sum, "_carry")
    counted = events.withColumn("_in", F.sum("_holders").over(sooner)).where("_op is not null").join(held, ["_value", PIECE], "left")
    holders = sum((F.coalesce(c, F.lit(0)) for c in ("_in", "_carry")), F.col("_stored_holders"))
    others = holders - F.coalesce(F.col("_exists") & (F.col("_own") == F.col("_value")), F.lit(False)).cast("int")
    insert = F.when(F.col("_blank"), REQUIRED).when(holders > 0, DUPLICATE).when(F.col("_exists"), DUPLICATE_KEY)
    update = F.when(~F.col("_exists"), NOT_FOUND).when(F.col("_blank"), REQUIRED).when(others > 0, DUPLICATE)
    judged = counted.withColumn("reason", F.when(F.col("_op") == INSERT, insert).otherwise(update))
    return judged.select(
        *[c for c in asked.columns if c not in ("_ok", "_changed", "reason")],
        F.col("reason").isNull().alias("_ok"), (F.col("_ok") != F.col("reason").isNull()).alias("_changed"), "reason",
    )


def _message(key: str, value: str) -> F.Column:
    """What is wrong with a rejected request, naming the value at fault."""
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in ("_op", "_key", "_value")}
    reason = F.col("reason")
    return (
        F.when((reason == REQUIRED) & F.col("_key").isNull(), F.lit(f"{key} is required"))
        .when(reason == REQUIRED, F.lit(f"{value} is required"))
        .when(reason == DUPLICATE, F.format_string(f"{value} %s is already in use", named["_value"]))
        .when(reason == DUPLICATE_KEY, F.format_string(f"{key} %s already exists", named["_key"]))
        .when(reason == NOT_FOUND, F.format_string(f"{key} %s does not exist", named["_key"]))
        .when(reason == INVALID_OP, F.format_string("operation %s is not known", named["_op"]))
    )


def judge_requests(
    base: DataFrame,
    requests: DataFrame,
    key: str = "customer_id",
    value: str = "email",
    seq: str = "seq",
    op: str = "op",
    strict: bool = False,
    pieces: int | None = None,
) -> DataFrame:
    """``seq``, ``accepted``, ``reason`` and ``message`` for each distinct request.

    ``base`` holds the current rows (``key``, ``value``); ``requests`` the
    feed (``seq``, ``op``, ``key``, ``value``), where rows repeating a seq
    are one request.  An insert without a key lacks a required value, and an
    update without one finds no row; neither affects other requests.  With
    ``strict``, any rejection raises instead.
    """
    req = first_per_key(requests.select(seq, op, key, value), seq).select(
        F.col(seq).alias("_seq"), F.col(op).alias("_op"), F.col(key).alias("_key"),
        F.col(value).alias("_value"), is_blank(value).alias("_blank"),
    )
    other = req.filter(~F.col("_op").isin(INSERT, UPDATE) | F.col("_op").isNull()).select(
        "_seq", "_op", "_key", "_value", F.lit(INVALID_OP).alias("reason")
    )
    req = req.filter(F.col("_op").isin(INSERT, UPDATE))
    keyless = req.filter(F.col("_key").isNull()).select(
        "_seq", "_op", "_key", "_value",
        F.when(F.col("_op") == INSERT, REQUIRED).otherwise(NOT_FOUND).alias("reason"),
    )
    req = req.filter(F.col("_key").isNotNull())
    rows = base.select(F.col(key).alias("_key"), F.when(~is_blank(value), F.col(value)).alias("_value"))
    stored = rows.select("_key", F.col("_value").alias("_stored_value"), F.lit(True).alias("_stored"))
    holders = rows.where("_value is not null").groupBy("_value").agg(F.count(F.lit(1)).alias("_stored_holders"))
    asked = req.join(stored, "_key", "left").join(holders, "_value", "left").fillna(False, ["_stored"]).fillna(0, ["_stored_holders"])
    judged = cut_pieces(asked, "_seq", pieces=pieces).withColumn(
        "_ok", ~F.col("_blank") & (F.col("_stored_holders") == 0) & (F.col("_stored") == (F.col("_op") == UPDATE))
    )
    while True:
        judged = materialize(_judge_by_guess(judged))
        if not judged.where("_changed").limit(1).count():
            break
    judged = judged.select("_seq", "_op", "_key", "_value", "reason")
    out = judged.unionByName(other).unionByName(keyless).select(
        F.col("_seq").alias("seq"), F.col("reason").isNull().alias("accepted"), "reason",
        _message(key, value).alias("message"),
    )
    return require_all_accepted(out) if strict else out


def request_groups(base: DataFrame, requests: DataFrame, key: str = "customer_id", value: str = "email",
                   seq: str = "seq") -> DataFrame:
    """Partition requests into groups that can affect each other.

    Keys are linked when a request or a base row gives them the same non-blank
    value, and two requests share a group when their keys share a component.
    Each key of a value is linked to the smallest one, so a value that only one
    key has stays out of the search, as do base rows that no request names.
    Returns ``seq``, ``group_id`` (the smallest seq of the group) and
    ``group_size`` (its number of distinct seqs).
    """
    req = first_per_key(requests.select(seq, key, value), seq)
    held = base.select(key, value).join(req.select(key).distinct(), key, "left_semi")
    pairs = req.select(key, value).union(held).filter(~is_blank(value))
    smallest = pairs.groupBy(value).agg(F.min(key).alias("src"), F.max(key).alias("_top")).where("src <> _top")
    edges = pairs.join(smallest, value).select("src", F.col(key).alias("dst")).where("src <> dst")
    comps = connected_components(edges, req.select(F.col(key).alias("node")))
    tagged = req.select(seq, F.col(key).alias("node")).join(comps, "node")
    groups = tagged.groupBy("label").agg(F.min(seq).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return tagged.join(groups, "label").select(seq, "group_id", "group_size")


def insert_unique(base: DataFrame, requests: DataFrame, key: str = "customer_id", value: str = "email",
                  seq: str = "seq", op: str = "op", strict: bool = False) -> DataFrame:
    """Judge only the insert requests, each seeing the inserts accepted before it."""
    return judge_requests(base, requests.filter(F.col(op) == INSERT), key, value, seq, op, strict)


def update_unique(base: DataFrame, requests: DataFrame, key: str = "customer_id", value: str = "email",
                  seq: str = "seq", op: str = "op", strict: bool = False) -> DataFrame:
    """Judge only the update requests, each seeing the updates accepted before it."""
    return judge_requests(base, requests.filter(F.col(op) == UPDATE), key, value, seq, op, strict)


replay_unique = judge_requests
