"""Ordered scans that stay parallel when one key holds most of the rows.

A window partitioned by key alone sends every row of a key to one task.
These scans first cut the rows, in order, into pieces of about equal row
counts.  The pieces are scanned in parallel, and only one summary row per
piece is carried across pieces, so neither a hot key nor an outlying order
value can fill one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.operators.common import as_list
from ledgerguard.session import materialize

PIECE = "_piece"
_BEFORE = (Window.unboundedPreceding, -1)


def cut_pieces(df: DataFrame, *order: str, pieces: int | None = None) -> DataFrame:
    """``df`` plus the number of the piece that each row lies in.

    Pieces follow ``order`` and hold about equally many rows.  Their number is
    that of the session's shuffle partitions unless ``pieces`` is given.  The
    result is written once, since range bounds come from a sample: a second
    run could cut elsewhere.
    """
    dealt = df.repartitionByRange(pieces, *order) if pieces else df.repartitionByRange(*order)
    return materialize(dealt.sortWithinPartitions(*order).withColumn(PIECE, F.spark_partition_id()))


def last_before(df: DataFrame, key: str, seq: str, value: Column, name: str, pieces: int | None = None) -> DataFrame:
    """``df`` plus column ``name``: the last non-NULL ``value`` among the rows
    of the same ``key`` with a smaller ``seq`` (NULL when there is none)."""
    d = cut_pieces(df.withColumn("_v", value), key, seq, pieces=pieces)
    inner = Window.partitionBy(key, PIECE).orderBy(seq).rowsBetween(*_BEFORE)
    ends = d.groupBy(key, PIECE).agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(seq))).alias("_end"))
    outer = Window.partitionBy(key).orderBy(PIECE).rowsBetween(*_BEFORE)
    carry = ends.select(
        F.col(key).alias("_carry_key"), F.col(PIECE).alias("_carry_piece"),
        F.last("_end", ignorenulls=True).over(outer).alias("_carry"),
    ).where("_carry is not null")
    # A piece continues at most one key from the piece before it, so there is at most one such row per piece.
    same = F.col(key).eqNullSafe(F.col("_carry_key")) & (F.col(PIECE) == F.col("_carry_piece"))
    out = d.withColumn("_in", F.last("_v", ignorenulls=True).over(inner)).join(F.broadcast(carry), same, "left")
    return out.withColumn(name, F.coalesce("_in", "_carry")).drop(
        PIECE, "_v", "_in", "_carry", "_carry_key", "_carry_piece"
    )


def _handed_on(df: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with what neighbouring pieces hand on to a piece of a key.

    A piece shares at most one key with the piece before it and one with the
    piece after it, so ``carry`` has at most one row per piece.
    """
    names = {c: f"_carry_{i}" for i, c in enumerate([*keys, PIECE])}
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()]
    return df.join(F.broadcast(carry.withColumnsRenamed(names)), same, "left").drop(*names.values())


def running_sums(
    df: DataFrame, key: str | Sequence[str], seq: str, sums: dict[str, Column], pieces: int | None = None
) -> DataFrame:
    """``df`` plus, for each name in ``sums``, the sum of its values over the rows
    of the same ``key`` up to and including this one.  ``seq`` is unique per key."""
    keys = as_list(key)
    values = {name: f"_value_{i}" for i, name in enumerate(sums)}
    d = cut_pieces(df.withColumns({values[n]: v for n, v in sums.items()}), *keys, seq, pieces=pieces)
    inner = Window.partitionBy(*keys, PIECE).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outer = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(*_BEFORE)
    ends = d.groupBy(*keys, PIECE).agg(*[F.sum(v).alias(v) for v in values.values()])
    carry = ends.select(
        *keys, PIECE, *[F.sum(v).over(outer).alias(f"{v}_before") for v in values.values()],
        F.count(F.lit(1)).over(outer).alias("_earlier"),
    ).where("_earlier > 0").drop("_earlier")
    summed = _handed_on(d.withColumns({n: F.sum(v).over(inner) for n, v in values.items()}), carry, keys)
    totals = {n: F.coalesce(n, F.lit(0)) + F.coalesce(f"{v}_before", F.lit(0)) for n, v in values.items()}
    return summed.withColumns(totals).drop(PIECE, *values.values(), *[f"{v}_before" for v in values.values()])


def next_after(
    df: DataFrame, key: str | Sequence[str], seq: str, value: str, name: str, pieces: int | None = None
) -> DataFrame:
    """``df`` plus column ``name``: ``value`` of the next row of the same ``key`` by ``seq`` (NULL for the last)."""
    keys = as_list(key)
    d = cut_pieces(df, *keys, seq, pieces=pieces)
    firsts = d.groupBy(*keys, PIECE).agg(F.min_by(F.struct(value), seq).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy(PIECE))
    carry = firsts.select(*keys, PIECE, following.alias("_later")).where("_later is not null")
    inner = Window.partitionBy(*keys, PIECE).orderBy(seq)
    found = _handed_on(d.withColumn("_next", F.lead(F.struct(value)).over(inner)), carry, keys)
    return found.withColumn(name, F.coalesce("_next", "_later")[value]).drop(PIECE, "_next", "_later")


def dense_positions(df: DataFrame, order: str, name: str, pieces: int | None = None) -> DataFrame:
    """``df`` plus column ``name``: the 1-based position of each row when all
    rows are ordered by ``order``, whose values must be distinct.

    Rows are numbered within pieces, and each piece is offset by the row
    counts of the pieces before it, one broadcast row per piece.
    """
    d = cut_pieces(df, order, pieces=pieces)
    counts = d.groupBy(PIECE).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(PIECE).rowsBetween(*_BEFORE))
    offsets = counts.select(PIECE, F.coalesce(before, F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(PIECE).orderBy(order))
    return (
        d.withColumn("_rn", within)
        .join(F.broadcast(offsets), PIECE)
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop(PIECE, "_rn", "_offset")
    )


def running_max_before(df: DataFrame, order: str, value: str, name: str, pieces: int | None = None) -> DataFrame:
    """``df`` plus column ``name``: the largest ``value`` among all rows with a
    smaller ``order`` value (NULL for the first row).

    Rows are scanned within pieces; each piece adds the maximum of the pieces
    before it, taken from one broadcast row per piece.
    """
    d = cut_pieces(df, order, pieces=pieces)
    tops = d.groupBy(PIECE).agg(F.max(value).alias("_top"))
    carry = tops.select(PIECE, F.max("_top").over(Window.orderBy(PIECE).rowsBetween(*_BEFORE)).alias("_carry"))
    within = F.max(value).over(Window.partitionBy(PIECE).orderBy(order).rowsBetween(*_BEFORE))
    # greatest() skips NULLs, so the first piece and the first row of each piece need no case of their own.
    return (
        d.withColumn("_in", within)
        .join(F.broadcast(carry), PIECE)
        .withColumn(name, F.greatest("_in", "_carry"))
        .drop(PIECE, "_in", "_carry")
    )
