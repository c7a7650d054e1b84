"""Derived totals: recompute a parent's stored total from its lines.

Touched parents are recomputed, never adjusted by a delta, so earlier
drift on them is repaired while every other parent keeps its stored value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.functions.exprs import MONEY_SUM
from ledgerguard.operators.audits import lines_of, sum_by_key
from ledgerguard.operators.scans import running_sums


def money_cast(value: Column, dtype: T.DecimalType) -> Column:
    """Cast an exact sum to the total column's type, failing the job on a value
    that does not fit instead of writing a wrong or NULL total."""
    limit = F.lit(10 ** (dtype.precision - dtype.scale)).cast(T.DecimalType(38, 0))
    fits = value.isNull() | (F.abs(value) < limit)
    return F.when(fits, value.cast(dtype)).otherwise(
        F.raise_error(F.concat(F.lit("total out of range: "), value.cast("string")))
    ).cast(dtype)


def recompute_totals(parents: DataFrame, lines: DataFrame, key: str, total: str, amount: Column) -> DataFrame:
    """Every parent with ``total`` overwritten by the sum of its lines, or 0."""
    dtype = parents.schema[total].dataType
    sums = sum_by_key(lines, key, amount, "_calc")
    j = parents.join(sums, key, "left")
    new = money_cast(F.coalesce(F.col("_calc"), F.lit(0)), dtype)
    return j.withColumn(total, new).select(*parents.columns)


def maintain_totals(
    parents: DataFrame, lines_after: DataFrame, touched: DataFrame, key: str, total: str, amount: Column
) -> DataFrame:
    """``parents`` with the totals of ``touched`` keys recomputed from
    ``lines_after`` and a ``touched`` flag.

    A touched parent that lost its last line becomes 0; only the lines of
    touched parents are summed.
    """
    dtype = parents.schema[total].dataType
    keys = touched.select(key).distinct()
    sums = sum_by_key(lines_of(lines_after, keys, key), key, amount, "_calc")
    marked = keys.withColumn("_touched", F.lit(True)).join(sums, key, "left")
    j = parents.join(marked.hint("shuffle_hash"), key, "left")  # whole parents are not sorted either
    is_touched = F.col("_touched").isNotNull()
    new = F.when(is_touched, money_cast(F.coalesce(F.col("_calc"), F.lit(0)), dtype)).otherwise(F.col(total))
    return j.withColumn(total, new).withColumn("touched", is_touched).select(*parents.columns, "touched")


def parent_moves(changed: DataFrame, key: str, amount: Callable[[str], Column], seq: str = "seq") -> DataFrame:
    """What each change adds to its parents' totals: one row per ``seq`` and touched parent, with ``moved``.

    ``changed`` holds the lines before and after each change (``had``, ``has``), and
    ``amount`` gives the amount of one of them.
    """
    def side(line: str, sign: int) -> Column:
        moved = F.coalesce(sign * amount(line), F.lit(0)).cast(MONEY_SUM)
        return F.struct(F.col(f"{line}.{key}").alias(key), moved.alias("moved"))

    sides = changed.select(seq, F.inline(F.array(side("had", -1), side("has", 1)))).where(F.col(key).isNotNull())
    return sides.groupBy(seq, key).agg(F.sum("moved").cast(MONEY_SUM).alias("moved"))


def trace_totals(
    parents: DataFrame, lines: DataFrame, moves: DataFrame, key: str, total: str, amount: Column, seq: str = "seq",
    pieces: int | None = None,
) -> DataFrame:
    """Each parent's total before and after every one of its ``moves``, in ``seq`` order.

    The total after a move is the sum of the lines held then.  The first move
    starts from the stored total, so it also repairs earlier drift.
    """
    named = moves.select(key).distinct()
    sums = sum_by_key(lines_of(lines, named, key), key, amount, "_start")
    stored = parents.select(key, F.col(total).alias("_stored")).join(named, key, "left_semi").join(sums, key, "left")
    summed = running_sums(moves.join(stored, key), key, seq, {"_moved": F.col("moved"), "_nth": F.lit(1)}, pieces)
    after = (F.coalesce("_start", F.lit(0)) + F.col("_moved")).cast(MONEY_SUM)
    before = F.when(F.col("_nth") == 1, F.col("_stored")).otherwise(after - F.col("moved"))
    return summed.select(seq, key, before.cast(MONEY_SUM).alias("total_before"), after.alias("total_after"))
