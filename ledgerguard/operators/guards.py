"""Guards on incoming rows: each row gets ``accepted`` and ``reason``.

The first failing check gives the reason; ``accepted`` is never NULL and
``reason`` is NULL on accepted rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import is_blank, trimmed_length
from ledgerguard.operators.common import as_list

ORDER_VIOLATION = "ORDER_VIOLATION"
REQUIRED = "REQUIRED"
TOO_LONG = "TOO_LONG"
DUPLICATE = "DUPLICATE"
DUPLICATE_KEY = "DUPLICATE_KEY"


def _verdict(df: DataFrame, reason: F.Column, message: F.Column | None = None) -> DataFrame:
    out = df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    if message is not None:
        out = out.withColumn("message", F.when(~F.col("accepted"), message))
    return out


class RejectedRows(ValueError):
    """Raised in strict mode when any row is rejected; carries a sample."""


def require_all_accepted(judged: DataFrame, sample: int = 5) -> DataFrame:
    """Strict mode: run an action on the rejected rows and raise if there is
    any, so that nothing is written when one row breaks a rule."""
    bad = judged.filter(~F.col("accepted")).limit(sample).collect()
    if bad:
        raise RejectedRows(f"{len(bad)}+ rejected rows, for example: {[r.asDict() for r in bad]}")
    return judged


def guard_order(rows: DataFrame, earlier: str, later: str, strict: bool = False) -> DataFrame:
    """Reject rows whose ``later`` value strictly precedes ``earlier``.

    Equal values pass, and so does a NULL on either side.  A rejected row's
    ``message`` names both values.  With ``strict``, any rejection raises
    instead.
    """
    bad = F.coalesce(F.col(later) < F.col(earlier), F.lit(False))
    message = F.format_string(
        f"{later} %s precedes {earlier} %s", F.col(later).cast("string"), F.col(earlier).cast("string")
    )
    judged = _verdict(rows, F.when(bad, F.lit(ORDER_VIOLATION)), message)
    return require_all_accepted(judged) if strict else judged


def guard_required(rows: DataFrame, col: str, strict: bool = False) -> DataFrame:
    """Reject rows whose ``col`` is NULL or only U+0020 spaces.  With
    ``strict``, any rejection raises instead."""
    judged = _verdict(rows, F.when(is_blank(col), F.lit(REQUIRED)), F.lit(f"{col} is required"))
    return require_all_accepted(judged) if strict else judged


def staged_constraints(
    rows: DataFrame,
    order: str,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
    unique: Sequence[Sequence[str] | tuple[Sequence[str], str]] = (),
    base: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check declared table constraints on rows about to be inserted.

    Stages run in order, each on the rows that passed the earlier ones:
    ``REQUIRED`` for a NULL in a not-null column; ``TOO_LONG`` for a text
    longer than its limit once trailing spaces are removed; then, for each
    unique key in ``unique`` (columns, optionally with the reason to give,
    ``DUPLICATE`` by default), a clash with ``base`` or with a surviving row
    of lower ``order``.  A key containing a NULL never clashes.

    Earlier rows win per key through a grouped minimum joined back, which
    is aggregated map-side, so a value shared by many rows costs one
    partial minimum per task.
    """
    nulls = F.lit(False)
    for c in not_null:
        nulls = nulls | F.col(c).isNull()
    df = rows.withColumn("reason", F.when(nulls, F.lit(REQUIRED)))
    if max_length:
        long = F.lit(False)
        for c, n in max_length.items():
            long = long | F.coalesce(trimmed_length(c) > n, F.lit(False))
        df = df.withColumn("reason", F.when(F.col("reason").isNull() & long, F.lit(TOO_LONG)).otherwise(F.col("reason")))
    for i, spec in enumerate(unique):
        if isinstance(spec, tuple) and len(spec) == 2 and isinstance(spec[1], str):
            cols, why = as_list(spec[0]), spec[1]
        else:
            cols, why = as_list(spec), DUPLICATE
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        first = f"_first{i}"
        firsts = (
            df.filter(F.col("reason").isNull() & complete)
            .groupBy(*cols)
            .agg(F.min(order).alias(first))
        )
        df = df.join(firsts, cols, "left")
        clash = F.col(first).isNotNull() & (F.col(order) > F.col(first))
        if base is not None:
            held = f"_held{i}"
            taken = base.select(*cols).filter(complete).distinct().withColumn(held, F.lit(True))
            df = df.join(taken, cols, "left")
            clash = clash | F.col(held).isNotNull()
        df = df.withColumn(
            "reason", F.when(F.col("reason").isNull() & clash, F.lit(why)).otherwise(F.col("reason"))
        )
    df = df.withColumn("accepted", F.col("reason").isNull()).select(*rows.columns, "accepted", "reason")
    return require_all_accepted(df) if strict else df
