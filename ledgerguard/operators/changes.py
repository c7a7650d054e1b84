"""Table changes: each operator returns the next version of a table.

Parquet tables cannot be updated in place, so changes are expressed as
joins and unions that produce the new version, which the caller writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.operators.common import as_list, first_per_key
from ledgerguard.operators.scans import dense_positions, last_before
from ledgerguard.session import materialize

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
FEED_PROBLEMS = ("INVALID", "PRESENT", "ABSENT", "NO_AFTER", "STALE")


def ensure_column(df: DataFrame, name: str, dtype: T.DataType | str, default) -> DataFrame:
    """Add column ``name`` filled with ``default`` unless ``df`` already has it.

    A table that has the column is returned unchanged, NULLs included.
    """
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(dtype))


def insert_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``; columns they lack become NULL, extra columns are dropped."""
    keep = [c for c in rows.columns if c in base.columns]
    return base.unionByName(rows.select(*keep), allowMissingColumns=True).select(*base.columns)


def update_rows(base: DataFrame, updates: DataFrame, key: str | Sequence[str], seq: str | None = None) -> DataFrame:
    """Set the columns of ``updates`` on the ``base`` rows with the same key.

    With ``seq``, the highest-seq update of a key wins; the update may set
    NULL.  Keys missing from ``base`` change nothing.
    """
    keys = as_list(key)
    cols = [c for c in updates.columns if c not in keys and c != seq and c in base.columns]
    if seq is not None:
        latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_u"))
    else:
        latest = first_per_key(updates, keys).select(*keys, F.struct(*cols).alias("_u"))
    latest = latest.withColumn("_hit", F.lit(True))
    j = base.join(latest, keys, "left")
    out = [
        F.when(F.col("_hit").isNotNull(), F.col("_u")[c]).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in base.columns
    ]
    return j.select(*out)


def delete_rows(base: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``base`` without the rows whose key appears in ``keys``."""
    k = as_list(key)
    return base.join(keys.select(*k).dropna().distinct(), k, "left_anti")


def assign_ids(
    rows: DataFrame, base: DataFrame, id_col: str, order: str, name: str = "new_id", pieces: int | None = None
) -> DataFrame:
    """Number ``rows`` densely by ``order`` from the largest ``base`` id plus 1.

    The numbering is repeatable: the same input gives the same ids.
    """
    start = base.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0]
    numbered = dense_positions(rows, order, "_pos", pieces)
    return numbered.withColumn(name, F.lit(start) + F.col("_pos")).drop("_pos")


def snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so later changes to its
    sources cannot change what it holds."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _rows_named(rows: DataFrame, id_field: str, changes: DataFrame) -> DataFrame:
    """The ``rows`` whose id is the ``_id`` of a change.

    The rows stream past a hash table of the ids, so a large table is neither
    sorted nor gathered in memory for the sake of the few rows that changed.
    """
    named = changes.select(F.col("_id").alias(id_field)).hint("shuffle_hash")
    return rows.join(named, id_field, "left_semi").select(*rows.columns)


def judge_feed(
    rows: DataFrame,
    changes: DataFrame,
    id_field: str,
    seq: str = "seq",
    op: str = "op",
    pieces: int | None = None,
) -> DataFrame:
    """Decide which changes of a feed apply, in ``seq`` order.

    A change's row id is ``after.<id_field>``, else ``before.<id_field>``.
    ``INSERT`` applies when the row is absent, ``UPDATE`` and ``DELETE`` when
    it is present; any other change is skipped.  Presence before a change is
    set by the last ``INSERT`` (present) or ``DELETE`` (absent) before it,
    whether or not that one applied, and otherwise by ``rows``.  Returns the
    distinct changes with ``_id`` and ``applied``.
    """
    feed = first_per_key(changes, seq).withColumn(
        "_id", F.coalesce(F.col(f"after.{id_field}"), F.col(f"before.{id_field}"))
    )
    marker = F.when(F.col(op) == INSERT, F.lit(True)).when(F.col(op) == DELETE, F.lit(False))
    scanned = last_before(feed, "_id", seq, marker, "_was", pieces)
    existing = _rows_named(rows.select(id_field), id_field, feed).distinct()
    existing = existing.select(F.col(id_field).alias("_id"), F.lit(True).alias("_exists"))
    j = scanned.join(existing, "_id", "left")
    present = F.coalesce(F.col("_was"), F.col("_exists").isNotNull())
    applied = ((F.col(op) == INSERT) & ~present) | (F.col(op).isin(UPDATE, DELETE) & present)
    return j.withColumn("applied", F.coalesce(applied, F.lit(False))).drop("_was", "_exists")


def apply_feed(rows: DataFrame, judged: DataFrame, id_field: str, seq: str = "seq", op: str = "op") -> DataFrame:
    """The rows after the applied changes of a judged feed.

    Rows never changed keep their values; others take those of their last
    applied change, and a row whose last applied change deletes it is gone.
    A change without new values leaves a row of NULLs that keeps its id.
    """
    last = (
        judged.filter(F.col("applied"))
        .groupBy("_id")
        .agg(F.max_by(F.struct(F.col(op).alias("_op"), F.col("after").alias("_after")), F.col(seq)).alias("_l"))
    )
    # The rows stream past the changed ids and need no sort.
    kept = rows.join(last.select(F.col("_id").alias(id_field)).hint("shuffle_hash"), id_field, "left_anti")
    values = {c: F.col(f"_l._after.{c}") for c in rows.columns}
    values[id_field] = F.coalesce(values[id_field], F.col("_id"))
    changed = last.filter(F.col("_l._op") != DELETE).select(*(v.alias(c) for c, v in values.items()))
    return kept.unionByName(changed)


def changed_rows(
    rows: DataFrame, judged: DataFrame, id_field: str, seq: str = "seq", op: str = "op", pieces: int | None = None
) -> DataFrame:
    """The applied changes of a judged feed with the row as it really was before
    (``had``) and is after (``has``); NULL where it was or is absent.

    The feed's own ``before`` may be out of date where changes were skipped.
    """
    applied = judged.where("applied").select(seq, op, "_id", F.col("after").alias("has"))
    traced = last_before(applied, "_id", seq, F.struct("has"), "_last", pieces)
    stored = _rows_named(rows, id_field, applied).select(
        F.col(id_field).alias("_id"), F.struct(*[F.col(c) for c in applied.schema["has"].dataType.names]).alias("_row")
    )
    had = F.when(F.col(op) == INSERT, None).when(F.col("_last").isNotNull(), F.col("_last.has")).otherwise(F.col("_row"))
    return traced.join(stored, "_id", "left").select(
        seq, F.col("_id").alias(id_field), had.alias("had"), F.when(F.col(op) != DELETE, F.col("has")).alias("has")
    )


def audit_feed(
    rows: DataFrame, judged: DataFrame, id_field: str, seq: str = "seq", op: str = "op", pieces: int | None = None
) -> DataFrame:
    """The changes of a judged feed with the row each one ``found`` and its ``problem``.

    Each change is held against the row that the applied changes before it left.
    The first of these that fits is its problem, otherwise NULL: ``INVALID``
    (unknown operation, or no row id), ``PRESENT`` (an insert finds its row),
    ``ABSENT`` (an update or delete finds none), ``NO_AFTER`` (an insert or
    update without new values), ``STALE`` (``before`` is not the row found).
    ``rows`` has each id once.
    """
    names = rows.columns
    after = F.struct(*[F.coalesce(f"after.{c}", "_id").alias(c) if c == id_field else F.col(f"after.{c}") for c in names])
    left = F.when(F.col("applied"), F.struct((F.col(op) == DELETE).alias("gone"), after.alias("row")))
    traced = last_before(judged, "_id", seq, left, "_last", pieces)
    stored = _rows_named(rows, id_field, judged).select(F.col(id_field).alias("_id"), F.struct(*names).alias("_row"))
    found = F.when(F.col("_last").isNull(), F.col("_row")).when(~F.col("_last.gone"), F.col("_last.row"))
    same = F.lit(True)
    for c in names:
        same = same & F.col(f"before.{c}").eqNullSafe(F.col(f"found.{c}"))
    inserts, present = F.col(op) == INSERT, F.col("found").isNotNull()
    problem = (
        F.when(F.col("_id").isNull() | ~F.coalesce(F.col(op).isin(INSERT, UPDATE, DELETE), F.lit(False)), "INVALID")
        .when(inserts & present, "PRESENT")
        .when(~inserts & ~present, "ABSENT")
        .when((F.col(op) != DELETE) & F.col("after").isNull(), "NO_AFTER")
        .when(~inserts & (F.col("before").isNull() | ~same), "STALE")
    )
    held = traced.join(stored, "_id", "left").withColumn("found", found)
    return held.withColumn("problem", problem).drop("_last", "_row")


def touched_keys(judged: DataFrame, key_field: str) -> DataFrame:
    """The parent keys touched by applied changes, with the number of changes
    touching each; a change that moves a row counts for both parents."""
    keys = F.array_distinct(F.array(F.col(f"before.{key_field}"), F.col(f"after.{key_field}")))
    return (
        judged.filter(F.col("applied"))
        .select(F.explode(keys).alias(key_field))
        .filter(F.col(key_field).isNotNull())
        .groupBy(key_field)
        .agg(F.count(F.lit(1)).alias("changes"))
    )
