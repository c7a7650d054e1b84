"""Audits of existing data: date order, repeated values, derived totals.

Each audit is a read-only report.  Line sums are aggregated per parent key
before any join, so a parent holding a large share of the lines is reduced
to one partial sum per task by map-side aggregation instead of becoming a
hot join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import MONEY_SUM, amount_sum
from ledgerguard.operators.common import as_list

CORRECT, INCORRECT = "CORRECT", "INCORRECT"
PASS, FAIL = "PASS", "FAIL"


def find_order_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows whose ``later`` value strictly precedes their ``earlier`` value.

    Equal values pass, and so does a NULL on either side.
    """
    return df.filter(F.col(later) < F.col(earlier))


def find_duplicates(df: DataFrame, cols: str | Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Values of ``cols`` held by more than one row, with their row counts.

    Comparison is exact; NULLs form one group and are reported if repeated.
    """
    cols = as_list(cols)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def sum_by_key(lines: DataFrame, key: str, amount: Column, name: str = "calculated_total") -> DataFrame:
    """Exact DECIMAL(38,2) sum of ``amount`` per ``key``; NULL amounts are skipped."""
    return lines.groupBy(key).agg(amount_sum(amount).alias(name))


def lines_of(lines: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """The ``lines`` whose ``key`` is in ``parents``.

    The lines stream past a hash table of the keys: a parent that holds a large
    share of them is never sorted in one task.
    """
    return lines.join(parents.select(key).hint("shuffle_hash"), key, "left_semi")


def with_calculated_total(
    parents: DataFrame, lines: DataFrame, key: str, amount: Column, name: str = "calculated_total"
) -> DataFrame:
    """``parents`` plus the sum of their lines, 0 for a parent without lines.

    Lines whose key matches no parent are ignored.
    """
    sums = sum_by_key(lines, key, amount, name)
    return parents.join(sums, key, "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0).cast(MONEY_SUM))
    )


def reconcile_totals(
    parents: DataFrame, lines: DataFrame, key: str, total: str, amount: Column
) -> DataFrame:
    """Every parent with its stored total, the calculated total and a label.

    ``CORRECT`` needs a non-NULL stored total equal to the unrounded sum of
    the lines; a NULL stored total is ``INCORRECT``.
    """
    joined = with_calculated_total(parents.select(key, total), lines, key, amount)
    ok = F.col(total).isNotNull() & (F.col(total) == F.col("calculated_total"))
    return joined.select(
        F.col(key),
        F.col(total).alias("stored_total"),
        F.col("calculated_total"),
        F.when(ok, F.lit(CORRECT)).otherwise(F.lit(INCORRECT)).alias("result"),
    )


def find_total_mismatches(
    parents: DataFrame, lines: DataFrame, key: str, total: str, amount: Column
) -> DataFrame:
    """Parents whose non-NULL stored total differs from the sum of their lines.

    A NULL stored total is not listed, so this is not a filter on the
    ``INCORRECT`` rows of :func:`reconcile_totals`.
    """
    joined = with_calculated_total(parents.select(key, total), lines, key, amount)
    return joined.filter(
        F.col(total).isNotNull() & (F.col(total) != F.col("calculated_total"))
    ).select(
        F.col(key),
        F.col(total).alias("stored_total"),
        F.col("calculated_total"),
        (F.col(total) - F.col("calculated_total")).cast(MONEY_SUM).alias("difference"),
    )


def summarize_audit(violations: DataFrame) -> DataFrame:
    """One row for any violation listing, also an empty one: the count, a
    message and ``PASS`` or ``FAIL``."""
    n = F.count(F.lit(1))
    return violations.agg(n.alias("violations")).select(
        F.col("violations"),
        F.concat(F.lit("Found "), F.col("violations").cast("string"), F.lit(" inconsistencies")).alias("message"),
        F.when(F.col("violations") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("result"),
    )


def key_violations(df: DataFrame, key: str | Sequence[str], name: str) -> DataFrame:
    """One row for key ``name``: rows with a NULL key part, distinct non-NULL
    key values held by several rows, the rows holding them, and a result."""
    cols = as_list(key)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    counts = (
        df.select(*cols, any_null.alias("_null"))
        .groupBy("_null", *cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dup = (~F.col("_null")) & (F.col("_n") > 1)
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count(F.when(dup, F.lit(1))).cast("bigint").alias("duplicate_values"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(
        F.lit(name).alias("key_name"),
        "null_rows",
        "duplicate_values",
        "duplicate_rows",
        F.when(
            (F.col("null_rows") == 0) & (F.col("duplicate_values") == 0) & (F.col("duplicate_rows") == 0),
            F.lit(PASS),
        )
        .otherwise(F.lit(FAIL))
        .alias("result"),
    )


def reference_violations(
    child: DataFrame, ref: str, parent: DataFrame, parent_key: str, name: str
) -> DataFrame:
    """One row for reference ``name``: child rows whose reference is NULL, and
    child rows whose non-NULL reference matches no parent.

    Child rows are first counted per reference value, so a value shared by
    a large share of the rows travels as one partial count per task.
    """
    per_value = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_ref")).distinct().withColumn("_hit", F.lit(True))
    joined = per_value.join(parents, "_ref", "left")
    orphan = F.col("_ref").isNotNull() & F.col("_hit").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(
        F.lit(name).alias("relation"),
        "null_rows",
        "orphan_rows",
        F.when(F.col("orphan_rows") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("result"),
    )


def check_total_change(
    before: DataFrame,
    after: DataFrame,
    lines_before: DataFrame,
    lines_after: DataFrame,
    keys: DataFrame,
    key: str,
    total: str,
    amount: Column,
) -> DataFrame:
    """For each key in ``keys`` present in both versions of the parents: did its
    total move by exactly the change in its lines' sum, and does it now equal
    its lines?  A NULL total before fails."""
    picked = keys.select(key).distinct()
    zero = F.lit(0).cast(MONEY_SUM)
    cb = sum_by_key(lines_of(lines_before, picked, key), key, amount, "_cb")
    ca = sum_by_key(lines_of(lines_after, picked, key), key, amount, "_ca")
    j = (
        after.select(key, F.col(total).alias("stored_after"))
        .join(picked, key, "left_semi")
        .join(before.select(key, F.col(total).alias("stored_before")), key)
        .join(cb, key, "left")
        .join(ca, key, "left")
    )
    calculated = F.coalesce(F.col("_ca"), zero)
    expected = (F.col("stored_before") + calculated - F.coalesce(F.col("_cb"), zero)).cast(MONEY_SUM)
    out = j.select(
        key, "stored_before", "stored_after", calculated.cast(MONEY_SUM).alias("calculated_after"),
        expected.alias("expected_after"),
    )
    ok = F.coalesce(
        (F.col("stored_after") == F.col("expected_after")) & (F.col("stored_after") == F.col("calculated_after")),
        F.lit(False),
    )
    return out.withColumn("result", F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL)))
