"""Jobs that apply the line change feed and keep invoice totals current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import MONEY_SUM
from ledgerguard.operators import audits as A
from ledgerguard.operators import changes as C
from ledgerguard.operators import totals as TT
from ledgerguard.plans.billing import INVOICE_KEY, TOTAL, amount, tables
from ledgerguard.session import ensure_checkpoint_dir, materialize, run_folder
from ledgerguard.sources.tables import write_table

LINE_ID = "invoice_line_id"


def judged_feed(spark: SparkSession, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The distinct changes with their ``applied`` verdicts, materialized once."""
    ensure_checkpoint_dir(spark)
    return C.judge_feed(lines, changes, LINE_ID).transform(materialize)


def upsert_line_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into bill_lines in commit order and write the new lines."""
    out_dir = out_dir or run_folder(spark, "upsert_line_changes")
    lines, changes = tables(spark, data_dir, "bill_lines", "line_changes")
    final = C.apply_feed(lines, judged_feed(spark, lines, changes), LINE_ID)
    return spark.read.parquet(write_table(final, f"{out_dir}/bill_lines"))


# The feed applied as one change at a time would: presence before a change is
# set by the last INSERT or DELETE of the same line before it.
_APPLIED = """
WITH feed AS (SELECT DISTINCT ON (seq) * FROM line_changes ORDER BY seq),
f AS (SELECT *, coalesce(after.invoice_line_id, before.invoice_line_id) AS lid FROM feed),
w AS (
  SELECT *, last_value(CASE WHEN op = 'INSERT' THEN true WHEN op = 'DELETE' THEN false END IGNORE NULLS)
    OVER (PARTITION BY lid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was
  FROM f
),
j AS (
  SELECT w.*, coalesce(was, EXISTS (SELECT 1 FROM bill_lines l WHERE l.invoice_line_id = w.lid)) AS present FROM w
),
applied AS (SELECT * FROM j WHERE (op = 'INSERT' AND NOT present) OR (op IN ('UPDATE', 'DELETE') AND present)),
last AS (SELECT lid, arg_max_null(op, seq) AS lop, arg_max_null(after, seq) AS la FROM applied GROUP BY lid),
final_lines AS (
  SELECT * FROM bill_lines l WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.lid = l.invoice_line_id)
  UNION ALL
  SELECT coalesce(la.invoice_line_id, lid), la.invoice_id, la.track_id, la.unit_price, la.quantity FROM last WHERE lop <> 'DELETE'
),
touched AS (
  SELECT invoice_id, count(*) AS changes FROM (
    SELECT unnest(list_distinct([before.invoice_id, after.invoice_id])) AS invoice_id FROM applied
  ) WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
"""

UPSERT_LINE_CHANGES_SQL = _APPLIED + "SELECT * FROM final_lines"


def audit_line_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Is the change feed complete, so that every change starts from what the ones before it left?

    Writes the changes with a problem, each with the line as it found it, and
    returns one row per kind of problem.
    """
    out_dir = out_dir or run_folder(spark, "audit_line_changes")
    lines, changes = tables(spark, data_dir, "bill_lines", "line_changes")
    audited = C.audit_feed(lines, judged_feed(spark, lines, changes), LINE_ID)
    faulty = audited.where("problem is not null").select(*changes.columns, "problem", "found")
    written = spark.read.parquet(write_table(faulty, f"{out_dir}/line_change_problems"))
    met = written.groupBy("problem").agg(F.count(F.lit(1)).alias("_changes"), F.min("seq").alias("first_seq"))
    kinds = spark.range(1).select(F.explode(F.array(*map(F.lit, C.FEED_PROBLEMS))).alias("problem"))
    changes_met = F.coalesce("_changes", F.lit(0))
    return kinds.join(met, "problem", "left").select(
        "problem", changes_met.alias("changes"), "first_seq",
        F.when(changes_met == 0, "PASS").otherwise("FAIL").alias("result"),
    )


AUDIT_LINE_CHANGES_SQL = _APPLIED + """
, traced AS (
  SELECT j.*, last_value(CASE WHEN (op = 'INSERT' AND NOT present) OR (op IN ('UPDATE', 'DELETE') AND present)
      THEN {'op': op, 'line': {'invoice_line_id': lid, 'invoice_id': after.invoice_id, 'track_id': after.track_id,
                               'unit_price': after.unit_price, 'quantity': after.quantity}} END IGNORE NULLS)
    OVER (PARTITION BY lid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM j
),
held AS (
  SELECT t.*, CASE WHEN prior IS NOT NULL THEN prior.line ELSE {'invoice_line_id': l.invoice_line_id,
      'invoice_id': l.invoice_id, 'track_id': l.track_id, 'unit_price': l.unit_price, 'quantity': l.quantity} END AS line
  FROM traced t LEFT JOIN bill_lines l ON l.invoice_line_id = t.lid
),
problems AS (
  SELECT seq, CASE
    WHEN lid IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'INVALID'
    WHEN op = 'INSERT' AND present THEN 'PRESENT'
    WHEN op <> 'INSERT' AND NOT present THEN 'ABSENT'
    WHEN op <> 'DELETE' AND after IS NULL THEN 'NO_AFTER'
    WHEN op <> 'INSERT' AND (before IS NULL
      OR before.invoice_line_id IS DISTINCT FROM line.invoice_line_id OR before.invoice_id IS DISTINCT FROM line.invoice_id
      OR before.track_id IS DISTINCT FROM line.track_id OR before.unit_price IS DISTINCT FROM line.unit_price
      OR before.quantity IS DISTINCT FROM line.quantity) THEN 'STALE' END AS problem
  FROM held
)
SELECT k.problem, count(seq) AS changes, min(seq) AS first_seq, CASE WHEN count(seq) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM (SELECT unnest(['INVALID', 'PRESENT', 'ABSENT', 'NO_AFTER', 'STALE']) AS problem) k LEFT JOIN problems p USING (problem)
GROUP BY k.problem
"""


def touched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose totals the feed obliges to be recomputed, with the number of applied changes touching each."""
    bills, lines, changes = tables(spark, data_dir, "bills", "bill_lines", "line_changes")
    touched = C.touched_keys(C.judge_feed(lines, changes, LINE_ID), INVOICE_KEY)
    known = bills.select(INVOICE_KEY).distinct().withColumn("in_bills", F.lit(True))
    return touched.join(known, INVOICE_KEY, "left").select(
        INVOICE_KEY, "changes", F.coalesce(F.col("in_bills"), F.lit(False)).alias("in_bills")
    )


TOUCHED_INVOICES_SQL = _APPLIED + """
SELECT invoice_id, changes, EXISTS (SELECT 1 FROM bills b WHERE b.invoice_id = touched.invoice_id) AS in_bills
FROM touched
"""


def delete_lines_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """bill_lines without every line that the feed deletes at any point."""
    lines, changes = tables(spark, data_dir, "bill_lines", "line_changes")
    doomed = changes.filter(F.col("op") == C.DELETE).select(F.col(f"before.{LINE_ID}").alias(LINE_ID))
    return C.delete_rows(lines, doomed, LINE_ID)


DELETE_LINES_BY_FEED_SQL = """
SELECT * FROM bill_lines l WHERE NOT EXISTS (
  SELECT 1 FROM line_changes c WHERE c.op = 'DELETE' AND c.before.invoice_line_id = l.invoice_line_id)
"""


def sync_tables(
    spark: SparkSession, bills: DataFrame, lines: DataFrame, changes: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the feed to the lines, recompute the touched totals, and write both
    new tables under ``out_dir``.  Returns the written lines, the written
    bills and the touched keys.  Rerunning writes the same two tables."""
    judged = judged_feed(spark, lines, changes)
    final = C.apply_feed(lines, judged, LINE_ID)
    new_lines = spark.read.parquet(write_table(final, f"{out_dir}/bill_lines"))
    touched = C.touched_keys(judged, INVOICE_KEY)
    maintained = TT.maintain_totals(bills, new_lines, touched, INVOICE_KEY, TOTAL, amount())
    new_bills = spark.read.parquet(write_table(maintained, f"{out_dir}/bills_with_flags"))
    write_table(new_bills.select(*bills.columns), f"{out_dir}/bills")
    return new_lines, new_bills, touched


def sync_line_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the feed, recompute the touched invoices' totals and write new bill_lines and bills."""
    out_dir = out_dir or run_folder(spark, "sync_line_changes")
    bills, lines, changes = tables(spark, data_dir, "bills", "bill_lines", "line_changes")
    _, new_bills, _ = sync_tables(spark, bills, lines, changes, out_dir)
    return new_bills.select(INVOICE_KEY, TOTAL, "touched")


SYNC_LINE_CHANGES_SQL = _APPLIED + """
, sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM final_lines GROUP BY invoice_id)
SELECT b.invoice_id,
  CASE WHEN t.invoice_id IS NOT NULL THEN CAST(coalesce(s.s, 0) AS DECIMAL(10,2)) ELSE b.total END AS total,
  t.invoice_id IS NOT NULL AS touched
FROM bills b LEFT JOIN touched t USING (invoice_id) LEFT JOIN sums s USING (invoice_id)
"""


def verify_total_maintenance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check that every touched invoice moved by exactly the change in its line
    sum and now equals its lines, against totals frozen before the feed."""
    out_dir = out_dir or run_folder(spark, "verify_total_maintenance")
    bills, lines, changes = tables(spark, data_dir, "bills", "bill_lines", "line_changes")
    frozen = C.snapshot(spark, bills.select(INVOICE_KEY, F.col(TOTAL).alias("stored_before")), f"{out_dir}/before")
    new_lines, new_bills, touched = sync_tables(spark, bills, lines, changes, out_dir)
    after = new_bills.filter(F.col("touched"))
    return A.check_total_change(
        frozen.withColumnRenamed("stored_before", TOTAL), after, lines, new_lines, touched, INVOICE_KEY, TOTAL,
        amount(),
    )


VERIFY_TOTAL_MAINTENANCE_SQL = _APPLIED + """
, after_sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM final_lines GROUP BY invoice_id),
before_sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM bill_lines GROUP BY invoice_id),
v AS (
  SELECT b.invoice_id, b.total AS stored_before,
    CAST(coalesce(a.s, 0) AS DECIMAL(10,2)) AS stored_after,
    CAST(coalesce(a.s, 0) AS DECIMAL(38,2)) AS calculated_after,
    CAST(b.total + coalesce(a.s, 0) - coalesce(p.s, 0) AS DECIMAL(38,2)) AS expected_after
  FROM bills b JOIN touched t USING (invoice_id)
  LEFT JOIN after_sums a USING (invoice_id) LEFT JOIN before_sums p USING (invoice_id)
)
SELECT *, CASE WHEN stored_after = expected_after AND stored_after = calculated_after THEN 'PASS' ELSE 'FAIL' END AS result
FROM v
"""


def snapshot_invoice_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Freeze invoice totals and statuses in their own folder and return the frozen copy."""
    out_dir = out_dir or run_folder(spark, "snapshot_invoice_totals")
    (bills,) = tables(spark, data_dir, "bills")
    return C.snapshot(spark, bills.select(INVOICE_KEY, TOTAL, "status"), f"{out_dir}/invoice_totals")


SNAPSHOT_INVOICE_TOTALS_SQL = "SELECT invoice_id, total, status FROM bills"


def repair_invoice_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite every total with the sum of its lines, write the repaired bills,
    and fail unless the written bills all reconcile with their lines."""
    out_dir = out_dir or run_folder(spark, "repair_invoice_totals")
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    repaired = TT.recompute_totals(bills, lines, INVOICE_KEY, TOTAL, amount())
    written = spark.read.parquet(write_table(repaired, f"{out_dir}/bills"))
    bad = A.reconcile_totals(written, lines, INVOICE_KEY, TOTAL, amount()).filter(F.col("result") != A.CORRECT)
    if bad.limit(1).count():
        raise RuntimeError("repaired invoice totals do not reconcile with their lines")
    old = bills.select(INVOICE_KEY, F.col(TOTAL).alias("old_total"))
    return written.select(INVOICE_KEY, F.col(TOTAL).alias("new_total")).join(old, INVOICE_KEY).select(
        INVOICE_KEY,
        "old_total",
        "new_total",
        (F.col("old_total").isNull() | (F.col("old_total") != F.col("new_total"))).alias("changed"),
    )


REPAIR_INVOICE_TOTALS_SQL = """
WITH sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM bill_lines GROUP BY invoice_id)
SELECT b.invoice_id, b.total AS old_total, CAST(coalesce(s.s, 0) AS DECIMAL(10,2)) AS new_total,
  b.total IS NULL OR b.total <> CAST(coalesce(s.s, 0) AS DECIMAL(10,2)) AS changed
FROM bills b LEFT JOIN sums s USING (invoice_id)
"""


def _invoice_moves(spark: SparkSession, lines: DataFrame, changes: DataFrame, pieces: int | None = None) -> DataFrame:
    """What every applied change adds to the invoices it touches."""
    changed = C.changed_rows(lines, judged_feed(spark, lines, changes), LINE_ID, pieces=pieces)
    return materialize(TT.parent_moves(changed, INVOICE_KEY, amount))


def trace_invoice_totals(spark: SparkSession, data_dir: str, pieces: int | None = None) -> DataFrame:
    """When and why did an invoice's total move?  Its total before and after every line change that touched it."""
    bills, lines, changes = tables(spark, data_dir, "bills", "bill_lines", "line_changes")
    return TT.trace_totals(bills, lines, _invoice_moves(spark, lines, changes, pieces), INVOICE_KEY, TOTAL, amount(), pieces=pieces)


# Every applied change with the line it replaced: that of the last applied change before it, or the stored one.
_MOVES = _APPLIED + """
, traced AS (
  SELECT seq, op, lid, after, lag(seq) OVER w AS prev_seq, lag(after) OVER w AS prev
  FROM applied WINDOW w AS (PARTITION BY lid ORDER BY seq)
), sides AS (
  SELECT seq, CASE WHEN prev_seq IS NULL THEN l.invoice_id ELSE prev.invoice_id END AS invoice_id,
    -(CASE WHEN prev_seq IS NULL THEN l.unit_price * l.quantity ELSE prev.unit_price * prev.quantity END) AS moved
  FROM traced LEFT JOIN bill_lines l ON l.invoice_line_id = lid WHERE op <> 'INSERT'
  UNION ALL
  SELECT seq, after.invoice_id, after.unit_price * after.quantity FROM traced WHERE op <> 'DELETE'
), moves AS (
  SELECT seq, invoice_id, coalesce(sum(moved), 0) AS moved FROM sides WHERE invoice_id IS NOT NULL GROUP BY ALL
), start_sums AS (SELECT invoice_id, coalesce(sum(unit_price * quantity), 0) AS s FROM bill_lines GROUP BY invoice_id)
"""

TRACE_INVOICE_TOTALS_SQL = _MOVES + """
, after_each AS (
  SELECT m.seq, m.invoice_id, b.total, coalesce(s.s, 0) + sum(m.moved) OVER (PARTITION BY m.invoice_id ORDER BY m.seq) AS t
  FROM moves m JOIN bills b USING (invoice_id) LEFT JOIN start_sums s USING (invoice_id)
)
SELECT seq, invoice_id,
  CAST(CASE WHEN row_number() OVER w = 1 THEN total ELSE lag(t) OVER w END AS DECIMAL(38,2)) AS total_before,
  CAST(t AS DECIMAL(38,2)) AS total_after
FROM after_each WINDOW w AS (PARTITION BY invoice_id ORDER BY seq)
"""

REVENUE_GROUP = ["billing_country", "month"]


def maintain_monthly_country_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep revenue per billing country and invoice month in step with the change feed.

    The summary is written as it stands, then moved by the signed amounts of the
    applied changes alone; no line is summed again.  A rerun writes the same.
    """
    out_dir = out_dir or run_folder(spark, "maintain_monthly_country_revenue")
    bills, lines, changes = tables(spark, data_dir, "bills", "bill_lines", "line_changes")
    month = F.trunc("invoice_date", "month").alias("month")
    groups = bills.select(INVOICE_KEY, "billing_country", month)

    def revenue(sums: DataFrame, value: str, how: str) -> DataFrame:
        total = F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM).alias("revenue")
        return groups.join(sums, INVOICE_KEY, how).groupBy(*REVENUE_GROUP).agg(total)

    stored = revenue(A.sum_by_key(lines, INVOICE_KEY, amount(), "_sum"), "_sum", "left")
    before = spark.read.parquet(write_table(stored, f"{out_dir}/revenue_before"))
    moved = _invoice_moves(spark, lines, changes).groupBy(INVOICE_KEY).agg(F.sum("moved").alias("_sum"))
    moved = revenue(moved, "_sum", "inner").withColumnRenamed("revenue", "_moved")
    same = F.col("b.billing_country").eqNullSafe(F.col("m.billing_country")) & F.col("b.month").eqNullSafe(F.col("m.month"))
    after = before.alias("b").join(moved.alias("m"), same, "left").select(
        "b.billing_country", "b.month", F.col("revenue").alias("revenue_before"),
        (F.col("revenue") + F.coalesce("_moved", F.lit(0))).cast(MONEY_SUM).alias("revenue_after"),
        F.col("_moved").isNotNull().alias("touched"),
    )
    return spark.read.parquet(write_table(after, f"{out_dir}/revenue"))


# Summed again from all lines, before and after the feed.
MONTHLY_COUNTRY_REVENUE_SQL = _MOVES + """
, final_sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM final_lines GROUP BY invoice_id)
SELECT billing_country, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
  CAST(coalesce(sum(s.s), 0) AS DECIMAL(38,2)) AS revenue_before, CAST(coalesce(sum(f.s), 0) AS DECIMAL(38,2)) AS revenue_after,
  bool_or(invoice_id IN (SELECT invoice_id FROM moves)) AS touched
FROM bills b LEFT JOIN start_sums s USING (invoice_id) LEFT JOIN final_sums f USING (invoice_id)
GROUP BY 1, 2
"""
