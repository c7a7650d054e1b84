"""Read-only audits of the billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import MONEY_SUM, amount_sum, line_amount
from ledgerguard.operators import audits as A
from ledgerguard.operators.graph import dependency_levels
from ledgerguard.operators.scans import running_max_before
from ledgerguard.plans.billing import INVOICE_KEY, TOTAL, amount, known_states, status_rules, tables
from ledgerguard.session import materialize, run_folder
from ledgerguard.sources.tables import read_table, write_table


def find_hire_before_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows hired strictly before they were born."""
    (staff,) = tables(spark, data_dir, "staff")
    return A.find_order_violations(staff, "birth_date", "hire_date").select(
        "employee_id", "birth_date", "hire_date"
    )


HIRE_BEFORE_BIRTH_SQL = """
SELECT employee_id, birth_date, hire_date FROM staff WHERE hire_date < birth_date
"""


def find_duplicate_shopper_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail values held by several shoppers, compared exactly."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    return A.find_duplicates(shoppers.select("email"), "email")


DUPLICATE_SHOPPER_EMAILS_SQL = """
SELECT email, count(*) AS occurrences FROM shoppers GROUP BY email HAVING count(*) > 1
"""


def find_repeated_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed sequence numbers delivered more than once."""
    (changes,) = tables(spark, data_dir, "line_changes")
    return A.find_duplicates(changes.select("seq"), "seq")


REPEATED_CHANGE_ROWS_SQL = """
SELECT seq, count(*) AS occurrences FROM line_changes GROUP BY seq HAVING count(*) > 1
"""


def reconcile_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice's stored total beside the sum of its lines, labelled."""
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    return A.reconcile_totals(bills, lines, INVOICE_KEY, TOTAL, amount())


# The sum of an invoice's lines, 0 without lines: shared by the total audits.
_CALCULATED = """
WITH sums AS (
  SELECT invoice_id, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS s
  FROM bill_lines GROUP BY invoice_id
), calc AS (
  SELECT b.*, CAST(coalesce(s.s, 0) AS DECIMAL(38,2)) AS calculated_total
  FROM bills b LEFT JOIN sums s USING (invoice_id)
)
"""

RECONCILE_INVOICE_TOTALS_SQL = _CALCULATED + """
SELECT invoice_id, total AS stored_total, calculated_total,
       CASE WHEN total IS NOT NULL AND total = calculated_total THEN 'CORRECT' ELSE 'INCORRECT' END AS result
FROM calc
"""


def find_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose non-NULL total differs from their lines, with the difference."""
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    return A.find_total_mismatches(bills, lines, INVOICE_KEY, TOTAL, amount())


TOTAL_MISMATCHES_SQL = _CALCULATED + """
SELECT invoice_id, total AS stored_total, calculated_total,
       CAST(total - calculated_total AS DECIMAL(38,2)) AS difference
FROM calc WHERE total IS NOT NULL AND total <> calculated_total
"""


def summarize_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice total audit reduced to one pass-or-fail row."""
    return A.summarize_audit(find_total_mismatches(spark, data_dir))


SUMMARIZE_TOTAL_AUDIT_SQL = _CALCULATED + """
SELECT count(*) AS violations, 'Found ' || CAST(count(*) AS VARCHAR) || ' inconsistencies' AS message,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM calc WHERE total IS NOT NULL AND total <> calculated_total
"""


def find_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose invoice does not exist.

    The lines stream past a hash table of the invoice ids, so an invoice that
    holds a large share of them is not sorted in one task.
    """
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    return lines.join(bills.select(INVOICE_KEY).hint("shuffle_hash"), INVOICE_KEY, "left_anti").select(
        "invoice_line_id", "invoice_id", line_amount().alias("line_amount")
    )


ORPHAN_LINES_SQL = """
SELECT invoice_line_id, invoice_id, CAST(unit_price * quantity AS DECIMAL(21,2)) AS line_amount
FROM bill_lines l WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.invoice_id = l.invoice_id)
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated values of the declared keys, which Parquet does not enforce."""
    staff, shoppers, bills, lines, rules = tables(
        spark, data_dir, "staff", "shoppers", "bills", "bill_lines", "state_rules"
    )
    parts = [
        A.key_violations(staff, "employee_id", "staff.employee_id"),
        A.key_violations(shoppers, "customer_id", "shoppers.customer_id"),
        A.key_violations(bills, "invoice_id", "bills.invoice_id"),
        A.key_violations(lines, "invoice_line_id", "bill_lines.invoice_line_id"),
        A.key_violations(rules, "rule_id", "state_rules.rule_id"),
        A.key_violations(
            rules, ["table_name", "column_name", "from_state", "to_state"], "state_rules.rule"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pk_sql(table: str, cols: list[str], name: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    keys = ", ".join(cols)
    return f"""
SELECT '{name}' AS key_name,
  (SELECT count(*) FROM {table} WHERE {nulls}) AS null_rows,
  (SELECT count(*) FROM (SELECT {keys} FROM {table} WHERE NOT ({nulls}) GROUP BY {keys} HAVING count(*) > 1)) AS duplicate_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE NOT ({nulls}) GROUP BY {keys} HAVING count(*) > 1)) AS duplicate_rows
"""


PRIMARY_KEYS_SQL = (
    "SELECT key_name, CAST(null_rows AS BIGINT) AS null_rows, CAST(duplicate_values AS BIGINT) AS duplicate_values,"
    " CAST(duplicate_rows AS BIGINT) AS duplicate_rows,"
    " CASE WHEN null_rows = 0 AND duplicate_values = 0 AND duplicate_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS result"
    " FROM ("
    + " UNION ALL ".join(
        [
            _pk_sql("staff", ["employee_id"], "staff.employee_id"),
            _pk_sql("shoppers", ["customer_id"], "shoppers.customer_id"),
            _pk_sql("bills", ["invoice_id"], "bills.invoice_id"),
            _pk_sql("bill_lines", ["invoice_line_id"], "bill_lines.invoice_line_id"),
            _pk_sql("state_rules", ["rule_id"], "state_rules.rule_id"),
            _pk_sql("state_rules", ["table_name", "column_name", "from_state", "to_state"], "state_rules.rule"),
        ]
    )
    + ")"
)

# The references the billing schema implies: (child, column, parent, key).
FOREIGN_KEYS = (
    ("bill_lines", "invoice_id", "bills", "invoice_id"),
    ("bills", "customer_id", "shoppers", "customer_id"),
    ("shoppers", "support_rep_id", "staff", "employee_id"),
    ("staff", "reports_to", "staff", "employee_id"),
    ("status_requests", "invoice_id", "bills", "invoice_id"),
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and dangling references, for each reference of the billing schema."""
    out = None
    for child, col, parent, key in FOREIGN_KEYS:
        part = A.reference_violations(
            read_table(spark, data_dir, child), col, read_table(spark, data_dir, parent), key,
            f"{child}.{col} -> {parent}.{key}",
        )
        out = part if out is None else out.unionByName(part)
    return out


FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}.{col} -> {p}.{k}' AS relation,
  CAST(count(*) FILTER (WHERE x.{col} IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})) AS BIGINT) AS orphan_rows,
  CASE WHEN count(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})) = 0
       THEN 'PASS' ELSE 'FAIL' END AS result
FROM {c} x"""
    for c, col, p, k in FOREIGN_KEYS
)


def find_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per stored status value that the status diagram does not know."""
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    known = known_states(status_rules(rules))
    per_status = bills.groupBy("status").agg(F.count(F.lit(1)).alias("invoices"))
    return per_status.join(known, per_status["status"] == known["state"], "left_anti")


UNKNOWN_STATES_SQL = """
WITH known AS (
  SELECT from_state AS s FROM state_rules WHERE table_name = 'bills' AND column_name = 'status'
  UNION SELECT to_state FROM state_rules WHERE table_name = 'bills' AND column_name = 'status'
)
SELECT status, count(*) AS invoices FROM bills
WHERE status IS NULL OR status NOT IN (SELECT s FROM known)
GROUP BY status
"""


def invoice_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of integrity flags per invoice."""
    bills, lines, shoppers, rules = tables(spark, data_dir, "bills", "bill_lines", "shoppers", "state_rules")
    per_invoice = lines.groupBy(INVOICE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"), amount_sum(amount()).alias("_calc")
    )
    known = known_states(status_rules(rules)).withColumnRenamed("state", "status")
    known = known.withColumn("_known", F.lit(True))
    customers = shoppers.select("customer_id").distinct().withColumn("_customer", F.lit(True))
    j = (
        bills.select(INVOICE_KEY, "customer_id", TOTAL, "status")
        .join(per_invoice, INVOICE_KEY, "left")
        .join(known, "status", "left")
        .join(customers, "customer_id", "left")
    )
    calc = F.coalesce(F.col("_calc"), F.lit(0).cast(MONEY_SUM))
    total_ok = F.coalesce(F.col(TOTAL) == calc, F.lit(False))
    status_known = F.col("_known").isNotNull()
    customer_known = F.col("_customer").isNotNull()
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    flags = j.select(
        INVOICE_KEY,
        total_ok.alias("total_ok"),
        status_known.alias("status_known"),
        customer_known.alias("customer_known"),
        line_count.alias("line_count"),
    )
    problems = sum(
        F.when(~F.col(c), F.lit(1)).otherwise(F.lit(0)) for c in ("total_ok", "status_known", "customer_known")
    ) + F.when(F.col("line_count") == 0, F.lit(1)).otherwise(F.lit(0))
    return flags.withColumn("problems", problems.cast("int"))


INVOICE_HEALTH_REPORT_SQL = """
WITH per AS (
  SELECT invoice_id, count(*) AS line_count, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS calc
  FROM bill_lines GROUP BY invoice_id
), known AS (
  SELECT from_state AS s FROM state_rules WHERE table_name = 'bills' AND column_name = 'status'
  UNION SELECT to_state FROM state_rules WHERE table_name = 'bills' AND column_name = 'status'
), flags AS (
  SELECT b.invoice_id,
    coalesce(b.total = coalesce(p.calc, 0), false) AS total_ok,
    coalesce(b.status IN (SELECT s FROM known), false) AS status_known,
    EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = b.customer_id) AS customer_known,
    CAST(coalesce(p.line_count, 0) AS BIGINT) AS line_count
  FROM bills b LEFT JOIN per p USING (invoice_id)
)
SELECT *, CAST((NOT total_ok)::INT + (NOT status_known)::INT + (NOT customer_known)::INT
               + (line_count = 0)::INT AS INT) AS problems
FROM flags
"""


def invoice_total_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of invoice date: invoices, NULL totals, mismatches and their drift."""
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    j = A.with_calculated_total(bills.select(INVOICE_KEY, "invoice_date", TOTAL), lines, INVOICE_KEY, amount())
    diff = F.col(TOTAL) - F.col("calculated_total")
    mismatched = F.col(TOTAL).isNotNull() & (diff != 0)
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        j.groupBy(F.trunc(F.col("invoice_date"), "month").cast("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count(F.when(F.col(TOTAL).isNull(), F.lit(1))).alias("null_totals"),
            F.count(F.when(mismatched, F.lit(1))).alias("mismatched"),
            F.coalesce(F.sum(F.when(mismatched, diff)), zero).cast(MONEY_SUM).alias("net_difference"),
            F.coalesce(F.sum(F.when(mismatched, F.abs(diff))), zero).cast(MONEY_SUM).alias("abs_difference"),
        )
    )


TOTAL_DRIFT_BY_MONTH_SQL = _CALCULATED + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
  count(*) AS invoices,
  count(*) FILTER (WHERE total IS NULL) AS null_totals,
  count(*) FILTER (WHERE total IS NOT NULL AND total <> calculated_total) AS mismatched,
  CAST(coalesce(sum(total - calculated_total) FILTER (WHERE total <> calculated_total), 0) AS DECIMAL(38,2)) AS net_difference,
  CAST(coalesce(sum(abs(total - calculated_total)) FILTER (WHERE total <> calculated_total), 0) AS DECIMAL(38,2)) AS abs_difference
FROM calc GROUP BY 1
"""


TOP_INVOICES = 20


def top_invoices_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty invoice ids with the most lines, ties broken by smaller id."""
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    per = lines.groupBy(INVOICE_KEY).agg(
        F.count(F.lit(1)).alias("lines"), amount_sum(amount()).alias("calculated_total")
    )
    # Used twice below; kept, so that the lines are counted once.
    top = materialize(per.orderBy(F.col("lines").desc(), F.col(INVOICE_KEY).asc()).limit(TOP_INVOICES))
    hits = bills.select(INVOICE_KEY).join(F.broadcast(top.select(INVOICE_KEY)), INVOICE_KEY, "left_semi")
    ranked = top.join(F.broadcast(hits.withColumn("in_bills", F.lit(True))), INVOICE_KEY, "left")
    order = Window.orderBy(F.col("lines").desc(), F.col(INVOICE_KEY).asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        INVOICE_KEY,
        "lines",
        "calculated_total",
        F.coalesce(F.col("in_bills"), F.lit(False)).alias("in_bills"),
    )


TOP_INVOICES_BY_LINES_SQL = """
WITH per AS (
  SELECT invoice_id, count(*) AS lines, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS calculated_total
  FROM bill_lines GROUP BY invoice_id
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, invoice_id) AS INT) AS rank, invoice_id, lines, calculated_total,
       EXISTS (SELECT 1 FROM bills b WHERE b.invoice_id = per.invoice_id) AS in_bills
FROM per ORDER BY lines DESC, invoice_id LIMIT 20
"""


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised e-mails (outer spaces removed, lower-cased) that several distinct raw values share."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    norm = F.lower(F.btrim(F.col("email"), F.lit(" ")))
    per_raw = (
        shoppers.filter(F.col("email").isNotNull())
        .select(norm.alias("normalized"), "email")
        .filter(F.col("normalized") != "")
        .groupBy("normalized", "email")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_raw.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("shoppers"))
        .filter(F.col("variants") >= 2)
    )


EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(trim(email, ' ')) AS normalized, count(DISTINCT email) AS variants, count(*) AS shoppers
FROM shoppers WHERE email IS NOT NULL AND trim(email, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""


def preflight_checks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The offending rows of each pre-load audit, by check name."""
    return {
        "hire_before_birth": find_hire_before_birth(spark, data_dir),
        "duplicate_email": find_duplicate_shopper_emails(spark, data_dir),
        "total_mismatch": find_total_mismatches(spark, data_dir),
    }


def preflight_integrity_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the three pre-load audits, write each one's offending rows as a side
    listing, and report one pass-or-fail row per check."""
    out_dir = out_dir or run_folder(spark, "preflight_integrity_check")
    rows = None
    for name, offending in preflight_checks(spark, data_dir).items():
        path = write_table(offending, f"{out_dir}/{name}")
        written = spark.read.parquet(path)
        part = written.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"),
            "violations",
            F.when(F.col("violations") == 0, F.lit(A.PASS)).otherwise(F.lit(A.FAIL)).alias("result"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


PREFLIGHT_INTEGRITY_CHECK_SQL = _CALCULATED + """
, counts AS (
  SELECT 'hire_before_birth' AS check_name, (SELECT count(*) FROM staff WHERE hire_date < birth_date) AS violations
  UNION ALL SELECT 'duplicate_email', (SELECT count(*) FROM (SELECT email FROM shoppers GROUP BY email HAVING count(*) > 1))
  UNION ALL SELECT 'total_mismatch', (SELECT count(*) FROM calc WHERE total IS NOT NULL AND total <> calculated_total)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM counts
"""


def find_backdated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices dated earlier than some invoice with a smaller id: ids are
    issued in time order, so such a date was back-dated or mistyped.  Each
    row carries the latest date among the smaller ids."""
    (bills,) = tables(spark, data_dir, "bills")
    picked = bills.select(INVOICE_KEY, "invoice_date")
    scanned = running_max_before(picked, INVOICE_KEY, "invoice_date", "latest_earlier_date")
    return scanned.filter(F.col("invoice_date") < F.col("latest_earlier_date"))


BACKDATED_INVOICES_SQL = """
SELECT * FROM (
  SELECT invoice_id, invoice_date,
    max(invoice_date) OVER (ORDER BY invoice_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM bills
) WHERE invoice_date < latest_earlier_date
"""


def find_suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose factors cannot give a sensible amount, with the first
    problem found: a NULL price, a NULL quantity, a quantity of zero or less,
    or a negative price.  Total audits skip NULL products silently, so these
    lines explain totals that look right but are not."""
    (lines,) = tables(spark, data_dir, "bill_lines")
    problem = (
        F.when(F.col("unit_price").isNull(), F.lit("NULL_PRICE"))
        .when(F.col("quantity").isNull(), F.lit("NULL_QUANTITY"))
        .when(F.col("quantity") <= 0, F.lit("NON_POSITIVE_QUANTITY"))
        .when(F.col("unit_price") < 0, F.lit("NEGATIVE_PRICE"))
    )
    return lines.select("invoice_line_id", INVOICE_KEY, problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


SUSPECT_LINES_SQL = """
SELECT * FROM (
  SELECT invoice_line_id, invoice_id,
    CASE WHEN unit_price IS NULL THEN 'NULL_PRICE' WHEN quantity IS NULL THEN 'NULL_QUANTITY'
         WHEN quantity <= 0 THEN 'NON_POSITIVE_QUANTITY' WHEN unit_price < 0 THEN 'NEGATIVE_PRICE' END AS problem
  FROM bill_lines
) WHERE problem IS NOT NULL
"""


def track_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks sold at more than one unit price: a line copies its track's price
    when it is written, so several prices for one track mean the copies
    drifted.  Lines are first counted per track and price, so a heavily sold
    track costs one partial count per task."""
    (lines,) = tables(spark, data_dir, "bill_lines")
    per_price = (
        lines.filter(F.col("unit_price").isNotNull())
        .groupBy("track_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_price.groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.sum("_n").cast("bigint").alias("lines"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .filter(F.col("prices") > 1)
    )


TRACK_PRICE_DRIFT_SQL = """
SELECT track_id, count(DISTINCT unit_price) AS prices, count(*) AS lines,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM bill_lines WHERE unit_price IS NOT NULL
GROUP BY track_id HAVING count(DISTINCT unit_price) > 1
"""


def staff_reporting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff member's depth in the reporting hierarchy: 0 at the top (no
    manager, or a manager who is not on the staff), else one more than the
    manager's.  A reporting chain that loops gives NULL to every member on or
    below the loop."""
    (staff,) = tables(spark, data_dir, "staff")
    nodes = staff.select(F.col("employee_id").alias("node"))
    deps = staff.filter(F.col("reports_to").isNotNull()).select(
        F.col("employee_id").alias("node"), F.col("reports_to").alias("dep")
    )
    levels = dependency_levels(nodes, deps).withColumnRenamed("node", "employee_id")
    return staff.select("employee_id", "reports_to").join(levels, "employee_id")
