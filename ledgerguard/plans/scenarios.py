"""Acceptance scenarios: do total maintenance and the status rules behave on every invoice?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import MONEY_SUM
from ledgerguard.operators.audits import sum_by_key
from ledgerguard.operators.totals import money_cast
from ledgerguard.operators.transitions import validate_transitions
from ledgerguard.plans.billing import INVOICE_KEY, TOTAL, amount, status_rules, tables

# What the scenarios do in turn to one extra line per invoice: its price and quantity afterwards (NULL: no line),
# whether that touched the invoice, and whether the total must also have moved by the line's amount.
TOTAL_STEPS = """VALUES
  (1, NULL, NULL, false, true), (2, 10.00, 2, true, true), (3, 10.00, 3, true, true),
  (4, 15.00, 3, true, true), (5, NULL, NULL, true, true), (6, NULL, NULL, true, false)
  AS steps(scenario, unit_price, quantity, changed, exact)"""
# The status an invoice is set to, the one then requested, and whether that must be accepted.
STATUS_STEPS = """VALUES
  (1, 'OPEN', 'PAID', true), (2, 'OPEN', 'CANCELLED', true), (3, 'PAID', 'CANCELLED', true), (4, 'PAID', 'OPEN', false),
  (5, 'CANCELLED', 'OPEN', false), (6, 'CANCELLED', 'PAID', false), (7, 'OPEN', 'OPEN', true)
  AS steps(scenario, old_status, new_status, allowed)"""


def run_acceptance_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six scenarios on totals and seven on statuses on every invoice; how many invoices pass each?

    The stored lines are summed once.  Each scenario's version of an invoice is
    that sum and the scenario's own line, so all versions are judged in one pass.
    The status rules judge a change alike for every invoice.
    """
    bills, lines, rules = tables(spark, data_dir, "bills", "bill_lines", "state_rules")
    steps = spark.sql(f"SELECT * FROM {TOTAL_STEPS}").withColumn("added", F.coalesce(amount(), F.lit(0)))
    versions = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in r.asDict().items()]) for r in steps.collect()]))
    stored = bills.select(INVOICE_KEY, F.col(TOTAL).alias("before")).join(sum_by_key(lines, INVOICE_KEY, amount(), "_sum"), INVOICE_KEY, "left")
    each = stored.select("before", F.coalesce("_sum", F.lit(0)).alias("_sum"), versions.alias("v")).select("before", "_sum", "v.*")
    held = (F.col("_sum") + F.col("added")).cast(MONEY_SUM)
    total = F.when(F.col("changed"), money_cast(held, bills.schema[TOTAL].dataType)).otherwise(F.col("before"))
    passes = (total == held) & (~F.col("exact") | (total == F.col("before") + F.col("added")))
    totals = each.groupBy("scenario").agg(F.count(F.lit(1)).alias("invoices"), F.count(F.when(passes, 1)).alias("passed"))

    judged = validate_transitions(spark.sql(f"SELECT * FROM {STATUS_STEPS}"), status_rules(rules))
    right = F.when(F.col("accepted") == F.col("allowed"), F.col("invoices")).otherwise(F.lit(0))
    counted = judged.withColumn("invoices", F.lit(bills.count()))
    return totals.select(F.lit("total").alias("suite"), "scenario", "invoices", "passed").union(
        counted.select(F.lit("status"), "scenario", "invoices", right.cast("long"))
    )


def _in_parentheses(steps: str) -> str:
    """The list as DuckDB wants it in a FROM clause."""
    values, names = steps.split(" AS ")
    return f"({values}) AS {names}"


ACCEPTANCE_SCENARIOS_SQL = f"""
WITH sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM bill_lines GROUP BY invoice_id),
versions AS (
  SELECT scenario, b.total AS before, coalesce(s, 0) + coalesce(unit_price * quantity, 0) AS held, coalesce(unit_price * quantity, 0) AS added,
    changed, exact
  FROM bills b LEFT JOIN sums USING (invoice_id), {_in_parentheses(TOTAL_STEPS)}
)
SELECT 'total' AS suite, scenario, count(*) AS invoices,
  count(*) FILTER (WHERE (changed OR before = held) AND (NOT exact OR held = before + added)) AS passed
FROM versions GROUP BY scenario
UNION ALL
SELECT 'status', scenario, (SELECT count(*) FROM bills),
  CASE WHEN allowed = (old_status = new_status OR EXISTS (
    SELECT 1 FROM state_rules r WHERE table_name = 'bills' AND column_name = 'status' AND from_state = old_status AND to_state = new_status
  )) THEN (SELECT count(*) FROM bills) ELSE 0 END
FROM {_in_parentheses(STATUS_STEPS)}
"""
