"""Loading jobs: enforce declared constraints on raw exports and write clean
tables plus quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import trimmed_length
from ledgerguard.operators import changes as C
from ledgerguard.operators import guards as G
from ledgerguard.plans.billing import tables
from ledgerguard.session import run_folder
from ledgerguard.sources.tables import read_declared, write_table

# Declared constraints of the billing tables: not-null columns, text length
# limits and the primary key (the first column).
DECLARED = {
    "bills": {
        "not_null": ["invoice_id", "customer_id", "invoice_date", "total", "status"],
        "max_length": {"status": 20},
    },
    "bill_lines": {
        "not_null": ["invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"],
        "max_length": {},
    },
    "shoppers": {"not_null": ["customer_id", "first_name", "last_name", "email"], "max_length": {}},
    "staff": {"not_null": ["employee_id", "last_name", "first_name"], "max_length": {}},
}


def enforce_declared(df: DataFrame, not_null: list[str], max_length: dict[str, int], key: str) -> DataFrame:
    """``df`` plus ``violation``: the first broken constraint, or NULL.

    Rows breaking a not-null or length constraint come first; among the
    rest, every row whose key is held by more than one of them breaks the
    primary key, and no copy is kept.
    """
    violation = F.lit(None).cast("string")
    for c, n in reversed(list(max_length.items())):
        violation = F.when(F.coalesce(trimmed_length(c) > n, F.lit(False)), F.lit(f"{c} longer than {n}")).otherwise(
            violation
        )
    for c in reversed(not_null):
        violation = F.when(F.col(c).isNull(), F.lit(f"{c} NOT NULL")).otherwise(violation)
    marked = df.withColumn("violation", violation)
    held = (
        marked.filter(F.col("violation").isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_holders"))
        .filter(F.col("_holders") > 1)
    )
    j = marked.join(held, key, "left")
    return j.withColumn(
        "violation",
        F.when(F.col("violation").isNull() & F.col("_holders").isNotNull(), F.lit(f"{key} PRIMARY KEY"))
        .otherwise(F.col("violation")),
    ).drop("_holders")


def load_billing_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the billing exports with their declared schemas, write clean tables
    and quarantines, and count rows read, loaded and quarantined per table."""
    out_dir = out_dir or run_folder(spark, "load_billing_tables")
    out = None
    for name, rules in DECLARED.items():
        raw = read_declared(spark, data_dir, name)
        key = raw.columns[0]
        marked = enforce_declared(raw, rules["not_null"], rules["max_length"], key)
        marked = spark.read.parquet(write_table(marked, f"{out_dir}/_marked/{name}"))
        write_table(marked.filter(F.col("violation").isNull()).drop("violation"), f"{out_dir}/{name}")
        write_table(marked.filter(F.col("violation").isNotNull()), f"{out_dir}/quarantine/{name}")
        part = marked.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("violation").isNull(), F.lit(1))).alias("rows_loaded"),
            F.count(F.when(F.col("violation").isNotNull(), F.lit(1))).alias("rows_quarantined"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined")
        out = part if out is None else out.unionByName(part)
    return out


LOAD_BILLING_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH m AS (SELECT *, coalesce({' OR '.join([f'{c} IS NULL' for c in r['not_null']] + [f"length(rtrim({c}, ' ')) > {n}" for c, n in r['max_length'].items()])}, false) AS bad FROM {t}),
  dup AS (SELECT {r['not_null'][0]} AS k FROM m WHERE NOT bad GROUP BY 1 HAVING count(*) > 1)
  SELECT '{t}' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT bad AND {r['not_null'][0]} NOT IN (SELECT k FROM dup)) AS rows_loaded,
    count(*) FILTER (WHERE bad OR {r['not_null'][0]} IN (SELECT k FROM dup)) AS rows_quarantined
  FROM m)"""
    for t, r in DECLARED.items()
)


def admit_staff_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept staff rows hired no earlier than born, write them as the staff
    table and quarantine the rest with their reason and both dates."""
    out_dir = out_dir or run_folder(spark, "admit_staff_rows")
    (staff,) = tables(spark, data_dir, "staff")
    judged = spark.read.parquet(
        write_table(G.guard_order(staff, "birth_date", "hire_date"), f"{out_dir}/_judged")
    )
    write_table(judged.filter(F.col("accepted")).select(*staff.columns), f"{out_dir}/staff")
    write_table(
        judged.filter(~F.col("accepted")).select("employee_id", "birth_date", "hire_date", "reason"),
        f"{out_dir}/quarantine",
    )
    return judged.select("employee_id", "accepted", "reason")


ADMIT_STAFF_ROWS_SQL = """
SELECT employee_id, NOT coalesce(hire_date < birth_date, false) AS accepted,
  CASE WHEN hire_date < birth_date THEN 'ORDER_VIOLATION' END AS reason
FROM staff
"""


def ensure_status_column(bills: DataFrame, default: str = "OPEN") -> DataFrame:
    """Bills with a status column: added and set to ``default`` when an older
    export lacks it, left as it is otherwise."""
    return C.ensure_column(bills, "status", "string", default)
