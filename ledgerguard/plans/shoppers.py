"""Jobs on shopper write requests: e-mail guards, ordered unique inserts and
e-mail changes, constraint checks, id assignment and conflict groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import is_blank
from ledgerguard.operators import changes as C
from ledgerguard.operators import guards as G
from ledgerguard.operators import requests as R
from ledgerguard.operators.common import first_per_key
from ledgerguard.plans.billing import tables
from ledgerguard.session import ensure_checkpoint_dir, materialize, run_folder
from ledgerguard.sources.tables import write_table
from ledgerguard.sources.versions import publish_tables

KEY, VALUE = "customer_id", "email"

# Declared VARCHAR limits of the shoppers table.
SHOPPER_LIMITS = {
    "first_name": 40,
    "last_name": 20,
    "company": 80,
    "address": 70,
    "city": 40,
    "state": 40,
    "country": 40,
    "postal_code": 10,
    "phone": 24,
    "fax": 24,
    "email": 60,
}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "customer_requests")
    return first_per_key(requests, "seq")


def guard_required_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request judged on its own: a missing or blank e-mail is rejected."""
    judged = G.guard_required(_requests(spark, data_dir), VALUE)
    return judged.select("seq", VALUE, "accepted", "reason")


GUARD_REQUIRED_EMAIL_SQL = """
SELECT DISTINCT seq, email, NOT (email IS NULL OR trim(email, ' ') = '') AS accepted,
  CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'REQUIRED' END AS reason
FROM customer_requests
"""


def judge(shoppers: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests with their verdicts, materialized once."""
    ensure_checkpoint_dir(requests.sparkSession)
    verdicts = R.judge_requests(shoppers, requests, KEY, VALUE).drop("message")
    return requests.select("seq", "op", KEY, VALUE).join(verdicts, "seq").transform(materialize)


def insert_unique_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert requests judged in seq order under the required and unique e-mail rules and the new-id rule."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    inserts = _requests(spark, data_dir).filter(F.col("op") == R.INSERT)
    return judge(shoppers, inserts).select("seq", KEY, VALUE, "accepted", "reason")


def update_shopper_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail change requests judged in seq order: the shopper must exist and no other shopper may hold the value."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    updates = _requests(spark, data_dir).filter(F.col("op") == R.UPDATE)
    return judge(shoppers, updates).select("seq", KEY, VALUE, "accepted", "reason")


def apply_requests(shoppers: DataFrame, requests: DataFrame, judged: DataFrame) -> DataFrame:
    """The shoppers table after the accepted inserts and e-mail changes.

    An accepted update always follows the insert of its key, so the inserts
    can be appended first and the last accepted e-mail per key set after.
    """
    accepted = judged.filter(F.col("accepted")).select("seq")
    inserts = requests.filter(F.col("op") == R.INSERT).join(accepted, "seq", "left_semi")
    updates = requests.filter(F.col("op") == R.UPDATE).join(accepted, "seq", "left_semi")
    grown = C.insert_rows(shoppers, inserts)
    return C.update_rows(grown, updates.select("seq", KEY, VALUE), KEY, seq="seq")


def admit_customer_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the whole request feed in seq order, write the new shoppers table
    and a quarantine of the rejected requests, and return the verdicts."""
    out_dir = out_dir or run_folder(spark, "admit_customer_requests")
    (shoppers,) = tables(spark, data_dir, "shoppers")
    requests = _requests(spark, data_dir)
    judged = judge(shoppers, requests)
    write_table(apply_requests(shoppers, requests, judged), f"{out_dir}/shoppers")
    rejected = requests.join(judged.filter(~F.col("accepted")).select("seq", "reason"), "seq")
    write_table(rejected, f"{out_dir}/quarantine")
    return judged.select("seq", "op", KEY, "accepted", "reason")


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the request feed by operation and rejection reason, with each group's share of its operation."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    judged = judge(shoppers, _requests(spark, data_dir))
    counts = judged.groupBy("op", "reason").agg(F.count(F.lit(1)).alias("requests"))
    per_op = Window.partitionBy("op")
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(per_op))


def insert_accepted_shoppers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the accepted insert requests to shoppers and write the new table."""
    out_dir = out_dir or run_folder(spark, "insert_accepted_shoppers")
    (shoppers,) = tables(spark, data_dir, "shoppers")
    inserts = _requests(spark, data_dir).filter(F.col("op") == R.INSERT)
    judged = judge(shoppers, inserts)
    accepted = inserts.join(judged.filter(F.col("accepted")).select("seq"), "seq", "left_semi")
    written = write_table(C.insert_rows(shoppers, accepted), f"{out_dir}/shoppers")
    return spark.read.parquet(written).select(
        KEY, "first_name", "last_name", VALUE, "support_rep_id", "created_at"
    )


def guard_shopper_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert requests checked against the declared shopper constraints, stage by stage."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    inserts = _requests(spark, data_dir).filter(F.col("op") == R.INSERT)
    judged = G.staged_constraints(
        inserts,
        order="seq",
        not_null=[KEY, "first_name", "last_name", VALUE],
        max_length=SHOPPER_LIMITS,
        unique=[([KEY], G.DUPLICATE_KEY), ([VALUE], G.DUPLICATE)],
        base=shoppers,
    )
    return judged.select("seq", KEY, "accepted", "reason")


def _too_long_sql() -> str:
    return " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in SHOPPER_LIMITS.items())


GUARD_SHOPPER_INSERTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM customer_requests WHERE op = 'INSERT'),
s1 AS (SELECT *, customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL AS req FROM r),
s2 AS (SELECT *, NOT req AND coalesce({_too_long_sql()}, false) AS too_long FROM s1),
c3 AS (SELECT * FROM s2 WHERE NOT req AND NOT too_long),
s3 AS (
  SELECT s2.*, s2.seq IN (SELECT seq FROM c3) AND (
    EXISTS (SELECT 1 FROM shoppers x WHERE x.customer_id = s2.customer_id)
    OR EXISTS (SELECT 1 FROM c3 WHERE c3.customer_id = s2.customer_id AND c3.seq < s2.seq)) AS dup_key
  FROM s2
),
c4 AS (SELECT * FROM s3 WHERE NOT req AND NOT too_long AND NOT dup_key),
s4 AS (
  SELECT s3.*, s3.seq IN (SELECT seq FROM c4) AND (
    EXISTS (SELECT 1 FROM shoppers x WHERE x.email = s3.email)
    OR EXISTS (SELECT 1 FROM c4 WHERE c4.email = s3.email AND c4.seq < s3.seq)) AS dup
  FROM s3
)
SELECT seq, customer_id, NOT (req OR too_long OR dup_key OR dup) AS accepted,
  CASE WHEN req THEN 'REQUIRED' WHEN too_long THEN 'TOO_LONG' WHEN dup_key THEN 'DUPLICATE_KEY'
       WHEN dup THEN 'DUPLICATE' END AS reason
FROM s4
"""


def assign_shopper_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new customer ids for non-blank insert requests, continuing from the largest id, in seq order."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    rows = (
        _requests(spark, data_dir)
        .filter((F.col("op") == R.INSERT) & ~is_blank(VALUE))
        .select("seq")
    )
    return C.assign_ids(rows, shoppers, KEY, "seq", name="new_customer_id").select("seq", "new_customer_id")


ASSIGN_SHOPPER_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(customer_id), 0) FROM shoppers) + row_number() OVER (ORDER BY seq) AS new_customer_id
FROM (SELECT DISTINCT seq FROM customer_requests WHERE op = 'INSERT' AND NOT (email IS NULL OR trim(email, ' ') = ''))
"""


def customer_request_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests partitioned into groups that can affect each other through shared ids or e-mails."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    return R.request_groups(shoppers, _requests(spark, data_dir), KEY, VALUE)


# Given where a shopper had no address; it belongs to nobody.
PLACEHOLDER_EMAIL = "no-reply@placeholder.invalid"


def merge_duplicate_shoppers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge shoppers who hold the same e-mail into the one with the smallest id, and move their invoices there.

    Both new tables are published together, so no reader ever sees an invoice
    of a shopper who is gone.  Returns the merged shoppers.
    """
    out_dir = out_dir or run_folder(spark, "merge_duplicate_shoppers")
    shoppers, bills = tables(spark, data_dir, "shoppers", "bills")
    named = shoppers.where(~is_blank("email") & (F.col("email") != PLACEHOLDER_EMAIL)).select("customer_id", "email")
    survivors = named.groupBy("email").agg(F.min("customer_id").alias("survivor_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    merged = materialize(named.join(survivors, "email").where("customer_id <> survivor_id").select("customer_id", "survivor_id"))
    moved = bills.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
    publish_tables(
        spark, out_dir, shoppers=shoppers.join(merged, "customer_id", "left_anti").select(*shoppers.columns),
        bills=moved.select(*bills.columns),
    )
    counts = bills.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_bills"))
    return merged.join(counts, "customer_id", "left").select(
        "customer_id", "survivor_id", F.coalesce("_bills", F.lit(0)).cast("long").alias("bills_moved")
    )


MERGE_DUPLICATE_SHOPPERS_SQL = f"""
WITH named AS (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS survivor_id FROM shoppers
  WHERE trim(email, ' ') <> '' AND email <> '{PLACEHOLDER_EMAIL}'
)
SELECT customer_id, survivor_id, (SELECT count(*) FROM bills b WHERE b.customer_id = named.customer_id) AS bills_moved
FROM named WHERE customer_id <> survivor_id
"""
