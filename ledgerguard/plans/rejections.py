"""One log of everything that the write rules reject, over all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerguard.operators import guards as G
from ledgerguard.operators.common import first_per_key
from ledgerguard.operators.requests import judge_requests
from ledgerguard.operators.transitions import INVALID_TRANSITION, NOT_FOUND
from ledgerguard.plans.billing import tables
from ledgerguard.plans.transitions import replay_requests
from ledgerguard.session import run_folder
from ledgerguard.sources.tables import write_table

FEEDS = ("staff", "customer_requests", "status_requests")


def _shown(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("<NULL>"))


def _dated(column: str) -> Column:
    return F.coalesce(F.date_format(column, "yyyy-MM-dd HH:mm:ss"), F.lit("<NULL>"))


def _log(judged: DataFrame, feed: str, request: str, messages: dict[str, Column]) -> DataFrame:
    """The rejected rows with a message; a reason without one of its own is its own message."""
    message = F.col("reason")
    for reason, text in messages.items():
        message = F.when(F.col("reason") == reason, text).otherwise(message)
    return judged.where("not accepted").select(
        F.lit(feed).alias("feed"), F.col(request).cast("long").alias("request_id"), "reason", message.alias("message")
    )


def judge_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejection among staff rows, shopper requests and status requests."""
    staff, shoppers, requests, bills, changes, rules = tables(
        spark, data_dir, "staff", "shoppers", "customer_requests", "bills", "status_requests", "state_rules"
    )
    requests = first_per_key(requests, "seq")
    judged = judge_requests(shoppers, requests).select("seq", "accepted", "reason").join(requests.select("seq", "customer_id", "email"), "seq")
    return (
        _log(G.guard_order(staff, "birth_date", "hire_date"), "staff", "employee_id", {
            G.ORDER_VIOLATION: F.concat(
                F.lit("Hire date ("), _dated("hire_date"), F.lit(") cannot be earlier than birth date ("), _dated("birth_date"), F.lit(").")
            ),
        })
        .union(_log(judged, "customer_requests", "seq", {
            G.REQUIRED: F.lit("The customer e-mail cannot be null or empty."),
            G.DUPLICATE: F.concat(F.lit('The e-mail "'), _shown("email"), F.lit('" already belongs to another customer.')),
            NOT_FOUND: F.concat(F.lit("Customer with id "), _shown("customer_id"), F.lit(" not found.")),
        }))
        .union(_log(replay_requests(bills, first_per_key(changes, "seq"), rules), "status_requests", "seq", {
            INVALID_TRANSITION: F.concat(
                F.lit('Invalid state transition: bills.status cannot change from "'), _shown("state_before"),
                F.lit('" to "'), _shown("new_status"), F.lit('".'),
            ),
        }))
    )


def log_rejected_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Judge all feeds in one run and write every rejection with a message that names the values at fault.

    The rejections of each feed are counted while the log is written, and the
    counts stored beside it.  With ``strict``, the first rejection raises its
    message before anything is written.
    """
    log = judge_all_feeds(spark, data_dir)
    if strict and (first := log.select("message").head()):
        raise G.RejectedRows(first["message"])
    out_dir = out_dir or run_folder(spark, "log_rejected_writes")
    seen = Observation("rejections")
    counted = log.observe(seen, *[F.count(F.when(F.col("feed") == feed, 1)).alias(feed) for feed in FEEDS])
    written = spark.read.parquet(write_table(counted, f"{out_dir}/rejections"))
    counts = spark.createDataFrame(list(seen.get.items()), "feed string, rejections long")
    write_table(counts, f"{out_dir}/rejection_counts")
    return written


REJECTED_STAFF_SQL = """
SELECT 'staff' AS feed, employee_id AS request_id, 'ORDER_VIOLATION' AS reason,
  'Hire date (' || strftime(hire_date, '%Y-%m-%d %H:%M:%S') || ') cannot be earlier than birth date (' ||
  strftime(birth_date, '%Y-%m-%d %H:%M:%S') || ').' AS message
FROM staff WHERE hire_date < birth_date
"""
