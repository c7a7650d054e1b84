"""Streaming jobs over the billing feeds.

Each job reads its feed (``<data_dir>/<table>.parquet``, a file or a folder
of files) as a stream, runs until everything available is processed, and
returns the final result read back from the tables the stream wrote.
Running it again with the same ``out_dir`` resumes from the checkpoint and
picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.operators import guards as G
from ledgerguard.plans.billing import INVOICE_KEY, amount, status_rules, tables
from ledgerguard.plans.transitions import judge_status_requests
from ledgerguard.session import run_folder
from ledgerguard.sources.tables import SCHEMAS, stream_table, table_path
from ledgerguard.streaming import guards as SG
from ledgerguard.streaming import monitoring as SM
from ledgerguard.streaming import requests as SR
from ledgerguard.streaming import totals as ST
from ledgerguard.streaming import transitions as STR
from ledgerguard.streaming.sinks import read_batches, run_to_end
from ledgerguard.streaming.state import COMPACT_EVERY, StreamState

VERDICT = T.StructType([T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())])


def _feed(spark: SparkSession, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), name, max_files)


def _with(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(extra))


def _stored_status_judge(spark: SparkSession, data_dir: str, keep: list[str] | None = None):
    """Judges the requests of a micro-batch against the statuses stored when the
    stream starts, of which it reads only the hash buckets that the batch names."""
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    stored = StreamState(spark, run_folder(spark, "stored_statuses"), bills=[INVOICE_KEY])
    stored.begin(bills=bills.select(INVOICE_KEY, "status"))
    return lambda batch: judge_status_requests(stored.read("bills", None, batch), batch, rules, keep)


def stream_staff_guard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Staff rows checked as they arrive: accepted rows to the staff table,
    rows hired before birth to quarantine."""
    out = out_dir or run_folder(spark, "stream_staff_guard")
    staff = SCHEMAS["staff"]
    q = SG.stream_guard(
        _feed(spark, data_dir, "staff", max_files_per_trigger),
        lambda b: G.guard_order(b, "birth_date", "hire_date"),
        f"{out}/staff", f"{out}/quarantine", f"{out}/_checkpoint", accepted_cols=staff.names,
    )
    run_to_end(q)
    ok = read_batches(spark, f"{out}/staff", staff).select(
        "employee_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    bad = read_batches(spark, f"{out}/quarantine", _with(staff, *VERDICT.fields)).select(
        "employee_id", "accepted", "reason"
    )
    return ok.unionByName(bad)


def stream_email_guard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests with a missing or blank e-mail quarantined as they arrive; each seq once."""
    out = out_dir or run_folder(spark, "stream_email_guard")
    schema = _with(SCHEMAS["customer_requests"], *VERDICT.fields)
    q = SG.stream_guard(
        _feed(spark, data_dir, "customer_requests", max_files_per_trigger),
        lambda b: G.guard_required(b, "email"),
        f"{out}/passed", f"{out}/quarantine", f"{out}/_checkpoint", dedup_key="seq",
    )
    run_to_end(q)
    parts = [read_batches(spark, f"{out}/{p}", schema) for p in ("passed", "quarantine")]
    return parts[0].unionByName(parts[1]).select("seq", "accepted", "reason")


def stream_status_guard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each arriving status request judged on its own against the stored status;
    invalid ones quarantined."""
    out = out_dir or run_folder(spark, "stream_status_guard")
    q = SG.stream_guard(
        _feed(spark, data_dir, "status_requests", max_files_per_trigger),
        _stored_status_judge(spark, data_dir),
        f"{out}/accepted", f"{out}/quarantine", f"{out}/_checkpoint", dedup_key="seq",
    )
    run_to_end(q)
    schema = T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField(INVOICE_KEY, T.LongType()),
         T.StructField("old_status", T.StringType()), T.StructField("new_status", T.StringType())]
        + list(VERDICT.fields)
    )
    parts = [read_batches(spark, f"{out}/{p}", schema) for p in ("accepted", "quarantine")]
    return parts[0].unionByName(parts[1])


def stream_change_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The line change stream with repeated deliveries removed, each seq passed on once."""
    out = out_dir or run_folder(spark, "stream_change_dedup")
    q = SG.dedup_stream(_feed(spark, data_dir, "line_changes", max_files_per_trigger), "seq",
                        f"{out}/changes", f"{out}/_checkpoint")
    run_to_end(q)
    return spark.read.schema(SCHEMAS["line_changes"]).parquet(f"{out}/changes").select("seq", "op", "committed_at")


def stream_status_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Status requests replayed as they arrive, each invoice's last accepted state
    kept across micro-batches."""
    out = out_dir or run_folder(spark, "stream_status_transitions")
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    q = STR.stream_transitions(
        _feed(spark, data_dir, "status_requests", max_files_per_trigger),
        bills.select(INVOICE_KEY, "status"), status_rules(rules), out, f"{out}/_checkpoint",
        compact_every=compact_every,
    )
    run_to_end(q)
    schema = STR.verdict_schema(T.LongType(), INVOICE_KEY)
    return read_batches(spark, f"{out}/verdicts", schema)


def stream_hourly_status_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streamed status requests counted per hour and channel, split by verdict."""
    out = out_dir or run_folder(spark, "stream_hourly_status_verdicts")
    feed = _feed(spark, data_dir, "status_requests", max_files_per_trigger).dropDuplicates(["seq"])
    judge = _stored_status_judge(spark, data_dir, keep=["requested_at", "channel"])
    run_to_end(SM.hourly_verdicts(feed, judge, out, f"{out}/_checkpoint"))
    return SM.latest_counts(spark, out)


def stream_invoice_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Lines and totals kept current from the line change stream; the current
    totals with whether any batch touched each invoice."""
    out = out_dir or run_folder(spark, "stream_invoice_totals")
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    run_to_end(ST.stream_totals(
        _feed(spark, data_dir, "line_changes", max_files_per_trigger), bills, lines, out, f"{out}/_checkpoint",
        amount(), compact_every=compact_every,
    ))
    return ST.current_totals(spark, bills, lines, out, amount())


def stream_customer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Shopper requests judged as they arrive, accepted e-mails and ids kept across batches."""
    out = out_dir or run_folder(spark, "stream_customer_requests")
    (shoppers,) = tables(spark, data_dir, "shoppers")
    q = SR.stream_requests(_feed(spark, data_dir, "customer_requests", max_files_per_trigger), shoppers, out,
                           f"{out}/_checkpoint", compact_every=compact_every)
    run_to_end(q)
    schema = T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()),
         T.StructField("customer_id", T.LongType())] + list(VERDICT.fields)
    )
    return read_batches(spark, f"{out}/verdicts", schema)
