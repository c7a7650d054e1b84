"""Status jobs for bills: validate, replay, enforce and reset status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.operators import transitions as TR
from ledgerguard.operators.common import first_per_key
from ledgerguard.operators.guards import staged_constraints
from ledgerguard.operators.scans import next_after, running_sums
from ledgerguard.plans.billing import INVOICE_KEY, status_rules, tables
from ledgerguard.session import materialize, run_folder
from ledgerguard.sources.tables import write_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "status_requests")
    return first_per_key(requests, "seq")


def judge_status_requests(
    bills: DataFrame, requests: DataFrame, rules: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Each request judged on its own from the invoice's stored status; the
    ``keep`` columns of the requests are carried along."""
    keep = keep or []
    found = bills.select(INVOICE_KEY, F.col("status").alias("old_status"), F.lit(True).alias("_found"))
    pairs = requests.select("seq", INVOICE_KEY, "new_status", *keep).join(found, INVOICE_KEY, "left")
    judged = TR.validate_transitions(pairs, status_rules(rules))
    missing = F.col("_found").isNull()
    return judged.select(
        "seq",
        INVOICE_KEY,
        "old_status",
        "new_status",
        (F.col("accepted") & ~missing).alias("accepted"),
        F.when(missing, F.lit(TR.NOT_FOUND)).otherwise(F.col("reason")).alias("reason"),
        *keep,
    )


def validate_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each requested status change on its own against the bills.status diagram."""
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    return judge_status_requests(bills, _requests(spark, data_dir), rules)


_RULES = """
WITH rules AS (
  SELECT DISTINCT from_state, to_state FROM state_rules WHERE table_name = 'bills' AND column_name = 'status'
), req AS (SELECT DISTINCT seq, invoice_id, new_status FROM status_requests)
"""

VALIDATE_STATUS_CHANGES_SQL = _RULES + """
SELECT r.seq, r.invoice_id, b.status AS old_status, r.new_status,
  b.invoice_id IS NOT NULL AND b.status IS NOT NULL AND r.new_status IS NOT NULL
    AND (b.status = r.new_status OR EXISTS (SELECT 1 FROM rules x WHERE x.from_state = b.status AND x.to_state = r.new_status)) AS accepted,
  CASE WHEN b.invoice_id IS NULL THEN 'NOT_FOUND'
       WHEN b.status IS NOT NULL AND r.new_status IS NOT NULL
         AND (b.status = r.new_status OR EXISTS (SELECT 1 FROM rules x WHERE x.from_state = b.status AND x.to_state = r.new_status))
       THEN NULL ELSE 'INVALID_TRANSITION' END AS reason
FROM req r LEFT JOIN bills b USING (invoice_id)
"""


def replay_requests(bills: DataFrame, requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Each invoice's requests replayed in seq order from its stored status."""
    return TR.replay_transitions(
        requests.select("seq", INVOICE_KEY, "new_status"),
        bills.select(INVOICE_KEY, "status"),
        status_rules(rules),
        key=INVOICE_KEY,
    ).drop("message")


def replay_status_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each invoice's status requests against its last accepted state."""
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    return replay_requests(bills, _requests(spark, data_dir), rules)


REPLAY_STATUS_REQUESTS_SQL = "WITH RECURSIVE" + _RULES.replace("WITH", "", 1) + """
, ordered AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.invoice_id ORDER BY r.seq) AS rn
  FROM req r WHERE r.invoice_id IN (SELECT invoice_id FROM bills)
), walk AS (
  SELECT o.invoice_id, o.rn, o.seq, b.status AS state_before, o.new_status,
    b.status IS NOT NULL AND o.new_status IS NOT NULL AND (b.status = o.new_status OR x.from_state IS NOT NULL) AS accepted
  FROM ordered o JOIN bills b USING (invoice_id)
  LEFT JOIN rules x ON x.from_state = b.status AND x.to_state = o.new_status
  WHERE o.rn = 1
  UNION ALL
  SELECT o.invoice_id, o.rn, o.seq, CASE WHEN w.accepted THEN w.new_status ELSE w.state_before END, o.new_status,
    (CASE WHEN w.accepted THEN w.new_status ELSE w.state_before END) IS NOT NULL AND o.new_status IS NOT NULL
      AND ((CASE WHEN w.accepted THEN w.new_status ELSE w.state_before END) = o.new_status OR x.from_state IS NOT NULL)
  FROM walk w JOIN ordered o ON o.invoice_id = w.invoice_id AND o.rn = w.rn + 1
  LEFT JOIN rules x ON x.from_state = (CASE WHEN w.accepted THEN w.new_status ELSE w.state_before END)
                   AND x.to_state = o.new_status
)
SELECT seq, invoice_id, state_before, new_status, accepted,
       CASE WHEN accepted THEN NULL ELSE 'INVALID_TRANSITION' END AS reason,
       CASE WHEN accepted THEN new_status ELSE state_before END AS state_after
FROM walk
UNION ALL
SELECT seq, invoice_id, NULL, new_status, false, 'NOT_FOUND', NULL
FROM req WHERE invoice_id NOT IN (SELECT invoice_id FROM bills)
"""


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed attempts counted by (state before, requested state), with whether a rule has that edge."""
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    replayed = replay_requests(bills, _requests(spark, data_dir), rules).filter(
        F.col("reason").isNull() | (F.col("reason") != TR.NOT_FOUND)
    )
    counts = replayed.groupBy("state_before", "new_status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
    )
    edges = F.broadcast(
        status_rules(rules)
        .select(F.col("from_state").alias("_f"), F.col("to_state").alias("_t"))
        .distinct()
        .withColumn("in_rules", F.lit(True))
    )
    j = counts.join(edges, (F.col("state_before") == F.col("_f")) & (F.col("new_status") == F.col("_t")), "left")
    return j.select(
        "state_before", "new_status", "attempts", "accepted", "rejected",
        F.coalesce(F.col("in_rules"), F.lit(False)).alias("in_rules"),
    )


def enforce_invoice_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay status requests, write bills with each invoice's final status and
    a quarantine of rejected requests, and report per-invoice outcomes."""
    out_dir = out_dir or run_folder(spark, "enforce_invoice_status")
    bills, rules = tables(spark, data_dir, "bills", "state_rules")
    requests = _requests(spark, data_dir)
    replayed = replay_requests(bills, requests, rules)
    replayed = replayed.transform(materialize)
    per_invoice = replayed.filter(F.col("reason").isNull() | (F.col("reason") != TR.NOT_FOUND)).groupBy(
        INVOICE_KEY
    ).agg(
        F.max_by("state_after", "seq").alias("_final"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted_requests"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected_requests"),
    )
    new_bills = bills.join(per_invoice, INVOICE_KEY, "left")
    new_bills = new_bills.withColumn(
        "status", F.when(F.col("_final").isNotNull() | F.col("accepted_requests").isNotNull(), F.col("_final"))
        .otherwise(F.col("status"))
    )
    written = write_table(new_bills.select(*bills.columns), f"{out_dir}/bills")
    quarantine = replayed.filter(~F.col("accepted")).join(
        requests.select("seq", "requested_at", "channel"), "seq"
    )
    write_table(quarantine, f"{out_dir}/quarantine")
    counts = per_invoice.select(INVOICE_KEY, "accepted_requests", "rejected_requests")
    return (
        spark.read.parquet(written)
        .select(INVOICE_KEY, "status")
        .join(counts, INVOICE_KEY, "left")
        .select(
            INVOICE_KEY,
            "status",
            F.coalesce(F.col("accepted_requests"), F.lit(0)).cast("bigint").alias("accepted_requests"),
            F.coalesce(F.col("rejected_requests"), F.lit(0)).cast("bigint").alias("rejected_requests"),
        )
    )


STATE_KEY = [INVOICE_KEY, "column_name"]
# The state of an invoice's delivery before any request; bills does not store it.
FIRST_DELIVERY_STATE = "QUEUED"


def _first_state() -> F.Column:
    """The state that a column of an invoice starts from; NULL for columns that have none."""
    return F.when(F.col("column_name") == "status", F.col("status")).when(
        F.col("column_name") == "delivery_state", F.lit(FIRST_DELIVERY_STATE)
    )


def replay_state_requests(bills: DataFrame, requests: DataFrame, rules: DataFrame, pieces: int | None = None) -> DataFrame:
    """The requests for every state column of every invoice, each column replayed on its own."""
    return TR.replay_transitions(
        first_per_key(requests, "seq").select("seq", *STATE_KEY, "new_state"),
        bills.select(INVOICE_KEY, "status"),
        rules.where("table_name = 'bills'").select("column_name", "from_state", "to_state"),
        key=STATE_KEY, new="new_state", state=_first_state(), pieces=pieces,
    ).drop("message")


def replay_status_requests_at_scale(spark: SparkSession, data_dir: str, pieces: int | None = None) -> DataFrame:
    """Replay the requests for all state columns, also where one invoice receives a large share of them."""
    return replay_state_requests(*tables(spark, data_dir, "bills", "state_requests", "state_rules"), pieces)


def build_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pieces: int | None = None
) -> DataFrame:
    """Which state did each invoice hold in which period?  Written as a table.

    Accepted requests that change the state begin a new period; period 1 holds
    the state before all of them.
    """
    out_dir = out_dir or run_folder(spark, "build_state_history")
    bills, requests, rules = tables(spark, data_dir, "bills", "state_requests", "state_rules")
    judged = replay_state_requests(bills, requests, rules, pieces)
    times = first_per_key(requests, "seq").select("seq", F.col("requested_at").alias("valid_from"))
    changes = (
        judged.where("accepted and state_before <> new_state").select("seq", *STATE_KEY, F.col("new_state").alias("state"))
        .join(times, "seq")
    )
    columns = F.explode(F.array(F.lit("status"), F.lit("delivery_state"))).alias("column_name")
    first = bills.select(INVOICE_KEY, "status", columns).select(*STATE_KEY, _first_state().alias("state"))
    periods = changes.unionByName(first, allowMissingColumns=True).withColumn("_at", F.coalesce("seq", F.lit(-(1 << 63))))
    numbered = running_sums(periods, STATE_KEY, "_at", {"period": F.lit(1).cast("long")}, pieces)
    history = next_after(numbered, STATE_KEY, "_at", "valid_from", "valid_to", pieces).select(
        *STATE_KEY, "period", "state", "seq", "valid_from", "valid_to"
    )
    return spark.read.parquet(write_table(history, f"{out_dir}/state_history"))


REPLAY_STATE_REQUESTS_SQL = """
WITH RECURSIVE rules AS (SELECT DISTINCT column_name, from_state, to_state FROM state_rules WHERE table_name = 'bills'),
req AS (SELECT DISTINCT seq, invoice_id, column_name, new_state FROM state_requests),
ordered AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.invoice_id, r.column_name ORDER BY r.seq) AS nth,
    CASE r.column_name WHEN 'status' THEN b.status WHEN 'delivery_state' THEN 'QUEUED' END AS first_state
  FROM req r JOIN bills b USING (invoice_id)
), walk AS (
  SELECT invoice_id, column_name, 0::BIGINT AS nth, NULL::BIGINT AS seq, NULL::VARCHAR AS state_before, NULL::VARCHAR AS new_state, false AS accepted,
    first_state AS state_after
  FROM ordered WHERE nth = 1
  UNION ALL
  SELECT o.invoice_id, o.column_name, o.nth, o.seq, w.state_after, o.new_state, v.ok,
    CASE WHEN v.ok THEN o.new_state ELSE w.state_after END
  FROM walk w JOIN ordered o ON o.invoice_id = w.invoice_id AND o.column_name = w.column_name AND o.nth = w.nth + 1
  LEFT JOIN rules x ON x.column_name = o.column_name AND x.from_state = w.state_after AND x.to_state = o.new_state,
  LATERAL (SELECT coalesce(w.state_after = o.new_state, false) OR x.to_state IS NOT NULL AS ok) v
)
SELECT seq, invoice_id, column_name, state_before, new_state, accepted,
  CASE WHEN NOT accepted THEN 'INVALID_TRANSITION' END AS reason, state_after
FROM walk WHERE nth > 0
UNION ALL
SELECT seq, invoice_id, column_name, NULL, new_state, false, 'NOT_FOUND', NULL FROM req
WHERE invoice_id NOT IN (SELECT invoice_id FROM bills)
"""

STATE_HISTORY_SQL = """
WITH changes AS (
  SELECT r.invoice_id, r.column_name, r.new_state AS state, r.seq, t.requested_at AS valid_from
  FROM (""" + REPLAY_STATE_REQUESTS_SQL + """) r JOIN (SELECT DISTINCT seq, requested_at FROM state_requests) t USING (seq)
  WHERE r.accepted AND r.state_before <> r.new_state
), periods AS (
  SELECT * FROM changes
  UNION ALL SELECT invoice_id, 'status', status, NULL, NULL FROM bills
  UNION ALL SELECT invoice_id, 'delivery_state', 'QUEUED', NULL, NULL FROM bills
)
SELECT invoice_id, column_name, row_number() OVER w AS period, state, seq, valid_from, lead(valid_from) OVER w AS valid_to
FROM periods WINDOW w AS (PARTITION BY invoice_id, column_name ORDER BY seq NULLS FIRST)
"""


def reset_status(bills: DataFrame, requests: DataFrame) -> DataFrame:
    """Bills with the status of their latest request, bypassing the rules."""
    latest = TR.latest_per_key(requests, INVOICE_KEY, "seq", ["new_status"]).withColumn("_req", F.lit(True))
    j = bills.join(latest, INVOICE_KEY, "left")
    updated = F.col("_req").isNotNull()
    return j.withColumn("status", F.when(updated, F.col("new_status")).otherwise(F.col("status"))).withColumn(
        "updated", updated
    ).select(*bills.columns, "updated")


def reset_invoice_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Administrative reset: each invoice takes its latest requested status; the
    new bills table is written and its invoice, status and update flag returned."""
    out_dir = out_dir or run_folder(spark, "reset_invoice_status")
    bills, requests = tables(spark, data_dir, "bills", "status_requests")
    reset = materialize(reset_status(bills, requests))
    write_table(reset.select(*bills.columns), f"{out_dir}/bills")
    return reset.select(INVOICE_KEY, "status", "updated")


RESET_INVOICE_STATUS_SQL = """
WITH latest AS (SELECT invoice_id, arg_max_null(new_status, seq) AS s FROM status_requests GROUP BY invoice_id)
SELECT b.invoice_id, CASE WHEN l.invoice_id IS NOT NULL THEN l.s ELSE b.status END AS status,
       l.invoice_id IS NOT NULL AS updated
FROM bills b LEFT JOIN latest l USING (invoice_id)
"""

# Declared limits of the rule table's text columns.
RULE_LIMITS = {"table_name": 100, "column_name": 100, "from_state": 50, "to_state": 50}


def guard_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the transition rule table against its declared constraints."""
    (rules,) = tables(spark, data_dir, "state_rules")
    judged = staged_constraints(
        rules,
        order="rule_id",
        not_null=list(RULE_LIMITS),
        max_length=RULE_LIMITS,
        unique=[list(RULE_LIMITS)],
    )
    return judged.select("rule_id", "accepted", "reason")


GUARD_RULE_TABLE_SQL = """
WITH s1 AS (
  SELECT *, table_name IS NULL OR column_name IS NULL OR from_state IS NULL OR to_state IS NULL AS req FROM state_rules
), s2 AS (
  SELECT *, NOT req AND (length(rtrim(table_name, ' ')) > 100 OR length(rtrim(column_name, ' ')) > 100
     OR length(rtrim(from_state, ' ')) > 50 OR length(rtrim(to_state, ' ')) > 50) AS too_long FROM s1
), s3 AS (
  SELECT *, NOT req AND NOT too_long AND EXISTS (
    SELECT 1 FROM s2 o WHERE NOT o.req AND NOT o.too_long AND o.rule_id < s2.rule_id
      AND o.table_name = s2.table_name AND o.column_name = s2.column_name
      AND o.from_state = s2.from_state AND o.to_state = s2.to_state) AS dup FROM s2
)
SELECT rule_id, NOT (req OR too_long OR dup) AS accepted,
  CASE WHEN req THEN 'REQUIRED' WHEN too_long THEN 'TOO_LONG' WHEN dup THEN 'DUPLICATE' END AS reason
FROM s3
"""



STATUS_TRANSITION_MATRIX_SQL = _RULES + """
SELECT r.state_before, r.new_status, count(*) AS attempts,
  count(*) FILTER (WHERE r.accepted) AS accepted, count(*) FILTER (WHERE NOT r.accepted) AS rejected,
  EXISTS (SELECT 1 FROM rules x WHERE x.from_state = r.state_before AND x.to_state = r.new_status) AS in_rules
FROM (""" + REPLAY_STATUS_REQUESTS_SQL + """) r
WHERE r.reason IS NULL OR r.reason <> 'NOT_FOUND'
GROUP BY r.state_before, r.new_status
"""

ENFORCE_INVOICE_STATUS_SQL = """
WITH r AS (""" + REPLAY_STATUS_REQUESTS_SQL + """),
per AS (
  SELECT invoice_id, arg_max_null(state_after, seq) AS final, count(*) FILTER (WHERE accepted) AS a,
         count(*) FILTER (WHERE NOT accepted) AS j
  FROM r WHERE reason IS NULL OR reason <> 'NOT_FOUND' GROUP BY invoice_id
)
SELECT b.invoice_id, CASE WHEN p.invoice_id IS NULL THEN b.status ELSE p.final END AS status,
  CAST(coalesce(p.a, 0) AS BIGINT) AS accepted_requests, CAST(coalesce(p.j, 0) AS BIGINT) AS rejected_requests
FROM bills b LEFT JOIN per p USING (invoice_id)
"""
