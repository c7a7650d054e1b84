"""Streams equal their batch jobs, over one or many micro-batches and a restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from billing_data import PROJECT_TABLES, data_dir, duck, rows_of
from ledgerguard.plans import loading, shoppers, streams, transitions, changes
from ledgerguard.streaming import requests as stream_of_requests
from ledgerguard.streaming import totals
from ledgerguard.streaming.sinks import LOG, publish
from ledgerguard.streaming.state import StreamState

FEEDS = {
    "stream_staff_guard": ("staff", "employee_id"),
    "stream_email_guard": ("customer_requests", "seq"),
    "stream_status_guard": ("status_requests", "seq"),
    "stream_change_dedup": ("line_changes", "seq"),
    "stream_status_transitions": ("status_requests", "seq"),
    "stream_hourly_status_verdicts": ("status_requests", "seq"),
    "stream_invoice_totals": ("line_changes", "seq"),
    "stream_customer_requests": ("customer_requests", "seq"),
}


def batch_result(spark, name, d):
    if name == "stream_staff_guard":
        return loading.admit_staff_rows(spark, d).toPandas()
    if name == "stream_email_guard":
        return shoppers.guard_required_email(spark, d).drop("email").toPandas()
    if name == "stream_status_guard":
        return transitions.validate_status_changes(spark, d).toPandas()
    if name == "stream_change_dedup":
        return duck("SELECT DISTINCT seq, op, committed_at FROM line_changes", d)
    if name == "stream_status_transitions":
        return transitions.replay_status_requests(spark, d).toPandas()
    if name == "stream_hourly_status_verdicts":
        return duck(
            "SELECT time_bucket(INTERVAL 1 HOUR, r.requested_at) AS window_start, r.channel, count(*) AS requests,"
            " count(*) FILTER (WHERE v.accepted) AS accepted,"
            " count(*) FILTER (WHERE v.reason = 'NOT_FOUND') AS not_found,"
            " count(*) FILTER (WHERE v.reason = 'INVALID_TRANSITION') AS invalid"
            " FROM (SELECT DISTINCT seq, requested_at, channel FROM status_requests) r"
            f" JOIN ({transitions.VALIDATE_STATUS_CHANGES_SQL}) v USING (seq) GROUP BY 1, 2",
            d,
        )
    if name == "stream_invoice_totals":
        return changes.sync_line_changes(spark, d).toPandas()
    if name == "stream_customer_requests":
        return shoppers.admit_customer_requests(spark, d).toPandas()
    raise KeyError(name)


def split_copy(src, dst, table, order, parts):
    """A copy of ``src`` where ``table`` is a folder of ``parts`` files in ``order``."""
    os.makedirs(dst, exist_ok=True)
    for t in PROJECT_TABLES:
        if t != table and os.path.exists(os.path.join(src, f"{t}.parquet")):
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(order)
    n = rows.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    return [rows.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]


def write_part(dst, table, i, part):
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(part, os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(FEEDS))
def test_single_batch_equals_batch_job(spark, name, folder, tmp_path):
    d = data_dir(folder)
    got = getattr(streams, name)(spark, d, out_dir=str(tmp_path / "out")).toPandas()
    want = batch_result(spark, name, d)
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("name", list(FEEDS))
def test_many_batches_and_restart_equal_batch_job(spark, name, tmp_path):
    src = data_dir("sf0.001")
    table, order = FEEDS[name]
    d = str(tmp_path / "data")
    parts = split_copy(src, d, table, order, 4)
    out = str(tmp_path / "out")
    for i, part in enumerate(parts[:2]):
        write_part(d, table, i, part)
    getattr(streams, name)(spark, d, out_dir=out, max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        write_part(d, table, i, part)
    got = getattr(streams, name)(spark, d, out_dir=out, max_files_per_trigger=1).toPandas()
    want = batch_result(spark, name, d)
    assert rows_of(got) == rows_of(want)


def late_model(bills, rules, batches):
    """Streaming rules one request at a time: each batch in seq order, LATE below
    the last seq judged for the key in an earlier batch."""
    state = dict(bills)
    last: dict = {}
    seen: set = set()
    out = {}
    for rows in batches:
        fresh = sorted({r[0]: r for r in rows if r[0] not in seen}.values())
        seen |= {r[0] for r in fresh}
        newest = dict(last)
        for seq, key, new in fresh:
            cur = state.get(key)
            if key in last and seq < last[key]:
                out[seq] = (cur, False, "LATE", cur)
                continue
            newest[key] = max(newest.get(key, seq), seq)
            if key not in state:
                out[seq] = (None, False, "NOT_FOUND", None)
                continue
            ok = cur is not None and new is not None and (cur == new or (cur, new) in rules)
            if ok:
                state[key] = new
            out[seq] = (cur, ok, None if ok else "INVALID_TRANSITION", state[key])
        last = newest
    return out


@pytest.mark.parametrize("compact_every", [None, 1])
def test_late_status_requests_follow_streaming_rules(spark, tmp_path, compact_every):
    src = data_dir("sf0.001")
    d = str(tmp_path / "data")
    parts = split_copy(src, d, "status_requests", "seq", 3)
    order = [parts[2], parts[0], parts[1]]
    for i, part in enumerate(order):
        write_part(d, "status_requests", i, part)
    got = streams.stream_status_transitions(spark, d, out_dir=str(tmp_path / "out"), max_files_per_trigger=1,
                                            compact_every=compact_every)
    got = {r.seq: (r.state_before, r.accepted, r.reason, r.state_after) for r in got.collect()}
    bills = duck("SELECT invoice_id, status FROM bills", d)
    rules = duck("SELECT from_state, to_state FROM state_rules WHERE table_name = 'bills' AND column_name = 'status'", d)
    batches = [list(zip(p.column("seq").to_pylist(), p.column("invoice_id").to_pylist(), p.column("new_status").to_pylist()))
               for p in order]
    expected = late_model(
        [(k, None if s is None or s != s else s) for k, s in bills.itertuples(index=False)],
        set(rules.itertuples(index=False, name=None)), batches,
    )
    assert got == expected
    assert any(v[2] == "LATE" for v in got.values())


def totals_model(bills, lines, batches):
    """Streaming totals one change at a time: per batch in seq order, skipping a
    change not above the last change applied to its line in an earlier batch."""
    from decimal import Decimal

    total = dict(bills)
    state = {r[0]: r for r in lines}
    applied_seq: dict = {}
    seen: set = set()
    touched_ever: set = set()
    for rows in batches:
        fresh = sorted({r[0]: r for r in rows if r[0] not in seen}.values(), key=lambda r: r[0])
        seen |= {r[0] for r in fresh}
        before_batch = dict(applied_seq)
        touched = set()
        for seq, op, before, after in fresh:
            lid = (after or before)["invoice_line_id"]
            if lid in before_batch and seq <= before_batch[lid]:
                continue
            if op == "INSERT" and lid not in state:
                state[lid] = tuple(after[c] for c in ("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"))
            elif op == "UPDATE" and lid in state:
                state[lid] = tuple(after[c] for c in ("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"))
            elif op == "DELETE" and lid in state:
                del state[lid]
            else:
                continue
            applied_seq[lid] = seq
            touched |= {x["invoice_id"] for x in (before, after) if x and x["invoice_id"] is not None}
        for inv in touched:
            if inv in total:
                total[inv] = sum((r[3] * r[4] for r in state.values() if r[1] == inv and r[3] is not None
                                  and r[4] is not None), Decimal(0)).quantize(Decimal("0.01"))
                touched_ever.add(inv)
    return {k: (v, k in touched_ever) for k, v in total.items()}


@pytest.mark.parametrize("compact_every", [None, 1, 2])
def test_late_line_changes_follow_streaming_rules(spark, tmp_path, compact_every):
    src = data_dir("sf0.001")
    d = str(tmp_path / "data")
    parts = split_copy(src, d, "line_changes", "seq", 3)
    order = [parts[1], parts[0], parts[2]]
    for i, part in enumerate(order):
        write_part(d, "line_changes", i, part)
    got = streams.stream_invoice_totals(spark, d, out_dir=str(tmp_path / "out"), max_files_per_trigger=1,
                                        compact_every=compact_every)
    got = {r.invoice_id: (r.total, r.touched) for r in got.collect()}
    bills = duck("SELECT invoice_id, total FROM bills", d)
    lines = pq.read_table(os.path.join(d, "bill_lines.parquet")).to_pylist()
    expected = totals_model(
        [(int(k), None if t is None or t != t else t) for k, t in bills.itertuples(index=False)],
        [tuple(r[c] for c in ("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")) for r in lines],
        [[(r["seq"], r["op"], r["before"], r["after"]) for r in p.select(["seq", "op", "before", "after"]).to_pylist()]
         for p in order],
    )
    assert got == expected


def test_totals_stream_with_compaction_and_restart_equals_batch_job(spark, tmp_path):
    src = data_dir("sf0.001")
    d = str(tmp_path / "data")
    parts = split_copy(src, d, "line_changes", "seq", 5)
    out = str(tmp_path / "out")
    for i, part in enumerate(parts[:3]):
        write_part(d, "line_changes", i, part)
    streams.stream_invoice_totals(spark, d, out_dir=out, max_files_per_trigger=1, compact_every=2)
    for i, part in enumerate(parts[3:], start=3):
        write_part(d, "line_changes", i, part)
    got = streams.stream_invoice_totals(spark, d, out_dir=out, max_files_per_trigger=1, compact_every=2).toPandas()
    assert os.path.isdir(os.path.join(out, "compacted"))
    assert rows_of(got) == rows_of(batch_result(spark, "stream_invoice_totals", d))


@pytest.mark.parametrize("name", ["stream_status_transitions", "stream_customer_requests"])
def test_compacting_streams_with_restart_equal_batch_job(spark, name, tmp_path):
    src = data_dir("sf0.001")
    table, order = FEEDS[name]
    d = str(tmp_path / "data")
    parts = split_copy(src, d, table, order, 4)
    out = str(tmp_path / "out")
    for i, part in enumerate(parts[:2]):
        write_part(d, table, i, part)
    getattr(streams, name)(spark, d, out_dir=out, max_files_per_trigger=1, compact_every=1)
    for i, part in enumerate(parts[2:], start=2):
        write_part(d, table, i, part)
    got = getattr(streams, name)(spark, d, out_dir=out, max_files_per_trigger=1, compact_every=1).toPandas()
    assert os.path.isdir(os.path.join(out, "compacted"))
    assert rows_of(got) == rows_of(batch_result(spark, name, d))


def test_small_batches_read_only_the_buckets_they_name(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.range(5000).select(F.col("id").alias("key"), F.lit("old").alias("value"))
    state = StreamState(spark, root, items=["key"])
    state.begin(items=rows)
    few = rows.where("key in (17, 18)")
    state.write("items", few.withColumn("value", F.lit("new")), 0)
    publish(spark, f"{root}/{LOG}", 0)
    got = state.read("items", 0, few)
    assert {tuple(r) for r in got.collect()} == {(17, "new"), (18, "new")}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [bucket") + plan.count("PartitionFilters: [isnotnull(bucket") >= 2, plan
    again = StreamState(spark, root, items=["key"])
    again.begin(items=rows.limit(0))  # what the source holds now no longer matters
    assert again.read("items", 0).count() == 5000
    assert again.read("items", None).where("value = 'new'").count() == 0


def test_replayed_batch_gives_the_same_tables(spark, tmp_path, monkeypatch):
    """The stream stops after its second batch has written everything but before it is published."""
    d = str(tmp_path / "data")
    parts = split_copy(data_dir("sf0.001"), d, "line_changes", "seq", 3)
    for i, part in enumerate(parts):
        write_part(d, "line_changes", i, part)
    out = str(tmp_path / "out")

    def stop_at_second(spark, log, batch_id, **facts):
        if batch_id == 1:
            raise RuntimeError("stopped")
        publish(spark, log, batch_id, **facts)

    monkeypatch.setattr(totals, "publish", stop_at_second)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_invoice_totals(spark, d, out_dir=out, max_files_per_trigger=1, compact_every=2)
    monkeypatch.setattr(totals, "publish", publish)
    got = streams.stream_invoice_totals(spark, d, out_dir=out, max_files_per_trigger=1, compact_every=2).toPandas()
    assert rows_of(got) == rows_of(batch_result(spark, "stream_invoice_totals", d))


def test_streamed_requests_are_judged_with_adaptive_execution(spark, monkeypatch):
    """A stream turns it off for its micro-batches, whose many small shuffles then have all partitions each."""
    seen = []
    judge = stream_of_requests.R.judge_requests

    def watched(base, asked, *args):
        seen.append(asked.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return judge(base, asked, *args)

    monkeypatch.setattr(stream_of_requests.R, "judge_requests", watched)
    assert streams.stream_customer_requests(spark, data_dir("sf0.001")).count() > 0
    assert set(seen) == {"true"}
