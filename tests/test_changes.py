"""Change feed application and total maintenance."""

import random
from decimal import Decimal

import pytest

from billing_data import assert_same, data_dir, duck
from ledgerguard.operators import changes as C
from ledgerguard.operators import totals
from ledgerguard.operators.audits import check_total_change
from ledgerguard.operators.totals import maintain_totals, parent_moves, trace_totals
from ledgerguard.plans import changes as P
from ledgerguard.plans.billing import amount

CASES = [
    (P.upsert_line_changes, P.UPSERT_LINE_CHANGES_SQL),
    (P.audit_line_changes, P.AUDIT_LINE_CHANGES_SQL),
    (P.touched_invoices, P.TOUCHED_INVOICES_SQL),
    (P.delete_lines_by_feed, P.DELETE_LINES_BY_FEED_SQL),
    (P.sync_line_changes, P.SYNC_LINE_CHANGES_SQL),
    (P.verify_total_maintenance, P.VERIFY_TOTAL_MAINTENANCE_SQL),
    (P.snapshot_invoice_totals, P.SNAPSHOT_INVOICE_TOTALS_SQL),
    (P.repair_invoice_totals, P.REPAIR_INVOICE_TOTALS_SQL),
    (P.trace_invoice_totals, P.TRACE_INVOICE_TOTALS_SQL),
    (P.maintain_monthly_country_revenue, P.MONTHLY_COUNTRY_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(sql, d))


LINE = "invoice_line_id long, invoice_id long, track_id long, unit_price decimal(10,2), quantity int"
_STRUCT = "struct<invoice_line_id:bigint,invoice_id:bigint,track_id:bigint,unit_price:decimal(10,2),quantity:int>"
FEED = f"seq long, op string, before {_STRUCT}, after {_STRUCT}"


def model(lines, feed):
    """One change at a time."""
    state = {r[0]: r for r in lines}
    for seq, op, before, after in sorted(feed, key=lambda c: c[0]):
        lid = (after or before)[0]
        if op == "INSERT" and lid not in state:
            state[lid] = after
        elif op == "UPDATE" and lid in state:
            state[lid] = after
        elif op == "DELETE" and lid in state:
            del state[lid]
    return sorted(state.values())


def test_random_feeds_equal_one_at_a_time_model(spark):
    rnd = random.Random(3)
    lines = [(i, rnd.randrange(4), 1, Decimal("1.50"), rnd.randrange(1, 4)) for i in range(8)]
    feed = []
    for seq in rnd.sample(range(1, 500), 120):
        lid = rnd.randrange(12)
        op = rnd.choice(["INSERT", "UPDATE", "DELETE", "UPDATE", "NOOP"])
        row = (lid, rnd.randrange(4), rnd.randrange(3), Decimal(rnd.choice(["0.99", "2.00"])), rnd.randrange(-1, 5))
        feed.append((seq, op, None if op == "INSERT" else row, None if op == "DELETE" else row))
    feed += feed[:10]  # repeated deliveries of the same seq
    base = spark.createDataFrame(lines, LINE)
    changes = spark.createDataFrame(feed, FEED)
    for pieces in (1, 4, 25):
        judged = C.judge_feed(base, changes, "invoice_line_id", pieces=pieces)
        got = sorted(tuple(r) for r in C.apply_feed(base, judged, "invoice_line_id").collect())
        assert got == model(lines, feed)


def trace_model(totals, lines, feed):
    """The total of each touched invoice around every change, one change at a time."""
    state, seen, out = {r[0]: r for r in lines}, {}, []
    for seq, op, before, after in sorted(feed, key=lambda c: c[0]):
        lid = (after or before)[0]
        if (op == "INSERT") == (lid in state):
            continue
        old, new = state.pop(lid, None), after if op != "DELETE" else None
        if new:
            state[lid] = new
        for invoice in {r[1] for r in (old, new) if r} & totals.keys():
            now = sum((r[3] * r[4] for r in state.values() if r[1] == invoice), Decimal(0))
            out.append((seq, invoice, seen.get(invoice, totals[invoice]), now))
            seen[invoice] = now
    return sorted(out)


def test_trace_with_an_invoice_that_holds_a_third_of_the_changes(spark):
    rnd = random.Random(6)

    def line(lid):
        return lid, 1 if rnd.random() < 0.33 else rnd.randrange(2, 40), 1, Decimal(rnd.choice(["0.99", "2.00"])), rnd.randrange(1, 5)

    lines = [line(i) for i in range(60)]
    feed = []
    for seq in range(1, 801):
        op, row = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), line(rnd.randrange(90))
        feed.append((seq, op, None if op == "INSERT" else row, None if op == "DELETE" else row))
    totals = {i: None if i == 7 else Decimal("5.00") for i in range(1, 35)}
    base, changes = spark.createDataFrame(lines, LINE), spark.createDataFrame(feed, FEED)
    bills = spark.createDataFrame(list(totals.items()), "invoice_id long, total decimal(10,2)")
    moves = parent_moves(C.changed_rows(base, C.judge_feed(base, changes, "invoice_line_id"), "invoice_line_id"), "invoice_id", amount)
    for pieces in (1, 7):
        got = trace_totals(bills, base, moves, "invoice_id", "total", amount(), pieces=pieces)
        assert sorted(tuple(r) for r in got.collect()) == trace_model(totals, lines, feed)


def test_dense_ids_continue_from_largest(spark):
    rows = spark.createDataFrame([(s,) for s in (40, 3, 17, 1000, 5)], "seq long")
    base = spark.createDataFrame([(7,), (12,)], "customer_id long")
    got = C.assign_ids(rows, base, "customer_id", "seq", pieces=3).collect()
    assert sorted((r.seq, r.new_id) for r in got) == [(3, 13), (5, 14), (17, 15), (40, 16), (1000, 17)]


def test_every_change_is_held_against_the_line_it_finds(spark):
    rnd = random.Random(11)

    def row(lid):
        return (lid, rnd.randrange(2), 1, Decimal("1.50"), rnd.choice([None, 1, 2]))

    lines = [row(i) for i in range(6)]
    state, feed, want = {r[0]: r for r in lines}, [], {}
    for seq in range(300):
        lid, op = rnd.randrange(9), rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "NOOP"])
        here = state.get(lid)
        before = rnd.choice([here, here, here, row(lid), None]) if op != "INSERT" else None
        after = rnd.choice([row(lid), row(lid), row(lid), None]) if op != "DELETE" else None
        feed.append((seq, op, before, after))
        if op == "NOOP" or (before is None and after is None):
            want[seq] = ("INVALID", None)
            continue
        if op == "INSERT" and here:
            problem = "PRESENT"
        elif op != "INSERT" and not here:
            problem = "ABSENT"
        elif op != "DELETE" and after is None:
            problem = "NO_AFTER"
        else:
            problem = "STALE" if op != "INSERT" and before != here else None
        want[seq] = (problem, here)
        if problem not in ("PRESENT", "ABSENT"):
            state[lid] = None if op == "DELETE" else after or (lid, None, None, None, None)
    rnd.shuffle(feed)
    rows = spark.createDataFrame(lines, LINE)
    judged = C.judge_feed(rows, spark.createDataFrame(feed + feed[:20], FEED), "invoice_line_id")
    got = C.audit_feed(rows, judged, "invoice_line_id", pieces=5).collect()
    found = {r.seq: (r.problem, r.problem != "INVALID" and r.found and tuple(r.found) or None) for r in got}
    assert len(got) == 300 and found == want
    assert {p for p, _ in want.values()} == {None, *C.FEED_PROBLEMS}


def test_large_tables_are_not_sorted_to_find_changed_lines_or_sum_invoices(spark):
    """A sort would hold in one task all lines of an invoice that has a large share of them."""
    many = spark.range(1000).selectExpr(
        "id as invoice_line_id", "id % 2 as invoice_id", "id as track_id", "cast(1 as decimal(10,2)) as unit_price", "1 as quantity"
    )
    row = (5, 1, 5, Decimal("1.00"), 1)
    changes = spark.createDataFrame([(1, "UPDATE", row, row), (2, "DELETE", row, None)], FEED)
    bills = spark.createDataFrame([(0, Decimal("500.00")), (1, Decimal("500.00"))], "invoice_id long, total decimal(10,2)")
    judged = C.judge_feed(many, changes, "invoice_line_id").localCheckpoint()
    touched = C.touched_keys(judged, "invoice_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        for made, rows in [
            (C.judge_feed(many, changes, "invoice_line_id"), 2),
            (C.apply_feed(many, judged, "invoice_line_id"), 999),
            (C.changed_rows(many, judged, "invoice_line_id"), 2),
            (C.audit_feed(many, judged, "invoice_line_id"), 2),
            (maintain_totals(bills, many, touched, "invoice_id", "total", amount()), 2),
            (check_total_change(bills, bills, many, many, touched, "invoice_id", "total", amount()), 1),
        ]:
            assert made.count() == rows
            plan = made._jdf.queryExecution().sparkPlan().toString().splitlines()
            depths = [len(line) - len(line.lstrip(" :+-")) for line in plan]
            streamed = [i for i, line in enumerate(plan) if "Range (0, 1000" in line]
            assert streamed
            for i in streamed:
                above = [line for line, depth in zip(plan[:i], depths) if "Join" in line and depth < depths[i]]
                assert "ShuffledHashJoin" in above[-1], above[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_tracing_totals_does_not_sort_the_lines(spark, monkeypatch):
    """The lines of an invoice with a large share of them would all be sorted in one task."""
    plans, scan = [], totals.running_sums

    def watched(moves, *args):
        plans.append(moves._jdf.queryExecution().sparkPlan().toString())
        return scan(moves, *args)

    monkeypatch.setattr(totals, "running_sums", watched)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        lines = spark.range(100).selectExpr("id div 100 + 1 as invoice_id", "cast(1 as decimal(10,2)) as unit_price", "1 as quantity")
        bills = spark.createDataFrame([(1, Decimal("100.00"))], "invoice_id long, total decimal(10,2)")
        moves = spark.createDataFrame([(7, 1, Decimal("2.00"))], "seq long, invoice_id long, moved decimal(38,2)")
        traced = trace_totals(bills, lines, moves, "invoice_id", "total", amount()).collect()
        assert [tuple(r) for r in traced] == [(7, 1, 100, 102)]
        assert "ShuffledHashJoin" in plans[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
