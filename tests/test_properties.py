"""Properties that tie the operators together."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from billing_data import data_dir
from ledgerguard.operators import audits as A
from ledgerguard.operators import changes as C
from ledgerguard.operators import requests as R
from ledgerguard.operators import totals as TT
from ledgerguard.plans import transitions as PT
from ledgerguard.plans.billing import amount, tables
from test_shoppers import model as requests_model


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_mismatch_after_recompute(spark, folder):
    bills, lines = tables(spark, data_dir(folder), "bills", "bill_lines")
    repaired = TT.recompute_totals(bills, lines, "invoice_id", "total", amount())
    assert A.find_total_mismatches(repaired, lines, "invoice_id", "total", amount()).count() == 0
    assert A.reconcile_totals(repaired, lines, "invoice_id", "total", amount()).filter("result <> 'CORRECT'").count() == 0


# Only a feed whose before records are complete: an update without one touches
# only its new invoice, so its old invoice keeps a stale total by design.
@pytest.mark.parametrize("folder", ["sf0.001"])
def test_maintenance_equals_recompute_from_consistent_start(spark, folder):
    bills, lines, feed = tables(spark, data_dir(folder), "bills", "bill_lines", "line_changes")
    start = TT.recompute_totals(bills, lines, "invoice_id", "total", amount())
    judged = C.judge_feed(lines, feed, "invoice_line_id")
    final = C.apply_feed(lines, judged, "invoice_line_id")
    kept = TT.maintain_totals(start, final, C.touched_keys(judged, "invoice_id"), "invoice_id", "total", amount())
    full = TT.recompute_totals(start, final, "invoice_id", "total", amount())
    a = sorted((r.invoice_id, r.total) for r in kept.collect())
    b = sorted((r.invoice_id, r.total) for r in full.collect())
    assert a == b


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            bills, rules, reqs, shoppers, creqs = tables(
                spark, d, "bills", "state_rules", "status_requests", "shoppers", "customer_requests"
            )
            replay = sorted(tuple(r) for r in PT.replay_requests(bills, reqs.dropDuplicates(["seq"]), rules).collect())
            judged = sorted(tuple(r) for r in R.judge_requests(shoppers, creqs).collect())
            results.append((replay, judged))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_interacting_requests_equal_model(spark, seed):
    rnd = random.Random(seed)
    # Invented addresses; a small pool forces requests to interact.
    values = [None, "", "  ", "\t", "a@x", "A@x", "b@x", "c@x", "d@x", "hub@x"]
    base = [(k, rnd.choice(values)) for k in range(6)] + [(100, "hub@x"), (101, "hub@x")]
    reqs = [
        (s, rnd.choice(["INSERT", "UPDATE", "UPDATE", "MERGE"]), rnd.randrange(10), rnd.choice(values))
        for s in rnd.sample(range(1, 1000), 80)
    ]
    got = R.judge_requests(
        spark.createDataFrame(base, "customer_id long, email string"),
        spark.createDataFrame(reqs + reqs[:5], "seq long, op string, customer_id long, email string"),
    ).collect()
    assert {r.seq: (r.accepted, r.reason) for r in got} == requests_model(base, reqs)


def test_dominant_group_is_replayed_in_pieces(spark):
    """A third of all requests fight for one invented address, which changes hands again and again."""
    rnd = random.Random(8)
    base = [(k, f"own{k}@x") for k in range(40)]
    reqs = []
    for seq in range(1, 1501):
        wanted = "hot@x" if rnd.random() < 0.33 else f"{rnd.choice(['own', 'new'])}{rnd.randrange(60)}@x"
        reqs.append((seq, rnd.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE"]), rnd.randrange(60), wanted))
    got = R.judge_requests(
        spark.createDataFrame(base, "customer_id long, email string"),
        spark.createDataFrame(reqs, "seq long, op string, customer_id long, email string"), pieces=7,
    ).collect()
    want = requests_model(base, reqs)
    assert {r.seq: (r.accepted, r.reason) for r in got} == want
    assert sum(want[seq][0] for seq, _, _, value in reqs if value == "hot@x") > 5


# Invented addresses; a pool this small makes requests interact.
VALUES = st.sampled_from([None, "", " ", "a@x", "A@x", "b@x", "hub@x"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    base=st.lists(st.tuples(st.integers(0, 5), VALUES), max_size=6, unique_by=lambda r: r[0]),
    reqs=st.lists(st.tuples(st.sampled_from(["INSERT", "UPDATE"]), st.integers(0, 7), VALUES), min_size=1,
                  max_size=25),
)
def test_generated_request_feeds_equal_model(spark, base, reqs):
    feed = [(seq, op, k, v) for seq, (op, k, v) in enumerate(reqs, start=1)]
    got = R.judge_requests(
        spark.createDataFrame(base, "customer_id long, email string"),
        spark.createDataFrame(feed, "seq long, op string, customer_id long, email string"),
    ).collect()
    assert {r.seq: (r.accepted, r.reason) for r in got} == requests_model(base, feed)
