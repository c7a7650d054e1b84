"""Shopper request jobs against plain one-request-at-a-time models."""

import os
from collections import Counter

import pandas as pd
import pytest

from billing_data import assert_same, data_dir, duck
from ledgerguard.operators import requests as R
from ledgerguard.operators.guards import RejectedRows
from ledgerguard.plans import shoppers as P
from ledgerguard.sources.versions import publish_tables, read_published


def blank(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v.strip(" ") == ""


def model(base, requests):
    """Judge requests one at a time against the rows accepted so far."""
    rows = {k: v for k, v in base}
    out = {}
    for seq, op, key, value in sorted(requests, key=lambda r: r[0]):
        holders = [k for k, v in rows.items() if v == value and not blank(v)]
        if op == "INSERT":
            why = "REQUIRED" if blank(value) else "DUPLICATE" if holders else "DUPLICATE_KEY" if key in rows else None
            if why is None:
                rows[key] = value
        elif op == "UPDATE":
            why = ("NOT_FOUND" if key not in rows else "REQUIRED" if blank(value)
                   else "DUPLICATE" if [k for k in holders if k != key] else None)
            if why is None:
                rows[key] = value
        else:
            why = "INVALID_OP"
        out[seq] = (why is None, why)
    return out


def _load(folder):
    d = data_dir(folder)
    shoppers = pd.read_parquet(os.path.join(d, "shoppers.parquet"))
    reqs = pd.read_parquet(os.path.join(d, "customer_requests.parquet")).drop_duplicates("seq")
    base = [(int(k), None if v is None else v) for k, v in zip(shoppers.customer_id, shoppers.email)]
    req = [(int(s), o, int(k), v) for s, o, k, v in zip(reqs.seq, reqs.op, reqs.customer_id, reqs.email)]
    return base, req


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_admit_equals_model(spark, folder):
    base, req = _load(folder)
    expected = model(base, req)
    got = {r.seq: (r.accepted, r.reason) for r in P.admit_customer_requests(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inserts_and_updates_equal_model(spark, folder):
    base, req = _load(folder)
    ins = model(base, [r for r in req if r[1] == "INSERT"])
    upd = model(base, [r for r in req if r[1] == "UPDATE"])
    got_i = {r.seq: (r.accepted, r.reason) for r in P.insert_unique_shoppers(spark, data_dir(folder)).collect()}
    got_u = {r.seq: (r.accepted, r.reason) for r in P.update_shopper_emails(spark, data_dir(folder)).collect()}
    assert got_i == ins
    assert got_u == upd


SEED = [(1, "one@example.com")]
# Invented addresses for the test.
STEPS = [
    (1, "INSERT", 999, "a@example.com", (True, None)),
    (2, "INSERT", 998, "a@example.com", (False, "DUPLICATE")),
    (3, "INSERT", 997, None, (False, "REQUIRED")),
    (4, "UPDATE", 1, "a@example.com", (False, "DUPLICATE")),
    (5, "UPDATE", 999, "b@example.com", (True, None)),
    (6, "UPDATE", 1, "a@example.com", (True, None)),
    (7, "UPDATE", 1, "a@example.com", (True, None)),
    (8, "UPDATE", 555, None, (False, "NOT_FOUND")),
    (9, "UPDATE", 999, "   ", (False, "REQUIRED")),
    (10, "UPDATE", 999, "A@example.com", (True, None)),
]
INTERACTING = [
    (1, "INSERT", 5, "one@example.com", (False, "DUPLICATE")),
    (2, "INSERT", 5, "x@example.com", (True, None)),
    (3, "INSERT", 5, "y@example.com", (False, "DUPLICATE_KEY")),
    (4, "INSERT", 6, "y@example.com", (True, None)),
    (5, "UPDATE", 1, "z@example.com", (True, None)),
    (6, "INSERT", 7, "one@example.com", (True, None)),
]


@pytest.mark.parametrize("steps", [STEPS, INTERACTING], ids=["steps", "interacting"])
def test_scenarios(spark, steps):
    base = spark.createDataFrame(SEED + [(50, "shared@example.com"), (51, "shared@example.com")],
                                 "customer_id long, email string")
    req = spark.createDataFrame([s[:4] for s in steps] + [steps[0][:4]],
                                "seq long, op string, customer_id long, email string")
    got = {r.seq: (r.accepted, r.reason) for r in R.judge_requests(base, req).collect()}
    assert got == {s[0]: s[4] for s in steps}


def test_swap_fails_on_both_sides_and_shared_value_stays_taken(spark):
    base = spark.createDataFrame([(1, "p@x"), (2, "q@x"), (3, "hub@x"), (4, "hub@x")], "customer_id long, email string")
    req = spark.createDataFrame(
        [(1, "UPDATE", 1, "q@x"), (2, "UPDATE", 2, "p@x"), (3, "UPDATE", 3, "r@x"), (4, "INSERT", 9, "hub@x"),
         (5, "UPDATE", 4, "hub@x"), (6, "UPSERT", 4, "s@x")],
        "seq long, op string, customer_id long, email string",
    )
    got = {r.seq: (r.accepted, r.reason) for r in R.judge_requests(base, req).collect()}
    assert got[1] == (False, "DUPLICATE") and got[2] == (False, "DUPLICATE")
    assert got[3] == (True, None)
    assert got[4] == (False, "DUPLICATE")
    assert got[5] == (True, None)
    assert got[6] == (False, "INVALID_OP")


def groups_model(base, req):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, v in base + [(r[2], r[3]) for r in req]:
        find(("k", k))
        if not blank(v):
            parent[find(("k", k))] = find(("v", v))
    comp = {}
    for s, _, k, _ in req:
        comp.setdefault(find(("k", k)), []).append(s)
    return {s: (min(ss), len(ss)) for ss in comp.values() for s in ss}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conflict_groups_equal_union_find(spark, folder):
    base, req = _load(folder)
    got = {r.seq: (r.group_id, r.group_size)
           for r in P.customer_request_conflict_groups(spark, data_dir(folder)).collect()}
    assert got == groups_model(base, req)


SQL_CASES = [
    (P.guard_required_email, P.GUARD_REQUIRED_EMAIL_SQL),
    (P.guard_shopper_inserts, P.GUARD_SHOPPER_INSERTS_SQL),
    (P.assign_shopper_ids, P.ASSIGN_SHOPPER_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(sql, d))


def test_insert_and_update_rules_alone(spark):
    base = spark.createDataFrame([(1, "one@example.com")], "customer_id long, email string")
    # Invented addresses for the test.
    req = spark.createDataFrame(
        [(1, "INSERT", 2, "one@example.com"), (2, "UPDATE", 1, "two@example.com"), (3, "INSERT", 3, "one@example.com")],
        "seq long, op string, customer_id long, email string",
    )
    ins = {r.seq: r.reason for r in R.insert_unique(base, req).collect()}
    upd = {r.seq: r.reason for r in R.update_unique(base, req).collect()}
    assert ins == {1: "DUPLICATE", 3: "DUPLICATE"}
    assert upd == {2: None}


def test_rejected_requests_name_the_value_at_fault(spark):
    # Invented addresses.
    base = spark.createDataFrame([(1, "a@x")], "customer_id long, email string")
    feed = spark.createDataFrame(
        [(1, "INSERT", 2, "a@x"), (2, "INSERT", 1, "b@x"), (3, "UPDATE", 9, "c@x"), (4, "INSERT", 3, " "), (5, "MERGE", 1, "d@x"),
         (6, "INSERT", 4, "e@x")],
        "seq long, op string, customer_id long, email string",
    )
    assert {r.seq: r.message for r in R.judge_requests(base, feed).collect()} == {
        1: "email a@x is already in use", 2: "customer_id 1 already exists", 3: "customer_id 9 does not exist",
        4: "email is required", 5: "operation MERGE is not known", 6: None,
    }
    with pytest.raises(RejectedRows, match="a@x is already in use"):
        R.insert_unique(base, feed.where("seq = 1"), strict=True)


def test_outcomes_by_operation_add_up(spark):
    d = data_dir("sf0.001")
    judged = P.admit_customer_requests(spark, d).collect()
    expected = Counter((r.op, r.reason) for r in judged)
    per_op = Counter(r.op for r in judged)
    got = {(r.op, r.reason): (r.requests, r.share) for r in P.request_rejection_summary(spark, d).collect()}
    assert got == {k: (n, pytest.approx(n / per_op[k[0]])) for k, n in expected.items()}


def test_written_shoppers_and_quarantine_hold_the_verdicts(spark, tmp_path):
    judged = {r.seq: r for r in P.admit_customer_requests(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    refused = {r.seq: r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert refused == {s: r.reason for s, r in judged.items() if not r.accepted}
    before = {r[0] for r in spark.read.parquet(f"{data_dir('sf0.001')}/shoppers.parquet").select("customer_id").collect()}
    after = {r[0] for r in spark.read.parquet(f"{tmp_path}/shoppers").select("customer_id").collect()}
    assert after - before == {r.customer_id for r in judged.values() if r.accepted and r.op == "INSERT"}
    assert before <= after


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_shoppers_leave_no_invoice_behind(spark, tmp_path, folder):
    d = data_dir(folder)
    merged = P.merge_duplicate_shoppers(spark, d, str(tmp_path))
    assert_same(merged, duck(P.MERGE_DUPLICATE_SHOPPERS_SQL, d))
    survivor = {r.customer_id: r.survivor_id for r in merged.collect()}
    bills = {r.invoice_id: r.customer_id for r in read_published(spark, str(tmp_path), "bills").collect()}
    before = spark.read.parquet(f"{d}/bills.parquet").collect()
    assert bills == {r.invoice_id: survivor.get(r.customer_id, r.customer_id) for r in before}
    left = {r.customer_id for r in read_published(spark, str(tmp_path), "shoppers").collect()}
    assert left == {r.customer_id for r in spark.read.parquet(f"{d}/shoppers.parquet").collect()} - survivor.keys()


def test_a_version_that_fails_half_way_is_never_seen(spark, tmp_path):
    root, old = str(tmp_path), spark.range(3)
    publish_tables(spark, root, a=old, b=old)
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, root, a=spark.range(9), b=old.selectExpr("raise_error('stopped') AS id"))
    assert [read_published(spark, root, t).count() for t in "ab"] == [3, 3]
    publish_tables(spark, root, a=spark.range(4), b=spark.range(5))
    assert [read_published(spark, root, t).count() for t in "ab"] == [4, 5]


def test_only_shared_emails_enter_the_search_for_conflict_groups(spark, monkeypatch):
    searched = []
    search = R.connected_components
    monkeypatch.setattr(R, "connected_components", lambda edges, nodes: searched.extend(edges.collect()) or search(edges, nodes))
    shoppers = spark.createDataFrame([(1, "a@x.test"), (9, "b@x.test")], "customer_id long, email string")
    asked = [(1, 1, "c@x.test"), (2, 2, "a@x.test"), (3, 3, "d@x.test"), (4, 4, " "), (5, 2, "e@x.test"), (6, 5, "e@x.test")]
    feed = spark.createDataFrame(asked, "seq long, customer_id long, email string")
    groups = {tuple(r) for r in R.request_groups(shoppers, feed).collect()}
    assert groups == {(1, 1, 4), (2, 1, 4), (5, 1, 4), (6, 1, 4), (3, 3, 1), (4, 4, 1)}
    assert {tuple(r) for r in searched} == {(1, 2), (2, 5)}
