"""Jobs that judge several feeds or versions in one run."""

import os

import pytest

from billing_data import assert_same, data_dir, duck
from ledgerguard.operators.guards import RejectedRows
from ledgerguard.plans import rejections, scenarios, shoppers, transitions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_acceptance_scenarios(spark, folder):
    d = data_dir(folder)
    assert_same(scenarios.run_acceptance_scenarios(spark, d), duck(scenarios.ACCEPTANCE_SCENARIOS_SQL, d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_holds_every_rejection_once(spark, tmp_path, folder):
    d = data_dir(folder)
    log = rejections.log_rejected_writes(spark, d, str(tmp_path))
    assert_same(log.where("feed = 'staff'"), duck(rejections.REJECTED_STAFF_SQL, d))
    rows = {(r.feed, r.request_id): r for r in log.collect()}
    assert len(rows) == log.count()
    email = {r.seq: r for r in spark.read.parquet(f"{d}/customer_requests.parquet").collect()}
    want = {}
    for r in shoppers.admit_customer_requests(spark, d).where("not accepted").collect():
        text = {
            "REQUIRED": "The customer e-mail cannot be null or empty.",
            "DUPLICATE": f'The e-mail "{email[r.seq].email}" already belongs to another customer.',
            "NOT_FOUND": f"Customer with id {r.customer_id} not found.",
        }.get(r.reason, r.reason)
        want["customer_requests", r.seq] = (r.reason, text)
    for r in transitions.replay_status_requests(spark, d).where("not accepted").collect():
        old, new = ("<NULL>" if s is None else s for s in (r.state_before, r.new_status))
        text = f'Invalid state transition: bills.status cannot change from "{old}" to "{new}".' if r.reason == "INVALID_TRANSITION" else r.reason
        want["status_requests", r.seq] = (r.reason, text)
    assert {k: (r.reason, r.message) for k, r in rows.items() if k[0] != "staff"} == want
    counts = {r.feed: r.rejections for r in spark.read.parquet(f"{tmp_path}/rejection_counts").collect()}
    assert counts == {f: sum(k[0] == f for k in rows) for f in rejections.FEEDS}


def test_strict_log_fails_before_it_writes(spark, tmp_path):
    with pytest.raises(RejectedRows, match="cannot be earlier than birth date"):
        rejections.log_rejected_writes(spark, data_dir("sf0.001"), str(tmp_path / "log"), strict=True)
    assert not os.path.exists(tmp_path / "log")
