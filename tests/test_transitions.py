"""Status validation and replay."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from billing_data import assert_same, data_dir, duck
from ledgerguard.operators.guards import RejectedRows
from ledgerguard.operators.transitions import replay_transitions, validate_transitions
from ledgerguard.plans import transitions as P

CASES = [
    (P.validate_status_changes, P.VALIDATE_STATUS_CHANGES_SQL),
    (P.replay_status_requests, P.REPLAY_STATUS_REQUESTS_SQL),
    (P.status_transition_matrix, P.STATUS_TRANSITION_MATRIX_SQL),
    (P.enforce_invoice_status, P.ENFORCE_INVOICE_STATUS_SQL),
    (P.reset_invoice_status, P.RESET_INVOICE_STATUS_SQL),
    (P.guard_rule_table, P.GUARD_RULE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(sql, d))


RULES = [("OPEN", "PAID"), ("OPEN", "CANCELLED"), ("PAID", "CANCELLED")]
REQ = T.StructType([T.StructField("seq", T.LongType()), T.StructField("k", T.LongType()),
                    T.StructField("new_status", T.StringType())])
INIT = T.StructType([T.StructField("k", T.LongType()), T.StructField("status", T.StringType())])
RULE_SCHEMA = T.StructType([T.StructField("from_state", T.StringType()), T.StructField("to_state", T.StringType())])


def model(initial, requests, rules):
    """One request at a time, as the rules define it."""
    state = dict(initial)
    out = {}
    for seq, k, new in sorted(requests):
        if k not in state:
            out[seq] = (None, False, "NOT_FOUND", None)
            continue
        cur = state[k]
        ok = cur is not None and new is not None and (cur == new or (cur, new) in rules)
        if ok:
            state[k] = new
        out[seq] = (cur, ok, None if ok else "INVALID_TRANSITION", state[k])
    return out


def run(spark, initial, requests, pieces):
    got = replay_transitions(
        spark.createDataFrame(requests, REQ), spark.createDataFrame(list(initial.items()), INIT),
        spark.createDataFrame(RULES, RULE_SCHEMA), key="k", pieces=pieces,
    ).collect()
    return {r.seq: (r.state_before, r.accepted, r.reason, r.state_after) for r in got}


def test_rejection_keeps_last_accepted_state(spark):
    # OPEN -> PAID, PAID -> CANCELLED, rejected CANCELLED -> OPEN, then PAID is judged from CANCELLED.
    reqs = [(1, 1, "PAID"), (2, 1, "CANCELLED"), (3, 1, "OPEN"), (4, 1, "PAID")]
    for pieces in (1, 2, 4):
        got = run(spark, {1: "OPEN"}, reqs, pieces)
        assert [got[s][1] for s in (1, 2, 3, 4)] == [True, True, False, False]
        assert got[4] == ("CANCELLED", False, "INVALID_TRANSITION", "CANCELLED")


def test_null_and_unknown_states(spark):
    reqs = [(1, 1, None), (2, 2, "OTHER"), (3, 3, "OTHER"), (4, 9, "PAID"), (5, 4, "OPEN")]
    got = run(spark, {1: None, 2: "OTHER", 3: "OPEN", 4: "OPEN"}, reqs, 2)
    assert got[1] == (None, False, "INVALID_TRANSITION", None)
    assert got[2] == ("OTHER", True, None, "OTHER")
    assert got[3] == ("OPEN", False, "INVALID_TRANSITION", "OPEN")
    assert got[4] == (None, False, "NOT_FOUND", None)
    assert got[5] == ("OPEN", True, None, "OPEN")


def test_random_feeds_equal_one_at_a_time_model(spark):
    rnd = random.Random(7)
    states = ["OPEN", "PAID", "CANCELLED", "paid", None, "X"]
    initial = {k: rnd.choice(states) for k in range(6)}
    reqs = [(s, rnd.randrange(8), rnd.choice(states)) for s in rnd.sample(range(1, 400), 150)]
    expected = model(initial, reqs, set(RULES))
    for pieces in (1, 5, 40):
        assert run(spark, initial, reqs, pieces) == expected


def test_validate_pairs_are_independent(spark):
    pairs = spark.createDataFrame(
        [("OPEN", "PAID"), ("PAID", "OPEN"), (None, None), ("X", "X"), ("OPEN", "X")],
        "old_status string, new_status string",
    )
    got = validate_transitions(pairs, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    verdicts = {(r.old_status, r.new_status): (r.accepted, r.reason) for r in got}
    assert verdicts[("OPEN", "PAID")] == (True, None)
    assert verdicts[("PAID", "OPEN")] == (False, "INVALID_TRANSITION")
    assert verdicts[(None, None)] == (False, "INVALID_TRANSITION")
    assert verdicts[("X", "X")] == (True, None)
    assert verdicts[("OPEN", "X")] == (False, "INVALID_TRANSITION")


STATES = st.sampled_from(["OPEN", "PAID", "CANCELLED", "paid", "X", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    initial=st.dictionaries(st.integers(0, 4), STATES, max_size=5),
    requests=st.lists(st.tuples(st.integers(0, 6), STATES), min_size=1, max_size=40),
    pieces=st.integers(1, 12),
)
def test_replay_equals_model_for_generated_feeds(spark, initial, requests, pieces):
    reqs = [(seq, k, new) for seq, (k, new) in enumerate(requests, start=1)]
    assert run(spark, initial, reqs, pieces) == model(initial, reqs, set(RULES))


def test_hot_key_with_many_states_and_an_outlying_seq(spark):
    states = [f"S{i}" for i in range(300)]
    rules = list(zip(states, states[1:])) + [("S299", "S0"), (None, "S5"), ("S7", None)]
    rnd = random.Random(3)
    asked = [(s, 1, states[(s + rnd.choice([0, 0, 0, 1])) % 300]) for s in range(1, 900)] + [(10**15, 1, "S1"), (10**15 + 1, 2, "S1")]
    got = replay_transitions(
        spark.createDataFrame(asked, REQ), spark.createDataFrame([(1, "S0"), (2, "S0")], INIT),
        spark.createDataFrame(rules, RULE_SCHEMA), key="k", pieces=7,
    ).collect()
    expected = model({1: "S0", 2: "S0"}, asked, set(rules))
    assert {r.seq: (r.state_before, r.accepted, r.reason, r.state_after) for r in got} == expected


@pytest.mark.parametrize("old,new,accepted,final", [
    ("OPEN", "PAID", True, "PAID"),
    ("OPEN", "CANCELLED", True, "CANCELLED"),
    ("PAID", "CANCELLED", True, "CANCELLED"),
    ("PAID", "OPEN", False, "PAID"),
    ("CANCELLED", "OPEN", False, "CANCELLED"),
    ("CANCELLED", "PAID", False, "CANCELLED"),
    ("OPEN", "OPEN", True, "OPEN"),
])
def test_each_transition_of_the_invoice_diagram(spark, old, new, accepted, final):
    got = run(spark, {1: old}, [(1, 1, new)], 1)[1]
    assert (got[1], got[3]) == (accepted, final)


def test_strict_mode_names_the_refused_states(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    pairs = spark.createDataFrame([("PAID", "OPEN")], "old_status string, new_status string")
    with pytest.raises(RejectedRows, match="from PAID to OPEN"):
        validate_transitions(pairs, rules, strict=True)
    asked, start = spark.createDataFrame([(1, 1, "OPEN")], REQ), spark.createDataFrame([(1, "PAID")], INIT)
    with pytest.raises(RejectedRows, match="from PAID to OPEN"):
        replay_transitions(asked, start, rules, key="k", strict=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("pieces", [None, 9])
def test_state_columns_replayed_with_a_hot_invoice(spark, folder, pieces):
    """Invoice 1 holds a third of the requests; with nine pieces, it spans several."""
    d = data_dir(folder)
    assert_same(P.replay_status_requests_at_scale(spark, d, pieces), duck(P.REPLAY_STATE_REQUESTS_SQL, d))


@pytest.mark.parametrize("pieces", [None, 9])
def test_state_history_has_no_gaps(spark, tmp_path, pieces):
    d = data_dir("sf0.001")
    history = P.build_state_history(spark, d, str(tmp_path), pieces)
    assert_same(history, duck(P.STATE_HISTORY_SQL, d))
    assert_same(spark.read.parquet(f"{tmp_path}/state_history"), duck(P.STATE_HISTORY_SQL, d))
