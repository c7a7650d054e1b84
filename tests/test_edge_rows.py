"""Rows that the stored tables do not hold but a feed may bring."""

from pyspark.sql import functions as F

from ledgerguard.functions.exprs import quote_ident
from ledgerguard.operators.graph import dependency_levels
from ledgerguard.operators.requests import judge_requests
from ledgerguard.operators.transitions import replay_transitions

BIG = 2**53 + 1


def test_large_request_numbers_and_missing_ids_keep_their_verdicts(spark):
    base = spark.createDataFrame([(1, "a@x"), (2, "b@x"), (3, "b@x")], "customer_id long, email string")
    rows = [
        (BIG, "UPDATE", 1, "c@x"), (BIG + 1, "INSERT", 9, "a@x"), (BIG + 2, "UPDATE", 2, "b@x"),
        (BIG + 3, "INSERT", None, "n@x"), (BIG + 4, "UPDATE", None, "n@x"), (BIG + 5, "UPDATE", 3, "d@x"), (BIG + 6, "UPDATE", 2, "b@x"),
    ]
    feed = spark.createDataFrame(rows, "seq long, op string, customer_id long, email string")
    got = {r.seq - BIG: r.reason for r in judge_requests(base, feed).collect()}
    assert got == {0: None, 1: None, 2: "DUPLICATE", 3: "REQUIRED", 4: "NOT_FOUND", 5: None, 6: None}


def test_rules_with_a_null_state_match_nothing(spark):
    rules = spark.createDataFrame([("OPEN", "PAID"), (None, "PAID"), ("PAID", None)], "from_state string, to_state string")
    bills = spark.createDataFrame([(1, "OPEN")], "invoice_id long, status string")
    asked = spark.createDataFrame([(1, 1, "PAID"), (2, 1, "OPEN")], "seq long, invoice_id long, new_status string")
    got = {r.seq: r.accepted for r in replay_transitions(asked, bills, rules, "invoice_id").collect()}
    assert got == {1: True, 2: False}


def test_name_that_ends_in_a_line_break_is_quoted(spark):
    names = spark.createDataFrame([("plain",), ("odd\n",)], "name string")
    assert [r[0] for r in names.select(quote_ident(F.col("name"), [])).collect()] == ["plain", '"odd\n"']


def test_levels_follow_a_chain_to_its_end(spark):
    nodes = spark.range(6).select(F.col("id").alias("node"))
    chain = spark.range(1, 6).select(F.col("id").alias("node"), (F.col("id") - 1).alias("dep"))
    assert {r.node: r.level for r in dependency_levels(nodes, chain).collect()} == {i: i for i in range(6)}
