"""Loading jobs and the status-column default."""

import pytest

from billing_data import assert_same, data_dir, duck
from ledgerguard.plans import loading as P
from ledgerguard.sources.tables import read_declared


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.load_billing_tables, P.LOAD_BILLING_TABLES_SQL), (P.admit_staff_rows, P.ADMIT_STAFF_ROWS_SQL)],
    ids=["load_billing_tables", "admit_staff_rows"],
)
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(sql, d))


def test_status_column_kept_when_present(spark):
    bills = spark.createDataFrame([(1, None), (2, "PAID")], "invoice_id long, status string")
    assert P.ensure_status_column(bills).collect() == bills.collect()


def test_status_column_added_with_default(spark):
    bills = spark.createDataFrame([(1,), (2,)], "invoice_id long")
    assert [r.status for r in P.ensure_status_column(bills).collect()] == ["OPEN", "OPEN"]


def test_type_mismatch_fails(spark, tmp_path):
    path = tmp_path / "staff.parquet"
    spark.createDataFrame([(1, "x")], "employee_id int, last_name string").write.parquet(str(path))
    with pytest.raises((TypeError, ValueError)):
        read_declared(spark, str(tmp_path), "staff")


def test_duplicate_keys_quarantine_every_copy(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")], "k long, v string")
    got = {(r.k, r.v): r.violation for r in P.enforce_declared(rows, ["k", "v"], {"v": 1}, "k").collect()}
    assert got == {(1, "a"): "k PRIMARY KEY", (1, "b"): "k PRIMARY KEY", (2, None): "v NOT NULL", (3, "c"): None}


def test_strict_guards_raise_before_writing(spark):
    from ledgerguard.operators.guards import RejectedRows, guard_order, guard_required

    rows = spark.createDataFrame([(1, "2000-01-01", "1990-01-01")], "id long, b string, h string")
    with pytest.raises(RejectedRows):
        guard_order(rows, "b", "h", strict=True)
    fine = spark.createDataFrame([(1, "x")], "id long, email string")
    assert guard_required(fine, "email", strict=True).count() == 1


def test_rejections_carry_a_message(spark):
    from ledgerguard.operators.guards import guard_order

    rows = spark.createDataFrame(
        [(1, "2000-01-01", "1990-01-01"), (2, "1980-01-01", "2005-01-01")], "id long, birth string, hire string"
    )
    got = {r.id: (r.reason, r.message) for r in guard_order(rows, "birth", "hire").collect()}
    assert got[1] == ("ORDER_VIOLATION", "hire 1990-01-01 precedes birth 2000-01-01")
    assert got[2] == (None, None)
