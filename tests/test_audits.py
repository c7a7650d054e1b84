"""Billing audits against reference SQL run by DuckDB on the same files."""

import pytest

from billing_data import assert_same, data_dir, duck
from ledgerguard.plans import audits as P

CASES = [
    (P.find_hire_before_birth, P.HIRE_BEFORE_BIRTH_SQL),
    (P.find_duplicate_shopper_emails, P.DUPLICATE_SHOPPER_EMAILS_SQL),
    (P.find_repeated_change_rows, P.REPEATED_CHANGE_ROWS_SQL),
    (P.reconcile_invoice_totals, P.RECONCILE_INVOICE_TOTALS_SQL),
    (P.find_total_mismatches, P.TOTAL_MISMATCHES_SQL),
    (P.summarize_total_audit, P.SUMMARIZE_TOTAL_AUDIT_SQL),
    (P.find_orphan_lines, P.ORPHAN_LINES_SQL),
    (P.check_primary_keys, P.PRIMARY_KEYS_SQL),
    (P.check_foreign_keys, P.FOREIGN_KEYS_SQL),
    (P.find_unknown_states, P.UNKNOWN_STATES_SQL),
    (P.invoice_health_report, P.INVOICE_HEALTH_REPORT_SQL),
    (P.invoice_total_drift_by_month, P.TOTAL_DRIFT_BY_MONTH_SQL),
    (P.top_invoices_by_lines, P.TOP_INVOICES_BY_LINES_SQL),
    (P.email_case_collisions, P.EMAIL_CASE_COLLISIONS_SQL),
    (P.preflight_integrity_check, P.PREFLIGHT_INTEGRITY_CHECK_SQL),
    (P.find_backdated_invoices, P.BACKDATED_INVOICES_SQL),
    (P.find_suspect_lines, P.SUSPECT_LINES_SQL),
    (P.track_price_drift, P.TRACK_PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(sql, d))


def test_running_max_crosses_pieces(spark):
    from ledgerguard.operators.scans import running_max_before

    rows = spark.createDataFrame([(i, v) for i, v in [(1, 5), (2, 3), (7, 9), (8, 1), (15, 2), (16, 20)]],
                                 "k long, v long")
    got = {r.k: r.m for r in running_max_before(rows, "k", "v", "m", pieces=3).collect()}
    assert got == {1: None, 2: 5, 7: 5, 8: 9, 15: 9, 16: 9}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staff_levels_equal_walking_up_the_chain(spark, folder):
    d = data_dir(folder)
    staff = duck("SELECT employee_id, reports_to FROM staff", d)
    boss = {int(e): (None if r != r or r is None else int(r)) for e, r in staff.itertuples(index=False)}

    def level(e):
        seen, depth = set(), 0
        while boss.get(e) is not None and boss[e] in boss and boss[e] != e:
            if e in seen:
                return None
            seen.add(e)
            e, depth = boss[e], depth + 1
        return depth

    got = {r.employee_id: r.level for r in P.staff_reporting_levels(spark, d).collect()}
    assert got == {e: level(e) for e in boss}


def test_staff_levels_flag_loops(spark):
    from ledgerguard.operators.graph import dependency_levels

    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "node long")
    deps = spark.createDataFrame([(2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (1, 1)], "node long, dep long")
    got = {r.node: r.level for r in dependency_levels(nodes, deps).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: None, 5: None, 6: None}


def test_orphan_lines_are_found_without_sorting_the_lines(spark, tmp_path):
    """A sort would hold in one task all lines of an invoice that has a large share of them."""
    spark.range(1, 4).selectExpr("id as invoice_id").write.parquet(f"{tmp_path}/bills.parquet")
    spark.range(100).selectExpr(
        "id as invoice_line_id", "if(id = 7, 9L, 1L) as invoice_id", "id as track_id",
        "cast(2 as decimal(10,2)) as unit_price", "3 as quantity",
    ).write.parquet(f"{tmp_path}/bill_lines.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        found = P.find_orphan_lines(spark, str(tmp_path))
        assert [tuple(r) for r in found.collect()] == [(7, 9, 6)]
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
