"""Estimates checked against exact answers computed by DuckDB."""

import pytest

from billing_data import data_dir, duck
from ledgerguard.plans import estimates as P

CALC = """
WITH s AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM bill_lines GROUP BY invoice_id),
c AS (SELECT b.invoice_id, b.total, coalesce(s.s, 0) AS calc FROM bills b LEFT JOIN s USING (invoice_id))
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distinct_emails_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = duck("SELECT count(DISTINCT email) AS n, count(*) AS r FROM shoppers WHERE trim(email, ' ') <> ''", d)
    got = P.approx_distinct_emails(spark, d).first()
    assert got.rows == exact.r[0]
    assert abs(got.estimated_distinct - exact.n[0]) <= 0.05 * exact.n[0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, folder):
    d = data_dir(folder)
    diffs = sorted(duck(CALC + "SELECT abs(total - calc) AS d FROM c WHERE total <> calc", d).d.tolist())
    got = P.approx_difference_quantiles(spark, d).first()
    n = len(diffs)
    assert got.mismatches == n
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo = diffs[max(0, int(q * n - 0.01 * n) - 1)]
        hi = diffs[min(n - 1, int(q * n + 0.01 * n) + 1)]
        assert lo <= v <= hi


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sampled_share_is_close_and_repeatable(spark, folder):
    d = data_dir(folder)
    exact = duck(CALC + "SELECT avg(CASE WHEN total IS NULL OR total <> calc THEN 1.0 ELSE 0.0 END) AS s FROM c", d).s[0]
    a = P.sampled_incorrect_share(spark, d).first()
    b = P.sampled_incorrect_share(spark, d).first()
    assert a == b
    assert abs(a.estimated_share - float(exact)) <= 0.15 * float(exact)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_heavy_invoices(spark, folder):
    d = data_dir(folder)
    shares = duck("SELECT invoice_id, count(*) / (SELECT count(*) FROM bill_lines) AS s FROM bill_lines GROUP BY 1", d)
    share = dict(zip(shares.invoice_id, shares.s))
    got = {r.invoice_id: r.estimated_share for r in P.approx_heavy_invoices(spark, d).collect()}
    assert {k for k, s in share.items() if s >= 0.01} <= set(got)
    for k, est in got.items():
        assert share[k] >= 0.005
        assert abs(est - share[k]) <= 0.05 * share[k]
