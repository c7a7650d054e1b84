"""Estimates over the billing tables: distinct e-mails, mismatch quantiles,
a sampled total audit and the invoices that skew per-invoice work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import MONEY_SUM, is_blank
from ledgerguard.operators import audits as A
from ledgerguard.operators import sketches as S
from ledgerguard.plans.billing import INVOICE_KEY, TOTAL, amount, tables

# Relative standard deviation of the distinct-count sketch; its error stays
# well inside 5% at three standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1 / 10,000 of the population.
QUANTILE_ACCURACY = 10_000
SAMPLE_TARGET = 20_000
SAMPLE_SEED = 42


def approx_distinct_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-blank e-mails, and the exact number of rows holding one."""
    (shoppers,) = tables(spark, data_dir, "shoppers")
    return shoppers.filter(~is_blank("email")).agg(
        F.approx_count_distinct("email", rsd=DISTINCT_RSD).cast("double").alias("estimated_distinct"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of |stored - calculated| over mismatching invoices."""
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    diffs = A.find_total_mismatches(bills, lines, INVOICE_KEY, TOTAL, amount()).select(
        F.abs(F.col("difference")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return diffs.agg(F.count(F.lit(1)).alias("mismatches"), q.alias("_q")).select(
        "mismatches",
        *[F.col("_q")[i].cast(MONEY_SUM).alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def sampled_incorrect_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invoices whose total disagrees with their lines, estimated from a
    repeatable random sample of about 20,000 invoices whose lines are summed in full."""
    bills, lines = tables(spark, data_dir, "bills", "bill_lines")
    n = bills.count()
    fraction = min(1.0, SAMPLE_TARGET / n) if n else 1.0
    drawn = S.bernoulli_sample(bills.select(INVOICE_KEY, TOTAL), INVOICE_KEY, fraction, SAMPLE_SEED)
    their_lines = lines.join(drawn.select(INVOICE_KEY), INVOICE_KEY, "left_semi")
    judged = A.reconcile_totals(drawn, their_lines, INVOICE_KEY, TOTAL, amount())
    return judged.agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count(F.when(F.col("result") == A.INCORRECT, F.lit(1))) / F.count(F.lit(1))).alias("estimated_share"),
    )


def approx_heavy_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids holding at least 1% of all invoice lines (unknown invoices
    included), found from a sample and confirmed by exact counts."""
    (lines,) = tables(spark, data_dir, "bill_lines")
    return S.heavy_keys(lines, INVOICE_KEY, min_share=0.01)

