"""Bindings of the generic operators to the billing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.functions.exprs import line_amount
from ledgerguard.sources.tables import read_table

INVOICE_KEY = "invoice_id"
TOTAL = "total"


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def amount(line: str | None = None) -> Column:
    """The amount one invoice line adds to its invoice's total; ``line`` names a column that holds the line."""
    prefix = f"{line}." if line else ""
    return line_amount(F.col(f"{prefix}unit_price"), F.col(f"{prefix}quantity"))


def status_rules(rules: DataFrame, table: str = "bills", column: str = "status") -> DataFrame:
    """The rules of one table and column, names compared exactly."""
    return rules.filter((F.col("table_name") == table) & (F.col("column_name") == column))


def known_states(rules: DataFrame) -> DataFrame:
    """Every state that a rule leads from or to."""
    return (
        rules.select(F.col("from_state").alias("state"))
        .union(rules.select(F.col("to_state").alias("state")))
        .distinct()
    )
