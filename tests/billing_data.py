"""The test tables and comparisons of Spark results with expected rows."""

import os
from decimal import Decimal

import duckdb
import pandas as pd

PROJECT_TABLES = (
    "staff", "shoppers", "bills", "bill_lines", "line_changes", "status_requests", "state_requests",
    "state_rules",
    "customer_requests", "catalog_tables", "catalog_columns", "catalog_indexes", "catalog_constraints",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    if columns:
        assert list(got.columns) == columns
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
