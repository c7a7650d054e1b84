"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are copies.

    ``dropDuplicates`` on the key aggregates map-side before the shuffle, so
    a key delivered many times costs one row per task, not a hot partition.
    """
    return df.dropDuplicates(as_list(key))
