"""Several tables published together: readers see all of a version or nothing of it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


def _published(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.parquet(f"{root}/{MANIFEST}").collect()
    except Exception as err:  # nothing has been published yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return []
        raise


def publish_tables(spark: SparkSession, root: str, **tables: DataFrame) -> None:
    """Write ``tables`` under ``root`` as its next version.

    Each goes to a folder that no reader looks at yet; one row in the manifest
    then makes all of them current at once.  A run that stops before leaves the
    last version in place.
    """
    folder = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{root}/{folder}/{name}")
    number = max((r["number"] for r in _published(spark, root)), default=0) + 1
    spark.createDataFrame([(number, folder)], "number long, folder string").write.mode("append").parquet(f"{root}/{MANIFEST}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest version under ``root``."""
    versions = _published(spark, root)
    if not versions:
        raise FileNotFoundError(f"no version has been published under {root}")
    return spark.read.parquet(f"{root}/{max(versions, key=lambda r: r['number'])['folder']}/{name}")
