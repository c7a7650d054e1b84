"""The tables that a stream keeps current, cut into hash buckets.

A micro-batch names a few keys.  Their rows lie in known buckets, and each
bucket is a folder of its own, so the batch reads those folders and no others.
It writes only the rows it changed; every so many batches the changes are
folded into a new stored version.  The version that precedes the first batch is
written once, when the stream first starts: a restarted stream goes on from
there, whatever has become of its source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.streaming.sinks import LOG, read_log

# Batches between two stored versions.
COMPACT_EVERY = 64
VERSIONS = "_versions"
BUCKET, BATCH = "bucket", "batch_id"
BEFORE_ALL = -1


class StreamState:
    """Keyed tables under ``root``.

    ``keys`` names the columns that identify a row of each table; rows are
    dealt to buckets by the first of them.
    """

    def __init__(self, spark: SparkSession, root: str, **keys: list[str]):
        self.spark, self.root, self.keys = spark, root, keys
        self.schemas: dict[str, T.StructType] = {}
        self.buckets = 0

    def begin(self, **tables: DataFrame) -> None:
        """Store ``tables`` as they are before the first batch, unless an earlier start did.

        There are as many buckets as the session has shuffle partitions then;
        the number is kept for good.
        """
        self.schemas = {name: df.schema for name, df in tables.items()}
        versions = self._versions()
        if versions:
            self.buckets = versions[BEFORE_ALL]
            return
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._store(BEFORE_ALL, tables)

    def _versions(self) -> dict[int, int]:
        return {r[BATCH]: r["buckets"] for r in read_log(self.spark, f"{self.root}/{VERSIONS}")}

    def _store(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            self._write(name, df, f"{self.root}/compacted/{BATCH}={batch_id}/{name}")
        version = self.spark.createDataFrame([(batch_id, self.buckets)], f"{BATCH} long, buckets long")
        version.write.mode("append").parquet(f"{self.root}/{VERSIONS}")

    def _bucket(self, name: str) -> F.Column:
        return F.pmod(F.xxhash64(self.keys[name][0]), F.lit(self.buckets)).cast("int")

    def _write(self, name: str, df: DataFrame, path: str) -> None:
        rows = df.select(*self.schemas[name].names).withColumn(BUCKET, self._bucket(name))
        rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the new rows of a batch and read them back; a replayed batch overwrites its own."""
        self._write(name, rows, f"{self.root}/{name}/{BATCH}={batch_id}")
        return self._changes(name, [batch_id]).drop(BUCKET, BATCH)

    def _changes(self, name: str, batches: list[int]) -> DataFrame:
        schema = T.StructType([*self.schemas[name], T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
        paths = [f"{self.root}/{name}/{BATCH}={b}" for b in batches]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)

    def read(self, name: str, upto: int | None, named: DataFrame | None = None, also: int | None = None) -> DataFrame:
        """The newest rows of a table as of the published batch ``upto`` (None: before all), and of batch ``also``.

        With ``named``, only rows whose first key column is in it, from the
        buckets where those lie.
        """
        upto = BEFORE_ALL if upto is None else upto
        done = max(v for v in self._versions() if v <= upto)
        schema = T.StructType([*self.schemas[name], T.StructField(BUCKET, T.IntegerType())])
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/compacted/{BATCH}={done}/{name}")
        batches = [r[BATCH] for r in read_log(self.spark, f"{self.root}/{LOG}", after=done, upto=upto)]
        batches = sorted({*batches, *([] if also is None else [also])})
        changes = self._changes(name, batches) if batches else None
        if named is not None:
            first = self.keys[name][0]
            named = named.select(first).distinct()
            touched = [r[0] for r in named.select(self._bucket(name)).distinct().collect()]

            def only(df: DataFrame) -> DataFrame:
                return df.where(F.col(BUCKET).isin(touched)).join(named, first, "left_semi")

            stored, changes = only(stored), changes and only(changes)
        stored = stored.drop(BUCKET)
        if changes is None:
            return stored
        newest = Window.partitionBy(*self.keys[name]).orderBy(F.col(BATCH).desc())
        changes = changes.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").select(*self.schemas[name].names)
        return stored.join(changes.select(*self.keys[name]), self.keys[name], "left_anti").select(*changes.columns).unionByName(changes)

    def compact(self, upto: int | None, batch_id: int, every: int | None) -> None:
        """Store a new version with the rows that batch ``batch_id`` has written, if one is due."""
        if every and (batch_id + 1) % every == 0:
            self._store(batch_id, {name: self.read(name, upto, also=batch_id) for name in self.keys})
