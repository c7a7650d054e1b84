"""Declared schemas of the billing tables and helpers to read and write them.

Each table is one Parquet file or folder, ``<data_dir>/<name>.parquet``.
Reading with the declared schema makes a file whose column types drifted
fail at read time instead of producing silently different results.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LINE = T.StructType(
    [
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
    ]
)


SCHEMAS: dict[str, T.StructType] = {
    "staff": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("reports_to", T.LongType()),
            T.StructField("birth_date", T.TimestampNTZType()),
            T.StructField("hire_date", T.TimestampNTZType()),
            T.StructField("email", T.StringType()),
        ]
    ),
    "shoppers": T.StructType(
        [T.StructField("customer_id", T.LongType())]
        + [
            T.StructField(c, T.StringType())
            for c in (
                "first_name",
                "last_name",
                "company",
                "address",
                "city",
                "state",
                "country",
                "postal_code",
                "phone",
                "fax",
                "email",
            )
        ]
        + [T.StructField("support_rep_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType())]
    ),
    "bills": T.StructType(
        [
            T.StructField("invoice_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("invoice_date", T.TimestampNTZType()),
            T.StructField("billing_address", T.StringType()),
            T.StructField("billing_city", T.StringType()),
            T.StructField("billing_state", T.StringType()),
            T.StructField("billing_country", T.StringType()),
            T.StructField("billing_postal_code", T.StringType()),
            T.StructField("total", T.DecimalType(10, 2)),
            T.StructField("status", T.StringType()),
        ]
    ),
    "bill_lines": _LINE,
    "line_changes": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("before", _LINE),
            T.StructField("after", _LINE),
            T.StructField("committed_at", T.TimestampNTZType()),
        ]
    ),
    "status_requests": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("invoice_id", T.LongType()),
            T.StructField("new_status", T.StringType()),
            T.StructField("requested_at", T.TimestampNTZType()),
            T.StructField("channel", T.StringType()),
        ]
    ),
    "state_requests": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("invoice_id", T.LongType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("new_state", T.StringType()),
            T.StructField("requested_at", T.TimestampNTZType()),
        ]
    ),
    "state_rules": T.StructType(
        [
            T.StructField("rule_id", T.LongType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("from_state", T.StringType()),
            T.StructField("to_state", T.StringType()),
        ]
    ),
    "customer_requests": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("customer_id", T.LongType()),
        ]
        + [
            T.StructField(c, T.StringType())
            for c in (
                "first_name",
                "last_name",
                "email",
                "company",
                "address",
                "city",
                "state",
                "country",
                "postal_code",
                "phone",
                "fax",
            )
        ]
        + [T.StructField("support_rep_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType())]
    ),
    "catalog_tables": T.StructType(
        [T.StructField(c, T.StringType()) for c in ("db", "schema_name", "table_name", "table_type")]
    ),
    "catalog_columns": T.StructType(
        [T.StructField(c, T.StringType()) for c in ("db", "schema_name", "table_name", "column_name")]
        + [
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("max_length", T.IntegerType()),
            T.StructField("numeric_precision", T.IntegerType()),
            T.StructField("numeric_scale", T.IntegerType()),
            T.StructField("not_null", T.BooleanType()),
            T.StructField("is_dropped", T.BooleanType()),
        ]
    ),
    "catalog_indexes": T.StructType(
        [T.StructField(c, T.StringType()) for c in ("db", "schema_name", "table_name", "index_name")]
        + [
            T.StructField("is_unique", T.BooleanType()),
            T.StructField("is_primary", T.BooleanType()),
            T.StructField("backs_constraint", T.BooleanType()),
            T.StructField("ordinals", T.ArrayType(T.IntegerType())),
        ]
    ),
    "catalog_constraints": T.StructType(
        [
            T.StructField(c, T.StringType())
            for c in ("db", "schema_name", "table_name", "constraint_name", "kind")
        ]
        + [
            T.StructField("ordinals", T.ArrayType(T.IntegerType())),
            T.StructField("ref_schema", T.StringType()),
            T.StructField("ref_table", T.StringType()),
            T.StructField("ref_ordinals", T.ArrayType(T.IntegerType())),
            T.StructField("options", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema if it has one."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_source(path: str) -> str:
    """The path to hand a file stream source, as a pattern that matches only
    it: the source takes folders and patterns, but no single file."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` at ``path`` (a Parquet file or a folder of them) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema, failing when a column's
    stored type differs from the declared one or a declared column is missing,
    instead of converting values silently."""
    path = table_path(data_dir, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            raise ValueError(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise TypeError(
                f"{name}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_text_files(df: DataFrame, name: str, text: str, folder: str, suffix: str = "") -> None:
    """Write column ``text`` of each row to a file of its own, ``<folder>/<name><suffix>``, ended by a newline.

    Tasks write the files under a folder of this run; the driver only renames
    them.  ``name`` must be unique, and its values good file names.  A file that
    is there already is an error.
    """
    spark = df.sparkSession
    made = f"{folder}/_{uuid.uuid4().hex}"
    ended = F.regexp_replace(text, r"\n\z", "").alias("text")  # the writer ends every row with a newline
    df.select(F.col(name).alias("name"), ended).repartition("name").write.partitionBy("name").text(made)
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(made).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in fs.globStatus(path(f"{made}/name=*/part-*")):
        part = file.getPath()
        target = path(folder, unquote(part.getParent().getName().removeprefix("name=")) + suffix)
        if fs.exists(target) or not fs.rename(part, target):
            raise FileExistsError(target.toString())
    fs.delete(path(made), True)
