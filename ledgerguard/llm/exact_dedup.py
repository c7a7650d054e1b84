"""Find documents with identical texts by merging counting quotient filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.storage import FILTER_BITS, bit_filter, store

QUOTIENT_BITS = 32
RANGE_DOCUMENTS = 1_000_000
_REST = np.uint64(64 - QUOTIENT_BITS)


def _filter_rows(prints: np.ndarray, counts: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """A counting quotient filter of sorted fingerprints, cut at quotient ranges.

    The upper half of a fingerprint is its quotient, the lower half the
    remainder.  A filter lists the occupied quotients, the length of the run
    of remainders that each has, the sorted remainders and their counts.
    """
    quotients = prints >> _REST
    ranges = (prints >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(prints), np.int64)
    cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(prints)]):
        occupied, runs = np.unique(quotients[a:b], return_counts=True)
        parts = occupied, runs, prints[a:b] & np.uint64(0xFFFFFFFF), np.minimum(counts[a:b], 0xFFFFFFFF)
        rows.append([int(ranges[a]), *(p.astype("<u4").tobytes() for p in parts)])
    columns = zip(*rows) if rows else [[]] * 5
    kinds = [pa.int64()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), k) for c, k in zip(columns, kinds)], ["range", "occupied", "runs", "remainders", "counts"]
    )


def _merged(filters: pd.DataFrame) -> pd.DataFrame:
    """Merge the filters of one range; the fingerprints that were counted more than once."""
    occupied, runs, remainders, counts = (
        np.frombuffer(b"".join(filters[c]), "<u4").astype(np.uint64) for c in ("occupied", "runs", "remainders", "counts")
    )
    prints = np.repeat(occupied, runs.astype(np.int64)) << _REST | remainders
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
    totals = np.add.reduceat(counts, first)
    return pd.DataFrame({"print": prints[first][totals > 1].astype(np.int64)})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Values of the column ``print`` (long) that occur more than once.

    Each task counts its own rows in a filter, so a value takes one entry per
    task however often it occurs.  Filters are merged range by range; there
    are as many ranges as keep about a million rows in each.
    """
    range_bits = max(0, int(prints.count() // RANGE_DOCUMENTS).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b.column(0).to_numpy().astype(np.uint64) for b in batches]
        if found:
            yield _filter_rows(*np.unique(np.concatenate(found), return_counts=True), range_bits)

    filters = prints.mapInArrow(count, "range long, occupied binary, runs binary, remainders binary, counts binary")
    return filters.groupBy("range").applyInPandas(_merged, "print long")


def _suspects(texts: DataFrame) -> DataFrame:
    """The fingerprints (``print``) that more than one text has."""
    return store(repeated_fingerprints(texts.select(F.xxhash64("text").alias("print"))), "repeated_fingerprints")


def _copies(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Groups of equal texts: ``text_sha256``, ``keep_id`` and ``group_size`` of each."""
    return store(
        texts.join(suspects, F.xxhash64("text") == F.col("print"), "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "copies",
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document, the one of its exact copies that stays.

    Fingerprints counted once settle most documents.  Only texts whose
    fingerprint repeats are compared in full, so a collision cannot drop a
    document.  Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with the
    same text), ``group_size``, ``kept`` and ``text_sha256``.

    A NULL text equals an empty one.  A NULL ``doc_id`` stays only if all of its
    group are NULL.  Rows that repeat both ``doc_id`` and text are all marked
    kept; ``drop_copies`` leaves one of them.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    groups = _copies(texts, _suspects(texts))
    return (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "text_sha256",
        )
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def _where_print(docs: DataFrame, told: np.ndarray, hit: bool) -> DataFrame:
    """The rows whose column ``__print`` meets the filter, or those that don't."""
    packed = np.packbits(told)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(known[batch["__print"].to_numpy() % FILTER_BITS] == hit))

    return docs.mapInArrow(pick, docs.schema)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: one row of each text, with all its columns.

    A filter of the repeated fingerprints lets most documents pass as they are,
    so only texts that may have a copy are moved.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    suspects = _suspects(texts)
    groups = _copies(texts, suspects)
    names = docs.columns
    told = bit_filter(suspects, "print")
    printed = docs.withColumn("__print", F.xxhash64(F.coalesce("text", F.lit(""))))
    marked = _where_print(printed, told, True).withColumn("__text", F.sha2(F.coalesce("text", F.lit("")), 256)).join(
        groups.select(F.col("text_sha256").alias("__text"), F.col("keep_id").alias("__keep"), F.lit(True).alias("__copy")),
        "__text",
        "left",
    )
    single = _where_print(printed, told, False).unionByName(marked.where("__copy is null").select(printed.columns))
    chosen = marked.where(F.col("__copy") & F.col("doc_id").cast("long").eqNullSafe(F.col("__keep")))
    return single.select(names).unionByName(chosen.dropDuplicates(["__text"]).select(names))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays?"""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
