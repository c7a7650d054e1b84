"""Write documents as compressed files of token ids, and read them back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm import id_coder
from ledgerguard.llm.storage import with_global_start
from ledgerguard.llm.word_tokens import END_ID, WORD_TOKENIZER, encode_column, tokenizer_file
from ledgerguard.session import run_folder

SEGMENT_IDS = 2_000_000
SEGMENT_SCHEMA = (
    "part long, start long, n_ids long, doc_ids array<long>, lengths array<long>, header binary, blocks array<binary>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents to the new folder ``path``, in ascending ``doc_id`` order.

    Each row of the Parquet files is a segment: whole documents of about
    ``SEGMENT_IDS`` ids together, with their ``doc_ids`` and ``lengths`` and
    their ids as independently decodable, checksummed blocks (see
    ``id_coder``).  Spark's commit protocol keeps the output of lost or repeated
    tasks out of the folder.

    A NULL or empty text has only the end id.  A NULL ``doc_id`` comes first,
    rows with the same ``doc_id`` are ordered by a hash of their texts, so
    that any number of them can be spread over tasks, and all are written.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        names, lengths, ids, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            header, blocks = id_coder.encode(np.concatenate(ids))
            row = [part, start, held, [n for c in names for n in c], np.concatenate(lengths), header, blocks]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=t) for v, t in zip(row, _ARROW)], [f.split()[0] for f in SEGMENT_SCHEMA.split(", ")]
            )

        for batch in batches:
            for first, found, bounds in encode_column(batch.column(1), tokenizer, end_id):
                names.append(batch.column(0).slice(first, len(bounds) - 1).to_pylist())
                lengths.append(np.diff(bounds))
                ids.append(found)
                held += len(found)
                if held >= SEGMENT_IDS:
                    yield segment()
                    start, names, lengths, ids, held = start + held, [], [], [], 0
        if held:
            yield segment()

    tie = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id"), tie)
        .sortWithinPartitions(F.col("doc_id"), tie)
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


_ARROW = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary(), pa.list_(pa.binary())]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``write_token_files`` wrote: one row per document in file order.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers.  A damaged block
    raises an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, header, blocks = (batch.column(c)[i] for c in range(5))
                ids = id_coder.decode(header.as_py(), blocks.as_py())
                ends = np.cumsum(lengths.values.to_numpy())
                begins = ends - lengths.values.to_numpy()
                for a in range(0, len(ends), 1024):
                    b = min(a + 1024, len(ends))
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids.values.slice(a, b - a),
                            pa.array(start.as_py() + begins[a:b]),
                            pa.array((ends - begins)[a:b]),
                            pa.array([ids[x:y].tobytes() for x, y in zip(begins[a:b], ends[a:b])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    placed = with_global_start(segments, "token_files", "n_ids")
    return placed.select("start", "doc_ids", "lengths", "header", "blocks").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document lie in the token files, and are its ids intact?"""
    path = run_folder(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file(WORD_TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
