"""Pack documents into token sequences of fixed length by concatenating and cutting."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.storage import store, with_global_start
from ledgerguard.llm.word_tokens import END_ID, WORD_TOKENIZER, encode_column, tokenizer_file

SEQUENCE_TOKENS = 4096


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Lay all documents end to end and cut the line every ``sequence_tokens`` ids.

    Returns one row per piece of a document in a sequence: ``doc_id``, ``start``
    (ids of the document before the piece), ``length``, ``ids`` (unsigned 16 or
    32-bit, see ``id_bytes``), ``ids_crc32`` (of 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``padded_length`` of the
    sequence.  Only the last sequence can be short; it is padded to full length
    unless its length is a power of two.

    Documents are tokenized once into a stored table.  Two passes of prefix sums
    over its partition totals place every document on the line, and each piece
    is then cut independently, so a document of any length may span many
    sequences.

    A NULL or empty text has only the end id.  Repeated rows are packed as often
    as they occur, a NULL ``doc_id`` is kept, columns other than ``doc_id`` and
    ``text`` are ignored, and an empty table gives no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, bounds in encode_column(batch.column(1), tokenizer, end_id):
                width = 2 if ids.max() < 1 << 16 else 4
                raw = ids.astype(f"<u{width}").tobytes()
                rows = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(rows, part, np.int64)),
                        batch.column(0).slice(first, rows),
                        pa.array(start + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.array(np.full(rows, width, np.int32)),
                        pa.array([raw[a * width : b * width] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "doc_tokens", "id_bytes", "ids"],
                )
                start += len(ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                yield _cut(rows, sequence_tokens)

    tokens = store(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            encode, "part long, doc_id long, start long, doc_tokens long, id_bytes int, ids binary"
        ),
        "packing_tokens",
    )
    placed = with_global_start(tokens, "packing", "doc_tokens")
    return placed.select("doc_id", "start", "doc_tokens", "id_bytes", "ids", "total").mapInArrow(
        cut,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "padded_length long, id_bytes int, ids binary",
    )


def _cut(rows: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Split each document where the global line crosses a sequence boundary."""
    begin, length = rows.column(1).to_numpy(), rows.column(2).to_numpy()
    total, widths = rows.column(5).to_numpy(), rows.column(3).to_numpy()
    pieces = (begin + length - 1) // size - begin // size + 1
    row = np.repeat(np.arange(len(begin)), pieces)
    sequence = begin[row] // size + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    left = np.maximum(begin[row], sequence * size)
    right = np.minimum((begin + length)[row], (sequence + 1) * size)
    start, width = left - begin[row], widths[row]
    blobs = [b.as_buffer() for b in rows.column(4)]
    ids = [bytes(blobs[r][a * w : b * w]) for r, a, b, w in zip(row, start, right - begin[row], width)]
    crcs = [zlib.crc32(np.frombuffer(i, f"<u{w}").astype("<u4").tobytes()) for i, w in zip(ids, width)]
    filled = np.minimum(total[row] - sequence * size, size)
    padded = np.where(filled & (filled - 1), size, filled)
    values = [rows.column(0).take(pa.array(row)), start, right - left, np.array(crcs, np.int64), length[row], sequence]
    return pa.RecordBatch.from_arrays(
        [pa.array(v) if isinstance(v, np.ndarray) else v for v in [*values, left - sequence * size, padded, width]]
        + [pa.array(ids, pa.binary())],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length", "id_bytes", "ids"],
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences?"""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_file(WORD_TOKENIZER)).drop("ids", "id_bytes")
