"""Remove passages that occur more than once in the corpus, found through a count-min sketch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.storage import store
from ledgerguard.llm.words import find_words, hash_windows, hash_words, mix, text_slices, window_starts

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: The merged sketch has this many rows of 2^27 cells; one bit of each reaches the tasks, 32 MB in all.
SKETCH_ROWS = 2
CELL_BITS = 27
PIECE_BITS = 21
LOCAL_BYTES = 1 << 21
SPANS = "doc long, print long, anchor long, first int, last int, hashes binary"


def _sliding(pick, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(hashes: np.ndarray, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window its anchor, whether the window lies in one text, and the anchors by position.

    The anchor of a window is the least hash of the shorter runs of words in it,
    so equal windows have equal anchors, and neighbouring windows mostly share one.
    """
    short = min(ANCHOR_WORDS, window)
    if len(hashes) < window:
        return (np.zeros(0, np.uint64),) * 3
    runs, per_window = hash_windows(hashes, short), window - short + 1
    least = _sliding(np.minimum, runs, per_window)
    whole = window_starts(words, window)[: len(least)].astype(bool)
    edge = np.zeros(per_window - 1, np.uint64)
    most = _sliding(np.maximum, np.concatenate([edge, np.where(whole, least, np.uint64(0)), edge]), per_window)
    return least, whole, runs[most == runs]


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - CELL_BITS)


def count_anchors(texts: DataFrame, window: int) -> list[np.ndarray]:
    """A merged count-min sketch of all windows: for each of its rows, a bitmap of the cells counted twice or more.

    Windows are counted under their anchors, which occur at least as often as
    the windows do, and cells add up whatever falls into them, so no repeated
    window is ever estimated to be single.  Each task sketches its partition; a
    cell stops at two.  The partitions' sketches are added piece by piece.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), LOCAL_BYTES):
                anchors = _anchors(*hash_words(data, offsets), window)[2]
                for row in range(SKETCH_ROWS):
                    cells, counts = np.unique(_cells(anchors, row), return_counts=True)
                    pieces = (cells >> np.uint64(PIECE_BITS)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(pieces, prepend=-1))
                    within = (cells & np.uint64((1 << PIECE_BITS) - 1)).astype("<u4") << 1 | (counts > 1)
                    parts = [p.astype("<u4").tobytes() for p in np.split(within, cuts[1:])] if len(cuts) else []
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pieces[cuts] + (row << 32), pa.int64()), pa.array(parts, pa.binary())], ["piece", "cells"]
                    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, np.zeros(1 << PIECE_BITS, np.uint8)

        def repeated() -> pa.RecordBatch:
            bits = np.packbits(held > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([bits])], ["piece", "repeated"])

        for batch in batches:
            for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if piece != current:
                    if current is not None:
                        yield repeated()
                    current, held[:] = piece, 0
                found = np.frombuffer(cells.as_buffer(), "<u4")
                held[found >> 1] = np.minimum(held[found >> 1] + 1 + (found & 1).astype(np.uint8), 2)
        if current is not None:
            yield repeated()

    partial = texts.mapInArrow(sketch, "piece long, cells binary")
    merged = partial.repartition("piece").sortWithinPartitions("piece").mapInArrow(add, "piece long, repeated binary")
    rows = [np.zeros(1 << (CELL_BITS - 3), np.uint8) for _ in range(SKETCH_ROWS)]
    size = 1 << (PIECE_BITS - 3)
    for r in merged.toLocalIterator():
        row, piece = r.piece >> 32, r.piece & 0xFFFFFFFF
        rows[row][piece * size : (piece + 1) * size] = np.frombuffer(r.repeated, np.uint8)
    return rows


def _runs(marked: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of consecutive marked places with equal values in ``same``."""
    at = np.flatnonzero(marked)
    if not len(at):
        return at, at
    new = np.diff(at, prepend=-2) > 1
    for values in same:
        new[1:] |= values[at[1:]] != values[at[:-1]]
    first = np.flatnonzero(new)
    return at[first], at[np.r_[first[1:], len(at)] - 1]


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Word spans (``first`` up to but without ``last``) of ``texts`` (``doc``, ``print``, ``text``) that occur elsewhere too.

    Only windows that the sketch estimates as repeated are looked at.  Those
    repeated within a few megabytes of text are settled on the spot, and just one
    of each goes on, so a passage that very many documents share stays small.
    The others are grouped exactly, by anchor and window.
    """
    sketch = texts.sparkSession.sparkContext.broadcast(count_anchors(texts.select("text"), window))

    def estimate(anchors: np.ndarray) -> np.ndarray:
        repeated = np.ones(len(anchors), bool)
        for row, bits in enumerate(sketch.value):
            cells = _cells(anchors, row)
            repeated &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return repeated

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2), LOCAL_BYTES):
                hashes, words = hash_words(data, offsets)
                anchors, whole, _ = _anchors(hashes, words, window)
                if not len(anchors):
                    continue
                changes = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                likely = np.repeat(estimate(anchors[changes]), np.diff(np.r_[changes, len(anchors)])) & whole
                at = np.flatnonzero(likely)
                windows = hash_windows(hashes, window, family=1)
                _, lead, which, counts = np.unique(windows[at], return_index=True, return_inverse=True, return_counts=True)
                found, fresh = np.zeros(len(likely), bool), np.zeros(len(likely) + 1, np.int64)
                found[at[counts[which] > 1]] = True
                fresh[at[lead] + 1] = 1
                fresh = np.cumsum(fresh)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(words))[: len(likely)]
                asked = _runs(likely, anchors, text)
                ask = fresh[asked[1] + 1] > fresh[asked[0]]
                settled = _runs(found, text)
                first = np.concatenate([settled[0], asked[0][ask]])
                last = np.concatenate([settled[1], asked[1][ask]])
                owner, n = text[first], len(settled[0])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + owner)),
                        batch.column(1).take(pa.array(row + owner)),
                        pa.array(np.r_[mix(first[:n].astype(np.uint64)), anchors[first[n:]]].view(np.int64)),
                        pa.array((first - words[owner]).astype(np.int32)),
                        pa.array((last - words[owner] + window).astype(np.int32)),
                        pa.array([None] * n + [windows[a : b + 1].tobytes() for a, b in zip(first[n:], last[n:])], pa.binary()),
                    ],
                    [f.split()[0] for f in SPANS.split(", ")],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchor = batch.column(2).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if cut or (held and held[-1].column(2)[-1].as_py() != anchor[-1]):
                yield _repeated([*held, batch.slice(0, cut)], window)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _repeated(held, window)

    asked = texts.select("doc", "print", "text").mapInArrow(search, SPANS)
    return asked.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "doc long, print long, first int, last int"
    )


def _repeated(batches: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """The settled spans of some anchors, and those parts of the others whose windows occur twice or more."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    settled, asked = rows.filter(rows["hashes"].is_null()), rows.filter(rows["hashes"].is_valid())
    first, last = (asked[c].to_numpy() for c in ("first", "last"))
    sizes = last - first - window + 1
    windows = np.frombuffer(b"".join(asked["hashes"].to_pylist()), np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    anchors = asked["anchor"].to_numpy().view(np.uint64)[owner]
    _, which, counts = np.unique(windows ^ mix(anchors), return_inverse=True, return_counts=True)
    a, b = _runs(counts[which] > 1, owner) if len(windows) else (owner, owner)
    place = (np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + first[owner]).astype(np.int32)
    take = pa.array(owner[a])
    columns = [
        pa.concat_arrays([*settled[name].chunks, *asked[name].take(take).chunks, values]).slice(0)
        for name, values in (("doc", pa.array([], pa.int64())), ("print", pa.array([], pa.int64())))
    ]
    for name, values in (("first", place[a]), ("last", place[b] + np.int32(window))):
        columns.append(pa.concat_arrays([*settled[name].chunks, pa.array(values, pa.int32())]))
    return pa.RecordBatch.from_arrays(columns, ["doc", "print", "first", "last"])


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the text without the words of the spans."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = find_words(data, np.array([0, len(data)]))
    kept, at, removed, done = [], 0, 0, 0
    for first, last in sorted(spans):
        first = max(first, done)
        if first < last:
            kept.append(text[at : starts[first]] if first > done or not done else b"")
            at = starts[last] if last < len(starts) else ends[-1]
            removed, done = removed + last - first, last
    return len(starts), removed, b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of any run of ``window`` words that also starts elsewhere, in any text.

    All occurrences go, the first included; they are judged on the texts as
    given.  Adds ``n_words`` (before) and ``n_removed``; columns with these names
    are replaced.  What stays of a text keeps its spacing.

    A NULL text stays NULL and has no words; texts shorter than a window stay
    whole.  Rows that repeat an id or a text count as texts of their own.
    """
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("__doc"), F.xxhash64("text").alias("__print")]
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    keyed = docs.select(*names, *key)
    spans = repeated_spans(keyed.select(F.col("__doc").alias("doc"), F.col("__print").alias("print"), "text"), window)
    by_text = spans.groupBy(F.col("doc").alias("__doc"), F.col("print").alias("__print")).agg(
        F.collect_set(F.struct("first", "last")).alias("__spans")
    )
    joined = keyed.join(store(by_text, "repeated_spans"), ["__doc", "__print"], "left").drop("__doc", "__print")
    place = joined.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts, spans = rows.column(place).to_pylist(), rows.column(rows.num_columns - 1).to_pylist()
                found = [
                    _cut((t or "").encode(), [(s["first"], s["last"]) for s in sp or ()]) for t, sp in zip(texts, spans)
                ]
                columns = rows.columns[:-1]
                columns[place] = pa.array([None if t is None else f[2].decode() for t, f in zip(texts, found)], pa.string())
                counts = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, *counts], [*rows.schema.names[:-1], "n_words", "n_removed"])

    kinds = dict(joined.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names)
    return joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 35 words, and what is left?"""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
