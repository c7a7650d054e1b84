"""Find and collapse runs of words that repeat with a period, such as ``a b c a b c a b c a b c``.

Periods of a few words come from comparing each word with the one a period
later.  Longer ones come from string synchronising sets, one for each scale
8, 16, 32, ...: positions chosen by the hashes of the words behind them, so that
equal passages are cut at equal places.  Inside a run, a chosen position is
followed one period later by another with the same context, and each such pair
proposes its distance as a period.  Stretches that already repeat with a much
shorter period would flood the sets and are left out of them; the runs found at
smaller scales cover them.  Every proposal is extended word by word, so the
hashes only ever suggest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerguard.llm.words import find_words, hash_spans, hash_windows, text_slices

#: A run repeats its period this often at least, and has at least this many words.
REPEATS, SHORTEST = 4, 6
#: Periods below this are found by direct comparison.
FIRST_SCALE = 8
RUN = "array<struct<start:long,length:long,period:long>>"
_NEVER = np.uint64(2**64 - 1)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last positions of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in any of the given half-open ranges."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays of one length are equal."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return len(a)


def _short_periods(words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(FIRST_SCALE, len(words))):
        same = (words[period:] == words[:-period]) & (text_of[period:] == text_of[:-period])
        starts, ends = _stretches(same)
        for i in np.flatnonzero(ends - starts >= (REPEATS - 1) * period):
            yield int(starts[i]), int(ends[i]) + period, period


def _synchronising_set(words: np.ndarray, room: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose next ``2 * scale`` words alone decide that they are chosen.

    A position is chosen when the least hash among the ``scale + 1`` windows
    from there on is that of the first or the last one.  Windows marked
    ``periodic`` do not take part.
    """
    hashes = np.where(periodic[: len(words) - scale + 1], _NEVER, hash_windows(words, scale))
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = hashes[:-scale], hashes[scale:]
    least = np.minimum(least[: len(first)], last)
    return np.flatnonzero((least != _NEVER) & ((least == first) | (least == last)) & (room[: len(first)] >= 2 * scale))


def _proposals(words: np.ndarray, chosen: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """(distance, position) of each chosen position whose context recurs within ``scale`` to ``2 * scale`` words."""
    contexts = hash_windows(words, 2 * scale)[chosen]
    order = np.argsort(contexts, kind="stable")
    at, distance = chosen[order][:-1], np.diff(chosen[order])
    near = (np.diff(contexts[order]) == 0) & (distance >= scale) & (distance < 2 * scale)
    return sorted(zip(distance[near].tolist(), at[near].tolist()))


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The runs in texts given as word hashes: rows of start, end and period, by start, then period.

    ``offsets`` tells where each text begins in ``words``.  A run lies in one
    text, has its smallest period, and can't be extended on either side.
    """
    sizes = np.diff(offsets)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    found = list(_short_periods(words, text_of))
    at, scale = np.arange(len(words)), FIRST_SCALE
    while (sizes >= REPEATS * scale).any():
        at = at[sizes[text_of[at]] >= REPEATS * scale]
        known = np.array([r for r in found if r[1] - r[0] >= scale >= REPEATS * r[2]], np.int64).reshape(-1, 3)
        periodic = _covered(known[:, 0], known[:, 1] - scale + 1, len(words))[at]
        here, end = words[at], offsets[text_of[at] + 1]
        chosen = _synchronising_set(here, end - at, scale, periodic)
        last = (0, 0, 0)
        for period, i in _proposals(here, chosen, scale):
            i, stop, begin = at[i], int(end[i]), int(offsets[text_of[at[i]]])
            if period == last[2] and last[0] <= i < last[1] - period:
                continue
            start = i - _agreeing(words[begin:i][::-1], words[begin + period : i + period][::-1])
            last = (int(start), int(i + period + _agreeing(words[i : stop - period], words[i + period : stop])), period)
            if last[1] - last[0] >= REPEATS * period:
                found.append(last)
        scale *= 2
        sizes = np.where(sizes >= REPEATS * scale, sizes, 0)
    # A run also repeats with every multiple of its period; of equal stretches the smallest period counts.
    smallest = {}
    for start, stop, period in sorted(found, reverse=True):
        if stop - start >= SHORTEST:
            smallest[start, stop] = period
    return np.array(sorted((a, p, b) for (a, b), p in smallest.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _keep_words(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray, starts: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends = starts[keep], ends[keep]
    text_of = np.searchsorted(offsets, starts, side="right")
    followed = np.concatenate([text_of[1:] == text_of[:-1], [False]])[: len(starts)]
    data = np.append(data, np.uint8(32))
    data[ends[followed]] = 32  # the white space behind a word; the last word of a text needs none
    taken = _covered(starts, ends + followed, len(data))
    bounds = np.concatenate([[0], np.cumsum(taken)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds), pa.py_buffer(data[taken]))
    return texts.cast(pa.string())


def _collapser(schema: pa.Schema):
    run_type = schema.field("runs").type

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                starts, ends = find_words(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                runs = find_runs(hash_spans(data, starts, ends), bounds)
                repeated = _covered(runs[:, 0] + runs[:, 2], runs[:, 1], len(starts))
                text_of = np.searchsorted(bounds, runs[:, 0], side="right") - 1
                columns = [runs[:, 0] - bounds[text_of], runs[:, 1] - runs[:, 0], runs[:, 2]]
                listed = pa.ListArray.from_arrays(
                    np.searchsorted(text_of, np.arange(len(offsets))).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"]),
                )
                rows = batch.slice(first, len(offsets) - 1)
                collapsed = _keep_words(data, offsets, ends, starts, ~repeated)
                yield pa.RecordBatch.from_arrays([*rows.columns, listed.cast(run_type), collapsed], schema=schema)

    return collapse


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the periodic runs of ``text`` and the text without their repetitions.

    ``runs`` lists start (number of the first word, from 0), length and period
    in words, by start, then period.  ``collapsed`` has the words that no run
    contains beyond its first period, joined by one space.  Words are split at
    ASCII white space.  A NULL or empty text has no runs and collapses to an
    empty one; repeated rows are judged alike; an empty table gives an empty
    one.  Columns of these two names are replaced, others kept.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema, T.StructField("runs", T.DataType.fromDDL(RUN)), T.StructField("collapsed", T.StringType())])
    return docs.mapInArrow(_collapser(to_arrow_schema(schema)), schema)


def digest_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and digests of all runs and the collapsed text.

    Of runs that repeat equally often, the first with the smaller period counts.
    """
    found = collapse_runs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def busier(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return found.withColumn("best", F.aggregate("runs", nothing, busier)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
