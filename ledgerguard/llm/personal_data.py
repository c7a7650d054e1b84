"""Find personal data in texts, together with the terms that would still give it away.

Patterns find what is personal by its form: e-mail and IP addresses, card and
phone numbers, and secrets such as passwords.  Removing these is not always enough:
a name that hardly occurs but beside one address identifies its owner.  So the
corpus is asked how strongly terms and protected values go together.  A term that
has been seen near a value discloses the share

    log2(p(term, value) / (p(term) p(value))) / -log2(p(value))

of the value's information: 1 if it occurs nowhere else, 0 if it tells nothing.
Terms above a first threshold are generalised wherever they occur, those above a
second one removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerguard.llm.storage import FILTER_BITS, bit_filter, store
from ledgerguard.llm.words import find_words, hash_spans, mix, text_slices

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "secret", "term")
#: Words on either side that count as near a value.
NEAR = 5
#: Fewer different surroundings than this say nothing about a term.
SURROUNDINGS = 3
GENERALISE, REMOVE = 0.9, 0.97

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(
    rb"(?:[Pp]assword|PASSWORD|[Pp]asswd|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Aa]pi[_-]?[Kk]ey|API_?KEY)[\"']? ?[=:] ?[\"']?([^\s\"']{8,})"
    rb"|\b((?:AKIA|ASIA)[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36})\b"
)
_EDGE = np.zeros(256, bool)
_EDGE[list(b".,;:!?\"'()[]{}<>*$%&#")] = True
_BATCH_WORDS = 1 << 22

_SEEN = T.StructType([T.StructField(c, T.LongType()) for c in ("value", "term", "surroundings", "n")])
_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_HIT = T.StructType([T.StructField(c, T.LongType()) for c in ("term", "start", "end")])


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Each address is found from its ``@``, so long words without one cost nothing."""
    free, at = 0, text.find(b"@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find(b"@", max(free, at + 1))


def _passes_luhn(digits: bytes) -> bool:
    doubled = sum(sum(divmod(2 * (d - 48), 10)) for d in digits[-2::-2])
    return (doubled + sum(d - 48 for d in digits[-1::-2])) % 10 == 0


def find_by_form(text: bytes) -> list[tuple[str, int, int]]:
    """Kind, first and one-past-last byte of what is personal by its form, by kind, then position."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip(b"0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(b".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].translate(None, b" -")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if b"+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(m[0].translate(None, b"+ ().-")) <= 15:
                found.append(("phone", *m.span()))
    return found + [("secret", *m.span(m.lastindex)) for m in _SECRET.finditer(text)]


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a run of texts begin and end, without up to three punctuation marks on either side."""
    starts, ends = find_words(data, offsets)
    for _ in range(3):
        ends = ends - (_EDGE[data[ends - 1]] & (ends - starts > 1))
        starts = starts + (_EDGE[data[starts]] & (ends - starts > 1))
    return starts, ends


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _surveyor(near: int):
    """Counts every term, and what stands near each protected value."""

    def emit(value, term, surroundings, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (value, term, surroundings, n)], schema=to_arrow_schema(_SEEN))

    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        terms, n = np.unique(np.concatenate(hashes), return_counts=True)
        nothing = pa.nulls(len(n), pa.int64())
        return emit(nothing, _signed(terms), nothing, n)

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                starts, ends = _terms(data, offsets)
                hashes = hash_spans(data, starts, ends, fold_case=True)
                waiting.append(hashes)
                size += len(hashes)
                if size >= _BATCH_WORDS:
                    yield counted(waiting)
                    waiting, size = [], 0
                rows = []
                for lo, hi in zip(offsets, offsets[1:]):
                    text = data[lo:hi].tobytes()
                    values = find_by_form(text)
                    if not values:
                        continue
                    first, last = np.searchsorted(starts, (lo, hi))
                    # A word belongs to a value when they share a byte.
                    spans = [(first + np.searchsorted(ends[first:last], lo + a, "right"), first + np.searchsorted(starts[first:last], lo + b)) for _, a, b in values]
                    taken = {i for a, b in spans for i in range(a, b)}
                    for (kind, a, b), (begin, end) in zip(values, spans):
                        around = [i for i in (*range(max(first, begin - near), begin), *range(end, min(last, end + near))) if i not in taken]
                        value = int.from_bytes(hashlib.blake2b(kind.encode() + text[a:b].lower(), digest_size=8).digest(), "little", signed=True)
                        terms = hashes[around]
                        where = int(_signed(mix(np.bitwise_xor.reduce(mix(terms + np.arange(len(terms), dtype=np.uint64)), keepdims=True)))[0])
                        rows.append((value, None, None, 1))
                        rows += [(value, term, where, 1) for term in set(_signed(terms).tolist())]
                if rows:
                    yield emit(*zip(*rows))
        if waiting:
            yield counted(waiting)

    return survey


def disclosing_terms(
    docs: DataFrame, threshold: float = GENERALISE, near: int = NEAR, surroundings: int = SURROUNDINGS
) -> DataFrame:
    """Terms (as 64-bit hashes) that disclose at least ``threshold`` of some protected value, and how much.

    Only terms seen near the value in ``surroundings`` different places count;
    copies of one text are one place.  Everything is counted over all ``docs``.
    """
    seen = store(docs.select("text").mapInArrow(_surveyor(near), _SEEN), "terms_seen")
    near_values = seen.where("value is not null")
    values = near_values.where("term is null").groupBy("value").agg(F.sum("n").alias("n_value"))
    pairs = (
        near_values.where("term is not null").groupBy("value", "term", "surroundings").agg(F.sum("n").alias("n"))
        .groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("places"))
        .where(F.col("places") >= surroundings)
    )
    pairs = store(pairs, "terms_near_values")
    words = seen.where("value is null")
    n_terms = words.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term"))
    total = words.agg(F.sum("n").alias("total"))
    known = pairs.join(n_terms, "term").join(values, "value").withColumn("total", F.lit(total.first()["total"]))
    shared = F.log2(F.col("n_both") * F.col("total") / (F.col("n_term") * F.col("n_value")))
    known = known.withColumn("disclosure", F.try_divide(shared, -F.log2(F.col("n_value") / F.col("total"))))
    return known.groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= threshold)


def _marker(schema: pa.Schema, disclosing: np.ndarray):
    packed = np.packbits(disclosing)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, wanted = TaskContext.get().partitionId() << 40, np.unpackbits(packed).astype(bool)
        for batch in batches:
            kept = [batch[c] for c in schema.names[:-3]]
            for first, data, offsets in text_slices(batch["text"]):
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # positions count characters, not bytes
                spans = [find_by_form(data[lo:hi].tobytes()) for lo, hi in zip(offsets, offsets[1:])]
                hits = [[] for _ in spans]
                if wanted.any():
                    starts, ends = _terms(data, offsets)
                    hashes = _signed(hash_spans(data, starts, ends, fold_case=True))
                    for i in np.flatnonzero(wanted[hashes % FILTER_BITS]):
                        text = int(np.searchsorted(offsets, starts[i], "right")) - 1
                        a, b = starts[i] - offsets[text], ends[i] - offsets[text]
                        if not any(a < end and start < b for _, start, end in spans[text]):
                            hits[text].append((int(hashes[i]), a, b))

                def placed(rows, names):
                    return [
                        [dict(zip(names, (what, int(letters[lo + a] - letters[lo]), int(letters[lo + b] - letters[lo])))) for what, a, b in found]
                        for lo, found in zip(offsets, rows)
                    ]

                n = len(spans)
                new = [pa.array(np.arange(row, row + n)), pa.array(placed(spans, _SPAN.names), schema.field("spans").type),
                       pa.array(placed(hits, _HIT.names), schema.field("hits").type)]
                row += n
                yield pa.RecordBatch.from_arrays([c.slice(first, n) for c in kept] + new, schema=schema)

    return mark


def find_personal_data(docs: DataFrame, terms: DataFrame | None = None, with_text: bool = True) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (in characters, end exclusive) of all personal data in ``text``.

    Kinds are those of ``KINDS``, in that order; spans of a kind go by position and
    don't overlap.  A ``term`` is one that ``terms`` lists, by default those that
    the texts of ``docs`` make disclosing; ``removals`` has the starts of those to be removed
    rather than generalised.  A NULL or empty text has no spans, repeated rows are
    marked alike, an empty table gives an empty one.  Columns with these two names
    are replaced.  Without ``with_text``, ``text`` is left out.
    """
    terms = store(disclosing_terms(docs) if terms is None else terms, "disclosing_terms")
    kept = [f for f in docs.schema if f.name not in ("spans", "removals") and (with_text or f.name != "text")]
    schema = T.StructType([
        *(T.StructField(f"c{i}", f.dataType) for i, f in enumerate(kept)),
        T.StructField("row", T.LongType()), T.StructField("spans", T.ArrayType(_SPAN)), T.StructField("hits", T.ArrayType(_HIT)),
    ])
    columns = [F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)]
    marked = store(docs.select(*columns, "text").mapInArrow(_marker(to_arrow_schema(schema), bit_filter(terms, "term")), schema), "texts_marked")
    hits = marked.select("row", F.inline("hits")).join(terms, "term")
    span = F.struct(F.lit("term").alias("kind"), "start", "end")
    sure = hits.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("more"),
        F.sort_array(F.collect_list(F.when(F.col("disclosure") >= REMOVE, F.col("start")))).alias("removals"),
    )
    return marked.join(sure, "row", "left").select(
        *(F.col(f"c{i}").alias(f.name) for i, f in enumerate(kept)),
        F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"),
        F.coalesce("removals", F.array().cast("array<bigint>")).alias("removals"),
    )


def _cleaner(schema: pa.Schema):
    def general(kind: str, term: str) -> str:
        if kind != "term":
            return f"[{kind.upper()}]"
        return "[NUMBER]" if term.isnumeric() else "[NAME]" if term[:1].isupper() else "[TERM]"

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cleaned = []
            for text, spans, removals in zip(*(batch[c].to_pylist() for c in ("text", "spans", "removals"))):
                parts, at, gone = [], 0, set(removals)
                for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
                    if start >= at:
                        parts += [text[at:start], "" if kind == "term" and start in gone else general(kind, text[start:end])]
                    at = max(at, end)
                cleaned.append("".join([*parts, text[at:]]) if spans else text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cleaned, pa.string())], schema=schema)

    return clean


def sanitise(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """:func:`find_personal_data` with ``clean_text``, in which nothing found can be read any more.

    Values and generalised terms give way to their kind in brackets, removed terms
    to nothing.  A NULL text stays NULL.
    """
    found = find_personal_data(docs.drop("clean_text"), terms)
    schema = T.StructType([*found.schema, T.StructField("clean_text", T.StringType())])
    return found.mapInArrow(_cleaner(to_arrow_schema(schema)), schema)


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is personal in each document: counts by kind, and all places."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = find_personal_data(docs, with_text=False)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
