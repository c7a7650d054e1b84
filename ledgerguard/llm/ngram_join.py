"""Link documents whose sets of word shingles are nearly the same, exactly and without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.storage import store
from ledgerguard.llm.words import hash_windows, hash_words, mix, running_sums, text_slices, window_starts
from ledgerguard.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
#: A shingle in the prefixes of more groups than this counts as frequent.
FREQUENT = 8
#: Of the frequent shingles, how many the tasks are told.  It shapes the order of shingles only, never the result.
TOLD_FREQUENT = 1 << 20
STAR_ROUNDS = 2
#: Longs of the short bitmap that every candidate pair is tested on while it is being joined.
SHORT_LONGS = 8


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a run of texts, sorted by text and hash, and the text of each."""
    hashes, words = hash_words(data, offsets, fold_case=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    whole = np.flatnonzero(window_starts(words, size))
    found, owner = [hash_windows(hashes, size)[whole]], [text[whole]]
    for few in range(1, size):  # a text with fewer words is one shingle
        short = np.flatnonzero(np.diff(words) == few)
        found.append(mix(hash_windows(hashes, few)[words[short]] + np.uint64(few)) if len(short) else found[0][:0])
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][: len(found)]
    return found[new], owner[new]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int64)))


def _parities(found: np.ndarray, owner: np.ndarray, bits: np.ndarray) -> pa.Array:
    """Per text, a bitmap of ``bits`` bits (a power of two) that each shingle flips in one place."""
    starts = np.cumsum(bits) - bits
    places = starts[owner] + (found & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    flips = (np.bincount(places, minlength=int(bits.sum())) & 1).astype(np.uint8)
    return _lists(np.packbits(flips, bitorder="little").view("<i8"), bits // 64)


def _set_hashes(found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    """Two hashes of each text's set of shingles, together 128 bits."""
    totals = (running_sums(mix(found + np.uint64(k))) for k in (1, 2))
    return [pa.array((t[ends] - t[starts]).view(np.int64)) for t in totals]


SIGNED = "doc_id long, print long, n long, set_a long, set_b long, prefix array<long>, bits array<long>, half array<long>, short array<long>"


def _sign(docs: DataFrame, size: int, percent: int, frequent: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Per document: its number of shingles, two hashes of the set, its prefix and parity bitmaps.

    The prefix has the first shingles of the set in an order that all documents
    share: rare ones before frequent ones, then by hash.  It is so long that two
    sets that are similar enough have a shingle of their prefixes in common.
    """
    told = docs.sparkSession.sparkContext.broadcast(frequent) if frequent else None

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                found, owner = _shingles(data, offsets, size)
                n = np.bincount(owner, minlength=len(offsets) - 1)
                ends = np.cumsum(n)
                level = np.zeros(len(found), np.int64)
                if told and len(told.value[0]):
                    values, levels = told.value
                    at = np.minimum(np.searchsorted(values, found), len(values) - 1)
                    level = np.where(values[at] == found, levels[at], 0)
                order = np.lexsort((found, level, owner))
                lengths = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                early = np.arange(len(found)) - (ends - n)[owner] < lengths[owner]
                bits = 1 << np.maximum(6, np.log2(np.maximum(n, 1)).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(n)),
                        batch.column(1).slice(first, len(n)),
                        pa.array(n),
                        *_set_hashes(found, ends - n, ends),
                        _lists(found[order][early], lengths),
                        _parities(found, owner, bits),
                        _parities(found, owner, np.maximum(bits // 2, 64)),
                        _parities(found, owner, np.full(len(n), 64 * SHORT_LONGS)),
                    ],
                    ["doc_id", "print", "n", "set_a", "set_b", "prefix", "bits", "half", "short"],
                )

    return docs.select("doc_id", F.xxhash64("text"), "text").mapInArrow(sign, SIGNED)


def _frequent(docs: DataFrame, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most groups of equal prefixes share, sorted, and how frequent each is (log2)."""
    groups = _sign(docs, size, percent, None).where("n > 0").groupBy("n", F.xxhash64("prefix")).agg(
        F.first("prefix").alias("prefix")
    )
    counts = groups.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().where(F.col("count") > FREQUENT)
    top = counts.orderBy(F.desc("count"), "shingle").limit(TOLD_FREQUENT).toPandas()
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(top["count"].to_numpy(np.int64)[order]).astype(np.int64)


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and its whole shingle set, for the given nodes (several times if rows repeat)."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found, owner = _shingles(data, offsets, size)
                n = np.bincount(owner, minlength=len(offsets) - 1)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [*_set_hashes(found, ends - n, ends), _lists(found, n)],
                    ["set_a", "set_b", "shingles"],
                )

    wanted = nodes.select(F.col("doc_id").alias("__wanted"))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("__wanted")), "left_semi").select("text")
    found = texts.mapInArrow(expand, "set_a long, set_b long, shingles array<long>")
    return found.join(nodes.select("node", "set_a", "set_b"), ["set_a", "set_b"]).select("node", "shingles")


def _side(table: DataFrame, side: str) -> DataFrame:
    """The table with every column name ending in ``_a`` or ``_b``."""
    return table.select(*(F.col(c).alias(f"{c}_{side}") for c in table.columns))


def _fitting(percent: int) -> Column:
    """Whether two sizes allow enough similarity."""
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _first_common(percent: int) -> Column:
    """Whether a shingle in these places of two prefixes can be the first that two similar sets share.

    Both sets have at most the shingles from there on in common.  Similar sets
    pass at the first shingle that they share, so none is lost, and hardly any
    pair is met once for each of its common shingles.
    """
    common = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))


def _near(differing: Column, percent: int) -> Column:
    """Whether sets with so many shingles (or more) that only one of them has can be similar enough."""
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The labels (``src``, ``dst``) of those pairs of ``node`` and ``label`` whose sets are similar enough.

    The places where two parity bitmaps differ are at most as many as the
    shingles that only one set has, so most pairs fall without their sets, and
    only the texts of the others are read again.
    """
    maps = nodes.select("node", "n", "bits", "half")
    other = F.when(F.size("bits_b") == F.size("bits_a"), F.col("bits_b")).otherwise(F.col("half_b"))
    own = F.when(F.size("bits_a") > F.size("bits_b"), F.col("half_a")).otherwise(F.col("bits_a"))
    other = F.when(F.size("bits_a") > F.size("bits_b"), F.col("bits_b")).otherwise(other)
    differing = F.aggregate(
        F.zip_with(own, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n
    )
    likely = store(
        pairs.join(_side(maps, "a"), "node_a")
        .join(_side(maps, "b"), "node_b")
        .where(_fitting(percent))
        .where(_near(differing, percent))
        .select("node_a", "node_b", "label_a", "label_b", "n_a", "n_b"),
        "shingle_pairs",
    )
    paired = likely.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct()
    wanted = store(nodes.select("node", "doc_id", "set_a", "set_b").join(paired, "node"), "shingle_wanted")
    sets = store(_sets(docs, wanted, size), "shingle_sets")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(_side(sets, "a"), "node_a")
        .join(_side(sets, "b"), "node_b")
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select(F.col("label_a").alias("src"), F.col("label_b").alias("dst"))
        .distinct()
    )


def link_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Connected groups of documents by the Jaccard similarity of their sets of ``size``-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links of at least ``percent`` similarity reach; also ``component``, a number
    that is unique even where ids repeat (NULL without words), and ``text_hash``.

    Documents with equal sets are one node, and nodes with equal prefixes and
    size one group, so copies are never compared with each other.  Groups that
    share a shingle of their prefixes are candidates.  A few rounds first compare
    every group with one chosen group per shingle, which joins large families of
    near copies at a cost in proportion to their size.  Then all remaining
    candidate pairs that these links have not yet connected are compared, first by
    short bitmaps within the join, so no link that could change the result is left
    out and few pairs are written.

    A-Z count as a-z.  A text with fewer than ``size`` words is one shingle; one
    without words, or NULL, has none, is linked with nothing, and is its own
    component.  Rows that repeat a ``doc_id`` are separate documents; a NULL
    ``doc_id`` is never the smallest.  ``percent`` is 50 or more.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")  # bitmaps of sets that differ more in size don't compare
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = store(_sign(docs, size, percent, _frequent(docs, size, percent)), "shingle_signatures")
    nodes = store(
        signed.where("n > 0")
        .groupBy("n", "set_a", "set_b")
        .agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("prefix", "bits", "half", "short")).alias("s"))
        .select("n", "set_a", "set_b", "doc_id", "s.*", F.xxhash64("n", "s.prefix").alias("group"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle_nodes",
    )
    groups = nodes.groupBy("group", "n").agg(F.first("prefix").alias("prefix"), F.count(F.lit(1)).alias("members"))
    posted = groups.select("group", "n", "members", F.posexplode("prefix").alias("at", "shingle"))
    shared = posted.groupBy("shingle").agg(F.sum("members").alias("all")).where("all > 1").select("shingle")
    postings = store(posted.join(shared, "shingle").select("shingle", "group", "n", "at"), "shingle_postings")
    active = nodes.drop("prefix").join(postings.select("group").distinct(), "group", "left_semi")
    active = store(active.withColumn("label", F.col("node")), "shingle_labels")
    for turn in range(STAR_ROUNDS + 1):
        spans = active.groupBy("group").agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.min_by(F.struct("node", "label"), F.xxhash64("node", F.lit(turn))).alias("lead"),
        )
        unsettled = postings.join(spans, "group").groupBy("shingle").agg(
            F.min("low").alias("least"),
            F.max("high").alias("most"),
            F.min_by(F.struct("n", "lead"), F.xxhash64("group", F.lit(turn))).alias("star"),
        ).where("least < most")
        if turn < STAR_ROUNDS:
            stars = postings.join(unsettled, "shingle").select(
                F.col("star.lead.node").alias("node_a"),
                F.col("star.lead.label").alias("label_a"),
                F.col("star.n").alias("n_a"),
                F.col("group").alias("group_b"),
                F.col("n").alias("n_b"),
            )
            found = stars.where(_fitting(percent)).distinct().join(_side(active.select("group", "node", "label"), "b"), "group_b")
        else:
            short = [F.get("short", F.lit(i)).alias(f"s{i}") for i in range(SHORT_LONGS)]
            open_shingles = store(unsettled.select("shingle"), "shingle_unsettled")  # both sides of the join read it
            rest = postings.join(open_shingles, "shingle").join(active.select("group", "node", "label", *short), "group").drop("group")
            differing = sum(F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(SHORT_LONGS))
            found = _side(rest, "a").join(
                _side(rest, "b"),
                (F.col("shingle_a") == F.col("shingle_b"))
                & (F.col("node_a") < F.col("node_b"))
                & (F.col("label_a") != F.col("label_b"))
                & _fitting(percent)
                & _first_common(percent)
                & _near(differing, percent),
            ).select("node_a", "node_b", "label_a", "label_b").distinct()
        pairs = found.where("label_a <> label_b").select("node_a", "node_b", "label_a", "label_b")
        links = store(_verify(pairs, active, docs, size, percent), "shingle_links")
        if links.isEmpty():
            continue
        # links only join components found before, so it is their labels that are connected now
        joined = connected_components(links, hops=1).select(F.col("node").alias("label"), F.col("label").alias("least"))
        active = store(
            active.join(joined, "label", "left").withColumn("label", F.coalesce("least", "label")).drop("least"), "shingle_labels"
        )
    return _components(signed, nodes, active.select("node", "label"))


def _components(signed: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Bring the labels of nodes back to all documents, as the smallest ``doc_id`` of each component."""
    key = ["n", "set_a", "set_b"]
    named = nodes.join(labels, "node", "left").select(*key, "doc_id", F.coalesce("label", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = store(named.drop("doc_id").join(least, "component"), "shingle_components")
    return signed.select("doc_id", "print", *key).join(known, key, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component",
        F.col("print").alias("text_hash"),
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of near copies.

    Documents without words all stay, as do rows that repeat both id and text of
    the one that stays; drop exact copies first.
    """
    linked = store(link_documents(docs, size, percent), "near_copies").where("component is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = linked.groupBy("component").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    gone = linked.join(first, "component").where(row != F.col("first")).select(
        F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__hash")
    )
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__gone")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(store(gone, "near_copies_gone"), same, "left_anti")


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same, by 85 percent of their four-word shingles?"""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85).select(
        "doc_id", "n_shingles", "component_id"
    )
