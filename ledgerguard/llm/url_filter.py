"""Allow and block lists of sites and paths, held in cascades of Bloom filters."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


class BloomFilter:
    """A set of strings that may also claim some that are not in it, at about ``rate``."""

    def __init__(self, keys: Iterable[str], rate: float, salt: int):
        keys = list(keys)
        self.salt = salt.to_bytes(2, "little")
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = max(8, math.ceil(len(keys) * -math.log2(rate) / math.log(2)))
        self.bits = bytearray(self.size // 8 + 1)
        for key in keys:
            for i in self._places(key):
                self.bits[i >> 3] |= 1 << (i & 7)

    def _places(self, key: str) -> Iterator[int]:
        digest = hashlib.blake2b(key.encode(), digest_size=16, salt=self.salt).digest()
        first, step = int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little") | 1
        return ((first + i * step) % self.size for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[i >> 3] >> (i & 7) & 1 for i in self._places(key))


class Cascade:
    """Exact membership in ``listed`` for every key the corpus can ask about.

    The first level holds the listed keys.  ``mistaken``, the other keys of the
    corpus that it lets through, go into the second level, the listed keys
    that this one claims into the third, and so on until a level claims none
    wrongly.  The first level without a key tells on which side the key is.
    """

    def __init__(self, first: BloomFilter, listed: set[str], mistaken: set[str]):
        self.levels = [first]
        inside, outside = mistaken, listed
        while inside:
            level = BloomFilter(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = {k for k in outside if k in level}, inside

    def __contains__(self, key: str) -> bool:
        depth = next((i for i, level in enumerate(self.levels) if key not in level), len(self.levels))
        return depth % 2 == 1


def rule_keys(rules: Iterable[str]) -> Callable[[str, str], Iterator[str]]:
    """A function that gives the keys under which a host and path could be listed.

    A rule is a host and a path in one string, such as ``example.org/news/``.
    It can only fit a URL by as many labels of the host and characters of the
    path as it has itself, so a URL has one key for each such pair of numbers,
    however long it is.
    """
    shapes = {(h.count(".") + 1, len(p)) for h, _, p in (r.partition("/") for r in rules)}

    def keys(host: str, path: str) -> Iterator[str]:
        for labels, length in shapes:
            tail = host.rsplit(".", labels)[-labels:]
            if len(tail) == labels and len(path) > length:
                yield ".".join(tail) + path[: length + 1]

    return keys


def split_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of every page; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host, path = (F.coalesce(F.regexp_extract("url", parts, i), F.lit("")) for i in (1, 2))
    return pages.select("page_id", F.translate(host, upper, lower).alias("host"), path.alias("path"))


def build_cascades(urls: DataFrame, *lists: Iterable[str]) -> list[Cascade]:
    """One cascade for each rule list, exact for every key of ``urls`` (``host``, ``path``).

    The first levels claim so few keys by mistake that about as many come back
    from the corpus as there are rules, whatever the corpus's size: one more
    bit and a half per rule for each doubling.  So both the filters and what is
    collected stay within a small multiple of the rule lists.
    """
    lists = [set(rules) for rules in lists]
    keys = rule_keys(set().union(*lists))
    shapes = len({(r.partition("/")[0].count("."), len(r.partition("/")[2])) for rules in lists for r in rules})
    asked = max(1, urls.count() * shapes)
    first = [BloomFilter(rules, min(0.5, max(1, len(rules)) / asked), 0) for rules in lists]

    def claimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {
                (i, key)
                for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for key in keys(host, path)
                for i, level in enumerate(first)
                if key in level and key not in lists[i]
            }
            yield pa.RecordBatch.from_pylist(
                [{"list": i, "key": k} for i, k in found], pa.schema([("list", pa.int32()), ("key", pa.string())])
            )

    mistaken = urls.select("host", "path").mapInArrow(claimed, "list int, key string").distinct().collect()
    return [
        Cascade(level, rules, {r.key for r in mistaken if r.list == i})
        for i, (level, rules) in enumerate(zip(first, lists))
    ]


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of every page by the longest rule that fits it.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Rules must contain a slash after the host.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``
    (``allow`` or ``block``; ``otherwise`` without a rule).  Of equally long
    rules the one that sorts last counts; a rule on both lists blocks.

    A NULL URL, or one without ``://``, has an empty host and path and fits no
    rule.  Repeated pages are judged each; further columns are ignored.
    """
    allow, block = set(allow), set(block)
    if bad := [r for r in allow | block if "/" not in r]:
        raise ValueError(f"rules without a path: {bad}")
    urls, keys = split_urls(pages), rule_keys(allow | block)
    allowed, blocked = build_cascades(urls, allow, block)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                rule, verdict = None, otherwise
                for key in sorted(keys(host, path), key=lambda k: (len(k), k)):
                    if key in blocked:
                        rule, verdict = key, "block"
                    elif key in allowed:
                        rule, verdict = key, "allow"
                rules.append(rule)
                verdicts.append(verdict)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    kind = dict(urls.dtypes)["page_id"]
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages do the site rules allow or block?"""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), ALLOWED, BLOCKED)
