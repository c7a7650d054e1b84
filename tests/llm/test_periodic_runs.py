import hashlib
import re

import numpy as np

from ledgerguard.llm.periodic_runs import collapse_runs, digest_runs, find_runs


def plain_runs(words):
    """Every run by definition: (start, length, smallest period), by start, then period."""
    runs, n = {}, len(words)
    for period in range(n // 4, 0, -1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs[start, end + period] = period
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in runs.items())


def plain_collapse(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_words(rng):
    """Random words over a small alphabet with periodic stretches, some of them nested or damaged."""
    words = []
    for _ in range(rng.integers(1, 6)):
        block = rng.integers(0, rng.integers(1, 4), rng.integers(1, 70)).tolist()
        if rng.random() < 0.3:
            block = block[:5] * 6 + block[5:9]
        words += (block * 7)[: rng.integers(1, 400)] + rng.integers(0, 9, rng.integers(0, 9)).tolist()
        if rng.random() < 0.3:
            words[rng.integers(0, len(words))] = 99
    return words


def test_runs_equal_the_definition():
    rng = np.random.default_rng(5)
    for _ in range(60):
        texts = [made_up_words(rng) for _ in range(3)]
        offsets = np.cumsum([0] + [len(t) for t in texts])
        salt = rng.integers(0, 2**64, 100, dtype=np.uint64)
        found = find_runs(salt[np.concatenate(texts)], offsets)
        got = [[(int(a - lo), int(b - a), int(p)) for a, b, p in found if lo <= a < hi] for lo, hi in zip(offsets, offsets[1:])]
        assert got == [plain_runs(t) for t in texts]


def test_collapsed_texts_and_digests(spark, odd_docs):
    rows = collapse_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count() and "ids" in rows[0]
    for r in rows:
        words = [w for w in re.split(r"[ \t-\r]+", r.text or "") if w]
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == plain_collapse(words, runs)
    text = "x " + "é b\t" * 5 + "tail tail tail tail tail tail\nend"
    (row,) = digest_runs(spark.createDataFrame([(7, text)], "doc_id long, text string")).collect()
    assert row[:6] == (7, 2, 11, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"1,10,2\n11,6,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256("x é b tail end".encode()).hexdigest()


def test_no_runs(spark, no_docs):
    assert collapse_runs(no_docs).collect() == []
    (row,) = digest_runs(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (1, 0, None, None, None, None, empty, empty)
