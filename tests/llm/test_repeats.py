import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerguard.llm import ngram_join, substring_dedup

LINE = "the cat and the dog sat on the mat of the old house by the sea in may"
WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def families(spark):
    """Made-up documents: families of near copies, shared passages, and periodic texts."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = [rnd.choice(words) for _ in range(45)]
    texts = []
    for family in range(4):
        base = [rnd.choice(words) for _ in range(60 + 30 * family)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rnd.randrange(5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    for _ in range(40):
        own = [rnd.choice(words) for _ in range(rnd.randrange(5, 120))]
        at = rnd.randrange(len(own))
        texts.append(" ".join(own[:at] + passage + own[at:]))
    texts += ["a b c " * 30, "x " * 34, "x " * 35, "y " * 36, " ".join(passage[:35]), "\n\t".join(passage[1:40]) + " "]
    rnd.shuffle(texts)
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


@pytest.fixture(scope="module", params=["odd", "families", "sf0.001"])
def docs(request, spark, odd_docs, families):
    if request.param == "sf0.001":
        return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return odd_docs if request.param == "odd" else families


def shingles(text, size):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_components_equal_a_comparison_of_all_pairs(docs, size, percent):
    rows = docs.collect()
    sets = [shingles(r.text, size) for r in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                label[root(i)] = root(j)
    least = defaultdict(list)
    for i, r in enumerate(rows):
        least[root(i)].append(r.doc_id)
    want = [
        (r.doc_id, len(sets[i]), min((d for d in least[root(i)] if d is not None), default=None)) for i, r in enumerate(rows)
    ]
    got = [tuple(r)[:3] for r in ngram_join.link_documents(docs, size, percent).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_document_of_each_component_stays(families):
    linked = ngram_join.link_documents(families)
    want = {r.component_id for r in linked.collect()}
    kept = ngram_join.keep_one_of_each(families)
    assert kept.columns == families.columns and sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_documents_with_repeated_or_missing_ids_are_told_apart(odd_docs):
    kept = Counter((r.doc_id, r.text) for r in ngram_join.keep_one_of_each(odd_docs).collect())
    assert kept[3, "other text"] == 1 and kept[3, None] == 1 and kept[None, None] == 1 and kept[2, LINE.upper()] == 0


def test_steps_of_the_near_copy_join_stay_small(families, monkeypatch):
    """The driver plans each step anew while it runs, so the length of a plan is what its memory goes to."""
    steps = []

    def measured(df, name, write=ngram_join.store):
        steps.append((df._jdf.queryExecution().optimizedPlan().toString().count("\n"), name))
        return write(df, name)

    monkeypatch.setattr(ngram_join, "store", measured)
    ngram_join.link_documents(families)
    assert max(steps) < (60, ""), steps


def test_repeated_passages_equal_a_plain_search(docs):
    rows = docs.collect()
    words = [WORDS.findall(r.text or "") for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for r, w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = [x for j, x in enumerate(w) if j not in gone]
        want.append((r.doc_id, len(w), len(gone), hashlib.sha256(" ".join(left).encode()).hexdigest()))
    cleaned = substring_dedup.remove_repeats(docs)
    assert cleaned.columns == [*docs.columns, "n_words", "n_removed"]
    got = [
        (r.doc_id, r.n_words, r.n_removed, hashlib.sha256(" ".join(WORDS.findall(r.text or "")).encode()).hexdigest())
        for r in cleaned.collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    untouched = cleaned.where("n_removed = 0").join(docs.withColumnRenamed("text", "given"), "doc_id")
    assert untouched.where(F.col("doc_id") > 3).where(~F.col("text").eqNullSafe(F.col("given"))).count() == 0


def test_empty_tables(no_docs):
    assert ngram_join.link_documents(no_docs).count() == 0
    assert substring_dedup.remove_repeats(no_docs).count() == 0
