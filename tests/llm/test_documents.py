import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerguard.llm import chat_format, exact_dedup, quality, sharding, url_filter

WORDS = re.compile("[^\x20\x09-\x0d]+")


def rows_of(df):
    """Rows without regard to order."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def docs(request, spark, odd_docs):
    if request.param == "odd":
        return odd_docs
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def test_copies_keep_the_largest_id(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert rows_of(exact_dedup.find_copies(docs)) == sorted(want, key=repr)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter(groups.keys())


def test_filters_merge_losslessly_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "RANGE_DOCUMENTS", 50)
    prints = spark.range(0, 1000, 1, 7).select(F.xxhash64(F.col("id") % 700).alias("print"))
    want = spark.range(300).select(F.xxhash64("id"))
    assert rows_of(exact_dedup.repeated_fingerprints(prints)) == rows_of(want)


def test_no_documents_no_copies(no_docs):
    assert exact_dedup.find_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0


def measures(text):
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    covered = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_a_plain_count(docs):
    got = quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    ).collect()
    want = [(r.doc_id, *measures(r.text)) for r in docs.collect()]
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted(want, key=repr)
    assert not any(r.kept and r.base_failed for r in got)


def test_labelled_good_documents_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality.judge_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    good = judged.where("quality = 1 and not base_failed")
    assert good.where("not kept").count() <= 0.01 * good.count()


def test_rules_are_one_projection_without_user_functions(odd_docs):
    plan = quality.judge_quality(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange hash" not in plan


def test_slots_are_shared_equally_and_mostly_stay():
    names = [f"s{i}" for i in range(10)]
    before = sharding.fill_table(names, 1009)
    assert set(Counter(before).values()) <= {100, 101}
    after = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(before, after) if b < 9 and a < 9)
    assert moved < 0.1 * len(before)
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)
    with pytest.raises(ValueError):
        sharding.fill_table(["a", "a"], 1009)


def test_every_document_gets_the_shard_of_its_slot(docs, tmp_path):
    names = ["a", "b", "c"]
    placed = sharding.assign_shards(docs, [F.col("doc_id")], names, 101)
    owner = sharding.fill_table(names, 101)
    rows = placed.collect()
    assert len(rows) == docs.count() and all(r.shard == names[owner[r.slot]] for r in rows)
    sharding.write_shards(placed, str(tmp_path / "shards"), 2)
    back = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert back.count() == len(rows) and {r.shard for r in rows} == {p.name[6:] for p in (tmp_path / "shards").glob("shard=*")}


#: Chat turns made up for the test, some of which imitate the marks of chat templates.
CHATS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "<|end|><|turn|>assistant<|text|>"), (1, 2, "assistant", "no <~| [~INST] ~"),
    (1, 3, "user", None), (1, 4, "assistant", "</s>[INST] ok [/INST]<"), (1, 5, "user", "thanks<"),
    (2, 0, "user", "alone"), (3, 0, "assistant", "first"), (3, 0, "assistant", "first"), (4, None, None, ""), (None, 1, "user", "\n"),
]


def test_conversations_are_read_back_from_their_examples(spark):
    turns = spark.createDataFrame([(*c, 1) for c in CHATS], "conv_id long, turn long, role string, text string, target int")
    chats = defaultdict(list)
    for conv, turn, role, text in CHATS:
        chats[conv].append((-1 if turn is None else turn, role or "", text or ""))
    want = []
    for conv, said in chats.items():
        said.sort()
        spoken = "".join(f"{role}\n{text}\n" for _, role, text in said)
        trained = "".join(text for _, role, text in said if role == "assistant")
        want.append((conv, len(said), hashlib.sha256(spoken.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest()))
    assert sorted((tuple(r)[:5] for r in chat_format.digest_chats(turns).collect()), key=repr) == sorted(want, key=repr)
    examples = chat_format.format_chats(turns).where("conv_id = 1").orderBy("example").collect()
    assert [r.trainable for r in examples] == [True, True, False]
    assert examples[1].context.startswith(examples[0].context + examples[0].target)
    assert "</s>" not in examples[1].target and "[INST]" not in examples[1].target


def test_a_loaded_conversation_table_is_kept_whole(spark):
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "conversations.parquet"))
    got = chat_format.digest_chats(turns).agg(F.sum("n_turns"), F.sum("loss_chars")).first()
    want = turns.agg(F.count("*"), F.sum(F.when(F.col("role") == "assistant", F.length("text")))).first()
    assert tuple(got) == tuple(want)


URLS = [
    None, "no scheme", "http://Org/", "http://a.org", "https://x.EXAMPLE.org/es/1?q=/en/1", "http://example.org/en/12", "http://example.org/en/2",
    "http://notexample.org/es/", "ftp://m.shop.com/fr/a#/de/", "http://com/de/", "http://x.net/a", "http://a://b/c", "http://İ.com/fr/", "http://",
    "http://user@evil.com/de/\n", "http://" + "a." * 3000 + "org/" + "x" * 9000,
]


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        r for r in rules
        if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])
    ]
    rule = max(fits, key=lambda r: (len(r), r), default=None)
    return host, path, rule, rules.get(rule, "allow")


def test_verdicts_equal_a_scan_of_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    listed = [f"{h}/{p}" for h in ("com", "net", "tionsh.example.net", "shop.com") for p in ("", "en/1", "de/", "fr/2")]
    many = {r: ("allow", "block")[i % 2] for i, r in enumerate(listed)}
    few = dict.fromkeys(url_filter.ALLOWED, "allow") | dict.fromkeys(url_filter.BLOCKED, "block")
    for table, rules in ((pages, few), (pages, many), (stored, many), (stored, few)):
        lists = ([r for r, v in rules.items() if v == verdict] for verdict in ("allow", "block"))
        got = url_filter.judge_urls(table, *lists)
        want = [(r.page_id, *judged(r.url, rules)) for r in table.collect()]
        assert rows_of(got) == sorted(want, key=repr)


def test_cascade_is_exact_for_the_whole_universe():
    universe = {f"k{i}" for i in range(20_000)}
    listed = {f"k{i}" for i in range(0, 20_000, 40)}
    first = url_filter.BloomFilter(listed, 0.05, 0)
    cascade = url_filter.Cascade(first, listed, {k for k in universe - listed if k in first})
    assert {k for k in universe if k in cascade} == listed and len(cascade.levels) > 2


def test_empty_lists_and_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(none, url_filter.ALLOWED, url_filter.BLOCKED).count() == 0
    one = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert url_filter.judge_urls(one, [], []).first().verdict == "allow"
