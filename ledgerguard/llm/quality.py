"""Judge documents by a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Measure, least and greatest value.  A document outside any of them is rejected.
THRESHOLDS = (
    ("n_words", 10, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.3),
)
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the they this to was we were will with you "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui sa se ses son sur un une vous "
    "als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich ihr im in ist mit nach nicht sich sie sind und von war wie wir zu zum "
    "al como con de del el ella en es esta fue ha la las lo los más no o para pero por que se si sin sobre su sus un una y"
).split()
REPEAT_WINDOW = 5
_SPACE = " \t\n\x0b\x0c\r"
_SPACES = "[ \\t\\n\\x0B\\f\\r]+"


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, also where ``then`` uses it for every element of an array."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``size`` words that the array holds twice or more.

    Sorting the runs' hashes puts equal ones side by side, so the cost grows
    with n log n.  Texts without a repeated run skip the sort.
    """

    def covered(hashes: Column) -> Column:
        keyed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def spots(runs: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.get(runs, i).h.eqNullSafe(F.get(runs, j).h)

            found = F.filter(runs, lambda run, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(found, lambda run: run.i))

        def width(at: Column) -> Column:
            gaps = F.transform(at, lambda i, n: F.least(F.lit(size), F.coalesce(F.get(at, n + 1) - i, F.lit(size))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _let(_let(keyed, spots), width)).otherwise(F.lit(0))

    def of(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - size)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
        return F.when(F.size(words) > size, _let(hashes, covered)).otherwise(F.lit(0))

    return _let(words, of)


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` that the thresholds name, and the counts behind them.

    ``n_words``, ``word_chars`` (in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word runs that the text repeats),
    ``n_lines`` (with a word) and ``n_stop_words``.  Everything is zero for a NULL
    text or one without words.  Columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")

    def counts(words: Column) -> Column:
        plain = F.transform(words, lambda w: F.lower(F.rtrim(w, F.lit(".,"))))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(plain, lambda w: w.isin(sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
        )

    def line_counts(lines: Column) -> Column:
        n = F.size(lines)
        return F.struct(
            n.cast("long").alias("n_lines"), (n - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")
        )

    found = docs.withColumns({
        "__words": _let(words, counts),
        "__lines": _let(lines, line_counts),
        "word_chars": F.length(F.translate(text, _SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
    })
    counted = found.withColumns(
        {c: F.col(f"__words.{c}") for c in ("n_words", "n_repeat_words", "n_stop_words")}
        | {c: F.col(f"__lines.{c}") for c in ("n_lines", "n_dup_lines")}
    ).drop("__words", "__lines")
    return counted.withColumns({
        "mean_word_chars": _ratio("word_chars", "n_words"),
        "symbol_ratio": _ratio("n_symbols", "word_chars"),
        "stop_word_ratio": _ratio("n_stop_words", "n_words"),
        "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
    })


def within(thresholds=THRESHOLDS) -> Column:
    """The table as one condition over the measures."""
    kept = F.lit(True)
    for name, least, greatest in thresholds:
        if least is not None:
            kept &= F.col(name) >= least
        if greatest is not None:
            kept &= F.col(name) <= greatest
    return kept


def judge_quality(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under ten words or with over a fifth of
    the words in repeated runs; those are never kept.  A NULL text fails.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & within(thresholds))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and what was measured?"""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio",
    )
