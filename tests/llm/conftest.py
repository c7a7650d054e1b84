import pytest

#: Texts made up for the tests, with the oddities that raw documents have.
LINE = "the cat and the dog sat on the mat of the old house by the sea in may"
TEXTS = [
    LINE, LINE, LINE.upper(), None, "", " \t\n ", "word", "two words", f"{LINE}\n{LINE}\n\nend",
    "É, x́ don't  ___ 12,3. <|endoftext|> #*$%&|<> \U0001f600\u00a0a\u2028b", "a" * 5000, "the of and, " * 900, "\x0b\x0c\x1c one",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, repeated rows and ids, and columns named like the operators' own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 1), (3, "other text", "x", 2), (None, None, "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")

