import pytest

LONG = " ".join(f"word{i % 977} then{i}" for i in range(40_000))
COPIED = " ".join(f"shared{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: no text, blanks, one word, a very long text, copies, repeated rows and ids, clashing names."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, LONG), (6, COPIED), (7, COPIED), (7, COPIED), (8, f"New start. {COPIED} And\nend."),
            (9, "Ünïcödé wörds\nand\x00control \x1cchars ①②"), (10, "same line\nsame line\nsame line"), (None, COPIED)]
    columns = "doc_id long, text string, n_words long, kept boolean, part int, codes string, class_id string, tokens string"
    return spark.createDataFrame([(*row, None, None, None, "x", "y", "z") for row in rows], columns).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
