import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot long, size long, kept boolean"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text, source); further columns clash with names the operators use."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, s, None if t is None else len(t), -5, None, None) for i, t, s in rows], DOCS)
    return build


# Made up for the tests: nulls, empty and odd texts, ties, copies and a very long text.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog.", "a"), (2, "THE quick brown fox jumps over the lazy dog.", "a"),
    (3, None, "b"), (4, "", "b"), (5, "   \n\t ", None), (6, "word", None), (7, "É é Σ 漢字かな \U0001F600 x<|endoftext|> y", "c"),
    (8, "long " * 30_000, "a"), (9, "x" * 50_000, "c"), (None, "no id here, but a text of some words", "c"),
    (10, "  two  spaces\r\n\r\nand \x1c control\x00 marks ", "ÿ"), (11, "word", "a"), (-4, "negative id", "a"),
]
