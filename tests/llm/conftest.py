import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, start int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls in every column, empty and long texts, repeated rows, and extra columns."""
    words = " ".join(f"word{n} of{n % 7}" for n in range(400))
    lines = "first line here\nsecond line here\nthird line here\nfourth line here"
    rows = [
        (1, words, "en", "a", len(words), "x", 1),
        (2, words + " changed", "en", "a", None, None, None),
        (2, words + " changed", "en", "a", None, None, None),
        (3, None, None, None, None, None, None),
        (4, "", "en", "b", 0, "x", 1),
        (5, " \n ", "en", "b", 3, "x", 1),
        (None, "no id at all", None, "a", 12, "x", 1),
        (6, lines, "en", "a", len(lines), "x", 1),
        (7, "opening\n" + lines + "\nclosing", "en", "a", 1, "x", 1),
        (8, "long " * 200_000, "en", "c", 1_000_000, "x", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)
