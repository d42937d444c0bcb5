import pytest

# Texts made up for these tests: nulls, empty, repeats, odd spacing and a long one.
TEXTS = [None, "", " ", "a  b", "a\tb", "a b", "A b", "the cat sat on the mat", "the  cat\nsat on the mat ", "x" * 5000,
         "é\x85ß ▁ ﬁ", "word " * 3000, "the cat sat on the mat", "<|endoftext|> and </s>", "12345 67890", "a\xa0b"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a repeated row, a repeated id, a null id and columns named like results."""
    rows = [(i, t, "en" if i % 3 else None, "src", i) for i, t in enumerate(TEXTS)]
    rows += [(3, "a  b", "en", "src", 3), (3, "other", None, None, None), (None, "a b", "de", "src", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, score long").repartition(5)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
