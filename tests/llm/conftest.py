import pytest

WORDS = "the of and a to in is it that was for on with as by this from or are what".split()
ODD_TEXTS = [
    None, "", " ", "\n\n\t", "word", "two words", "été 中文 \U0001f600 é",
    "a b c a b c a b c", "line one\nline one\n\nline two\nline one", "same text here", "same text here",
    "x" * 70_000, " ".join(f"w{i % 977}" for i in range(60_000)), "<|endoftext|> $1 \\ | # * 100% <b>",
    "nbsp joined line\x00nul \x1f unit", " ".join(["again"] * 300),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty and very long texts, repeated rows, extra columns."""
    rows = [(i, text, "en", "web", len(text or ""), i, "x") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[9], (None, "no id at all", None, None, None, None, None), (None, None, None, None, None, None, None),
             (2 ** 60 + 1, "a large id", None, "", -1, 0, "")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, row long, size string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
