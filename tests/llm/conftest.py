import pytest
from pyspark.sql import functions as F

#: Texts made up for the tests: null, empty, blank, repeated, very long and odd characters.
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e a b c d e", "x\x0b\x0cy z", "é İ ß Σας ’t x's <|endoftext|>",
             "word " * 30_000, "same text here\nwith two lines", "same text here\nwith two lines"]


@pytest.fixture
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, and columns that clash with names the operators use."""
    rows = [*enumerate(ODD_TEXTS), (0, None), (None, "no id at all"), (3, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({c: F.lit("x") for c in ("score", "key", "gone", "bits", "hash", "length", "n_chars")})


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
