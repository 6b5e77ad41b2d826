import pytest

#: Made-up rows: null and empty texts, one without letters, exact repeats, a repeated id, a null id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "12 34 !?"), (5, "one two three"), (5, "one two three"),
       (6, "ONE two  three"), (None, "no id at all"), (5, "same id, other text"), (7, "z" * 3000 + " é" * 2000)]


@pytest.fixture()
def odd(spark):
    """Odd documents with more columns, whose names the operators might use themselves."""
    rows = [(i, t, "en" if t else None, "src", "x", 0, "y") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "key string, row int, words string")
