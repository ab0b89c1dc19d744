import pytest

#: Made-up rows every text operator must take: nulls, empty and long texts, repeats, odd characters.
ODD_TEXTS = [
    (None, None),
    (None, "an unnamed text of five words and more words"),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "short"),
    (5, "It's  two   spaces\n \n and more space \x1c odd  "),
    (6, "ÉCOLE İstanbul ΣΑΣ naïve café 数字 ١٢٣ ½ ²"),
    (7, "before<|endoftext|>after <|endoftext|> end"),
    (8, "word " * 30_000),
    (9, "x" * 70_000),
    (10, "the same text, twice under one id"),
    (10, "the same text, twice under one id"),
    (10, "another text under that id"),
    (-5, "tab\there, \"quotes\" & 'single' 1234 5678.90\r\nnew line\x00 and NUL"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with extra columns whose names operators might use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, start int, id string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
