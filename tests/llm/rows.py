"""Small tables for the tests; all texts are made up."""

DOCS = "doc_id long, text string, key int, n_lines string, score string, _id string, _text int, _kept int, _lost int"


def documents(spark, rows):
    """A documents table of (doc_id, text) rows with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, k, "x", None, "y", 1, 2, 3) for k, (i, t) in enumerate(rows)], DOCS)


ODD_ROWS = [
    (7, None),
    (8, ""),
    (9, " \n\t "),
    (None, "a row without an id but with words enough to count"),
    (10, "repeated row of some words in a line"),
    (10, "repeated row of some words in a line"),
    (11, "é ü \x85 <|endoftext|> \x1c 漢字 'll 12345"),
    (2**40, "word " * 3000),
]
