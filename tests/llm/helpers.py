"""Tables that the tests of several operators start from."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, lang="en"):
    """A documents table, with columns whose names the operators also use for their own."""
    rows = [(i, t, lang, sources[i] if sources else "a", len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS + ", id long, size string")
