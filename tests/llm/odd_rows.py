"""Small made-up documents with the odd cases every text operator must stand: missing, blank, short, long and repeated texts."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, kept string, component_id string"

LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(60_000))

TEXTS = [
    (1, "One two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen", "en"),
    (2, None, "en"),
    (3, "", None),
    (4, " \t\n\r ", "en"),
    (5, "one", "en"),
    (6, "One two  three four five six seven\teight nine ten eleven twelve thirteen fourteen fifteen", None),
    (7, "One two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen", "en"),
    (8, LONG, "en"),
    (9, LONG + " end", "en"),
    (10, "日本語 の 文章 です。 12 ½ ñandú", "ja"),
    (11, "12345 !!! ...", "en"),
    (None, "One two three", "en"),
    (12, "one", "en"),
    (13, "x" * 300_000, "en"),
]


def documents(spark, rows=None):
    """The rows as a table of documents with further columns whose names clash with those of results."""
    rows = TEXTS if rows is None else rows
    return spark.createDataFrame([(i, t, lang, None, None, "a", "b", "c") for i, t, lang in rows], SCHEMA).repartition(3)
