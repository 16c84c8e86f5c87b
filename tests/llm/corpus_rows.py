"""Small tables made up for the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Nulls in every column, blank and very long texts, repeated rows: all invented for the tests.
ODD = [
    (None, None, None, None, None),
    (1, None, "en", "a", None),
    (2, "", "en", None, 0),
    (3, " \t\n ", None, "a", 4),
    (4, "one", "en", "b", 3),
    (5, "one", "en", "b", 3),
    (5, "one", "en", "b", 3),
    (6, "ÉTÉ \U0001f600 naïve été", "fr", "", 17),
    (7, "word " * 300_000, "en", "b", 1_500_000),
    (8, "x" * 200_000, "en", "b", 200_000),
    (None, "a text without an id", "en", "b", 20),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def texts(spark, words):
    """One document for each text, ids from 0."""
    return frame(spark, [(i, t, "en", "a", len(t)) for i, t in enumerate(words)])


def stored(spark, rows, folder, name="documents", schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
