"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, score double, N_WORDS string"


def odd_documents():
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns named like results."""
    r = random.Random(3)
    words = ["alpha", "Beta,", "gamma.", "Éclair", "日本語", "x1", "--", "it's", "\n", "\t", "  ", "delta", " ", "!?"]
    texts = [None, "", "   ", "\n\n", "one", "two words", "word " * 40_000]
    texts += [" ".join(r.choice(words) for _ in range(r.randrange(1, 90))) for _ in range(40)]
    rows = [(i, t, None if i % 3 else 0.5, "clash") for i, t in enumerate(texts)]
    return rows + [rows[10], rows[10], (None, texts[12], None, None), (None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
