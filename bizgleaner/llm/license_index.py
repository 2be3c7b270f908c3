"""Licence scan with a positional index of rare words, in DataFrame functions only.

Every licence notice is indexed under its rarest words, by inverse document frequency over
the scanned documents, each with its place in the notice. A document's own rare licence
words then propose where a notice would have to start; proposals are kept where the
notice's other rare words stand at their places too and its key phrase is complete.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrase in it that must be complete."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> list[str]:
        return (self.key or self.text).split()

    @property
    def key_at(self) -> int:
        n = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.key_words)


# Short phrases that are reported wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license v 2 0"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "permission to use copy modify and or distribute"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related rights",
           "waived all copyright and related"),
)

# Short statements, which name a licence without its notice. All of their words must be there.
STATEMENTS = tuple(Notice(label, text) for label, texts in {
    "apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license", "identifier apache 2 0"),
    "mit": ("mit license", "mit licence", "mit licensed", "identifier mit"),
    "bsd": ("bsd license", "bsd licence", "bsd licensed", "bsd 2 clause", "bsd 3 clause", "bsd style license"),
    "mpl-2.0": ("mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0",
                "mpl 2 0"),
    "isc": ("isc license", "isc licence", "isc licensed", "identifier isc"),
    "cc0": ("cc0 1 0", "cc0 license", "creative commons zero", "waived all copyright and related"),
}.items() for text in texts)

# A notice's words that stand at their places, at least.
MIN_COVERAGE = 0.6

# Everything but digits, ASCII letters and characters beyond ASCII separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """The text's words with A-Z in lower case (the Kelvin sign, whose small letter is k, stays out of it)."""
    column = F.col(text) if isinstance(text, str) else text
    plain = F.lower(F.replace(F.coalesce(column, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.array_remove(F.split(plain, _SEPARATORS), "")


def document_frequencies(docs: DataFrame, text_col: str, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of the given words over all documents."""
    wanted = F.array(*map(F.lit, words))
    counts = docs.select(F.explode(F.array_intersect(words_of(text_col), wanted)).alias("word"))
    found = {r.word: r["count"] for r in counts.groupBy("word").count().collect()}
    n = docs.count()
    return {w: math.log((1 + n) / (1 + found.get(w, 0))) for w in words}


def scan_licenses(docs: DataFrame, text_col: str = "text",
                  notices: tuple[Notice, ...] = PHRASES + NOTICES + STATEMENTS) -> DataFrame:
    """``docs`` without their texts, with ``n_words`` and ``license_places``.

    ``license_places`` lists every place of every notice as a struct of ``label``, ``start``
    (in words, from 0) and ``coverage``, the share of the notice's words at their places.
    Null and empty texts have no words and no places. Rows are judged one by one.
    """
    idf = document_frequencies(docs, text_col, sorted({w for n in notices for w in n.words}))
    index = []  # rare word, notice, place of the word in the notice
    for number, notice in enumerate(notices):
        rare = sorted(set(notice.words), key=lambda w: (-idf[w], w))[: -(-len(notice.words) // 4)]
        index += [(word, number, at) for at, word in enumerate(notice.words) if word in rare]
    postings = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(n).alias("notice"), F.lit(at).alias("at"))
                         for w, n, at in index])
    table = F.array(*[F.struct(
        F.lit(n.label).alias("label"), F.array(*map(F.lit, n.words)).alias("words"),
        F.array(*map(F.lit, n.key_words)).alias("key"), F.lit(n.key_at).alias("key_at")) for n in notices])
    new = {"n_words", "license_places", "_words", "_hits", "_starts"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new and c != text_col]
    rare_words = sorted({w for w, _, _ in index})

    words = docs.select(*kept, words_of(text_col).alias("_words"))
    hits = words.select("*", F.size("_words").cast("long").alias("n_words"), F.array_compact(F.transform(
        "_words", lambda w, i: F.when(w.isin(rare_words), i))).alias("_hits"))
    # notice * 2^40 + start, as a plain number, of every notice that a rare word proposes
    starts = hits.select("*", F.array_distinct(F.flatten(F.transform("_hits", lambda i: F.transform(
        F.filter(postings, lambda p: (p["word"] == F.get("_words", i)) & (i >= p["at"])),
        lambda p: F.shiftleft(p["notice"].cast("long"), 40) + i - p["at"])))).alias("_starts"))

    def place(code: Column) -> Column:
        start, notice = code.bitwiseAND(F.lit((1 << 40) - 1)).cast("int"), F.get(table, F.shiftright(code, 40).cast("int"))
        here = F.slice("_words", start + 1, F.size(notice["words"]))
        same = F.aggregate(F.zip_with(here, notice["words"], lambda a, b: F.when(a == b, 1).otherwise(0)),
                           F.lit(0), lambda a, b: a + b)
        key = F.slice("_words", start + notice["key_at"] + 1, F.size(notice["key"])) == notice["key"]
        return F.when(key, F.struct(notice["label"].alias("label"), start.cast("long").alias("start"),
                                    (same / F.size(notice["words"])).alias("coverage")))

    found = F.filter(F.array_compact(F.transform("_starts", place)), lambda p: p["coverage"] >= MIN_COVERAGE)
    return starts.select(*kept, "n_words", found.alias("license_places"))
