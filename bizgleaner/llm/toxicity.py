"""Toxicity: a weighted lexicon learned from labelled documents and matched by Aho-Corasick.

Texts are folded first: look-alike letters and digits used as letters become the plain
letter, and everything else separates words. Accents stay, since they tell words apart, but a
word also matches entries without accents. The lexicon consists of word beginnings, so
inflected forms match as well; in scripts without spaces between words, entries match
anywhere. Entries inside harmless phrases do not count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import annotate
from bizgleaner.operators.relational import reuse

# Letters of other scripts that look like Latin ones, and characters typed instead of letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
}

# Phrases in which words of the lexicon mean no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "clown school", "pond scum", "loser bracket")

# Labelled documents from which the lexicon is learned.
LABELLED_ROWS = 6_000

# Documents labelled 1 that an entry must be in, and how many of them there must be for one labelled 0.
MIN_TOXIC, MIN_RATIO = 3, 20

# Lengths of word beginnings that may become entries.
SHORTEST, LONGEST = 4, 16

# Korean writes a syllable as one character, so its words are shorter.
SHORTEST_KOREAN = 2

# Runs of Thai, Lao, Burmese, Khmer, Japanese and Chinese, and the lengths of entries in them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+")
SHORTEST_UNSPACED, LONGEST_UNSPACED = 2, 8

# A text scores one half at so many times the weight of the weakest entry: that one alone is not enough.
WEAKEST_TIMES = 1.5

# Words in which chance matches add up to as much again.
LONG_TEXT = 2_000


class _Folding(dict):
    """Translation table that works out a character when it is first met."""

    def __missing__(self, code: int) -> str:
        letters = unicodedata.normalize("NFKC", chr(code).lower())
        plain = "".join(LOOK_ALIKES.get(c, c) for c in letters if not unicodedata.combining(c))
        if unicodedata.category(chr(code)) in ("Mn", "Mc") and not 0x300 <= code < 0x370:
            plain = chr(code)  # vowel signs and the like are parts of words
        elif plain and not plain[0].isalpha():
            plain = " "
        self[code] = plain
        return plain


class _Unaccented(dict):
    """Translation table from accented Latin, Greek and Cyrillic letters to plain ones."""

    def __missing__(self, code: int) -> str:
        base = chr(code)
        if code < 0x530 or 0x1E00 <= code < 0x2000:
            base = unicodedata.normalize("NFD", base)[0]
        self[code] = plain = LOOK_ALIKES.get(base, base)
        return plain


FOLDING, UNACCENTED = _Folding(), _Unaccented()


def fold(text: str | None) -> str:
    """The text's words in small letters, each with one space before it."""
    return " " + " ".join(unicodedata.normalize("NFC", text or "").translate(FOLDING).split())


def beginnings(text: str | None) -> list[str]:
    """Every entry that the text's words could match, as written or without accents."""
    folded = fold(text)
    found = set()
    for word in {*folded.split(), *folded.translate(UNACCENTED).split()}:
        if not UNSPACED.match(word):
            shortest = SHORTEST_KOREAN if "\uac00" <= word[0] <= "\ud7a3" else SHORTEST
            found.update(word[:n] for n in range(shortest, min(len(word), LONGEST) + 1))
    for run in set(UNSPACED.findall(folded)):
        found.update(run[i:i + n] for n in range(SHORTEST_UNSPACED, LONGEST_UNSPACED + 1) for i in range(len(run) - n + 1))
    return sorted(found)


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the strength at which a text scores one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    half: float = 1.0

    def matcher(self):
        """A function from a text to the weight of the different words in it that match, less for long texts."""
        import ahocorasick

        if not self.weights:
            return lambda text: 0.0
        entries = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            entries.add_word(entry if UNSPACED.match(entry) else " " + entry, (len(entry), weight))
        for phrase in map(fold, self.exceptions):
            entries.add_word(phrase, (len(phrase) - 1, None))
        entries.make_automaton()

        def strength(text: str | None) -> float:
            folded = fold(text) + " "
            found, harmless = {}, set()  # by the place before an entry's first letter
            for form in {folded, folded.translate(UNACCENTED)}:
                for end, (length, weight) in entries.iter(form):
                    start = end - length
                    if weight is None:
                        harmless.update(range(start, end))
                    elif (weight, length) > found.get(start, (0.0, 0)):
                        found[start] = weight, length
            words, free = {}, -1  # entries that overlap count once
            for at, (weight, length) in sorted(found.items()):
                if at >= free and at not in harmless:
                    free = at + length
                    inside = UNSPACED.match(folded, at + 1)
                    words[folded[at + 1:free + 1 if inside else folded.index(" ", at + 1)]] = weight
            total = math.fsum(words.values())
            return total / (1 + folded.count(" ") / LONG_TEXT)

        return strength


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> Lexicon:
    """All word beginnings that hardly occur outside documents labelled 1.

    Spark counts the documents of each word beginning, copies of a text once. Of beginnings of
    one word that are in the same documents, the longest is taken, which is the most specific.
    Weights are log odds. ``labelled`` must be bounded, as it is from
    :func:`bizgleaner.llm.labelled.sample_labels`.
    """
    labelled = labelled.select(text_col, F.col(label_col).cast("int").alias("label"))
    numbered = labelled.withColumn("row", F.xxhash64(text_col)).dropDuplicates(["row"])
    found = annotate(numbered, text_col, {"entries": "strings"}, lambda: lambda texts: [map(beginnings, texts)],
                     keep_source=False)
    found = reuse(found, "toxicity-words")
    counted = found.select("label", F.explode("entries").alias("entry")).groupBy("entry").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    strong = counted.where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= MIN_RATIO * F.col("clean"))).collect()
    n_toxic, n_clean = (found.where(F.col("label") == k).count() for k in (1, 0))

    def weight(toxic: int, clean: int) -> float:
        return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))

    counts = {r.entry: (r.toxic, r.clean) for r in strong}
    same = {e[:-1] for e, n in counts.items() if counts.get(e[:-1]) == n}
    weights = {e: w for e, n in sorted(counts.items()) if e not in same and (w := weight(*n)) > 0}
    return Lexicon(weights, half=max(1.0, WEAKEST_TIMES * weight(MIN_TOXIC, 0)))


def toxic_score(strengths: Iterable[float], half: float) -> list[float]:
    return [s / (s + half) for s in strengths]


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity_score`` from 0 to 1 of each whole text.

    The score grows with the weight of the words found, 0.5 at the lexicon's ``half``. Null
    and empty texts score 0.
    """

    def prepare():
        strength = lexicon.matcher()
        return lambda texts: [toxic_score(map(strength, texts), lexicon.half)]

    return annotate(docs, text_col, {"toxicity_score": "double"}, prepare, keep_text)
