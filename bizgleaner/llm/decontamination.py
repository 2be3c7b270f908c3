"""Benchmark decontamination: documents that repeat passages of test items.

Test items are cut into windows of ten words. The search over a document is Wu and
Manber's, with words as its characters: a table of word pairs says how far the search may
jump without missing a window, pairs that end windows lead to a bucket of candidates, and
comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import annotate
from bizgleaner.operators.relational import reuse

WINDOW = 10

# Words of one broadcast set of windows; larger benchmarks are searched in several passes.
PASS_WORDS = 2_000_000

# ASCII letters in lower case, digits and all bytes from 0x80 on belong to words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(128)
) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Windows:
    """Windows of one length with the tables that find them.

    ``shift`` maps the words of a block to the distance from the block's last place in any
    window to the window's end; blocks in no window allow a jump of ``length - block + 1``.
    """

    length: int
    items: dict[tuple[bytes, ...], set] = field(default_factory=lambda: defaultdict(set))
    shift: dict[tuple[bytes, ...], int] = field(default_factory=dict)
    bucket: dict[tuple[bytes, ...], list] = field(default_factory=lambda: defaultdict(list))

    def finish(self) -> Windows:
        block = min(2, self.length)
        for window in self.items:
            for end in range(block, self.length + 1):
                pair, left = window[end - block:end], self.length - end
                self.shift[pair] = min(left, self.shift.get(pair, left))
            self.bucket[window[-block:]].append(window)
        return self

    def find(self, words: list[bytes]):
        """(start, items) of every occurrence."""
        block, end, size = min(2, self.length), self.length, len(words)
        shift, bucket, jump = self.shift, self.bucket, self.length - block + 1
        while end <= size:
            pair = tuple(words[end - block:end])
            step = shift.get(pair, jump)
            if step:
                end += step
                continue
            start = end - self.length
            here = tuple(words[start:end])
            for window in bucket[pair]:
                if window[0] == here[0] and window == here:
                    yield start, self.items[window]
            end += 1


def build_windows(items: list[tuple[object, str]], width: int = WINDOW) -> list[Windows]:
    """Search tables of the items' windows, one per window length."""
    by_length: dict[int, Windows] = {}
    for item, text in items:
        words = words_of(text)
        length = min(width, len(words))
        for start in range(len(words) - length + 1) if words else ():
            tables = by_length.setdefault(length, Windows(length))
            tables.items[tuple(words[start:start + length])].add(item)
    return [tables.finish() for tables in by_length.values()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", width: int = WINDOW, pass_words: int = PASS_WORDS,
                       keep_text: bool = True) -> DataFrame:
    """``docs`` with what they share with the benchmark's items.

    Added columns: ``n_words``; ``n_hit``, words inside any occurrence of an item's window;
    ``hit_items``, the ids (as strings, sorted) of the items whose windows occur. An item
    shorter than a window is one window; null and empty texts match nothing. Items without
    an id hit words but are not listed. Repeated items count once. The benchmark is sent to
    every task, at most ``pass_words`` words at a time: a larger one takes several passes,
    each adding its hits to those of the last.
    """
    sized = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"),
    ).where("text is not null").distinct().withColumn("words", F.size(F.split("text", r"\s+")))
    total = sized.agg(F.sum("words")).first()[0] or 0
    passes = max(1, -(-total // pass_words))
    fields = {"n_words": "long", "n_hit": "long", "hit_items": "strings"}
    if passes == 1:
        items = [(r.item, r.text) for r in sized.select("item", "text").collect()]
        return annotate(docs, text_col, fields, _searcher(items, width), keep_text)
    state, found = "_hits_so_far", docs.withColumn("_spans", F.lit(None).cast("array<long>")).withColumn(
        "hit_items", F.lit(None).cast("array<string>"))
    for number in range(passes):
        part = sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        items = [(r.item, r.text) for r in part.select("item", "text").collect()]
        found = found.withColumn(state, F.struct(
            F.col(text_col).alias("text"), F.col("_spans").alias("spans"), F.col("hit_items").alias("items")))
        found = reuse(annotate(found, state, fields | {"_spans": "longs"}, _searcher(items, width, True), False), "hits")
    return found.drop("_spans") if keep_text else found.drop("_spans", text_col)


def _searcher(items: list[tuple[str, str]], width: int, later: bool = False):
    """For :func:`annotate`: the search over texts, or over texts with the hits of earlier passes."""

    def prepare():
        tables = build_windows(items, width)

        def search(rows):
            out = []
            for row in rows:
                text, spans, hit_items = (row["text"], row["spans"], row["items"]) if later else (row, None, None)
                words, hit_items = words_of(text), set(hit_items or ())
                spans = list(zip(*[iter(spans or ())] * 2))
                for windows in tables:
                    for start, found in windows.find(words):
                        spans.append((start, start + windows.length))
                        hit_items |= found
                merged: list[int] = []
                for start, end in sorted(spans):
                    if merged and start <= merged[-1]:
                        merged[-1] = max(merged[-1], end)
                    else:
                        merged += [start, end]
                hit = sum(merged[1::2]) - sum(merged[::2])
                out.append((len(words), hit, sorted(hit_items - {None}), merged)[: 3 + later])
            return list(zip(*out))

        return search

    return prepare
