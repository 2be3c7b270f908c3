"""Near-duplicates by SimHash, compared only at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in
their lower or in their upper half. In each half the anchors are the words of a Hamming
code on 31 bits with the 32nd bit free: every half is within one bit of exactly one anchor,
its home. A half is also sent to every anchor within covering radius plus threshold, two
bits, of which there are at most 17. Halves that differ in one bit then meet at the home of
either, so comparing homes with visitors anchor by anchor misses no pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import annotate
from bizgleaner.operators.components import connected_components
from bizgleaner.operators.relational import reuse, shuffled

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half the hashes of the text's shingles, as a signed 64-bit integer.

    Words are what white space separates, ASCII letters in lower case. A text of fewer words
    than a shingle is one shingle; one without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def _positions_xor(half: Column) -> Column:
    """XOR of the positions (1 to 31) of the bits set: 0 for code words, else the bit to flip."""
    total = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)
        total = total + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    return total.cast("int")


_FLIP = "(case when {0} = 0 then 0L else shiftleft(1L, {0} - 1) end)"


def anchors(half: str) -> Column:
    """All anchors within two bits of a 32-bit half (a long), its home first."""
    flip = _FLIP
    two = flip.format("i") + " ^ " + flip.format("(i ^ off)")
    return F.expr(
        f"concat(array({half} ^ {flip.format('off')}, {half} ^ {flip.format('off')} ^ 2147483648L), "
        f"transform(filter(sequence(1, 31), i -> off != 0 and i < (i ^ off)), i -> {half} ^ {two}))"
    )


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(``a``, ``b``): all pairs of the distinct ``fingerprint`` values at most three bits apart.

    Pairs may come out more than once. Anchors that very many fingerprints share are join
    keys with many rows on both sides, which adaptive execution splits.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("halves that differ in at most one bit are sure only up to 3 bits in all")
    halves = fingerprints.select("fingerprint", F.explode(F.expr(
        "array(named_struct('upper', 0, 'half', fingerprint & 4294967295L), "
        "named_struct('upper', 1, 'half', shiftrightunsigned(fingerprint, 32)))")).alias("h"))
    halves = halves.select("fingerprint", "h.upper", "h.half").withColumn("off", _positions_xor(F.col("half")))
    # written, or each of a half's anchors would work out its position again
    halves = reuse(halves, "halves")
    homes = halves.select(F.col("fingerprint").alias("a"), F.expr(f"half ^ {_FLIP.format('off')}").alias("anchor"), "upper")
    visitors = halves.select(F.col("fingerprint").alias("b"), F.explode(anchors("half")).alias("anchor"), "upper")
    # one number for half and anchor, which sorts faster than two
    homes, visitors = (df.withColumn("anchor", F.expr("anchor + upper * 4294967296L")).drop("upper") for df in (homes, visitors))
    met = homes.join(shuffled(visitors), "anchor").where(
        (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance) & (F.col("a") != F.col("b")))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(``id_col``, ``fingerprint``, ``component_id``) for every row.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own included. Equal
    fingerprints are compared once, however many rows have them. Texts without words share
    the fingerprint 0. A row without an id gets the smallest id of its component, or null if
    there is none.
    """
    rows = annotate(docs.select(F.col(id_col), F.col(text_col)), text_col, {"fingerprint": "long"},
                    lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]], keep_source=False)
    rows = reuse(rows, "fingerprints")
    distinct = reuse(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    linked = connected_components(close_pairs(distinct, max_distance))
    groups = distinct.join(shuffled(linked), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    groups = reuse(groups, "fingerprint-groups")
    first = reuse(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    named = reuse(groups.join(shuffled(first), "component").select("fingerprint", "component_id"), "fingerprint-components")
    return rows.join(shuffled(named), "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id.

    Rows that repeat an id count as one document and stay together; rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    later = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(reuse(later, "later-copies"), id_col, "left_anti")
