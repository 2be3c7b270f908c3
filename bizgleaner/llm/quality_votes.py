"""Quality classifier: labelled neighbours in a latent-semantic space vote on each document.

A document's terms are pairs of adjacent character classes and repeated word pairs, which
tell prose from markup remains, shouting, listings and loops in any language. Weighted
term counts of labelled documents give the latent space; every document is compared with
every labelled one by cosine, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import annotate

# Labelled documents that vote, latent dimensions, and neighbours that count.
LABELLED_ROWS = 4_000
DIMENSIONS = 48
NEIGHBOURS = 15

_CLASSES = 32
TERMS = _CLASSES * _CLASSES + 3


def _character_class(b: int) -> int:
    """Small letters and bytes beyond ASCII, capitals, digits, line ends, blanks, and 27 sorts of signs."""
    c = chr(b)
    if b >= 128 or c.islower():
        return 0
    if c.isupper():
        return 1
    if c.isdigit():
        return 2
    return 3 if c == "\n" else 4 if b <= 32 else 5 + b % 27


_CLASS_OF = np.array([_character_class(b) for b in range(256)], np.int64)


def term_counts(text: str | None) -> np.ndarray:
    counts = np.zeros(TERMS, np.float32)
    classes = _CLASS_OF[np.frombuffer((text or "").encode(), np.uint8)]
    if len(classes) > 1:
        counts[:-3] = np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=TERMS - 3)
    words = (text or "").split()
    if len(words) > 1:
        pairs = len(set(zip(words, words[1:])))
        twins = sum(map(str.__eq__, words, words[1:]))
        counts[-3:] = 4 * (len(words) - 1 - pairs), 4 * pairs, 4 * twins
    return counts


@dataclass
class Voters:
    """Latent vectors of the labelled documents (unit length), their labels, and the way into the space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.sqrt(counts) * self.weights) @ self.axes)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of the neighbours' similarity that belongs to label 1; documents like no other get the prior."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosines = self.place(counts) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosines, nearest, 1), 0, 1).astype(np.float64) ** 8
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1)
        return np.where(total > 0, np.minimum(1, votes / np.where(total > 0, total, 1)), self.prior)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_voters(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
               dimensions: int = DIMENSIONS) -> Voters:
    """Latent space and voters from a bounded set of labelled documents (see :mod:`bizgleaner.llm.labelled`).

    Terms are counted in Spark; one small vector per document reaches the driver. Without
    labelled documents every score is 1: nothing speaks against a document.
    """
    counted = annotate(labelled.select(text_col, label_col), text_col, {"terms": "floats"},
                       lambda: lambda texts: [[term_counts(t) for t in texts]], keep_source=False)
    rows = counted.select("terms", F.col(label_col).cast("double").alias("label")).collect()
    if not rows:
        empty = np.zeros((0, 0), np.float32)
        return Voters(empty, empty, empty, np.zeros(0), 1.0)
    counts = np.array([r.terms for r in rows], np.float32)
    labels = np.array([r.label for r in rows])
    weights = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 0.3).astype(np.float32)
    terms = _unit(np.sqrt(counts) * weights)
    _, strength, axes = np.linalg.svd(terms, full_matrices=False)
    axes = axes[: min(dimensions, int((strength > 1e-4).sum()))].T
    return Voters(weights, axes, _unit(terms @ axes), labels, float(labels.mean()))


def score_quality(docs: DataFrame, voters: Voters, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1 (higher: better) of each whole text.

    Null and empty texts resemble nothing and get the share of good labelled documents.
    """
    return annotate(docs, text_col, {"quality_score": "double"},
                    lambda: lambda texts: [voters.score(np.stack([term_counts(t) for t in texts]))], keep_text)
