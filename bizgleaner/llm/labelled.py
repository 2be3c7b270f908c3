"""Bounded sets of labelled documents from which classifiers learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                  limit: int = 4_000) -> DataFrame:
    """(``text_col``, ``label``) of at most ``limit`` labelled documents, chosen by a hash of the id.

    Labels that are null are left out. The chosen ids are few enough to be broadcast.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "label").limit(limit)
    texts = docs.select(F.col(id_col).alias("_key"), F.col(text_col))
    return texts.join(F.broadcast(chosen), F.col("_key") == F.col("_id")).select(text_col, "label")
