"""Labelled documents for training, and the rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier learns from. They are chosen by the
#: hash of their id, so any number of labels gives an even sample.
SAMPLE = 20_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id puts it into the held-out fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents outside the fold.

    Rows without a label are left out; the smallest counts where labels of one
    id differ. The sample is small by its bound, so it is broadcast.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    chosen = usable.groupBy("doc_id").agg(F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
