"""Exact duplicates by sorting whole texts.

Texts are spread over partitions by sampled splitters and sorted there, so that
equal texts become neighbours; each is compared in full with the one before it.
A group of copies of any size may span partitions: its parts are joined by the
digest of their text, one small row per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.stored import stored

# Splitters are sampled to the driver, so they carry a short head of the text
# and its hash; documents that open alike are spread by the hash.
HEAD = 64


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours within a sorted partition."""
    run, before, digest = TaskContext.get().partitionId() << 40, None, ""
    for batch in batches:
        runs, digests, heads = [], [], []
        for value in batch.column("text"):
            text = value.as_buffer()
            head = before is None or not text.equals(before)
            if head:
                run, before, digest = run + 1, text, hashlib.sha256(text).hexdigest()
            runs.append(run)
            digests.append(digest)
            heads.append(head)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("row"), pa.array(runs, pa.int64()), pa.array(digests, pa.string()), pa.array(heads, pa.bool_())],
            names=["doc_id", "row", "run", "text_sha256", "head"],
        )


def exact_duplicates(docs: DataFrame, row: str = "doc_id") -> DataFrame:
    """Group the rows of ``docs(doc_id, text, ...)`` whose texts are equal.

    Texts are equal when identical after each run of white space (space, tab to
    carriage return) became one space; a null text equals an empty one. Returns
    one row per input row: doc_id, keep_id (the group's smallest doc_id),
    group_size, kept (true for one row of each group, one with keep_id),
    text_sha256 of the normalised text, and row, the value of the column of
    that name, by which a caller can find the row again. A null doc_id sorts
    last. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    keyed = docs.select(F.col("doc_id").cast("long"), F.col(row).cast("long").alias("row"), text.alias("text"))
    keyed = keyed.withColumns({"start": F.substring("text", 1, HEAD), "hash": F.xxhash64("text")})
    by_id = F.asc_nulls_last("doc_id")
    ordered = keyed.repartitionByRange("start", "hash", by_id).sortWithinPartitions("start", "hash", "text", by_id)
    rows = ordered.select("doc_id", "row", "text").mapInArrow(_runs, "doc_id long, row long, run long, text_sha256 string, head boolean")
    rows = stored(rows, "text-runs")

    runs = rows.groupBy("run", "text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = runs.groupBy("text_sha256").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.min("run").alias("first_run"))
    placed = runs.select("run", "text_sha256").join(groups, "text_sha256").drop("text_sha256")
    kept = F.col("head") & (F.col("run") == F.col("first_run"))
    return rows.join(placed, "run").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "row")
