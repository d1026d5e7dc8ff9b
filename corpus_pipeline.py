"""Clean, deduplicate, mix and tokenise a corpus, one stored table per stage.

Every stage takes (spark, docs, sf_dir), works on all documents that the stage
before kept, and returns documents again; the last returns token digests. Each
result is written as Parquet and read back, so a lost executor costs no earlier
stage. Documents carry the stored number of their row from the exact copies up to
the mix, since ids may be missing or repeated. Every stage takes empty tables
and further columns of any name, which it returns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, exact, jobs, minhash, mixing
from quayside.llm.stored import stored, unused_name

ROW = "corpus_row"
#: Marks the column that holds stored row numbers; Parquet keeps the mark.
NUMBERED = {"corpus_row": True}
#: Documents that share this part of their shingles are near copies.
NEAR_PERCENT = 80


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a stored number each, and the name of its column.

    A number made while reading would depend on how Spark packs the files into
    partitions, which changes with the executors at hand. Numbers that an earlier
    stage stored are used again; a column that only has their name is left alone.
    """
    for field in docs.schema:
        if field.metadata == NUMBERED:
            return docs, field.name
    row = unused_name(docs, ROW)
    return stored(docs.withColumn(row, F.monotonically_increasing_id().alias(row, metadata=NUMBERED)), "numbered"), row


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels of ``sf_dir``, accepts.

    Null and empty texts are scored as texts without words; repeated rows alike.
    """
    return jobs.accepted_documents(spark, docs, sf_dir)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest doc_id.

    Null, empty and blank texts are texts, too: one null or empty and one blank text stay.
    """
    rows, row = _numbered(docs)
    kept = exact.exact_duplicates(rows, row).where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*rows.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Texts without words are in no group and stay."""
    rows, row = _numbered(docs)
    found = minhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), NEAR_PERCENT)
    kept = found.where("kept").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*rows.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. A null source is a source of its own."""
    rows, row = _numbered(docs)
    times = unused_name(rows, "copy_numbers")
    copies = mixing.mix_sources(rows, row).where("copies > 0").select(F.col("row").alias(row), F.sequence(F.lit(1), F.col("copies")).alias(times))
    columns = [c for c in rows.columns if c != row]
    return rows.join(copies, row).select(*columns, F.explode(times).alias(times)).drop(times)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the decoded text. A null text has no tokens."""
    return bpe.token_digests(docs, jobs.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
