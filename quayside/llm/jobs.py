"""The operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, exact, katz, licenses, minhash, mixing, packing, pages, phrases, quality, topk, toxicity
from quayside.llm.labelled import held_out, training_sample
from quayside.llm.labelled_pages import labelled_pages
from quayside.llm.stored import unused_name


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents are, or name in a line."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents")).drop("row")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from a third less of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(training_sample(docs, _table(spark, data_dir, "labels"), "quality", 3, 1))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


TOXIC = 0.3


def _toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = _table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(training_sample(docs, labels, "toxic", 4, 2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from a quarter less of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _toxicity_model(docs, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def accepted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that the toxicity model does not reject."""
    model = _toxicity_model(docs.select("doc_id", "text"), data_dir)
    score = unused_name(docs, "toxicity_score")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < TOXIC).drop(score)


def rank_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), rank_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_texts(_table(spark, data_dir, "pages"), pages.train_blocks(labelled_pages()))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them."""
    scored = katz.score_texts(_table(spark, data_dir, "documents"), ~held_out(F.col("doc_id"), 5, 1))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), rank_file)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
