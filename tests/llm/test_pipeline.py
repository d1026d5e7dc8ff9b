import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

PACKING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def repacked(spark):
    """Documents in files of unequal size, and a call after which their rows are read in other partitions."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/docs"
    rows = [(i, f"text {i % 400} " + " ".join(f"w{i % 400}x{k}" for k in range(i % 37)), "en", f"s{i % 3}") for i in range(1200)]
    for a, b in ((0, 500), (500, 530), (530, 900), (900, 910), (910, 1200)):
        spark.createDataFrame(rows[a:b], "doc_id long, text string, lang string, source string").coalesce(1).write.mode("append").parquet(path)
    before = spark.conf.get(PACKING)
    spark.conf.set(PACKING, "1k")
    yield spark.read.parquet(path), lambda: spark.conf.set(PACKING, "1g")
    spark.conf.set(PACKING, before)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_stages_keep_one_of_each_text_when_files_are_packed_anew(spark, repacked, stage):
    docs, repack = repacked
    texts = {r.text for r in docs.collect()}
    kept = stage(spark, docs, "")
    repack()
    got = [r.text for r in kept.collect()]
    assert len(got) == len({*got}) and {*got} == texts


def test_near_copies_that_share_four_fifths_are_dropped(spark):
    base = [f"w{k}" for k in range(204)]  # 200 shingles
    texts = [base, base[:-20] + [f"a{k}" for k in range(20)], base[:-30] + [f"b{k}" for k in range(30)]]  # the first two share 180 of 220, the third shares 170 of 230
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_two_unsaved_stages_after_files_are_packed_anew(spark, repacked):
    docs, repack = repacked
    texts = {r.text for r in docs.collect()}
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, docs, ""), "")
    repack()
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


@pytest.fixture(scope="module")
def folder(spark, odd_docs):
    """Odd rows with the columns that the stages use inside, beside ordinary documents and their labels."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    clashing = {c: F.lit(None).cast("long") for c in ("corpus_row", "toxicity_score", "copy_numbers", "copies", "kept")}
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "source")
    odd = odd_docs.select(F.col("doc_id") + 10_000_000, "text", "source").toDF("doc_id", "text", "source")
    known.unionByName(odd).withColumns(clashing).write.parquet(f"{path}/documents.parquet")
    return path


def test_the_whole_pipeline(spark, folder):
    digests = corpus_pipeline.run(spark, folder)
    texts = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = digests.collect()
    assert rows and {r.decoded_sha256 for r in rows} <= texts
