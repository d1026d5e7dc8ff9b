"""Find known licence texts by the digest of their canonical form."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for one another, after lower-casing.
SPELLINGS = {"licence": "license", "organisation": "organization", "authorise": "authorize", "favour": "favor", "sub-license": "sublicense", "https": "http", "copyright owner": "copyright holder", "&": " and "}
# Instructions for users of a licence follow this line; copies often leave them out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Signs of the same line only: runs of line ends would be searched over and over.
COPYRIGHT_LINE = r"(?m)^[^\w\v]*(?:all rights reserved[^\w\v]*$|(?:copyright\b|©|\(c\))[^\w\v]*(?:\(c\)|©|\d{4}|<|\[).*$)"


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text without case, punctuation, copyright lines and spelling variants."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    plain = reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS.items(), plain)
    return F.sha2(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices that ship with the library.

    In ``licenses.txt`` an entry is a line ``=== identifier`` and the text below it.
    A text with instructions after its terms is also given without them.
    """
    entries = files("quayside.llm").joinpath("licenses.txt").read_text("utf-8").split("=== ")[1:]
    known = [tuple(e.split("\n", 1)) for e in entries]
    known += [(name, text.split(END_OF_TERMS)[0] + END_OF_TERMS) for name, text in known if END_OF_TERMS in text]
    return spark.createDataFrame(known, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences among the rows of ``docs(doc_id, text, ...)``.

    ``known(license, text)`` is the catalogue; its digests are joined by hash to
    those of whole texts and of single lines. Returns one row per input row:
    doc_id, license (that the whole text is, else null), notices (sorted
    licences that lines of the text name in a known notice; empty if none) and
    text_digest. A null text is an empty one, which is no licence. Rows that
    repeat a doc_id share their notices. Other columns are ignored.
    """
    digests = known.where(F.trim("text") != "").select(canonical_digest(F.col("text")).alias("text_digest"), "license").groupBy("text_digest").agg(F.min("license").alias("license"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = docs.select("doc_id", F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(F.trim("line") != "")
    found = lines.select("doc_id", canonical_digest(F.col("line")).alias("text_digest")).join(digests, "text_digest")
    notices = found.groupBy(F.col("doc_id").alias("noticed")).agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = docs.select("doc_id", canonical_digest(F.col("text")).alias("text_digest")).join(digests, "text_digest", "left")
    return whole.join(notices, F.col("doc_id").eqNullSafe(F.col("noticed")), "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), "text_digest"
    )
