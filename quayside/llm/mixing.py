"""Mix sources to target weights by systematic sampling.

Every document of a source is wanted the same number of times, a fraction. The
documents stand in a row, ordered by length; the running total of wanted copies
plus one offset is formed, and a document is taken once for each whole number
that the total passes at it. Neighbours are alike in length, so a source's
taken words differ from its target by about half of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.stored import stored
from quayside.llm.words import WORD

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Target of each source of ``sizes(source, source_size)``.

    The sources take the weights in turn, ordered by code point with null last,
    and split ``share`` times all sizes by weight. No target exceeds ``most``
    times its source; what is over goes to the others by weight. Ordered by how
    soon they fill, the sources up to some point are full and the rest share
    one level.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    is_full = F.col("full") <= F.col("level") * F.col("weight")
    return (
        sizes.withColumns({"weight": turn, "full": F.col("source_size") * most, "all": F.sum("source_size").over(everything)})
        .withColumn("level", (F.col("all") * share - before) / left)
        .withColumn("shared", F.max(F.when(~is_full, F.col("level"))).over(everything))
        .select("source", "source_size", F.when(is_full, F.col("full")).otherwise(F.col("shared") * F.col("weight")).cast("double").alias("target"))
    )


def _passed(total: Column, step: Column, offset: Column) -> Column:
    return F.floor((total + 1) * step + offset) - F.floor(total * step + offset)


def mix_sources(docs: DataFrame, row: str = "doc_id", weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST, seed: int = 1) -> DataFrame:
    """How often each document of ``docs(doc_id, text, source, ...)`` enters the mix.

    Returns one row per input row: doc_id, size (words of the text, 0 for null),
    source_size, target, copies (0 to ``most``), taken (size times copies) and
    row, the value of the column of that name. A null source is a source of its
    own. The same rows and seed give the same mix. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = [F.asc_nulls_last("source"), F.asc("size"), F.asc("doc_id"), F.asc("row")]
    ordered = docs.select("doc_id", F.col(row).alias("row"), "source", size.alias("size")).repartitionByRange(*order).sortWithinPartitions(*order)
    # The high bits of the increasing id name the partition, the low 33 the place in it.
    placed = ordered.withColumn("id", F.monotonically_increasing_id()).withColumns({"part": F.shiftright("id", 33), "place": F.col("id").bitwiseAND(F.lit((1 << 33) - 1))})
    placed = stored(placed.drop("id"), "mix-order")

    parts = placed.groupBy("source", "part").agg(F.min("place").alias("start"), F.count("*").alias("n"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("skip", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 1/1024 adds to large totals without rounding.
    offset = F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1024)) / 1024
    plan = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    plan = plan.select("p.source", "part", "skip", "source_size", "target", step.alias("step"), offset.alias("offset"))

    joined = placed.alias("d").join(plan.alias("q"), (F.col("d.part") == F.col("q.part")) & F.col("d.source").eqNullSafe(F.col("q.source")))
    copies = _passed(F.col("place") + F.col("skip"), F.col("step"), F.col("offset")).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "row")
