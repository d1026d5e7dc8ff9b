"""Near-duplicate documents by an inverted join over MinHash coordinates.

Each distinct set of five-word shingles gets a signature of ``COORDINATES``
minima. A coordinate and its value form a key, and documents are posted under
their keys. Two sets whose similarity is at least the threshold agree in at
least ``m`` coordinates, a number that follows from the threshold (they miss it
with odds of at most ``MISSED``), so:

* keys held by one document only are skipped, and so is every document left
  with fewer than ``m`` shared keys;
* of ``n`` shared keys, ordered from the rarest, only the first ``n - m + 1``
  need posting: two documents that agree in ``m`` keys meet in these prefixes. Passages that many documents quote make common keys,
  which come last and are rarely posted.

Members of a posting list are first compared with its most central document,
which connects a large group of copies in linear work. Only members that stay
apart from it are then compared with the others of their list, in blocks. All
links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.stored import stored
from quayside.llm.words import hash_words, mix, powers, text_slices

SHINGLE = 5
COORDINATES = 64
#: Highest odds that a pair at the threshold agrees in too few coordinates.
MISSED = 5e-6
BLOCK_SHINGLES = 200_000
#: Members of a block at most, and cells of a matrix that a comparison holds at once.
BLOCK_MEMBERS = 2_000
MATRIX_CELLS = 1 << 22
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def least_matches(percent: int) -> int:
    """In how many coordinates two sets agree at least that share ``percent`` of their shingles."""
    p, fewer = percent / 100, 0.0
    for m in range(COORDINATES):
        fewer += comb(COORDINATES, m) * p**m * (1 - p) ** (COORDINATES - m)
        if fewer > MISSED:
            return max(m, 1)
    return COORDINATES


def shingle_sets(texts: list[bytes | None], width: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, first = hash_words(texts)
    weights = powers(width + 1, 0xD1342543DE82EF95)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(np.append(hashes[a:b] * weights[: b - a], weights[width] * np.arange(b - a, b - a + 1, dtype=np.uint64)).sum(keepdims=True))
        else:
            yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` hash functions over a set."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        part = shingles[a : a + 4096, None] * _SEEDS[0] + _SEEDS[1]
        np.minimum(low, part.min(axis=0), out=low)
    return mix(low)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            sizes, keys, coordinates = [], [], []
            for s in shingle_sets(texts):
                sizes.append(len(s))
                both = np.stack([mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s * _SEEDS[0, :1]))]) if len(s) else None
                keys.append(None if both is None else both.tobytes())
                coordinates.append(signature(s).view(np.int64) if len(s) else None)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(coordinates, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(texts)]
            yield pa.record_batch([part.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def _postings(nodes: DataFrame, matches: int) -> DataFrame:
    """(key, node, central): each node under the rarest of its shared keys."""
    keyed = nodes.select("node", F.posexplode("signature").alias("place", "value")).select("node", F.xxhash64("place", "value").alias("key"))
    held = keyed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = keyed.join(held, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("keys"), F.sum("holders").alias("central"))
    prefix = F.slice("keys", 1, F.size("keys") - matches + 1)
    return shared.where(F.size("keys") >= matches).select("node", "central", F.explode(prefix).alias("k")).select("k.key", "node", "central")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs(u, v)``, those alike in enough coordinates and in their full sets."""
    sides = [nodes.select(F.col("node").alias(c), F.col("signature").alias(f"{c}_signature")) for c in "uv"]
    agree = F.size(F.filter(F.zip_with("u_signature", "v_signature", lambda a, b: a == b), lambda same: same))
    likely = stored(pairs.join(sides[0], "u").join(sides[1], "v").where(agree >= least_matches(percent)).select("u", "v"), "candidates")
    wanted = likely.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    sets = texts.join(wanted, "node", "left_semi").mapInArrow(_sets, "node long, shingles array<long>")
    sets = stored(sets, "shingles")
    sides = [sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "uv"]
    common = F.size(F.array_intersect("u_set", "v_set"))
    return likely.join(sides[0], "u").join(sides[1], "v").where(100 * common >= percent * (F.size("u_set") + F.size("v_set") - common)).select("u", "v")


def _links_between(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are alike, as a matrix."""
    sizes = np.array([*map(len, left), *map(len, right)])
    values, column, holders = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    owner, column = owner[holders[column] > 1], column[holders[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(1, MATRIX_CELLS // max(1, len(sizes)))
    for a in range(0, int(column.max(initial=-1)) + 1, width):
        of = slice(*np.searchsorted(column, [a, a + width]))
        holds = np.zeros((len(sizes), width), np.float32)
        holds[owner[of], column[of] - a] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    either = sizes[: len(left), None] + sizes[len(left) :] - common
    return 100 * common >= percent * either


def _joined_members(percent: int):
    """Of two blocks of a posting list, few links that connect all that links connect."""

    def joined(table: pa.Table) -> pa.Table:
        nodes, apart = table["node"].to_numpy(), table["apart"].to_numpy()
        sets = np.array([None, *(s.values.to_numpy() for s in table["shingles"])], object)[1:]
        u, v = nodes[apart], nodes[~apart]
        links = _links_between([*sets[apart]], [*sets[~apart]], percent) if len(u) and len(v) else np.zeros((len(u), len(v)), bool)
        far = np.iinfo(np.int64).max
        low, before = u.copy(), None
        while before is None or (low != before).any():
            before = low
            across = np.where(links, low[:, None], far).min(axis=0, initial=far)
            low = np.minimum(low, np.where(links, np.minimum(across, v), far).min(axis=1, initial=far))
        across = np.where(links, low[:, None], far).min(axis=0, initial=far)
        met = across < far
        return pa.table({"u": pa.array(np.concatenate([u, v[met]]), pa.int64()), "v": pa.array(np.concatenate([low, across[met]]), pa.int64())})

    return joined


def _links_in_lists(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) of list members that are apart from their list's centre.

    Lists are cut into blocks of about ``BLOCK_SHINGLES`` and ``BLOCK_MEMBERS``; each block of apart
    members meets each block of the list in one task, which compares full sets
    and returns no more links than members.
    """
    placed = placed.withColumn("apart", F.col("component") != F.col("centre"))
    open_lists = placed.where("apart").select("key").distinct()
    members = placed.join(open_lists, "key", "left_semi").select("key", "node", "apart")
    wanted = members.select("node").distinct()
    sets = stored(texts.join(wanted, "node", "left_semi").mapInArrow(_sets, "node long, shingles array<long>"), "shingles")
    members = members.join(sets.select("node", F.greatest(F.size("shingles"), F.lit(BLOCK_SHINGLES // BLOCK_MEMBERS)).alias("n")), "node")
    cuts = members.groupBy("key").agg(*(F.ceil(F.sum(n) / BLOCK_SHINGLES).alias(c) for n, c in ((F.when(F.col("apart"), F.col("n")).otherwise(0), "rows"), (F.col("n"), "columns"))))
    members = members.join(cuts, "key")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    upto = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    asked = members.where("apart").select("key", "node", "apart", own("rows").alias("i"), F.explode(upto("columns")).alias("j"))
    met = members.select("key", "node", F.lit(False).alias("apart"), F.explode(upto("rows")).alias("i"), own("columns").alias("j"))
    return asked.unionByName(met).join(sets, "node").groupBy("key", "i", "j").applyInArrow(_joined_members(percent), "u long, v long").where("u <> v").distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents of ``docs(doc_id, text, ...)`` that nearly repeat others.

    Documents are linked when the shared shingles are at least ``percent`` of
    the shingles of both. Returns one row per input row: doc_id, n_shingles
    (0 for a null or blank text, which is linked with nothing), component_id
    (the smallest doc_id reachable over links) and kept (whether it is its
    component's). Rows that repeat a doc_id are each grouped by their own text. A
    row without doc_id takes the component of the documents with its text; if
    there are none, its component is null and it is kept. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, signature array<long>"), "signatures")
    # Equal sets become one node, named by its smallest document.
    sets = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    nodes = stored(sets.select("set_key", F.col("first.doc_id").alias("node"), "first.signature"), "nodes")
    texts = docs.withColumnRenamed("doc_id", "node")
    postings = stored(_postings(nodes, least_matches(percent)), "postings")

    central = postings.groupBy("key").agg(F.max(F.struct("central", F.negative("node").alias("node"))).alias("top")).select("key", F.negative("top.node").alias("v"))
    spokes = postings.join(central, "key").where("node <> v").select(F.col("node").alias("u"), "v").distinct()
    links = stored(_confirmed(spokes, nodes, texts, percent), "links")
    linked = connected_components(links)

    # Members that are not connected with their list's centre meet all others there.
    grouped = postings.join(linked, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    centre = central.join(linked, central.v == linked.node, "left").select("key", F.coalesce("component", "v").alias("centre"))
    placed = stored(grouped.join(centre, "key"), "placed")
    more = _links_in_lists(placed, texts, percent)
    components = connected_components(links.unionByName(more))

    named = nodes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
    )
