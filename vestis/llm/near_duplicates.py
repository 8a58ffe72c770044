"""Near-duplicate texts: a join on the Jaccard similarity of word shingles.

Texts with the same words form one node.  Nodes whose MinHash values agree in a
whole band meet in a bucket, where each is paired with one hub only, so a bucket
of any size costs as many pairs as it has nodes.  Clusters of such pairs hold
every pair that may be similar enough.

Within a cluster, MinHash values are compared a few at a time.  A pair is dropped
once the posterior probability that it reaches the threshold falls below a
tolerance, and the pairs that remain are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions.ranking import materialise
from vestis.llm import text as tx

BANDS, ROWS = 20, 4
VALUES = 128
STEP = 16
TOLERANCE = 1e-6
BLOCK = 1_000

_rng = np.random.default_rng(11)
_FACTOR = (_rng.integers(1, 2**31, VALUES) * 2 + 1).astype(np.uint32)
_SHIFT = _rng.integers(0, 2**32, VALUES).astype(np.uint32)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes in text order, their number per text, and a hash of each text's words.

    A text with fewer than ``width`` words has one shingle, all of them."""
    words = tx.find_words(data, offsets)
    hashes, n_words = tx.word_hashes(words), words.counts
    windows, n = tx.window_hashes(hashes, words.first, width)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * tx.powers(tx.WORD_BASE, len(hashes)))])
    whole = (sums[words.first[1:]] - sums[words.first[:-1]]) * tx.powers(tx.WORD_INVERSE, len(sums))[words.first[:-1]]
    whole = tx.mix(whole + n_words.astype(np.uint64))
    short = (n == 0) & (n_words > 0)
    return np.insert(windows, np.cumsum(n)[short], whole[short]), n + short, whole


def signatures(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Upper halves of ``VALUES`` MinHash values for each text (zeros without a shingle), and its buckets.

    Halves are enough to compare two texts.  Buckets come from whole values: the upper
    halves of long texts are nearly all small, so unrelated ones would meet."""
    out = np.zeros((len(n), VALUES), np.uint16)
    buckets = np.tile(np.arange(BANDS, dtype=np.uint64) << np.uint64(32), (len(n), 1))
    some = np.flatnonzero(n)
    if len(some):
        begin, low = (np.cumsum(n) - n)[some], hashes.astype(np.uint32)
        for i in range(VALUES):
            least = np.minimum.reduceat(low * _FACTOR[i] + _SHIFT[i], begin)
            out[some, i] = least >> np.uint32(16)
            if i < BANDS * ROWS:
                buckets[some, i // ROWS] = tx.mix(buckets[some, i // ROWS] + least)
    return out, buckets.view(np.int64)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each step of values, the matches below which a pair is dropped: with a
    uniform prior, the chance that its similarity is at least ``threshold`` is too small."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(STEP, VALUES + 1, STEP):
        for matches in range(n + 1):
            density = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                break
        least.append(matches)
    return least


def surviving(one: np.ndarray, other: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs (rows ``left`` of ``one``, ``right`` of ``other``) are never dropped."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int32)
    for step, enough in enumerate(least):
        part = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (one[left[alive], part] == other[right[alive], part]).sum(1)
        keep = matches >= enough
        alive, matches = alive[keep], matches[keep]
    return alive


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column), np.uint16).reshape(-1, VALUES)


def _sketch(width: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in tx.blocks(batch.column(1)):
                hashes, n, node = shingles(data, offsets, width)
                (own, buckets), has = signatures(hashes, n), n > 0
                rows = batch.slice(at, to - at).filter(pa.array(has))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(node[has].astype(np.int64)), pa.array([x.tobytes() for x in own[has]], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(has.sum() + 1, dtype=np.int32) * BANDS, buckets[has].ravel())],
                    names=["text_key", "node", "signature", "buckets"])
    return sketch


def _shingle_sets(width: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in tx.blocks(batch.column(0)):
                hashes, n, node = shingles(data, offsets, width)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.astype(np.int64)),
                     pa.array([np.unique(hashes[e - k:e]).tobytes() for e, k in zip(ends, n)], pa.binary())],
                    names=["node", "shingles"])
    return sets


def _alike_pairs(threshold: float):
    least = least_matches(threshold)

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.arange(len(batch))
            if len(every):
                keep = surviving(_matrix(batch.column(2)), _matrix(batch.column(3)), every, every, least)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep)), batch.column(1).take(pa.array(keep))],
                                                 names=["a", "b"])
    return alike


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of edges (a, b).

    Every round joins each node to its smallest neighbour.  Nodes should be
    numbered at random, as hashes are; then few rounds suffice."""
    edges = materialise(edges.where("a <> b").distinct())
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        near = (edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
                .select(F.col("a").alias("from"), F.least("a", "b").alias("to")))
        near = materialise(near)
        roots = materialise(roots.join(near, F.col("root") == F.col("from"), "left")
                            .select("node", F.coalesce("to", "root").alias("root")))
        moved = edges.join(near, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        edges = materialise(moved.join(near, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
                            .where("a <> b").distinct())
    return roots


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column, both = owner[order], column[order], np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        flags = np.zeros((len(sets), 4096), np.float32)
        flags[owner[part], column[part] - first] = 1
        both += flags @ flags.T
    return both


def _verify(threshold: float):
    least = least_matches(threshold)

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the nodes of one block, or between the two halves of a pair of blocks."""
        rows = rows.sort_values("node", ignore_index=True)
        half, copies = rows["half"].to_numpy(), rows["copies"].to_numpy()
        left, right = np.triu_indices(len(rows), 1)
        if rows["first"].iloc[0] != rows["second"].iloc[0]:
            across = half[left] != half[right]
            left, right = left[across], right[across]
        values = _matrix(rows["signature"])
        alive = surviving(values, values, left, right, least)
        left, right = left[alive], right[alive]
        if len(left):
            used = np.unique(np.concatenate([left, right]))
            sets = [np.frombuffer(rows["shingles"][i], np.uint64) for i in used]
            place, size = np.full(len(rows), -1), np.array([len(s) for s in sets])
            place[used] = np.arange(len(used))
            a, b = place[left], place[right]
            both = shared_shingles(sets)[a, b]
            linked = both >= threshold * (size[a] + size[b] - both) - 1e-6
            left, right = left[linked], right[linked]
        links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
        root = np.arange(len(rows))
        while len(left):
            before = root.copy()
            np.minimum.at(root, left, root[right])
            np.minimum.at(root, right, root[left])
            root = root[root]
            if (root == before).all():
                break
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[root], "links": links.astype(np.int64)})

    return verify


def in_block_pairs(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal each group into blocks and repeat its rows so that any two rows meet once.

    A group of up to ``block`` rows is one block; larger ones are compared block
    by block, so no task holds a whole group."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(sizes, group).select("*", own.alias("half"), met.alias("met"))
            .withColumns({"first": F.least("half", "met"), "second": F.greatest("half", "met")}).drop("met", "blocks"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Adds to each row ``class_key`` (equal within a group), ``class_id`` (the
    group's smallest id, null if it has none) and ``n_links`` (other rows at
    least that similar to it, copies included).  These replace columns of the
    same names.  Groups are connected: two members may be less similar than the
    threshold if others link them.  A text without words (null or empty) is
    similar to none; such rows share a class only if they share their id."""
    text, row_id = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    keyed = docs.select(row_id.alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sketches = materialise(keyed.select("text_key", "text").mapInArrow(
        _sketch(width), "text_key long, node long, signature binary, buckets array<long>"))
    nodes = materialise(sketches.groupBy("node").agg(
        F.count("*").alias("copies"), F.max("signature").alias("signature"), F.max("buckets").alias("buckets"),
        F.min("text_key").alias("text_key")))

    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = (buckets.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", "bucket").alias("draw"), "node")).alias("hub"),
                                          F.count("*").alias("n"))
            .where("n > 1").select("bucket", F.col("hub.node").alias("hub")))
    pairs = buckets.join(hubs, "bucket").where("node <> hub").select("node", "hub").distinct()
    signed = nodes.select("node", "signature")
    candidates = (pairs.join(signed, "node")
                  .join(signed.select(F.col("node").alias("hub"), F.col("signature").alias("other")), "hub")
                  .select("node", "hub", "signature", "other")
                  # A hub links what is less alike to it than two members may be to each other.
                  .mapInArrow(_alike_pairs(1 - 2.5 * (1 - threshold)), "a long, b long"))
    clusters = materialise(connected(candidates).join(nodes.drop("buckets"), "node"))

    texts = (keyed.join(clusters.select("text_key"), "text_key", "left_semi").groupBy("text_key")
             .agg(F.first("text").alias("text")))
    members = clusters.drop("text_key").join(
        texts.select("text").mapInArrow(_shingle_sets(width), "node long, shingles binary"), "node")
    verified = materialise(in_block_pairs(members, "root", BLOCK).groupBy("root", "first", "second")
                           .applyInPandas(_verify(threshold), "a long, b long, links long"))
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected(verified.select("a", "b"))
    classes = (nodes.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
               .select("node", F.coalesce("root", "node").alias("class_key"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    by_text = sketches.select("text_key", "node").distinct().join(classes, "node").drop("node")
    least = (keyed.groupBy("text_key").agg(F.min("id").alias("id")).join(by_text, "text_key").groupBy("class_key")
             .agg(F.min("id").alias("class_id")))
    known = by_text.join(least, "class_key").withColumnRenamed("text_key", "_vestis_text")
    kept = docs.drop("class_key", "class_id", "n_links")
    return (kept.withColumn("_vestis_text", F.xxhash64(text)).join(known, "_vestis_text", "left")
            .select(*[F.col(f"`{c}`") for c in kept.columns],
                    F.coalesce("class_key", F.xxhash64(row_id)).alias("class_key"),
                    F.when(F.col("class_key").isNull(), row_id).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))
