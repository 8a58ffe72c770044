"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards; each shard builds one tree over its distinct vectors
and writes it to the shared folder.  A task takes a block of queries through the
trees one after the other, so vectors are shuffled once however many queries there
are, and the best answers so far shorten the search of the next tree.

A search skips a half of a node when the triangle inequality, relaxed by ``factor``,
rules it out.  Factor one skips only what cannot hold a nearer vector; smaller
factors skip more and may miss some.

Inner products become distances by one more coordinate that gives all vectors
of a shard the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.best import NO_ID, Best
from vestis.session import new_run_dir
from vestis.sources.files import OpenFiles, parquet_parts

_LEAF = 256


def build_tree(points: np.ndarray, leaf: int = _LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points and nodes (begin, end, vantage point, radius, near child, far child).

    A node's points are ``order[begin:end]``; leaves have child -1."""
    order, nodes, rng = np.arange(len(points)), [], np.random.default_rng(7)

    def grow(begin: int, end: int) -> int:
        at = len(nodes)
        nodes.append([begin, end, -1, 0.0, -1, -1])
        if end - begin > leaf:
            own = order[begin:end]
            vantage = int(own[rng.integers(len(own))])
            far = np.linalg.norm(points[own] - points[vantage], axis=1)
            half = len(own) // 2
            split = np.argpartition(far, half)
            order[begin:end] = own[split]
            nodes[at][2:4] = vantage, float(far[split[half]])
            nodes[at][4] = grow(begin, begin + half)
            nodes[at][5] = grow(begin + half, end)
        return at

    grow(0, len(points))
    return order, np.array(nodes, np.float64)


def search_tree(vectors: np.ndarray, order: np.ndarray, nodes: np.ndarray, queries: np.ndarray, k: int,
                factor: float, floor: float | np.ndarray = -np.inf) -> Best:
    """Best ``k`` vectors of every query, equal ones by position; ``factor`` 1 is exact, less is faster.

    Vectors that score below the query's ``floor`` are not looked for."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    top = squares.max()
    lift, own = np.sqrt(np.maximum(top - squares, 0)), np.einsum("ij,ij->i", queries, queries)
    best = Best(len(queries), k)
    best.score[:] = np.reshape(floor, (-1, 1))
    # Rounding must not hide a vector that equals the worst answer so far.
    slack = 1e-6 * (1 + np.sqrt(top))

    def distance(at: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(own[rows] + top - 2 * queries[rows] @ vectors[int(nodes[at, 2])], 0))

    def settle(at: int, rows: np.ndarray) -> None:
        """Take a first bound for each query from the leaf it would lie in itself."""
        begin, end, _, radius, near, far = nodes[at]
        if len(rows) and near >= 0:
            inside = distance(at, rows) < radius
            settle(int(near), rows[inside])
            settle(int(far), rows[~inside])
        elif len(rows) and end - begin >= k:
            scores = queries[rows] @ vectors[order[int(begin):int(end)]].T
            worst = np.partition(scores, -k, axis=1)[:, -k]
            best.score[rows] = np.maximum(best.score[rows], (worst - 1e-9 * (1 + np.abs(worst)))[:, None])

    def visit(at: int, rows: np.ndarray) -> None:
        if not len(rows):
            return
        begin, end, _, radius, near, far = nodes[at]
        if near < 0:
            points = order[int(begin):int(end)]
            scores = queries[rows] @ vectors[points].T
            own_row, point = np.nonzero(scores >= best.score[rows, -1:])
            score, point, found = scores[own_row, point], points[point], rows[own_row]
            better = best.beaten_by(found, score, point)
            best.add(found[better], score[better], point[better])
            return
        beyond = distance(at, rows) - radius
        for child, outside in (near, beyond), (far, -beyond):
            reach = np.sqrt(np.maximum(own[rows] + top - 2 * best.score[rows, -1], 0)) * factor + slack
            visit(int(child), rows[outside <= reach])

    settle(0, np.arange(len(queries)))
    visit(0, np.arange(len(queries)))
    return best


def lifted(vectors: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's tree.  Copies of a vector are one point; their ids follow in order."""
    rows = rows.sort_values("id")
    every = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    _, first, copy = np.unique(every.view(f"V{every.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
    by_id = np.argsort(first)  # points in the order of their smallest ids, which settles ties
    first, copy = first[by_id], np.argsort(by_id)[copy]
    vectors = every[first]
    order, nodes = build_tree(lifted(vectors.astype(np.float64)))
    by_point = np.argsort(copy, kind="stable")
    return pd.DataFrame([{
        "shard": int(rows["shard"].iloc[0]), "vectors": vectors.tobytes(), "tree_order": order.tobytes(),
        "nodes": nodes.tobytes(), "ids": rows["id"].to_numpy(np.int64)[by_point].tobytes(),
        "copies": np.bincount(copy).astype(np.int64).tobytes()}])


def _answers(tree: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float, floor: np.ndarray) -> pd.DataFrame:
    """What one shard has for each query from its ``floor`` up: ``k`` ids at least, if there are as many."""
    ids, copies = np.frombuffer(tree["ids"], np.int64), np.frombuffer(tree["copies"], np.int64)
    vectors = np.frombuffer(tree["vectors"], np.float32).reshape(len(copies), -1).astype(np.float64)
    # One more than k, since a query's own vector is no answer.
    best = search_tree(vectors, np.frombuffer(tree["tree_order"], np.int64),
                       np.frombuffer(tree["nodes"], np.float64).reshape(-1, 6), queries, k + 1, factor, floor)
    query, place = np.nonzero(best.id != NO_ID)
    point = best.id[query, place]
    taken = np.minimum(copies[point], k + 1)
    begin = np.cumsum(copies) - copies
    answer = np.repeat(begin[point] - np.cumsum(taken) + taken, taken) + np.arange(int(taken.sum()))
    query, point = np.repeat(query, taken), np.repeat(point, taken)
    found = pd.DataFrame({"query": query, "vec_id": ids[answer], "score": (queries[query] * vectors[point]).sum(1)})
    return found[query_ids[query] != found["vec_id"]]


def _look_up(folder: str, k: int, factor: float):
    def look_up(blocks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = OpenFiles(folder, pq.ParquetFile)
        for block in blocks:
            if block.empty:
                continue
            query_ids, queries = block["id"].to_numpy(np.int64), np.stack(block["vector"].to_numpy()).astype(np.float64)
            floor = np.full(len(block), -np.inf)
            best = pd.DataFrame({"query": np.zeros(0, int), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
            for name in parquet_parts(folder):
                for shard in files.get(name).iter_batches(1):
                    new = _answers(shard.to_pylist()[0], query_ids, queries, k, factor, floor)
                    best = pd.concat([best, new]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
                    place = best.groupby("query").cumcount()
                    best, last = best[place < k], best[place == k - 1]
                    # Sums in another order may differ in their last digits.
                    floor[last["query"]] = last["score"] - 1e-9 * (1 + last["score"].abs())
            yield pd.DataFrame({"query_id": query_ids[best["query"]], "rank": best.groupby("query").cumcount() + 1,
                                "vec_id": best["vec_id"], "score": best["score"]})

    return look_up


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, factor: float = 1.0, shard_rows: int = 16_384, block_rows: int = 4_096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but its own id.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller id.  Vectors that are null, zero, of unusual length or hold null or
    non-finite components take no part, nor do null ids.  Rows that repeat an id
    count once, with the smallest of their vectors."""

    def usable(df: DataFrame, size: int | None) -> DataFrame:
        v = F.col("vector")
        ok = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<float>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & ok)
        return rows if size is None else rows.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector"))

    facts = usable(vectors, None).agg(F.mode(F.size("vector"), True), F.count("id")).first()
    size, n = facts[0] or 0, facts[1]
    n_shards = max(1, -(-n // shard_rows))
    n_queries, cores = usable(queries, None).count(), vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, -(-n_queries // block_rows), min(2 * cores, n_queries // 256))
    deal = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("int")
    folder = new_run_dir(vectors.sparkSession, "trees")
    (usable(vectors, size).withColumn("shard", deal(n_shards)).groupBy("shard").applyInPandas(
        _plant, "shard int, vectors binary, tree_order binary, nodes binary, ids binary, copies binary")
     .write.mode("append").parquet(folder))
    return usable(queries, size).repartition(n_blocks, "id").mapInPandas(
        _look_up(folder, k, factor), "query_id long, rank int, vec_id long, score double")
