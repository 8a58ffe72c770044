"""Top-k items per customer by a dot product, with bought items excluded.

Scoring every customer against every product in SQL would materialise all
customer-product pairs.  Instead the item vectors are written once, longest
first, and tasks read them a block at a time for a batch of customers, keeping
only the best ``k`` of each.  No score exceeds the product of both lengths, so a
task stops reading once no remaining item can enter any of its lists.  Neither
the driver nor a task ever holds the whole item table.

Equal vectors lie next to each other, and a block scores each distinct one once.
Ranking ties are the normal case (many products share a content vector), so
scores are compared after rounding to ``ROUND_DIGITS`` decimals and ties go to
the smaller product id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.session import new_run_dir, written
from vestis.sources.files import OpenFiles, parquet_parts

ROUND_DIGITS = 9
BLOCK_ROWS = 8192
BLOCK_CELLS = 4_000_000
OUTPUT_SCHEMA = "customer_id string, product_id string, score double, rank int"


class _Block:
    """Some items: their distinct vectors and the product ids of each, ascending."""

    def __init__(self, rows: pa.RecordBatch):
        vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        self.ids = np.array(rows.column("product_id").to_pylist(), dtype=object)
        self.longest = rows.column("length")[0].as_py()
        new = np.ones(len(vectors), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(1)
        self.first = np.flatnonzero(new)
        self.count = np.diff(np.append(self.first, len(vectors)))
        self.vectors = vectors[self.first]

    def best(self, scores: np.ndarray, floor: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of at least the ``most`` best products that reach ``floor``."""
        if len(scores) > most:
            floor = max(floor, np.partition(scores, len(scores) - most)[len(scores) - most])
        chosen = np.flatnonzero(scores >= floor)
        taken = np.minimum(self.count[chosen], most)
        place = np.repeat(self.first[chosen] - np.cumsum(taken) + taken, taken) + np.arange(int(taken.sum()))
        return self.ids[place], np.repeat(scores[chosen], taken)


def _blocks(folder: str, block_rows: int) -> Iterator[_Block]:
    files = OpenFiles(folder, pq.ParquetFile)
    for name in parquet_parts(folder):
        for rows in files.get(name).iter_batches(block_rows):
            if rows.num_rows:
                yield _Block(rows)


def query_matrix(part: pd.DataFrame, dims: int) -> np.ndarray:
    queries = np.zeros((len(part), dims))
    for row, (keys, values) in enumerate(zip(part["q_keys"], part["q_vals"])):
        if keys is not None and len(keys):
            queries[row, np.asarray(keys, dtype=int)] = values
    return queries


def _search(folder: str, k: int, dims: int, cosine: bool, block_rows: int):
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            queries = query_matrix(part, dims)
            length = np.linalg.norm(queries, axis=1)
            if cosine:
                queries /= np.where(length > 0, length, 1)[:, None]
                length = (length > 0).astype(float)
            bought = [frozenset() if x is None else frozenset(x) for x in part["exclude"]]
            found: list[list[tuple[float, str]]] = [[] for _ in bought]
            worst = np.full(len(part), -np.inf)
            for block in _blocks(folder, block_rows):
                open_rows = np.flatnonzero(length * block.longest + 10.0 ** -ROUND_DIGITS >= worst)
                if not len(open_rows):
                    break  # later items are no longer than these
                at_once = max(1, BLOCK_CELLS // len(block.vectors))
                for begin in range(0, len(open_rows), at_once):
                    rows = open_rows[begin:begin + at_once]
                    scores = np.round(queries[rows] @ block.vectors.T, ROUND_DIGITS) + 0.0
                    for row, own in zip(rows[scores.max(1) >= worst[rows]], scores[scores.max(1) >= worst[rows]]):
                        ids, values = block.best(own, worst[row], k + len(bought[row]))
                        new = [(-s, p) for p, s in zip(ids.tolist(), values.tolist()) if p not in bought[row]]
                        found[row] = sorted(found[row] + new)[:k]
                        if len(found[row]) == k:
                            worst[row] = -found[row][-1][0]
            sizes = [len(own) for own in found]
            yield pd.DataFrame({
                "customer_id": np.repeat(part["customer_id"].to_numpy(object), sizes),
                "product_id": pd.Series([p for own in found for _, p in own], dtype=object),
                "score": np.array([-s for own in found for s, _ in own], dtype=float),
                "rank": np.array([i for n in sizes for i in range(1, n + 1)], dtype=np.int32)})

    return search


def top_k(queries: DataFrame, items: DataFrame, k: int, cosine: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Best ``k`` items per query row.

    ``queries``: customer_id, q_keys, q_vals, exclude.  The query vector has the
    values ``q_vals`` at the positions ``q_keys`` (array<int>) and 0 elsewhere;
    ``exclude`` lists product ids the customer must not get.
    ``items``: product_id, vector (array<double>), one row per product.
    Returns customer_id, product_id, score (rounded to ``ROUND_DIGITS``
    decimals) and rank (1..k, best first).
    """
    spark = queries.sparkSession
    first = items.select(F.size("vector")).first()
    if first is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = items.select("product_id", F.col("vector").cast("array<double>").alias("vector")).withColumn("length", length)
    if cosine:
        rows = (rows.withColumn("vector", F.when(F.col("length") > 0, F.transform("vector", lambda x: x / F.col("length")))
                                .otherwise(F.col("vector")))
                .withColumn("length", (F.col("length") > 0).cast("double")))
    order = [F.desc("length"), F.asc("vector"), F.asc("product_id")]
    folder = new_run_dir(spark, "items")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(folder)
    return (queries.select("customer_id", "q_keys", "q_vals", "exclude")
            .mapInPandas(_search(folder, k, first[0], cosine, block_rows), OUTPUT_SCHEMA))


def dense_query(df: DataFrame, vector_col: str) -> DataFrame:
    """q_keys/q_vals for a dense array column."""
    return df.withColumn("q_vals", F.col(vector_col).cast("array<double>")).withColumn(
        "q_keys", F.sequence(F.lit(0), F.size(vector_col) - 1))


def unit_query(df: DataFrame) -> DataFrame:
    """A query of the single value 1.0 on dimension 0 (scores = item value)."""
    return df.withColumn("q_keys", F.array(F.lit(0))).withColumn("q_vals", F.array(F.lit(1.0)))


def bought_lists(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_id, exclude: the distinct non-null products of the lines of each of
    ``customers``.  A list holds at most one entry per catalog product.

    Repeated purchases are combined before the customers are chosen: one account may
    hold a large share of all lines, and the choice sends a customer's rows to one task."""
    return (lines.where(F.col("product_id").isNotNull())
            .select("customer_id", "product_id").distinct()
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.collect_list("product_id").alias("exclude")))


def with_exclusions(queries: DataFrame, lines: DataFrame) -> DataFrame:
    """``queries`` with the products of each customer's lines as ``exclude``.

    They are written first: both the lines and the search need them, and no task
    has to hold the sorted rows of the joins behind them next to its own."""
    _, queries = written(queries, "queries")
    return (queries.join(bought_lists(lines, queries), "customer_id", "left")
            .withColumn("exclude", F.coalesce("exclude", F.array().cast("array<string>"))))
