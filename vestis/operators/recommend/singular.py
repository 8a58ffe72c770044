"""Truncated singular value decomposition of a customer x product matrix.

The right singular vectors V of A are the leading eigenvectors of A^T A.  A block
of random vectors is multiplied by A^T A again and again, and every new block is
made orthogonal to the earlier ones.  The eigenvectors of A^T A within the space of
all blocks soon agree with V, and their remaining error is known at each step.

Each task multiplies by its own customers' rows of A and reads only the products
they bought.  Tables by product stay distributed; the Spark driver sees matrices
sized by the number of vectors alone, so catalogs of any size take the same path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.session import written
from vestis.sources.files import OpenFiles, parquet_parts

ENTRIES_PER_TASK = 400_000
BLOCK_ROWS = 8192
_BASIS = "product_id string, basis array<double>, last array<double>"


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _read_last(folder: str, products: pa.Array, width: int) -> np.ndarray:
    """The newest block's rows of ``products``, in their order."""
    out, files = np.zeros((len(products), width)), OpenFiles(folder, pq.ParquetFile)
    for name in parquet_parts(folder):
        for rows in files.get(name).iter_batches(BLOCK_ROWS, columns=["product_id", "last"]):
            place = pc.index_in(rows.column("product_id"), value_set=products)
            known = place.is_valid().to_numpy(zero_copy_only=False)
            if known.any():
                out[place.drop_null().to_numpy()] = _rows(rows.column("last"))[known]
    return out


def _multiply(folder: str, width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task's customers add to A^T A times the newest block."""
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [b for b in batches if b.num_rows]
        if entries:
            table = pa.Table.from_batches(entries)
            customer, product = (table.column(c).combine_chunks().dictionary_encode() for c in ("customer_id", "product_id"))
            weight, row, col = table.column("weight").to_numpy(), customer.indices.to_numpy(), product.indices.to_numpy()
            added = []
            for vector in _read_last(folder, product.dictionary, width).T:
                by_customer = np.bincount(row, weight * vector[col])
                added.append(pa.array(np.bincount(col, weight * by_customer[row])))
            yield pa.RecordBatch.from_arrays([product.dictionary, *added], names=["product_id", *(f"y{i}" for i in range(width))])

    return multiply


def _dots(state: DataFrame, fix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """B^T Z and Z^T Z of Z = Y - B ``fix``, for the columns ``basis`` (B) and ``y`` (Y)."""
    known, width = fix.shape

    def dots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((known + width, width))
        for batch in batches:
            if batch.num_rows:
                basis = _rows(batch.column("basis"))
                rest = _rows(batch.column("y")) - basis @ fix
                total += np.concatenate([basis, rest], 1).T @ rest
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                         names=["place", "value"])

    sums = state.mapInArrow(dots, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((known + width) * width)
    out[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return np.split(out.reshape(-1, width), [known])


def _extend(fix: np.ndarray, turn: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the block (Y - B ``fix``) ``turn`` to the basis."""
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                basis = _rows(batch.column("basis"))
                last = (_rows(batch.column("y")) - basis @ fix) @ turn
                yield pa.RecordBatch.from_arrays(
                    [batch.column("product_id"), _lists(np.concatenate([basis, last], 1)), _lists(last)],
                    names=["product_id", "basis", "last"])

    return extend


def _combine(vectors: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("product_id"), _lists(_rows(batch.column("basis")) @ vectors)],
                                                 names=["product_id", "vector"])

    return combine


def right_singular_vectors(weights: DataFrame, k: int, tolerance: float = 1e-9) -> DataFrame:
    """product_id, vector: each product's row of V for the ``k`` largest singular values.

    ``weights``: customer_id, product_id and weight, one row per entry of A that is
    not 0.  ``k`` must be below the number of products.  The result is reached when
    no eigenvector's residual exceeds ``tolerance`` times the ``k``-th eigenvalue."""
    spark = weights.sparkSession
    entries = weights.select("customer_id", "product_id", F.col("weight").cast("double").alias("weight"))
    parts = max(spark.sparkContext.defaultParallelism, -(-entries.count() // ENTRIES_PER_TASK))
    _, entries = written(entries.repartition(parts, "customer_id"), "entries")
    start = F.transform(F.sequence(F.lit(1), F.lit(2 * k)), lambda i: F.xxhash64("product_id", i) / F.lit(2.0 ** 63))
    _, state = written(entries.select("product_id").distinct()
                       .select("product_id", F.array().cast("array<double>").alias("basis"), start.alias("y")), "blocks")
    inner, width = np.zeros((0, 0)), 2 * k  # A^T A within the basis; vectors in the newest block
    while True:
        fix, rest = _dots(state, np.zeros((len(inner), width)))
        if len(inner):
            more, rest = _dots(state, fix)  # a second pass removes what rounding left
            fix, rest = fix + more, rest - more.T @ more
        sizes, axes = np.linalg.eigh(rest)
        if len(inner):
            inner[:, -width:], inner[-width:] = fix, fix.T
            values, vectors = np.linalg.eigh(inner)
            vectors, least = vectors[:, :-k - 1:-1], values[-k]
            outside = np.einsum("ij,ik,kj->j", vectors[-width:], rest, vectors[-width:]).max()
            if outside <= (tolerance * least) ** 2 or sizes[-1] <= (1e-12 * values[-1]) ** 2:
                return state.mapInArrow(_combine(vectors), "product_id string, vector array<double>")
        keep = sizes > 1e-13 * sizes[-1]
        width = int(keep.sum())
        inner = np.pad(inner, (0, width))
        folder, basis = written(state.mapInArrow(_extend(fix, axes[:, keep] / np.sqrt(sizes[keep])), _BASIS), "basis")
        names = [f"y{i}" for i in range(width)]
        product = (entries.mapInArrow(_multiply(folder, width), ", ".join(["product_id string", *(f"{y} double" for y in names)]))
                   .groupBy("product_id").agg(*[F.sum(y).alias(y) for y in names])
                   .select("product_id", F.array(*names).alias("y")))
        _, state = written(basis.select("product_id", "basis").join(product, "product_id"), "blocks")
