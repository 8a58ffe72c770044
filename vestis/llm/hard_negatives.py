"""Hard negatives: vectors of another label that score almost as high as a positive.

Candidates are written once, in the order of a Hilbert curve, as Parquet row
groups of a few thousand rows.  A table of zones keeps the least and greatest
value of every dimension in each group.  From those, interval arithmetic bounds
the inner products an anchor can have with the rows of a group, and a task reads
only the groups that may still change the answer of one of its anchors.

Components are scaled and rounded down, so that scores are whole numbers and do
not depend on the order in which they are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vestis.llm.best import NO_ID, Best
from vestis.session import new_run_dir
from vestis.sources.files import OpenFiles, new_file

_ZONE = ("file string, row_group int, least_id long, least_label long, greatest_label long, "
         "least binary, greatest binary")
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of ``bits``-bit cell numbers, as bytes that sort."""
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in range(len(x)):
            upper = (x[axis] >> np.uint32(level) & np.uint32(1)).astype(bool)
            swap = np.where(upper, np.uint32(0), (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    planes = [(x >> np.uint32(level) & np.uint32(1)).T for level in range(bits - 1, -1, -1)]
    return np.packbits(np.hstack(planes).astype(np.uint8), axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _place(scale: float, reach: float, schema: pa.Schema, bits: int = 4, key_bytes: int = 64):
    """Scale vectors and find their places on the curve."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            # Zero lies in the middle of a cell, so that noise about it scatters nothing.
            cells = np.clip((vectors / (reach or 1.0) + 1) * ((1 << bits) - 1) / 2, 0, (1 << bits) - 1)
            keys = hilbert_keys(cells, bits)[:, :key_bytes]
            values = np.floor(vectors * scale)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("label"), pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.array([v.tobytes() for v in values], pa.binary())], schema=schema)

    return place


def _store(folder: str, block_rows: int, schema: pa.Schema):
    """Write row groups of candidates and return their zones."""

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream, writer, n_groups, waiting = "", None, None, 0, None

        def write(rows: pa.Table) -> dict:
            nonlocal name, stream, writer, n_groups
            if writer is None:
                name, stream = new_file(folder, ".parquet")
                writer = pq.ParquetWriter(stream, rows.schema, compression="zstd")
            rows = rows.sort_by("id")
            writer.write_table(rows, row_group_size=block_rows)
            values, labels = _matrix(rows.column("values")), rows.column("label").to_numpy()
            n_groups += 1
            return {"file": name, "row_group": n_groups - 1, "least_id": rows.column("id")[0].as_py(), "least_label": labels.min(),
                    "greatest_label": labels.max(), "least": values.min(0).tobytes(), "greatest": values.max(0).tobytes()}

        for batch in batches:
            more = pa.Table.from_batches([batch]).select(["id", "label", "values"])
            waiting = more if waiting is None else pa.concat_tables([waiting, more])
            while waiting.num_rows >= block_rows:
                yield pa.RecordBatch.from_pylist([write(waiting.slice(0, block_rows))], schema)
                waiting = waiting.slice(block_rows)
        if waiting is not None and waiting.num_rows:
            yield pa.RecordBatch.from_pylist([write(waiting)], schema)
        if writer is not None:
            writer.close()
            stream.close()

    return store


class _Search:
    """One group of anchors against the stored candidates."""

    def __init__(self, folder: str, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.files = OpenFiles(f"{folder}/blocks", pq.ParquetFile)
        system, base = fs.FileSystem.from_uri(f"{folder}/zones")
        self.zones = ds.dataset(base, format="parquet", filesystem=system)
        self.ids, self.labels, self.vectors = ids, labels, vectors

    def zone_tables(self, rows: int = 4096) -> Iterator[pa.Table]:
        """All zones, a bounded number at once."""
        waiting: list[pa.RecordBatch] = []
        for batch in self.zones.to_batches(batch_size=rows):
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
        if waiting:
            yield pa.Table.from_batches(waiting)

    def blocks(self, needed) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors that need a row group with its ids, labels and their scores.

        ``needed`` judges the anchors by the group's zone and score bounds, once
        more just before the group is read."""
        above, under = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        for zones in self.zone_tables():
            least, greatest = _matrix(zones.column("least")), _matrix(zones.column("greatest"))
            upper, lower = greatest @ above.T + least @ under.T, least @ above.T + greatest @ under.T
            facts = zones.drop_columns(["least", "greatest"]).to_pylist()
            for i in np.argsort(-upper.max(1), kind="stable"):
                rows = np.flatnonzero(needed(facts[i], lower[i], upper[i]))
                if len(rows):
                    group = self.files.get(facts[i]["file"]).read_row_group(facts[i]["row_group"])
                    yield (rows, group.column("id").to_numpy(), group.column("label").to_numpy(),
                           self.vectors[rows] @ _matrix(group.column("values")).T)

    def positives(self, k: int) -> Best:
        best, every = Best(len(self.ids), k), np.arange(len(self.ids))

        def needed(zone: dict, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            return (best.beaten_by(every, upper, zone["least_id"])
                    & (self.labels >= zone["least_label"]) & (self.labels <= zone["greatest_label"]))

        for rows, ids, labels, scores in self.blocks(needed):
            own, at = np.nonzero((scores >= best.score[rows, -1:]) & (labels == self.labels[rows, None]) & (ids != self.ids[rows, None]))
            better = best.beaten_by(rows[own], scores[own, at], ids[at])
            best.add(rows[own[better]], scores[own, at][better], ids[at[better]])
        return best

    def negatives(self, low: np.ndarray, high: np.ndarray, k: int) -> Best:
        """Best ``k`` of another label for every anchor (row) and window (column)."""
        n, n_windows = low.shape
        best, every = Best(n * n_windows, k), np.arange(n * n_windows)

        def needed(zone: dict, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            top = np.repeat(upper, n_windows)
            some = best.beaten_by(every, top, zone["least_id"]).reshape(n, -1) & (upper[:, None] >= low) & (lower[:, None] <= high)
            return some.any(1) & ~((self.labels == zone["least_label"]) & (self.labels == zone["greatest_label"]))

        for rows, ids, labels, scores in self.blocks(needed):
            floor = np.maximum(low, best.score[:, -1].reshape(n, -1))[rows]
            ceiling = high[rows]
            own, at = np.nonzero((scores >= floor.min(1, keepdims=True)) & (scores <= ceiling.max(1, keepdims=True))
                                 & (labels != self.labels[rows, None]))
            score = scores[own, at]
            for window in range(n_windows):
                fits = (score >= floor[own, window]) & (score <= ceiling[own, window])
                place = rows[own[fits]] * n_windows + window
                better = best.beaten_by(place, score[fits], ids[at[fits]])
                best.add(place[better], score[fits][better], ids[at[fits]][better])
        return best


def _mine(folder: str, anchor_rows: int, n_positives: int, n_negatives: int, lowest: int, highest: int, schema: pa.Schema):
    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, anchor_rows):
                own = batch.slice(at, anchor_rows)
                anchors = own.column("id").to_numpy()
                search = _Search(folder, anchors, own.column("label").to_numpy(), _matrix(own.column("values")))
                positive = search.positives(n_positives)
                known = positive.id != NO_ID
                score = np.where(known, positive.score, 0).astype(np.int64)
                low = np.where(known, -(-lowest * score // 100), np.inf)
                high = np.where(known, highest * score // 100, -np.inf)
                negative = search.negatives(low, high, n_negatives)
                window, rank = np.nonzero(negative.id != NO_ID)
                anchor, place = np.divmod(window, n_positives)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([
                    anchors[anchor], positive.id[anchor, place], (rank + 1).astype(np.int32), negative.id[window, rank],
                    score[anchor, place], negative.score[window, rank].astype(np.int64)], schema)], schema=schema)

    return mine


def mine_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", n_positives: int = 5, n_negatives: int = 3, lowest: int = 50, highest: int = 95,
                   scale: float = 256, block_rows: int = 4096, anchor_rows: int = 256) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of another label in the positive's window.

    Scores are inner products of components ``floor(scale * x)``.  An anchor's
    positives are its ``n_positives`` best other rows of the same label.  The
    window of a positive runs from ``lowest`` to ``highest`` percent of its
    score.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; higher scores come first and equal ones
    go to the smaller id.  Fewer rows come back where fewer exist, none for a
    positive with a negative score, and none from empty tables.

    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if their length is not the usual one.  Rows that
    repeat an id count once, with the smallest vector and label.  Other columns
    are ignored.  Scores are exact while they stay below 2**53 / 100."""
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                         F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))

    size, reach = usable(vectors).agg(F.mode(F.size("vector"), True), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    placed = StructType.fromDDL("id long, label long, curve binary, values binary")

    def on_curve(df: DataFrame) -> DataFrame:
        once = (usable(df).where(F.size("vector") == (size or 0)).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
                .select("id", "row.label", "row.vector"))
        return once.mapInArrow(_place(scale, reach or 0.0, to_arrow_schema(placed)), placed)

    folder, zone, found = new_run_dir(spark, "candidates"), StructType.fromDDL(_ZONE), StructType.fromDDL(_FOUND)
    (on_curve(vectors).repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
     .mapInArrow(_store(f"{folder}/blocks", block_rows, to_arrow_schema(zone)), zone).write.parquet(f"{folder}/zones"))
    n_groups = max(1, -(-anchors.count() // anchor_rows))
    return (on_curve(anchors).repartitionByRange(n_groups, "curve", "id").sortWithinPartitions("curve", "id")
            .mapInArrow(_mine(folder, anchor_rows, n_positives, n_negatives, lowest, highest, to_arrow_schema(found)), found))
