"""Packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing: a document longer than a sequence is first cut into full
windows; the remaining pieces are taken from the longest to the shortest, and
each goes to the open sequence with the least room that still holds it.  A
segment tree over remaining room finds that sequence.  Each task packs what it
reads, some millions of tokens at a time, so nothing is shuffled and the room
left over stays small against the whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vestis.llm.tokens import WordTokenizer

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class RoomTree:
    """Open sequences by remaining room, 1 to ``most``; counts sit in a segment tree."""

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.count = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(self.width)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room > 0:
            self.open[room].append(sequence)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``."""
        node = length + self.width
        while not self.count[node]:
            while node & 1:  # a right child: what follows is beside its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.width
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece exceeds ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length) if length < capacity else None
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        tree.put(found[0], found[1] - length)
    return sequence, offset


def _pack(tokenizer_file: str, capacity: int, end_id: int, tokens_at_once: int, schema: pa.Schema):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 33
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            lengths = np.concatenate([n for _, _, n in held]).astype(np.int64)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            start = _counters(pieces) * capacity
            length = np.minimum(lengths[row] - start, capacity)
            sequence, offset = best_fit_decreasing(length, capacity)
            done = 0
            for batch, ids, n in held:
                own = slice(*np.searchsorted(row, [done, done + len(n)]))
                begins = np.concatenate([[0], np.cumsum(n)])[row[own] - done] + start[own]
                limits = np.append(begins * 4, (begins[-1] + length[own][-1]) * 4) if len(begins) else np.zeros(1, np.int64)
                bodies = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(begins), [None, pa.py_buffer(limits), pa.py_buffer(ids)]).cast(pa.binary())
                new = {"start": start[own], "length": length[own], "ids": bodies, "doc_tokens": lengths[row[own]],
                       "sequence_id": sequence[own] + next_id, "offset": offset[own]}
                rows = batch.take(pa.array(row[own] - done))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name]) if f.name in new else rows.column(f.name).cast(f.type) for f in schema],
                    schema=schema)
                done += len(n)
            next_id += int(sequence.max()) + 1
            held.clear()

        for batch in batches:
            texts = batch.column("_vestis_body")
            for at in range(0, len(batch), 1000):
                ids, n = tokenizer.encode(texts.slice(at, 1000), end_id)
                held.append((batch.slice(at, 1000), ids, n))
                if sum(len(x) for _, x, _ in held) >= tokens_at_once:
                    yield from flush()
        if held:
            yield from flush()

    return pack


def _counters(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... ``counts[i]`` - 1 for each i, end to end."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def pack_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", capacity: int = 4096,
                   end_id: int = 2, tokens_at_once: int = 12_000_000) -> DataFrame:
    """Tokenise every text, add ``end_id`` and pack all into sequences of ``capacity`` tokens.

    Returns one row per piece of a document with the document's columns (but the
    text) and ``start`` (its ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence; these replace input columns of the same names.
    Offsets of a sequence leave no gap.  A null or empty text is its end id
    alone.  Repeated rows are packed each.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = T.StructType.fromDDL(PIECES)
    kept = [f for f in docs.schema if f.name.lower() not in {text_col.lower(), *(n.lower() for n in new.names)}]
    result = T.StructType([*kept, *new])
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text_col}`").alias("_vestis_body"))
    return rows.mapInArrow(_pack(tokenizer_file, capacity, end_id, tokens_at_once, to_arrow_schema(result)), result)
