"""Removal of word passages that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  The hashes
are dealt to buckets, each bucket finds the values that occur twice, and the
answers return to their texts as one bit per window.  Windows that repeat merge
into maximal intervals of words to remove.

A window's bucket is that of the smallest hash of a few words inside it.
Neighbours mostly share that hash, so a text's windows meet few buckets, however
many there are.

Two steps keep hot passages from gathering in one place.  A window that repeats
among the texts a task reads is settled there, and only one copy of its hash
travels on.  Answers are kept by the text's own hash, so copies of one text
share theirs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vestis.llm import text as tx

TEXT_BYTES_PER_BUCKET = 2_000_000
ANCHOR_WORDS = 5
_SHIPPED = "bucket int, hashes binary, known binary, texts binary, sizes binary, counts binary, open binary"
_KEY = ["_vestis_text", "_vestis_size"]


def _bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(n)).astype(np.int32)


def window_anchors(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash of ``ANCHOR_WORDS`` consecutive words in every window of ``width``."""
    inner = min(ANCHOR_WORDS, width)
    least, n_least = tx.window_hashes(hashes, first, inner)
    reach, covered = width - inner + 1, 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    # What reached into the next text belongs to no window.
    begins = np.cumsum(n_least) - n_least
    return least[tx.spread(begins, np.maximum(np.diff(first) - width + 1, 0))]


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


class _Shipment:
    """Window hashes of the texts a task has read since it last sent some off."""

    def __init__(self, n_buckets: int):
        self.n_buckets = n_buckets
        self.clear()

    def clear(self) -> None:
        self.seen: dict[tuple[int, int], int] = {}
        self.copied: set[int] = set()
        self.hashes: list[np.ndarray] = []
        self.anchors: list[np.ndarray] = []
        self.windows: list[np.ndarray] = []
        self.n = 0

    def add(self, keys: list[tuple[int, int]], hashes: np.ndarray, n_windows: np.ndarray, anchors: np.ndarray) -> None:
        new = np.zeros(len(keys), bool)
        for i, key in enumerate(keys):
            if not n_windows[i]:
                continue
            if key in self.seen:
                self.copied.add(self.seen[key])
            else:
                self.seen[key] = len(self.seen)
                new[i] = True
        self.hashes.append(hashes[np.repeat(new, n_windows)])
        self.anchors.append(anchors[np.repeat(new, n_windows)])
        self.windows.append(n_windows[new])
        self.n += len(self.hashes[-1])

    def rows(self) -> Iterator[dict]:
        if not self.n:
            return
        keys = np.array(list(self.seen), np.int64).reshape(-1, 2)
        hashes, windows = np.concatenate(self.hashes), np.concatenate(self.windows)
        text_of = np.repeat(np.arange(len(keys)), windows)
        order = np.argsort(hashes)
        ordered = hashes[order]
        same = ordered[1:] == ordered[:-1]
        twice = np.zeros(len(hashes), bool)
        twice[order[1:]] = same
        twice[order[:-1]] |= same
        copied = np.zeros(len(keys), bool)
        copied[list(self.copied)] = True
        twice |= copied[text_of]
        bucket = _bucket_of(np.concatenate(self.anchors), self.n_buckets)
        known, once = np.unique(hashes[twice], return_index=True)
        known_bucket = bucket[twice][once]
        known_order = np.argsort(known_bucket, kind="stable")
        known_limits = np.searchsorted(known_bucket[known_order], np.arange(self.n_buckets + 1))
        order = np.argsort(bucket, kind="stable")
        limits = np.searchsorted(bucket[order], np.arange(self.n_buckets + 1))
        for b in range(self.n_buckets):
            at = order[limits[b]:limits[b + 1]]
            if len(at):
                owners, counts = _runs(text_of[at])
                unsettled = ~twice[at]
                yield {"bucket": b, "hashes": hashes[at[unsettled]].tobytes(),
                       "known": known[known_order[known_limits[b]:known_limits[b + 1]]].tobytes(), "texts": keys[owners, 0].tobytes(),
                       "sizes": keys[owners, 1].astype(np.uint32).tobytes(),
                       "counts": counts.astype(np.uint32).tobytes(), "open": _bits(unsettled)}
        # What repeats among these texts is settled: it goes straight to where a text's answers meet.
        settled = np.flatnonzero(np.bincount(text_of, twice, len(keys)))
        begins = np.concatenate([[0], np.cumsum(windows)])
        place = keys[:, 0] % self.n_buckets
        for b in np.unique(place[settled]):
            own = settled[place[settled] == b]
            yield {"bucket": self.n_buckets + int(b), "hashes": None, "known": None, "texts": keys[own, 0].tobytes(),
                   "sizes": keys[own, 1].astype(np.uint32).tobytes(), "counts": windows[own].astype(np.uint32).tobytes(),
                   "open": _bits(twice[tx.spread(begins[own], windows[own])])}


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and lengths of the runs of equal neighbours."""
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[begins], np.diff(np.append(begins, len(values)))


def _ship(width: int, n_buckets: int, windows_at_once: int = 6_000_000):
    types = {"bucket": pa.int32()}
    schema = pa.schema([(c.split()[0], types.get(c.split()[0], pa.binary())) for c in _SHIPPED.split(", ")])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Shipment(n_buckets)
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for at, to, data, offsets in tx.blocks(batch.column(2)):
                words = tx.find_words(data, offsets)
                hashes = tx.word_hashes(words)
                held.add(keys[at:to], *tx.window_hashes(hashes, words.first, width), window_anchors(hashes, words.first, width))
                if held.n >= windows_at_once:
                    yield from (pa.RecordBatch.from_pylist([row], schema) for row in held.rows())
                    held.clear()
        yield from (pa.RecordBatch.from_pylist([row], schema) for row in held.rows())

    return send


def _settle(n_buckets: int):
    """Answer for each text which of its windows in this bucket repeat."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        join = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name]]
        texts, sizes, counts = join("texts", np.int64), join("sizes", np.uint32), join("counts", np.uint32)
        flags = [np.unpackbits(np.frombuffer(x, np.uint8), count=int(c.sum())).astype(bool)
                 for x, c in zip(rows["open"], counts)]
        if bucket < n_buckets:
            hashes, known = np.concatenate(join("hashes", np.uint64)), np.concatenate(join("known", np.uint64))
            every = np.sort(np.concatenate([hashes, known, known]))
            repeated = np.unique(every[1:][every[1:] == every[:-1]])
            place = np.minimum(np.searchsorted(repeated, hashes), max(len(repeated) - 1, 0))
            answer = repeated[place] == hashes if len(repeated) else np.zeros(len(hashes), bool)
            at = 0
            for unsettled in flags:
                n = int(unsettled.sum())
                unsettled[unsettled] = answer[at:at + n]
                at += n
        found: dict[tuple[int, int], np.ndarray] = {}
        for keys, lengths, runs, bits in zip(texts, sizes, counts, flags):
            ends = np.cumsum(runs.astype(np.int64))
            some = np.add.reduceat(bits, ends - runs) if len(runs) else runs
            for i in np.flatnonzero(some):
                key, own = (int(keys[i]), int(lengths[i])), bits[ends[i] - runs[i]:ends[i]]
                found[key] = found[key] | own if key in found else own
        head = np.uint32(min(bucket, n_buckets)).tobytes()
        return pd.DataFrame({_KEY[0]: [k for k, _ in found], _KEY[1]: [n for _, n in found],
                             "flags": [head + _bits(x) for x in found.values()]})

    return settle


def _cut(width: int, n_buckets: int, schema: pa.Schema):
    """Cover the words of repeated windows and join the others."""

    def covered(flags: list[bytes], anchors: np.ndarray, n_words: int) -> np.ndarray:
        bucket, repeated = _bucket_of(anchors, n_buckets), np.zeros(len(anchors), bool)
        order = np.argsort(bucket, kind="stable")
        ordered = bucket[order]
        for x in flags:
            b = int.from_bytes(x[:4], "little")
            at = order[slice(*np.searchsorted(ordered, [b, b + 1]))] if b < n_buckets else np.arange(len(anchors))
            repeated[at] |= np.unpackbits(np.frombuffer(x, np.uint8, offset=4), count=len(at)).astype(bool)
        change = np.zeros(n_words + 1, np.int32)
        change[:len(anchors)] += repeated
        change[width:width + len(anchors)] -= repeated
        return np.cumsum(change[:n_words]) > 0

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, flags = batch.column("_vestis_body"), batch.column("_vestis_flags").to_pylist()
            kept, n_words, n_removed, spans = [], [], [], []
            for body, own in zip(texts.cast(pa.binary()), flags):
                body = body.as_py() or b""
                words = body.split()
                n_words.append(len(words))
                removed = np.zeros(0, np.int64)
                if own:
                    found = tx.find_words(np.frombuffer(body, np.uint8), np.array([0, len(body)]))
                    gone = covered(own, window_anchors(tx.word_hashes(found), found.first, width), len(words))
                    removed = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    words = [w for w, g in zip(words, gone) if not g]
                kept.append(b" ".join(words).decode())
                n_removed.append(n_words[-1] - len(words))
                spans.append([{"start": int(a), "end": int(b)} for a, b in removed.reshape(-1, 2)])
            new = {"kept_text": kept, "n_words": n_words, "n_removed": n_removed, "removed": spans}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type) for f in schema],
                schema=schema)

    return cut


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", width: int = 35,
                             text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET) -> DataFrame:
    """Remove every word inside a window of ``width`` words that starts anywhere else too.

    Windows are judged on the input; a window may repeat in another text or in
    its own.  Returns one row per input row with its columns and ``kept_text``
    (the remaining words joined by one space), ``n_words``, ``n_removed`` and
    ``removed`` (maximal intervals of word positions, end excluded).  These
    replace input columns of the same names.

    A null or empty text has no words.  A text shorter than ``width`` loses
    nothing.  Repeated rows repeat each other, so both lose their words.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    body = F.col(f"`{text_col}`")
    total = docs.agg(F.sum(F.octet_length(body))).first()[0] or 0
    n_buckets = max(16, -(-total // text_bytes_per_bucket))
    key = [F.xxhash64(body).alias(_KEY[0]), F.coalesce(F.octet_length(body), F.lit(0)).cast("long").alias(_KEY[1])]
    flags = (docs.select(*key, body.alias("text")).where(F.col(_KEY[1]) > 0)
             .mapInArrow(_ship(width, n_buckets), _SHIPPED)
             .groupBy("bucket").applyInPandas(_settle(n_buckets), f"{_KEY[0]} long, {_KEY[1]} long, flags binary")
             .groupBy(*_KEY).agg(F.collect_list("flags").alias("_vestis_flags")))
    new = T.StructType.fromDDL("kept_text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>")
    kept = [f for f in docs.schema if f.name.lower() not in {n.lower() for n in new.names}]
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], body.alias("_vestis_body"), *key)
    result = T.StructType([*kept, *new])
    return rows.join(flags, _KEY, "left").mapInArrow(_cut(width, n_buckets, to_arrow_schema(result)), result)
