"""Stretches of words that repeat with a period, such as menus and stuck generators.

Texts are examined a block at a time with an enhanced suffix array: the sorted
suffixes, their ranks and the longest common prefixes of neighbours.  Suffixes
that share exactly ``d`` words form an interval with two sides.  Where suffix
``i`` lies on one side and ``i + d`` on the other, ``d`` words stand twice in a
row at ``i`` and cannot move right; only the smaller side is looked at.  Moving
such a square left as far as it goes gives its run.

A run lies between words that are too rare near it to take part.  Texts are cut
at those words first, so ordinary prose never reaches the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vestis.llm import text as tx


def _candidates(symbols: np.ndarray, part: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run and the uncut stretch each belongs to."""
    at = np.arange(len(symbols))
    for _ in range(8):  # more rounds would only cut more words that no run holds
        if not len(at):
            break
        _, same, count = np.unique(tx.mix(symbols[at] + tx.mix(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        left = count[same] >= min_repeats
        at, part = at[left], part[left]
        stretch = np.concatenate([[0], np.cumsum((np.diff(at) != 1) | (np.diff(part) != 0))])[:len(at)]
        left = np.bincount(stretch)[stretch] >= min_words
        settled = len(left) == len(same) and left.all()
        at, part = at[left], stretch[left]
        if settled:
            break
    return at, part


def _prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal."""
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    n, width = len(symbols), 1
    while ranks[-1].max() < n - 1:
        following = np.zeros(n, np.int64)
        following[:n - width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1].astype(np.int64))
        width *= 2
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from positions ``a`` and ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        length += (ranks[k][a + length] == ranks[k][b + length]).astype(np.int64) << k
    return length


def _common_before(ranks: list[np.ndarray], a: np.ndarray, period: np.ndarray) -> np.ndarray:
    """How many symbols are equal just before positions ``a`` and ``a + period``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        begin = a - length - (1 << k)
        inside = np.maximum(begin, 0)
        length += ((begin >= 0) & (ranks[k][inside] == ranks[k][inside + period])).astype(np.int64) << k
    return length


def _interval_sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the interval around each gap between neighbours reaches left and right."""
    lows = [shared]
    while 2 << (len(lows) - 1) <= len(shared):
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    gap = np.arange(len(shared))
    left, right = gap.copy(), gap + 1
    for k in range(len(lows) - 1, -1, -1):
        begin = left - (1 << k)
        left = np.where((begin >= 0) & (lows[k][np.maximum(begin, 0)] >= shared), begin, left)
        fits = right + (1 << k) <= len(shared)
        right = np.where(fits & (lows[k][np.where(fits, right, 0)] > shared), right + (1 << k), right)
    return left, right


def _squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray, at_once: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Begin and period of every square that cannot move right."""
    first, last = _interval_sides(shared)
    gap = np.flatnonzero(shared > 0)
    first, last, period = first[gap], last[gap], shared[gap]
    n_left, n_right = gap - first + 1, last - gap
    small_left = n_left <= n_right
    begin, count = np.where(small_left, first, gap + 1), np.minimum(n_left, n_right)
    other_first, other_last = np.where(small_left, gap + 1, first), np.where(small_left, last, gap)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    turn = np.cumsum(count) // at_once
    for own in np.split(np.arange(len(gap)), np.flatnonzero(np.diff(turn)) + 1):
        suffix = order[tx.spread(begin[own], count[own])]
        low, high, d = (np.repeat(x[own], count[own]) for x in (other_first, other_last, period))
        for partner, square in ((suffix + d, suffix), (suffix - d, suffix - d)):
            inside = (partner >= 0) & (partner < len(order))
            rank = place[np.where(inside, partner, 0)]
            inside &= (rank >= low) & (rank <= high)
            starts.append(square[inside])
            periods.append(d[inside])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, text_of: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts laid end to end, by start and period."""
    at, stretch = _candidates(symbols, text_of, min_words, min_repeats)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # One symbol of its own ends each stretch, so no suffix equals another.
    ends = np.flatnonzero(np.diff(stretch, append=-1)) + 1
    _, known = np.unique(symbols[at], return_inverse=True)
    ranks = _prefix_ranks(np.insert(known, ends, known.max() + 1 + np.arange(len(ends))))
    source = np.insert(at, ends, -1)
    place, order = ranks[-1], np.argsort(ranks[-1])
    start, period = _squares(order, place, _common(ranks, order[:-1], order[1:]))
    before = _common_before(ranks, start, period)
    runs = np.column_stack([source[start - before], before + 2 * period, period])
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with a period also has its multiples; the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(min_words: int, min_repeats: int, schema: pa.Schema):
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column("_vestis_body")
            n_words, runs, kept = [], [], []
            for first, end, data, offsets in tx.blocks(bodies, 1 << 20):
                words = tx.find_words(data, offsets)
                found = find_runs(tx.word_hashes(words), words.text_of, min_words, min_repeats)
                change = np.zeros(len(words.start) + 1, np.int32)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                stays = np.cumsum(change[:-1]) == 0
                owner = np.searchsorted(found[:, 0], words.first)
                for i in range(end - first):
                    begin, own = words.first[i], found[owner[i]:owner[i + 1]]
                    split = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    n_words.append(len(split))
                    runs.append([{"start": int(s - begin), "length": int(n), "period": int(p)} for s, n, p in own])
                    kept.append(b" ".join(compress(split, stays[begin:words.first[i + 1]]) if len(own) else split).decode())
            new = {"n_words": n_words, "runs": runs, "collapsed_text": kept}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type) for f in schema],
                schema=schema)

    return collapse


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Find periodic runs of words and keep only the first period of each.

    A run is a stretch of consecutive words whose smallest period ``q`` fits at
    least ``min_repeats`` (2 or more) times, of at least ``min_words`` words,
    that no neighbouring word continues.  Returns one row per input row with its
    columns, ``n_words``, ``runs`` (start, length and period in words, by start
    and period) and ``collapsed_text``: the words that no run holds after its
    first period, joined by one space.  These replace input columns of the same
    names.

    A null or empty text has no words, no runs and an empty ``collapsed_text``.
    Runs may overlap; a word goes if any of them drops it.  Repeated rows give
    repeated results, and an empty table an empty one.  Texts are read whole; a
    long one needs memory in proportion to its words that may lie in runs.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = T.StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
    kept = [f for f in docs.schema if f.name.lower() not in set(new.names)]
    result = T.StructType([*kept, *new])
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text_col}`").alias("_vestis_body"))
    return rows.mapInArrow(_collapse(min_words, min_repeats, to_arrow_schema(result)), result)
