"""A quality classifier learned without labels.

Heuristic labellers vote on texts; expectation-maximisation estimates how far
each can be trusted; the resulting probabilities train a linear scorer on hashed
pairs of neighbouring bytes, which then scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm import text as tx
from vestis.llm.weak_labels import LabelModel, fit_linear, sigmoid

FEATURES = 2048
SHORT = 100  # bytes; the features of a shorter text fade, as they tell little
_REPEATS = FEATURES  # one more feature: words that repeat the word before them

_CLASSES = {"letter": np.r_[65:91, 97:123, 128:256], "capital": np.r_[65:91], "symbol": np.frombuffer(b"#*$%&|<>~^_=+{}[]\\@", np.uint8),
            "shout": np.frombuffer(b"!?", np.uint8), "digit": np.r_[48:58]}


def _each(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def votes_and_features(data: np.ndarray, offsets: np.ndarray, hashed: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The labellers' votes and the hashed features of each text.

    Most labellers know one fault and vote -1 on it, else 0.  The last three know a
    mark of prose and vote 1 on it: lower-case letters and spaces, punctuation at the
    ends of words, and varied words.  None looks at another's vote, so they disagree."""
    words = tx.find_words(data, offsets)
    n_texts, n_words = len(offsets) - 1, words.counts
    count = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, bool)
        table[members] = True
        count[name] = _each(table[data], offsets)
    hashes = tx.word_hashes(words)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][n_words > 0]] = False
    repeats = _each(again, words.first)
    per_word = 1 / np.maximum(n_words, 1)
    letters = np.maximum(count["letter"], 1)
    length = count["letter"] * per_word

    faults = [count["symbol"] * per_word > 0.3, count["capital"] / letters > 0.4, count["shout"] * per_word > 0.4,
              repeats * per_word > 0.2, count["digit"] * per_word > 4, (length < 2) | (length > 20), n_words == 0]
    prose = _each((data >= 97) & (data <= 122) | (data >= 128) | (data == 32), offsets)
    closed = _each(np.isin(data[words.end - 1], np.frombuffer(b".,;:!?", np.uint8)), words.first) * per_word
    _, first = np.unique(tx.mix(hashes + tx.mix(words.text_of.astype(np.uint64))), return_index=True)
    varied = np.bincount(words.text_of[first], minlength=n_texts) * per_word
    marks = [prose > 0.9 * np.diff(offsets), (closed > 0.05) & (closed < 0.45), varied > 0.5]
    votes = np.stack([-1 * f for f in faults] + marks, 1).astype(np.int8)
    features = np.zeros((n_texts, FEATURES + 1 if hashed else 0), np.float32)
    if hashed and len(data) > 1:
        pair = (data[:-1].astype(np.int64) * 257 + data[1:]) * 2654435761 % (1 << 32) >> 21
        size = np.diff(offsets)
        text_of = np.repeat(np.arange(n_texts), size)[:-1]
        found = np.bincount(text_of * FEATURES + pair, minlength=n_texts * FEATURES).reshape(n_texts, FEATURES)
        features[:, :FEATURES] = np.sqrt(found / (size + SHORT)[:, None])
        features[:, _REPEATS] = 20 * repeats / (n_words + SHORT / 6)
    return votes, features


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    votes, rows, columns, values, n = [], [], [], [], 0
    for batch in batches:
        for _, _, data, offsets in tx.blocks(batch.column(0)):
            own, features = votes_and_features(data, offsets)
            row, column = np.nonzero(features)
            votes.append(own)
            rows.append(row + n)
            columns.append(column)
            values.append(features[row, column])
            n += len(own)
    if n:
        every = np.concatenate(votes)
        good = LabelModel(every, prior=0.8).posterior(every)
        weights, bias = fit_linear(np.concatenate(rows), np.concatenate(columns), np.concatenate(values), good,
                                   FEATURES + 1, penalty=1e-5)
        yield pa.RecordBatch.from_pydict({"model": [np.append(weights, bias).astype(np.float64).tobytes()]})


def sample_rows(docs: DataFrame, most: int, *columns: str) -> DataFrame:
    """``columns`` of about ``most`` rows, in one partition and in a fixed order.

    Rows are drawn by a hash of all their values, so copies of a text, or nulls, are
    drawn one by one if anything else tells the rows apart.  Only drawn rows move."""
    n = docs.count()
    share = min(1.0, most / max(n, 1))
    values = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    return (docs.select(*columns, F.xxhash64(*values).alias("_vestis_draw"))
            .where(F.pmod("_vestis_draw", F.lit(1 << 40)) < int(share * (1 << 40)))
            .repartition(1).sortWithinPartitions("_vestis_draw").drop("_vestis_draw"))


def fit_quality_model(docs: DataFrame, text_col: str = "text", most_texts: int = 8_000) -> np.ndarray | None:
    """Weights of the scorer, learned from at most about ``most_texts`` texts (null without any)."""
    found = sample_rows(docs, most_texts, f"`{text_col}`").mapInArrow(_fit, "model binary").collect()
    return np.frombuffer(bytes(found[0]["model"]), np.float64) if found else None


def score_quality(docs: DataFrame, text_col: str = "text", most_texts: int = 8_000) -> DataFrame:
    """Add ``quality_score``, the probability (0 to 1) that a text is good prose.

    The column replaces one of its name.  A null or empty text scores 0.  Equal
    texts score alike."""
    model = fit_quality_model(docs, text_col, most_texts)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in tx.blocks(batch.column(batch.num_columns - 1)):
                _, features = votes_and_features(data, offsets)
                good = sigmoid(features @ model[:-1].astype(np.float32) + model[-1])
                scores.append(np.where(np.diff(offsets) > 0, good, 0.0))
            columns = batch.columns[:-1] + [pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "quality_score"])

    kept = docs.drop("quality_score")
    if model is None:
        return kept.withColumn("quality_score", F.lit(0.0))
    rows = kept.withColumn("_vestis_body", F.col(f"`{text_col}`"))
    return rows.mapInArrow(score, kept.withColumn("quality_score", F.lit(0.0)).schema)
