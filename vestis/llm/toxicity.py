"""Toxicity scores from weak supervision.

Terms - words and their beginnings - that occur in toxic training texts far more
often than chance allows form graded lexicons.  Each lexicon votes on a text, as
do patterns of shouting and the known label.  A generative model estimates the
voters' accuracies and correlations, and its posterior labels train a linear
classifier on the terms, which scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm import text as tx
from vestis.llm.quality import sample_rows
from vestis.llm.weak_labels import LabelModel, fit_linear, sigmoid

SLOTS = 1 << 22
MOST_TEXTS = 16_000
PREFIXES = (4, 5, 6, 7)
LEXICONS = 12

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[np.r_[33:48, 58:65, 91:97, 123:127]] = True


def text_terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words and each prefix length: the text and term hash of every word,
    without case and surrounding punctuation."""
    data = tx.lower_ascii(data)
    words = tx.find_words(data, offsets)
    start, end, text_of = words.start.copy(), words.end.copy(), words.text_of
    for _ in range(3):
        end -= (end > start) & _PUNCTUATION[data[end - 1]]
        start += (end > start) & _PUNCTUATION[data[np.minimum(start, len(data) - 1)]]
    sums = tx.byte_sums(data)
    for size in (0, *PREFIXES):
        long = end - start > size
        to = end[long] if size == 0 else start[long] + size
        yield text_of[long], tx.mix(tx.stretch_hashes(sums, start[long], to) + np.uint64(size))


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(SLOTS)).astype(np.int64)


def distinct_terms(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Texts and their terms, each once; ``wanted`` flags the slots of terms to look for."""
    texts, terms = [], []
    for text_of, term in text_terms(data, offsets):
        use = slice(None) if wanted is None else wanted[_slot(term)]
        texts.append(text_of[use])
        terms.append(term[use])
    text_of, term = np.concatenate(texts), np.concatenate(terms)
    _, first = np.unique(tx.mix(term + tx.mix(text_of.astype(np.uint64))), return_index=True)
    return text_of[first], term[first]


def near_copies(data: np.ndarray, offsets: np.ndarray, seen: set[int]) -> np.ndarray:
    """Texts whose smallest three-word hash is in ``seen``, which gets those of the others.

    Copies of one toxic text would make all its harmless words look toxic."""
    words = tx.find_words(data, offsets)
    hashes, n = tx.window_hashes(tx.word_hashes(words), words.first, 3)
    repeated, some = np.zeros(len(n), bool), np.flatnonzero(n)
    if len(some):
        for i, least in zip(some, np.minimum.reduceat(hashes, (np.cumsum(n) - n)[some]).tolist()):
            repeated[i] = least in seen
            seen.add(least)
    return repeated


def _shouting(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes of two patterns: mostly capitals, and exclamation marks."""
    size = np.maximum(np.diff(offsets), 1)
    share = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / size
    capitals, marks = share((data >= 65) & (data <= 90)), share(data == 33)
    return np.stack([capitals > 0.4, marks > 0.02], 1).astype(np.int8)


def choose_terms(toxic: np.ndarray, every: np.ndarray, share: float, n_terms: int | None = None,
                 margin: float = 2.0) -> np.ndarray:
    """Terms whose texts are mostly toxic, more than ``share`` explains, strongest first.

    ``toxic`` of a term's ``every`` text are toxic.  Chernoff's bound on that
    chance must be below one over the number of terms seen."""
    seen = np.flatnonzero(every > 0)
    n, rate = every[seen], np.clip(toxic[seen] / every[seen], 1e-9, 1 - 1e-9)
    surprise = n * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    strong = (rate > max(0.5, share)) & (surprise > np.log(max(len(seen), n_terms or 0, 1)) + margin)
    return seen[strong][np.argsort(-surprise[strong], kind="stable")]


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, every = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
    held, labels, shouts, n, seen = [], [], [], 0, set()
    for batch in batches:
        known = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int8)
        for at, to, data, offsets in tx.blocks(batch.column(0)):
            new = np.flatnonzero(~near_copies(data, offsets, seen))
            sizes = np.diff(offsets)[new]
            data, offsets = data[tx.spread(offsets[new], sizes)], np.concatenate([[0], np.cumsum(sizes)])
            own = known[at:to][new]
            row, term = distinct_terms(data, offsets)
            every += np.bincount(_slot(term), minlength=SLOTS).astype(np.int32)
            toxic += np.bincount(_slot(term[own[row] == 1]), minlength=SLOTS).astype(np.int32)
            held.append((data, offsets, n))
            shouts.append(_shouting(data, offsets))
            labels.append(own)
            n += len(own)
    label = np.concatenate(labels) if labels else np.zeros(0, np.int8)
    if not n or label.min() == label.max():
        return
    # Slots that hold a telling term, which other terms may share; then the terms themselves.
    share, wanted = float(label.mean()), np.zeros(SLOTS, bool)
    wanted[np.flatnonzero(toxic >= 3)] = True
    pairs = [(row + at, term) for data, offsets, at in held for row, term in [distinct_terms(data, offsets, wanted)]]
    row, term = (np.concatenate([x[i] for x in pairs]) for i in (0, 1))
    every_term, column = np.unique(term, return_inverse=True)
    chosen = choose_terms(np.bincount(column[label[row] == 1], minlength=len(every_term)),
                          np.bincount(column, minlength=len(every_term)), share, int((every > 0).sum()))
    place = np.full(len(every_term), -1)
    place[chosen] = np.arange(len(chosen))
    row, column, terms = row[place[column] >= 0], place[column][place[column] >= 0], every_term[chosen]
    lexicon = np.zeros((n, LEXICONS), np.int8)
    lexicon[row, column * LEXICONS // max(len(terms), 1)] = 1
    clean = -(lexicon.max(1, keepdims=True) == 0).astype(np.int8)
    votes = np.hstack([lexicon, clean, *([np.concatenate(shouts)]), (2 * label - 1)[:, None]])
    posterior = LabelModel(votes, prior=float(label.mean()), correlated=True).posterior(votes)
    weights, bias = fit_linear(row, column, np.ones(len(row)), posterior, len(terms), penalty=1e-4)
    yield pa.RecordBatch.from_pydict({"terms": [terms.tobytes()], "weights": [weights.tobytes()],
                                      "bias": [bias]})


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", most_texts: int = MOST_TEXTS) -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that a text is toxic.

    ``labelled`` has texts (``text_col``) and ``toxic`` (0, 1; null: unused); the
    model learns from at most about ``most_texts`` of them, of which near copies
    (with the same smallest hash of three words) count once.  The column replaces
    one of its name.  A null or empty text gets the score of a text without any
    toxic term.  If the labels are all alike, every text gets their share."""
    known = labelled.where(F.col("toxic").isNotNull()).withColumn("toxic", F.col("toxic").cast("int"))
    found = sample_rows(known, most_texts, f"`{text_col}`", "toxic").mapInArrow(_fit, "terms binary, weights binary, bias double").collect()
    kept = docs.drop("toxicity")
    if not found:
        share = known.agg(F.avg("toxic")).first()[0] or 0.0
        return kept.withColumn("toxicity", F.lit(float(share)))
    terms, weight = np.frombuffer(bytes(found[0]["terms"]), np.uint64), np.frombuffer(bytes(found[0]["weights"]), np.float64)
    order, bias = np.argsort(terms), found[0]["bias"]
    terms, weight = np.append(terms[order], np.uint64(2**64 - 1)), np.append(weight[order], 0.0)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(SLOTS, bool)
        wanted[_slot(terms)] = True
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in tx.blocks(batch.column(batch.num_columns - 1)):
                row, term = distinct_terms(data, offsets, wanted)
                place = np.searchsorted(terms, term)
                found = np.where(terms[place] == term, weight[place], 0.0)
                scores.append(sigmoid(np.bincount(row, found, len(offsets) - 1) + bias))
            columns = batch.columns[:-1] + [pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "toxicity"])

    rows = kept.withColumn("_vestis_body", F.col(f"`{text_col}`"))
    return rows.mapInArrow(score, kept.withColumn("toxicity", F.lit(0.0)).schema)
