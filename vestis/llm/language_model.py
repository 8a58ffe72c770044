"""Log probabilities of whole texts under a language model of the corpus.

Two models score each text: smoothed word frequencies, counted over every
training text, and a causal self-attention model over subword ids, which are
counted over every training text too.

Word counts travel without the words.  Frequent words, found in a sample and
then counted exactly, are looked up where a text is read.  All other words are
dealt to buckets by their hash, with the text they are from; a bucket counts them
and returns each text's sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.functions.ranking import materialise
from vestis.llm import attention as at_
from vestis.llm import text as tx
from vestis.llm.quality import sample_rows
from vestis.llm.tokens import WordTokenizer

FREQUENT = 32_768
TEXT_BYTES_PER_BUCKET = 40_000_000
PRIOR = 30.0  # tokens that a wider context weighs against what followed a narrower one
_SHIPPED = "bucket int, hashes binary, texts binary, counts binary, learn binary"
_PARTS = "text_key long, words long, known long, value double, vocabulary long, tokens long"


def _lower_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tx.Words]:
    words = tx.find_words(tx.lower_ascii(data), offsets)
    return tx.word_hashes(words), words


def frequent_words(texts: DataFrame, most_texts: int = 4_000) -> np.ndarray:
    """Hashes of the most frequent words in a sample of ``text``, in order."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [np.zeros(0, np.uint64)]
        for batch in batches:
            hashes += [_lower_hashes(data, offsets)[0] for _, _, data, offsets in tx.blocks(batch.column(0))]
        word, n = np.unique(np.concatenate(hashes), return_counts=True)
        top = np.sort(word[np.argsort(-n, kind="stable")[:FREQUENT]])
        yield pa.RecordBatch.from_pydict({"words": [top.tobytes()]})

    found = sample_rows(texts, most_texts, "text").mapInArrow(count, "words binary").first()
    return np.frombuffer(bytes(found["words"]) if found else b"", np.uint64)


def _find(sorted_words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(sorted_words, hashes), len(sorted_words) - 1)
    return place, sorted_words[place] == hashes


def count_frequent(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Exact counts of ``words`` over all of ``text``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, _, data, offsets in tx.blocks(batch.column(0)):
                place, found = _find(words, _lower_hashes(data, offsets)[0])
                total += np.bincount(place[found], minlength=len(words))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], names=["word", "n"])

    out = np.zeros(len(words), np.int64)
    for row in texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row["word"]] = row["n"]
    return out


def _ship(words: np.ndarray, counts: np.ndarray, n_buckets: int):
    """Rare words by bucket; what frequent words add to a text goes to a bucket of its own."""
    value = np.log10(counts + 0.5)

    def ship(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, learn = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            rows = []
            for at, to, data, offsets in tx.blocks(batch.column(2)):
                hashes, found_words = _lower_hashes(data, offsets)
                place, found = _find(words, hashes)
                text_of, own, n = found_words.text_of, keys[at:to], to - at
                local = np.stack([np.bincount(text_of, minlength=n), np.bincount(text_of[found], counts[place[found]] > 0, n),
                                  np.bincount(text_of[found], value[place[found]], n)])
                home = own % n_buckets
                for b in np.unique(home):
                    mine = home == b
                    rows.append({"bucket": n_buckets + int(b), "hashes": local[:, mine].T.tobytes(),
                                 "texts": own[mine].tobytes(), "counts": None, "learn": None})
                rare, text_of = hashes[~found], text_of[~found]
                bucket = (rare >> np.uint64(40)) % np.uint64(n_buckets)
                order = np.argsort(bucket, kind="stable")
                limits = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
                for b in range(n_buckets):
                    part = order[limits[b]:limits[b + 1]]
                    if len(part):
                        begins = np.flatnonzero(np.diff(text_of[part], prepend=-1))
                        owner = text_of[part][begins]
                        rows.append({"bucket": b, "hashes": rare[part].tobytes(), "texts": own[owner].tobytes(),
                                     "counts": np.diff(begins, append=len(part)).astype(np.uint32).tobytes(),
                                     "learn": learn[at:to][owner].astype(np.uint8).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("bucket", pa.int32()), *((c, pa.binary()) for c in ("hashes", "texts", "counts", "learn"))]))

    return ship


def _count(n_buckets: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name]])
        texts = join("texts", np.int64)
        _, first = np.unique(texts, return_index=True)  # copies of a text have one sum
        if rows["bucket"].iloc[0] >= n_buckets:
            local = join("hashes", np.float64).reshape(-1, 3)[first]
            return pd.DataFrame({"text_key": texts[first], "words": local[:, 0].astype(np.int64),
                                 "known": local[:, 1].astype(np.int64), "value": local[:, 2], "vocabulary": 0, "tokens": 0})
        hashes, counts = join("hashes", np.uint64), join("counts", np.uint32).astype(np.int64)
        learn = np.repeat(join("learn", np.uint8).astype(bool), counts)
        _, word = np.unique(hashes, return_inverse=True)
        seen = np.bincount(word[learn], minlength=int(word.max()) + 1)
        run = np.repeat(np.arange(len(texts)), counts)
        value = np.bincount(run, np.log10(seen + 0.5)[word], len(texts))[first]
        known = np.bincount(run, (seen > 0)[word], len(texts))[first]
        out = pd.DataFrame({"text_key": texts[first], "words": 0, "known": known.astype(np.int64), "value": value,
                            "vocabulary": 0, "tokens": 0})
        out.loc[0, ["vocabulary", "tokens"]] = int((seen > 0).sum()), int(seen.sum())
        return out

    return count


def word_scores(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Per distinct text of ``docs`` (text_key, learn, text): words, known words and
    the sum of log10(count + 0.5); and the vocabulary and tokens of the texts to learn from."""
    learned = docs.where("learn")
    frequent = frequent_words(learned)
    counts = count_frequent(learned.select("text"), frequent)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(16, -(-total // TEXT_BYTES_PER_BUCKET))
    parts = materialise(docs.select("text_key", "learn", "text").mapInArrow(_ship(frequent, counts, n_buckets), _SHIPPED)
                        .groupBy("bucket").applyInPandas(_count(n_buckets), _PARTS)
                        .groupBy("text_key").agg(*[F.sum(c).alias(c) for c in ("words", "known", "value", "vocabulary", "tokens")]))
    rare = parts.agg(F.sum("vocabulary"), F.sum("tokens")).first()
    return (parts.drop("vocabulary", "tokens"), int((counts > 0).sum()) + (rare[0] or 0), int(counts.sum()) + (rare[1] or 0))


def id_shares(counts: np.ndarray, classes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """log10 share that each id has of its class after each last context.

    ``counts``: tokens by last context and id.  What followed a context is smoothed
    by what followed its class, and that by the id's share of its class anywhere."""
    in_class = lambda rows: np.stack([np.bincount(classes, own, at_.CLASSES) for own in rows])[:, classes]
    wide = np.arange(at_.CONTEXTS + 1)
    wide[contexts] = classes  # a context of one id belongs to that id's class
    by_class = np.zeros_like(counts)
    np.add.at(by_class, wide, counts)
    alone = counts.sum(0, keepdims=True) + np.float32(0.02)
    alone /= in_class(alone)
    by_class = (by_class + PRIOR * alone) / (in_class(by_class) + PRIOR)
    return np.log10((counts + PRIOR * by_class[wide]) / (in_class(counts) + PRIOR)).astype(np.float16)


@dataclass
class IdModel:
    """The attention model, every id's class and context, what ``id_shares`` gives,
    and the number of tokens that the attention weights were trained on."""

    attention: at_.Model
    classes: np.ndarray
    contexts: np.ndarray
    shares: np.ndarray
    trained_tokens: int

    def score(self, ids: np.ndarray, n: np.ndarray) -> np.ndarray:
        """log10 probability of each text (ids end to end, ``n`` per text)."""
        classes, contexts = self.classes[ids], self.contexts[ids]
        own = self.shares[at_.last_contexts(contexts, n), ids]
        return (at_.score_texts(self.attention, classes, contexts, n) / np.log(10)
                + np.bincount(np.repeat(np.arange(len(n)), n), own, len(n)))


def encode_texts(texts: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``texts`` with the ids of ``text``, each four bytes, in its place, written once for every later pass."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, n = tokenizer.encode(part.column(part.num_columns - 1), end_id)
                ids, ends = ids.astype(np.uint32), np.cumsum(n)
                packed = pa.array([ids[e - k:e].tobytes() for e, k in zip(ends, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], packed], names=[*part.schema.names[:-1], "ids"])

    others = texts.drop("text")
    return materialise(texts.select(*others.columns, "text").mapInArrow(encode, others.withColumn("ids", F.lit(b"")).schema))


def _read_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids end to end and their number per text, for up to 500 texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            own = batch.column(batch.num_columns - 1).slice(at, 500).to_pylist()
            yield np.frombuffer(b"".join(own), np.uint32).astype(np.int64), np.fromiter(map(len, own), np.int64, len(own)) // 4


def sum_places(encoded: DataFrame, size: int, places: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each place below ``size`` occurs, where ``places`` gives those of some texts' ids."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int32)
        for ids, n in _read_ids(batches):
            np.add.at(counts, places(ids, n), 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some].astype(np.int64))], names=["place", "n"])

    sums = encoded.select("ids").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.float32)
    out[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
    return out


def train_attention(encoded: DataFrame, n_ids: int, first_texts: int = 1_500) -> IdModel:
    """A model of the ``ids`` of all texts.

    Classes, contexts and what follows each context come from counts over every
    text.  The attention weights start from about ``first_texts`` texts; then every
    task trains them on all of its own texts, and the results are averaged."""
    count = sum_places(encoded, n_ids, lambda ids, n: ids)
    single = at_.single_ids(count)

    def followers(ids: np.ndarray, n: np.ndarray) -> np.ndarray:
        inner = np.ones(len(ids), bool)
        inner[np.cumsum(n) - 1] = False  # nothing follows the end of a text
        inner = np.flatnonzero(inner)
        return ids[inner] * (at_.SINGLE + 1) + single[ids[inner + 1]]

    follows = sum_places(encoded, n_ids * (at_.SINGLE + 1), followers).reshape(n_ids, -1)
    classes, contexts = at_.group_ids(count, follows)
    counts = sum_places(encoded, (at_.CONTEXTS + 1) * n_ids,
                        lambda ids, n: at_.last_contexts(contexts[ids], n) * n_ids + ids).reshape(-1, n_ids)
    model = at_.Model.new(np.stack([np.bincount(classes, own, at_.CLASSES) for own in counts]))

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [*_read_ids(batches)]
        if read:
            ids, n = (np.concatenate([x[i] for x in read]) for i in (0, 1))
            n = n[:int(np.searchsorted(np.cumsum(n), 1_000_000, "right")) or 1]
            ids = ids[:n.sum()]
            model.train(classes[ids], contexts[ids], n, 0.01)
            yield pa.RecordBatch.from_pydict({"weights": [model.flat().tobytes()]})

    row = sample_rows(encoded, first_texts, "ids").mapInArrow(begin, "weights binary").first()
    weights = np.frombuffer(bytes(row["weights"]), np.float32) if row else model.flat()
    model = model.with_flat(weights)

    def refine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = model.with_flat(weights.copy()), 0
        for ids, n in _read_ids(batches):
            own.train(classes[ids], contexts[ids], n, 0.002)
            tokens += len(ids)
        if tokens:
            flat = np.append(own.flat().astype(np.float64), 1) * tokens
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], names=["place", "value"])

    sums = encoded.select("ids").mapInArrow(refine, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(len(weights) + 1)
    flat[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    if flat[-1]:
        model = model.with_flat(flat[:-1] / flat[-1])
    return IdModel(model, classes, contexts, id_shares(counts, classes, contexts), int(flat[-1]))


def score_texts(docs: DataFrame, learn: Column, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                end_id: int = 49_407, n_ids: int = 49_408) -> DataFrame:
    """Score every whole text by word frequencies and by the attention model.

    Models learn from all rows where ``learn`` is true.  Returns the id, ``learned``,
    ``n_tokens`` (words and one end), ``n_known`` of them seen in training,
    ``train_tokens``, ``base_score`` and ``score`` (both log10 probabilities).
    Words are compared without A-Z case.  A null or empty text is its end alone.
    Repeated rows are scored alike, and all count in training."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`"), F.coalesce(learn, F.lit(False)).alias("learn"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"))
    parts, vocabulary, tokens = word_scores(rows)
    n_learned = rows.where("learn").count()
    tokens, vocabulary = tokens + n_learned, vocabulary + (n_learned > 0)
    encoded = encode_texts(rows, tokenizer_file, end_id)
    model = train_attention(encoded.where("learn"), n_ids)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *(model.score(ids, n) for ids, n in _read_ids([batch]))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)], names=[id_col, "learned", "text_key", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = encoded.mapInArrow(score, f"`{id_col}` {kind}, learned boolean, text_key long, score double")
    end = float(np.log10(n_learned + 0.5))
    n_tokens = F.col("words") + 1
    base = F.col("value") + end - n_tokens * float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    return scored.join(parts, "text_key").select(
        id_col, "learned", n_tokens.alias("n_tokens"), (F.col("known") + int(n_learned > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
