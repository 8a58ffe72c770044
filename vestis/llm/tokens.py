"""Subword ids of whole texts, encoding each distinct word once.

A tokenizer that never joins characters across white space gives a text the ids
of its words, one after another.  Words repeat, so their ids are remembered
from text to text within a task.
"""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pyarrow as pa

from vestis.llm.text import spread

MOST_WORDS = 400_000
RUN = 1_000
END_OF_PIECE = "</w>"


class WordTokenizer:
    """Encodes texts with a tokenizer file.

    Each task makes its own and drops it at its end: a Python worker that goes on
    to other tasks keeps neither the vocabulary nor the words it has met."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith(END_OF_PIECE)]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes | int, int] = {}  # an end id stands for itself
        self.ids = np.zeros(1 << 20, np.uint32)
        self.begin = np.zeros(MOST_WORDS, np.int64)
        self.count = np.zeros(MOST_WORDS, np.int64)
        self.used = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str], pieces: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end and their number per word.

        Where ids mark the end of a piece and every word has as many ``pieces``, many
        words are encoded in one go; if the marks don't add up, each is on its own."""
        if pieces and self.closes.any():
            runs = [np.array(x, np.uint32) for x in self._encode([" ".join(words[i:i + RUN]) for i in range(0, len(words), RUN)])]
            flat = np.concatenate([np.zeros(0, np.uint32), *runs])
            ends = np.flatnonzero(self.closes[flat]) + 1
            if len(ends) == pieces * len(words):
                return flat, np.diff(ends[pieces - 1::pieces], prepend=0)
        ids = self._encode(words)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum())), counts

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of new words: letters alone, letters and one mark, and others."""
        kinds: tuple[list[bytes], ...] = ([], [], [])
        texts: tuple[list[str], ...] = ([], [], [])
        for word in new:
            text = word.decode()
            pieces = 1 if text.isalpha() else 2 if text[:-1].isalpha() and text[-1] in ".,;:!?" else 0
            kinds[pieces].append(word)
            texts[pieces].append(text)
        found = [self._encode_words(own, pieces) for pieces, own in enumerate(texts)]
        self._remember([w for own in kinds for w in own], *(np.concatenate([x[i] for x in found]) for i in (0, 1)))

    def _remember(self, words: list, flat: np.ndarray, counts: np.ndarray) -> None:
        first, n = len(self.number), len(words)
        if first + n > len(self.begin):
            more = np.zeros(first + n, np.int64)
            self.begin, self.count = np.concatenate([self.begin, more]), np.concatenate([self.count, more])
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.begin[first:first + n] = self.used + np.cumsum(counts) - counts
        self.count[first:first + n] = counts
        self.used += len(flat)
        self.number.update(zip(words, range(first, first + n)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``, and their numbers of ids."""
        if len(self.number) > MOST_WORDS:
            self._forget()
        if end_id not in self.number:
            self._remember([end_id], np.array([end_id], np.uint32), np.array([1]))
        words, ends = [], [0]
        for body in texts.cast(pa.binary()).to_pylist():
            if body:
                words += body.split()
            words.append(end_id)
            ends.append(len(words))
        number = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(number < 0)
        if len(unknown):
            new = [words[i] for i in unknown]
            self._learn(list(dict.fromkeys(new)))
            number[unknown] = np.fromiter(map(self.number.__getitem__, new), np.int64, len(new))
        counts = self.count[number]
        n_ids = np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])
        return self.ids[spread(self.begin[number], counts)], n_ids
