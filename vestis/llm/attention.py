"""A small causal self-attention model over classes of subword ids, in NumPy.

Frequent ids are classes of their own; the others are grouped by what follows
them.  What stands before a token is told apart more finely, by contexts: more
frequent ids of their own, and the classes of the others.  The model predicts the
next class from the last context and from attention over the current and the
previous block of tokens, so the windows overlap and each token is scored once.
An id's share of its class completes its probability.

In place of ``exp(z)``, attention weights and the factors by which they change a
class's share after the last context are ``(1 + z / 4) ** 4``: near it, positive and
found in a fraction of the time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES, SINGLE, WIDTH, BLOCK = 64, 44, 16, 16
CONTEXTS = 256
START = CONTEXTS  # stands before the first token
LEAST = np.float32(1e-6)  # keeps every factor positive
_SHAPES = {"embed": (CONTEXTS + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
           "distance": (2 * BLOCK,), "out": (WIDTH, CLASSES)}

_AWAY = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]  # how far back a token is
_SHOWN = (_AWAY >= 0).astype(np.float32)
_AWAY = np.maximum(_AWAY, 0)
_ALL = np.ones(max(CLASSES, 2 * BLOCK), np.float32)  # a product with it sums faster than sum()


def single_ids(count: np.ndarray) -> np.ndarray:
    """The class of every id that has one of its own, ``SINGLE`` for the others."""
    classes = np.full(len(count), SINGLE)
    classes[np.argsort(-count, kind="stable")[:SINGLE]] = np.arange(SINGLE)
    return classes


def group_ids(count: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class and the context of every id, from its ``count`` and from how often
    each of the ``single_ids`` classes ``follows`` it."""
    order, classes = np.argsort(-count, kind="stable"), single_ids(count)
    rest = order[SINGLE:]
    profile = np.sqrt(follows[rest] / np.maximum(count[rest], 1)[:, None])
    weight = np.sqrt(count[rest])[:, None]
    middle = (profile * weight**2).sum(0) / max((weight**2).sum(), 1)
    _, _, axes = np.linalg.svd((profile - middle).T @ ((profile - middle) * weight**2))
    by_kind = np.argsort((profile - middle) @ axes[0], kind="stable")
    mass = np.cumsum(count[rest][by_kind] + 1e-3)
    classes[rest[by_kind]] = SINGLE + np.minimum(mass / mass[-1] * (CLASSES - SINGLE), CLASSES - SINGLE - 1).astype(int)
    contexts, own = classes.copy(), order[SINGLE:SINGLE + CONTEXTS - CLASSES]
    contexts[own] = CLASSES + np.arange(len(own))
    return classes, contexts


def in_blocks(ids: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the texts' tokens in rows of ``BLOCK``, each text from a new row:
    the flat place of every token, its text, and whether a row begins a text."""
    rows = -(-n // BLOCK)
    first = np.cumsum(rows) - rows
    text_of = np.repeat(np.arange(len(n)), n)
    begins = np.zeros(int(rows.sum()), bool)
    begins[first[n > 0]] = True
    return np.arange(len(ids)) + np.repeat(first * BLOCK - np.cumsum(n) + n, n), text_of, begins


@dataclass
class Model:
    weights: dict[str, np.ndarray]
    after: np.ndarray  # probability of the next class given the last context

    @classmethod
    def new(cls, pairs: np.ndarray) -> "Model":
        """An untrained model; ``pairs``: tokens by last context and class."""
        rng = np.random.default_rng(5)
        weights = {k: (rng.standard_normal(s) * 0.2).astype(np.float32) for k, s in _SHAPES.items()}
        weights["out"] *= 0.05
        pairs = pairs + 5 * (pairs.sum(0) + 0.1) / (pairs.sum() + 0.1 * CLASSES)
        return cls(weights, (pairs / pairs.sum(1, keepdims=True)).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[k].ravel() for k in _SHAPES])

    def with_flat(self, values: np.ndarray) -> "Model":
        ends = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])
        parts = np.split(values.astype(np.float32), ends[:-1])
        return Model({k: p.reshape(s) for (k, s), p in zip(_SHAPES.items(), parts)}, self.after)

    def _factor(self, root: np.ndarray) -> np.ndarray:
        """``root ** 4``, never zero."""
        out = root * root
        out *= out
        out += LEAST
        return out

    def _forward(self, last: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """``last``: context before each token, in rows.  The first row has no previous one."""
        w = self.weights
        of = lambda name, by=1.0: (w["embed"] @ w[name] * np.float32(by))[last]  # a product for each context, not each token
        query, key, value = of("query", WIDTH**-0.5), of("key"), of("value")
        both = lambda y: np.concatenate([np.concatenate([np.zeros_like(y[:1]), y[:-1]]), y], 1)
        keys, values = both(key), both(value)
        bend = (query / np.float32(4)) @ keys.transpose(0, 2, 1)
        bend += np.float32(1)
        score = self._factor(bend)
        score *= np.exp(w["distance"])[_AWAY] * _SHOWN
        score[begins, :, :BLOCK] = 0
        seen = score @ values
        total = (score @ _ALL[:2 * BLOCK])[..., None]
        seen /= total
        return query, keys, values, bend, score, total, seen, seen.reshape(-1, WIDTH) @ (w["out"] / np.float32(4)) + np.float32(1)

    def log_chance(self, last: np.ndarray, begins: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target class."""
        share = self._factor(self._forward(last, begins)[-1])
        share *= self.after[last.ravel()]
        return np.log(share[np.arange(len(share)), target.ravel()] / (share @ _ALL[:CLASSES]))

    def slopes(self, last: np.ndarray, begins: np.ndarray, target: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss over ``real`` tokens."""
        w = self.weights
        query, keys, values, bend, score, total, seen, root = self._forward(last, begins)
        x, score, factor = w["embed"][last], score / total, self._factor(root)
        miss = factor * self.after[last.ravel()]
        miss /= miss.sum(1, keepdims=True)
        miss[np.arange(len(miss)), target.ravel()] -= 1
        miss *= root * root * root / factor
        miss *= (real.ravel() / max(real.sum(), 1))[:, None].astype(np.float32)
        out = {"out": seen.reshape(-1, WIDTH).T @ miss}
        d_seen = (miss @ w["out"].T).reshape(seen.shape)
        d_score = d_seen @ values.transpose(0, 2, 1)
        d_score = score * (d_score - (d_score * score).sum(2, keepdims=True))
        out["distance"] = np.bincount(_AWAY.ravel(), d_score.sum(0).ravel(), 2 * BLOCK).astype(np.float32)
        d_score *= bend * bend * bend / self._factor(bend)

        def own(y: np.ndarray) -> np.ndarray:  # what came from the previous row goes back to it
            total = y[:, BLOCK:].copy()
            total[:-1] += y[1:, :BLOCK]
            return total

        d_key, d_value = own(d_score.transpose(0, 2, 1) @ query), own(score.transpose(0, 2, 1) @ d_seen)
        d_query = d_score @ keys / np.float32(WIDTH**0.5)
        flat = lambda y: y.reshape(-1, WIDTH)
        for name, d in (("query", d_query), ("key", d_key), ("value", d_value)):
            out[name] = flat(x).T @ flat(d)
        d_x = flat(d_query @ w["query"].T + d_key @ w["key"].T + d_value @ w["value"].T)
        out["embed"] = np.stack([np.bincount(last.ravel(), d_x[:, i], CONTEXTS + 1) for i in range(WIDTH)], 1).astype(np.float32)
        return out

    def train(self, classes: np.ndarray, contexts: np.ndarray, n: np.ndarray, rate: float, rows_at_once: int = 256) -> None:
        """Adam steps over the texts' classes and contexts (end to end, ``n`` per text)."""
        last, target, begins, real = arrange(classes, contexts, n)
        first = {k: np.zeros(s, np.float32) for k, s in _SHAPES.items()}
        second, step = {k: v.copy() for k, v in first.items()}, 0
        for at in range(0, len(last), rows_at_once):
            part, step = slice(at, at + rows_at_once), step + 1
            for k, slope in self.slopes(last[part], begins[part], target[part], real[part]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)


def last_contexts(contexts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The context before each token; ``START`` at the start of a text."""
    before = np.concatenate([[START], contexts[:-1]])
    before[(np.cumsum(n) - n)[n > 0]] = START
    return before


def arrange(classes: np.ndarray, contexts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of last contexts, of targets, which rows begin a text, and which places are real."""
    place, _, begins = in_blocks(classes, n)
    last, target = np.full(len(begins) * BLOCK, START), np.zeros(len(begins) * BLOCK, np.int64)
    last[place], target[place] = last_contexts(contexts, n), classes
    real = np.zeros(len(last), bool)
    real[place] = True
    return last.reshape(-1, BLOCK), target.reshape(-1, BLOCK), begins, real.reshape(-1, BLOCK)


def score_texts(model: Model, classes: np.ndarray, contexts: np.ndarray, n: np.ndarray, rows_at_once: int = 128) -> np.ndarray:
    """Natural log probability of each text's classes."""
    last, target, begins, _ = arrange(classes, contexts, n)
    chance = np.zeros(last.size)
    for at in range(0, len(last), rows_at_once):
        back = min(at, 1)  # the row before gives context and is scored already
        part = slice(at - back, at + rows_at_once)
        found = model.log_chance(last[part], begins[part], target[part])[back * BLOCK:]
        chance[at * BLOCK:at * BLOCK + len(found)] = found
    place, text_of, _ = in_blocks(classes, n)
    return np.bincount(text_of, chance[place], len(n))
