"""Mixing documents to target token shares of domains.

A classifier learned from labelled texts gives each document a soft membership
in every domain.  Projected-gradient least squares then finds a nonnegative rate
for each document so that the expected tokens of each domain match their target.
All gradients lie along the memberships, so one weight per domain states every
document's rate, and a step needs one aggregation of a few sums.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.functions.ranking import materialise
from vestis.llm.quality_rules import SPACES

SLOTS = 4096
EVIDENCE_WORDS = 50


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def learn_domains(labelled: DataFrame, domains: list[str], most_texts: int = 10_000) -> dict[str, list[float]]:
    """Log probability of each word slot in each domain, from at most about ``most_texts``
    texts of ``labelled`` (text, domain); other domains and nulls are left out."""
    known = labelled.where(F.col("domain").isin(domains))
    share = min(1.0, most_texts / max(known.count(), 1))
    counts = (known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
              .select("domain", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("domain", _slot(F.col("word")).alias("slot")).count().collect())
    table = {d: [0.5] * SLOTS for d in domains}
    for row in counts:
        table[row["domain"]][row["slot"]] += row["count"]
    return {d: [math.log(x / sum(own)) for x in own] for d, own in table.items()}


def add_memberships(docs: DataFrame, chances: Mapping[str, list[float]], text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``membership``, the probability of each domain in the order of ``chances``.

    A long text counts as ``EVIDENCE_WORDS`` words of its average kind, so mixed
    texts keep mixed memberships.  A text without words belongs to all alike."""
    first, *others = chances.values()

    def evidence(slots: Column, own: list[float]) -> Column:
        values = F.split(F.lit(",".join(f"{a - b:.6g}" for a, b in zip(own, first))), ",").cast("array<double>")
        return F.aggregate(slots, F.lit(0.0), lambda total, i: total + F.get(values, i))

    def odds(slots: Column) -> Column:
        against = [evidence(slots, own) for own in others]
        fade = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(F.size(slots), F.lit(1)))
        return F.struct(F.size(slots).cast("long").alias("n"), F.array(F.lit(0.0), *[x * fade for x in against]).alias("odds"))

    found = F.transform(F.array(F.transform(_words(F.col(f"`{text_col}`")), _slot)), odds)[0]
    size = len(chances)
    raised = F.transform(F.col("_vestis_odds.odds"), lambda x: F.exp(x - F.array_max("_vestis_odds.odds")))
    return (docs.withColumn("_vestis_odds", found).withColumn("_vestis_raised", raised)
            .withColumn("n_words", F.col("_vestis_odds.n"))
            .withColumn("membership", F.transform("_vestis_raised", lambda x: x / sum(
                (F.get("_vestis_raised", F.lit(k)) for k in range(1, size)), F.get("_vestis_raised", F.lit(0)))))
            .drop("_vestis_odds", "_vestis_raised"))


def rate(weights: list[float], least: float, most: float) -> Column:
    """A document's rate when a token of each domain weighs that much."""
    return F.greatest(F.lit(least), F.least(F.lit(most), _free_rate(weights)))


def _free_rate(weights: list[float]) -> Column:
    return 1 - sum((F.get("membership", F.lit(k)) * w for k, w in enumerate(weights)), F.lit(0.0))


def find_rates(facts: DataFrame, shares: list[float], least: float = 0.0, most: float = 8.0,
               close: float = 1e-3) -> tuple[list[float], float]:
    """Weights for ``rate`` that bring the domains' expected tokens to ``shares`` of the
    total, and the largest share still missed.

    ``facts`` has ``n_words`` and ``membership``.  The total is that of all
    documents; with a ``least`` rate of one or more it grows as needed.  Rates stay as near to one as the shares allow.  Each round
    sums, over the documents whose rate can still move, how tokens answer to the
    weights, takes the least-squares step and projects the rates onto their
    limits.  It stops when every share is within ``close`` or no step brings
    them nearer."""
    facts = materialise(facts.select("n_words", "membership"))
    size = len(shares)

    def totals(weights: list[float]) -> tuple[np.ndarray, np.ndarray]:
        own = [F.get("membership", F.lit(k)) for k in range(size)]
        now = rate(weights, least, most)
        free = F.when(_free_rate(weights).between(least, most), F.col("n_words")).otherwise(0)
        sums = [F.sum(F.col("n_words") * now * m) for m in own] + [F.sum(free * a * b) for i, a in enumerate(own) for b in own[i:]]
        row = [x or 0.0 for x in facts.agg(*sums).first()]
        answers = np.zeros((size, size))
        answers[np.triu_indices(size)] = row[size:]
        return np.array(row[:size]), answers + np.triu(answers, 1).T

    weights, target = np.zeros(size), np.array(shares)
    have, answers = totals([0.0] * size)
    whole = have.sum()
    if not whole > 0:
        return [0.0] * size, 0.0
    grows = least >= 1

    def missed(have: np.ndarray) -> np.ndarray:
        return have / have.sum() - target if grows else have / whole - target

    miss, length = missed(have), 1.0
    while np.abs(miss).max() > close and length > 1e-3:
        slopes = (answers - np.outer(have / have.sum(), answers.sum(0))) / have.sum() if grows else answers / whole
        tried = weights + length * np.linalg.lstsq(slopes, miss, rcond=1e-9)[0]
        after, its_answers = totals([float(w) for w in tried])
        if np.linalg.norm(missed(after)) < 0.999 * np.linalg.norm(miss):
            weights, have, answers, miss, length = tried, after, its_answers, missed(after), min(1.0, 2 * length)
        else:
            length /= 4
    return [float(w) for w in weights], float(np.abs(miss).max())


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], text_col: str = "text",
                  least: float = 0.0, most: float = 8.0, keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``membership`` (in the order of ``targets``) and ``rate``, how often
    to use each document, from ``least`` to ``most``; they replace columns of their names.

    ``labelled`` has text and domain; ``targets`` are the domains' token shares
    (scaled to sum to one).  Every row keeps its place, also repeated ones.  Where
    the limits on rates forbid the targets, a warning says how far off they stay.
    Without ``keep_text`` texts are read only once and left out of the result."""
    chances = learn_domains(labelled, list(targets))
    known = add_memberships(docs, chances, text_col)
    if not keep_text:
        known = materialise(known.drop(text_col))
    shares = [x / sum(targets.values()) for x in targets.values()]
    weights, gap = find_rates(known, shares, least, most)
    if gap > 1e-3:
        warnings.warn(f"a domain's share of tokens stays {gap:.4f} from its target", stacklevel=2)
    return known.withColumn("rate", rate(weights, least, most))


def repeat_by_rate(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each row as often as its rate says; a fraction is rounded by a hash of the id."""
    draw = F.pmod(F.xxhash64(F.lit("rate"), F.col(f"`{id_col}`")), F.lit(1 << 20)) / (1 << 20)
    times = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    return docs.withColumn("_vestis_copy", F.explode(F.sequence(F.lit(0), times))).where("_vestis_copy > 0").drop("_vestis_copy")
