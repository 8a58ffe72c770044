"""Quality rules over whole texts, run as a short-circuit cascade.

Each rule rejects a text by one measure.  Before the run, every rule's cost and
share of rejections are estimated on a sample; the rules are then tried in the
order of rejections per second, and a text rejected by one is not shown to the
next.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text to drop; it may use the text and the measures."""

    name: str
    rejects: Column


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the text holds at least twice."""

    def count(ws: Column) -> Column:
        windows = F.slice(
            F.transform(ws, lambda w, i: F.struct(F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"),
                                                  i.alias("i"))),
            1, F.greatest(F.size(ws) - 2, F.lit(0)))
        twice = _let(F.sort_array(windows), lambda s: F.filter(
            s, lambda x, j: (x["h"] == F.get(s, j + 1)["h"]) | (x["h"] == F.get(s, j - 1)["h"])))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # A window at x adds the words that the last one did not cover.
        return F.aggregate(
            places, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")))["n"]

    return _let(words, count)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of every whole text (null: all zero), replacing columns of their names.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    repeats = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (docs.withColumn("_vestis_words", words)
            .withColumns({"n_words": F.size("_vestis_words").cast("long"),
                          "word_chars": F.length(_without(text, SPACES)).cast("long"),
                          "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
                          "n_dup_lines": repeats.cast("long"),
                          "n_repeat_words": _repeated_words(F.col("_vestis_words"))})
            .drop("_vestis_words"))


def standard_rules(text_col: str = "text") -> list[Rule]:
    """Limits for web prose: words of usual length, few symbols, capitals and repeated lines."""
    text, words = F.col(f"`{text_col}`"), F.col("n_words")
    capitals = F.length(text) - F.length(_without(text, CAPITALS))
    return [
        Rule("word_length", (F.col("word_chars") < 2.5 * words) | (F.col("word_chars") > 14 * words)),
        Rule("symbols", F.col("n_symbols") > 0.1 * words),
        Rule("repeated_lines", 3 * F.col("n_dup_lines") > F.length(text) - F.length(_without(text, "\n")) + 1),
        Rule("capitals", 2 * capitals > F.col("word_chars")),
    ]


def order_rules(measured: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejections per second on the first ``sample_rows`` rows, best first."""
    sample = measured.limit(sample_rows).persist()
    try:
        rows = sample.count()
        rated = []
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            rated.append(((rejected + 1) / (rows + 2) / (time.perf_counter() - began), rule))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(rated, key=lambda x: -x[0])]


def apply_rules(measured: DataFrame, rules: Sequence[Rule], passed: Column | None = None) -> DataFrame:
    """Add ``rejected_by``: the first rule in the given order that rejects the text, or null.

    Rows where ``passed`` is false are left out of the cascade (null as well).
    A rule that gives null does not reject."""
    first = F.when(~passed, F.lit(None).cast("string")) if passed is not None else F
    for rule in rules:
        first = first.when(rule.rejects, F.lit(rule.name))
    return measured.withColumn("rejected_by", first)
