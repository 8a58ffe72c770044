"""URL filtering by path templates learned per host.

The paths of each host form a tree of segments.  From the root down, a segment
keeps its own branch only if it is frequent among its siblings and its labelled
pages differ from theirs by more than chance; all others - page numbers, slugs,
and branches that behave alike - merge into one wildcard.  A template is
rejected when the smoothed share of good labels under it is too low.

Hosts may be as large as they like: urls are first summed by the shape of their
path, and every later step handles sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.functions.ranking import materialise

_COUNTS = ("n", "n_labelled", "n_good")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.
    Path: from there up to ``?``, ``#`` or the end.  Both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, else nulls.

    A rule is a host and the start of a path, like ``example.com/news/``; it fits
    the host, its subdomains, and paths that begin so."""
    rule = verdict = F
    for text, decision in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(decision))
    if not rules:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return rule, verdict


def _shape(path: Column) -> Column:
    """The path's segments with every number written as ``0``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.concat_ws("/", F.transform(segments, lambda s: F.regexp_replace(s, "[0-9]+", "0")))


def _can_part(leaves: DataFrame, level: int, least_labels: int) -> DataFrame:
    """Templates whose urls still differ from ``level`` on and whose labels could tell them apart."""
    rest = F.xxhash64(F.slice(F.split("shape", "/"), level + 1, 1 << 30))
    return (leaves.groupBy("host", "template")
            .agg(F.sum("n_labelled").alias("n"), F.sum("n_good").alias("good"), F.min(rest).alias("low"), F.max(rest).alias("high"))
            .where((F.col("n") > least_labels) & (F.col("good") > 0) & (F.col("good") < F.col("n")) & (F.col("low") < F.col("high")))
            .select("host", "template", F.lit(True).alias("grows")))


def learn_templates(urls: DataFrame, labelled: DataFrame, depth: int = 4, least_share: float = 0.02,
                    least_labels: int = 20, z: float = 3.0, prior_weight: float = 10.0,
                    least_purity: float = 0.5) -> DataFrame:
    """Templates of ``urls`` (host, path), judged by ``labelled`` (host, path, good 0 or 1).

    A segment is kept apart from its siblings if it has ``least_share`` of their
    urls and ``least_labels`` labels, and the good share of its labels is ``z``
    standard errors off theirs.  Past ``depth`` segments, a branch goes on as long
    as its labels could split it; what follows then counts as one wildcard.
    Purity is the good share smoothed with ``prior_weight`` labels of average
    purity.  Returns host, shape, template, purity and verdict."""
    shape = _shape(F.col("path")).alias("shape")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    leaves = (urls.select("host", shape, one.alias("n"), none.alias("n_labelled"), none.alias("n_good"))
              .unionAll(labelled.where(F.col("good").isNotNull())
                        .select("host", shape, none, one, F.col("good").cast("long")))
              .groupBy("host", "shape").agg(*[F.sum(c).alias(c) for c in _COUNTS])
              .withColumn("template", F.lit("")))
    leaves = materialise(leaves)
    total = leaves.agg(F.max(F.size(F.split("shape", "/"))).alias("depth"), F.sum("n_labelled").alias("labels"),
                       F.sum("n_good").alias("good")).first()
    for level in range(total["depth"] or 0):
        split = leaves.withColumn("segment", F.coalesce(F.get(F.split("shape", "/"), F.lit(level)), F.lit("")))
        grows = F.lit(True)
        if level >= depth:
            growing = _can_part(leaves, level, least_labels)
            if growing.isEmpty():
                break
            split, grows = split.join(growing, ["host", "template"], "left"), F.col("grows")
        branches = split.groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in _COUNTS])
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in _COUNTS])
        own, others = F.col("n_labelled"), F.col("all_n_labelled") - F.col("n_labelled")
        pooled = F.col("all_n_good") / F.col("all_n_labelled")
        error = F.sqrt(pooled * (1 - pooled) * (1 / own + 1 / others))
        gap = F.abs(F.col("n_good") / own - (F.col("all_n_good") - F.col("n_good")) / others)
        apart = (branches.where(own >= least_labels).join(parents, ["host", "template"])
                 .where((F.col("n") >= least_share * F.col("all_n")) & (others > 0)).where(gap > z * error)
                 .select("host", "template", "segment", F.lit(True).alias("apart")))
        step = F.when((F.col("segment") == "") | grows.isNull(), "").when(F.col("apart"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        leaves = materialise(split.join(apart, ["host", "template", "segment"], "left")
                             .withColumn("template", F.concat("template", step)).drop("segment", "apart", "grows"))
    average = (total["good"] or 0) / total["labels"] if total["labels"] else 1.0
    purity = (F.sum("n_good") + prior_weight * average) / (F.sum("n_labelled") + prior_weight)
    judged = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return leaves.select("host", "shape", "template").join(judged, ["host", "template"]).withColumn(
        "verdict", F.when(F.col("purity") < least_purity, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = (), id_col: str = "page_id",
               url_col: str = "url", depth: int = 4, **how) -> DataFrame:
    """Allow or block every url, by the longest fitting rule or else by its template.

    ``labelled`` holds urls (``url_col``) and whether they are ``good`` (0, 1 or
    null).  Returns one row per page: id, host, path, rule, verdict, template and
    purity.  A url without a host belongs to the empty host's empty template.
    Without any label nothing is blocked by template."""

    def parsed(df: DataFrame, *more: Column) -> DataFrame:
        host, path = host_and_path(F.col(f"`{url_col}`"))
        return df.select(*more, host.alias("host"), path.alias("path"))

    urls = parsed(pages, F.col(f"`{id_col}`"))
    learned = learn_templates(urls, parsed(labelled, F.col("good")), depth, **how)
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    return (urls.withColumn("shape", _shape(F.col("path"))).join(learned, ["host", "shape"], "left")
            .select(id_col, "host", "path", rule.alias("rule"),
                    F.coalesce(decision, "verdict", F.lit("allow")).alias("verdict"), "template", "purity"))
