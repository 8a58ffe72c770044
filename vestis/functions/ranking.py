"""Exact ranks and quantiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row to
one task.  Instead rows are range-partitioned on the sort key and sorted within
each partition; a row's rank is the count of rows in earlier partitions plus
its position in its own.  Range boundaries are sampled, so the positioned
table is checkpointed (reliably, in the shared checkpoint folder) before the
per-partition counts are taken: a recomputed partition after an executor loss
reads the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vestis.session import shared_dir, shuffles_freed

_PART_SHIFT = 33
_ROW_MASK = (1 << _PART_SHIFT) - 1


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value (a null group is still a group)."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint in the shared folder and read
    it back: later passes (counts, cuts, statistics, output) scan the
    customer-level result instead of recomputing it from the lines."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def exact_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank",
               group_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank column in ``order_by`` order (within ``group_by`` groups).

    ``order_by`` should make rows unique (include the key) when ranks must be
    unique and reproducible; with ties the relative order of tied rows is
    arbitrary.  Grouped ranks are global ranks over (group, order) minus the
    group's starting rank, so a group holding most rows is still split across
    many tasks.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group_by] + list(order_by)
    n = num_partitions or _partitions(df)
    with shuffles_freed(df.sparkSession):
        positioned = (
            df.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_vestis_pos", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    part = F.shiftright(F.col("_vestis_pos"), _PART_SHIFT)
    counts = positioned.groupBy(part.alias("_vestis_part")).agg(F.count(F.lit(1)).alias("_vestis_n"))
    # One row per partition: the running count is a tiny single-task window.
    offsets = counts.select(
        "_vestis_part",
        (F.sum("_vestis_n").over(Window.orderBy("_vestis_part")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_vestis_n")).alias("_vestis_offset"),
    )
    ranked = (
        positioned.join(F.broadcast(offsets), part == F.col("_vestis_part"))
        .withColumn(rank_col,
                    F.col("_vestis_offset") + F.col("_vestis_pos").bitwiseAND(F.lit(_ROW_MASK)) + 1)
        .drop("_vestis_part", "_vestis_offset")
    )
    if group_by:
        starts = ranked.groupBy(*group_by).agg(F.min(rank_col).alias("_vestis_start"))
        # Groups are few (scores, segments); joining on their key would gather each in one task.
        ranked = (_join_null_safe(ranked, F.broadcast(starts), list(group_by), "left")
                  .withColumn(rank_col, F.col(rank_col) - F.col("_vestis_start") + 1)
                  .drop("_vestis_start"))
    return ranked.drop("_vestis_pos")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_by: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` (nulls ignored), per group.

    The q-quantile of n sorted values v[0..n-1] sits at position q * (n - 1):
    v[lo] + (pos - lo) * (v[hi] - v[lo]).  Returns one row per group and
    probability: ``group_by..., prob, quantile``.
    """
    values = df.select(*group_by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Equal values are split by a second key, so that a common one does not meet in one task.
    ranked = exact_rank(values.withColumn("_tie", F.monotonically_increasing_id()),
                        [F.col("_v").asc(), F.col("_tie").asc()], "_r", group_by)
    sizes = ranked.groupBy(*group_by).agg(F.count(F.lit(1)).alias("_n"))
    probs_df = df.sparkSession.createDataFrame([(float(p),) for p in probs], "prob double")
    wanted = (
        sizes.crossJoin(F.broadcast(probs_df))
        .withColumn("_pos", F.col("prob") * (F.col("_n") - 1))
        .withColumn("_lo", F.floor("_pos").cast("long") + 1)
        .withColumn("_hi", F.ceil("_pos").cast("long") + 1)
    )
    keys = list(group_by)
    lo = ranked.select(*keys, F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = ranked.select(*keys, F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    out = (
        _join_null_safe(_join_null_safe(wanted, lo, keys + ["_lo"], "left"), hi, keys + ["_hi"], "left")
        .select(*keys, "prob",
                (F.col("_vlo") + (F.col("_pos") - (F.col("_lo") - 1)) * (F.col("_vhi") - F.col("_vlo")))
                .alias("quantile"))
    )
    return out


def values_at(values: DataFrame, ranks: Sequence[int], n: int, most: int = 100_000, accuracy: int = 10_000) -> dict[int, float]:
    """The values at some 0-based ``ranks`` of the ``n`` sorted values of column ``_v``.

    Approximate percentiles give a narrow range around each rank.  Counts of what
    lies below it and at its ends either settle the rank or leave the same question
    about the few values strictly inside, until at most ``most`` are left to look
    at.  Nothing is sorted or moved."""
    if not ranks:
        return {}
    if n <= most:
        counts = values.groupBy("_v").count().toArrow().sort_by("_v")
        ends = np.cumsum(counts.column("count").to_numpy())
        return {r: float(counts.column("_v")[int(np.searchsorted(ends, r, "right"))].as_py()) for r in ranks}
    slack = 3 * n // accuracy + 1
    shares = [x / n for r in ranks for x in (max(r - slack, 0), min(r + slack, n))]
    bounds = values.agg(F.percentile_approx("_v", shares, accuracy)).first()[0]
    ranges = [(float("-inf") if r < slack else low, float("inf") if r + slack >= n else high)
              for r, low, high in zip(ranks, bounds[::2], bounds[1::2])]
    distinct = sorted(set(ranges))
    v = F.col("_v")
    counts = values.agg(*[F.count_if(c) for a, b in distinct for c in (v <= a, v < b)]).first()
    found: dict[int, float] = {}
    for i, (a, b) in enumerate(distinct):
        upto_a, before_b = counts[2 * i], counts[2 * i + 1]
        own = [r for r, x in zip(ranks, ranges) if x == (a, b)]
        found.update((r, a) for r in own if r < upto_a)
        found.update((r, b) for r in own if r >= max(upto_a, before_b))
        between = [r - upto_a for r in own if upto_a <= r < before_b]
        inner = values_at(values.where((v > a) & (v < b)), between, before_b - upto_a, most, accuracy)
        found.update((r + upto_a, x) for r, x in inner.items())
    return found


def quantile_values(df: DataFrame, value: str, probs: Sequence[float], most: int = 100_000) -> list[float | None]:
    """Exact ungrouped quantiles as Python floats, in the order of ``probs``
    (all None without a value), interpolated as in :func:`exact_quantiles`."""
    values = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = values.count()
    if not n:
        return [None] * len(probs)
    places = [float(p) * (n - 1) for p in probs]
    found = values_at(values, sorted({r for x in places for r in (math.floor(x), math.ceil(x))}), n, most)
    return [found[math.floor(x)] + (x - math.floor(x)) * (found[math.ceil(x)] - found[math.floor(x)]) for x in places]


def approx_quantile_values(df: DataFrame, value: str, probs: Sequence[float],
                           accuracy: int = 10_000) -> list[float | None]:
    """Approximate quantiles (rank error at most n / ``accuracy``), one pass."""
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("q")).collect()[0]
    return list(row["q"]) if row["q"] is not None else [None] * len(probs)
