"""Collaborative candidates: popularity, ALS factorisation and truncated SVD.

All three score products for a customer as a dot product of a customer vector
with product vectors and go through the same top-k kernel with bought products
removed: popularity uses each product's total interaction weight, ALS the
learned factors, SVD the projection a V V^T of the customer's interaction row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.ranking import exact_rank
from vestis.operators.recommend import topk
from vestis.operators.recommend.singular import right_singular_vectors
from vestis.session import garbage_collected, shared_dir, written

CATALOG_ATTRIBUTES = ["name", "category", "price", "season", "margin_pct"]


def audience_with_history(audience: DataFrame, weights: DataFrame) -> DataFrame:
    return audience.select("customer_id").join(weights.select("customer_id").distinct(), "customer_id", "left_semi")


# --- popularity -------------------------------------------------------------------

def popularity_items(weights: DataFrame) -> DataFrame:
    """product_id, vector: each product's total interaction weight."""
    return (weights.groupBy("product_id").agg(F.sum("weight").alias("popularity"))
            .select("product_id", F.array("popularity").alias("vector")))


def popularity_candidates(audience: DataFrame, lines: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """The ``k`` most popular products of the interaction table that each
    audience customer with history has no line of."""
    queries = topk.with_exclusions(topk.unit_query(audience_with_history(audience, weights)), lines)
    return topk.top_k(queries, popularity_items(weights), k)


# --- ALS -------------------------------------------------------------------------

def id_index(ids: DataFrame, col: str, idx: str) -> DataFrame:
    """Dense 0-based integer ids for the distinct values of ``col``."""
    distinct = ids.select(col).distinct()
    ranked = exact_rank(distinct, [F.col(col).asc()], "_r")
    return ranked.select(col, (F.col("_r") - 1).cast("int").alias(idx))


def als_inputs(weights: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ratings with int ids, customer index, product index)."""
    cust = id_index(weights, "customer_id", "user")
    prod = id_index(weights, "product_id", "item")
    ratings = weights.join(cust, "customer_id").join(prod, "product_id").select("user", "item", "weight")
    return ratings, cust, prod


def als_estimator(blocks: int, params: Mapping | None = None) -> ALS:
    """Implicit-feedback ALS (confidence 1 + alpha x weight).

    Every iteration sends the customers' factors to the products' blocks.  Spark
    deletes those files at a checkpoint only, so each iteration makes one; it
    holds no more than the products' factors."""
    p = {**P.ALS_PARAMS, **(params or {})}
    return ALS(rank=int(p["rank"]), maxIter=int(p["max_iter"]), regParam=float(p["reg_param"]),
               alpha=float(p["alpha"]), implicitPrefs=True, seed=int(p["seed"]), userCol="user",
               itemCol="item", ratingCol="weight", coldStartStrategy="drop", checkpointInterval=1,
               numUserBlocks=blocks, numItemBlocks=blocks)


def fit_als(ratings: DataFrame, params: Mapping | None = None) -> ALSModel:
    """Fit on ``ratings`` (user, item, weight), with a block for each core unless ``params`` say otherwise.

    The ratings are written first, so that the files of the joins behind them are
    gone before the fit needs the disk.  A checkpoint frees only the files sent to
    the products' blocks; those sent to the customers' blocks go with the garbage."""
    spark = ratings.sparkSession
    shared_dir(spark)  # without a checkpoint folder nothing would be deleted
    blocks = int((params or {}).get("blocks") or max(2, spark.sparkContext.defaultParallelism))
    _, ratings = written(ratings.select("user", "item", F.col("weight").cast("float").alias("weight")), "ratings")
    with garbage_collected(spark):
        return als_estimator(blocks, params).fit(ratings)


def als_factor_table(model: ALSModel, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """entity ('customer' or 'product'), id, factors."""
    users = model.userFactors.join(cust, F.col("id") == F.col("user")).select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("id"),
        F.col("features").cast("array<double>").alias("factors"))
    items = model.itemFactors.join(prod, F.col("id") == F.col("item")).select(
        F.lit("product").alias("entity"), F.col("product_id").alias("id"),
        F.col("features").cast("array<double>").alias("factors"))
    return users.unionByName(items)


def als_candidates(audience: DataFrame, lines: DataFrame, factors: DataFrame, k: int) -> DataFrame:
    """Top ``k`` unbought products of the interaction table per audience
    customer with factors, scored by the factor dot product."""
    users = (factors.where(F.col("entity") == "customer")
             .select(F.col("id").alias("customer_id"), "factors")
             .join(audience.select("customer_id"), "customer_id", "left_semi"))
    items = factors.where(F.col("entity") == "product").select(F.col("id").alias("product_id"),
                                                               F.col("factors").alias("vector"))
    queries = topk.with_exclusions(topk.dense_query(users, "factors"), lines)
    return topk.top_k(queries, items, k)


# --- SVD -------------------------------------------------------------------------

def svd_item_factors(weights: DataFrame, n_factors: int = P.SVD_FACTORS) -> DataFrame:
    """product_id, vector: rows of V, the right singular vectors of the k
    largest singular values of the (uncentred) customer x product matrix,
    k = min(n_factors, min(customers, products) - 1)."""
    sizes = weights.agg(F.count_distinct("customer_id"), F.count_distinct("product_id")).first()
    k = min(n_factors, min(sizes) - 1)
    if k < 1:
        return weights.sparkSession.createDataFrame([], "product_id string, vector array<double>")
    return right_singular_vectors(weights, k)


def svd_candidates(audience: DataFrame, lines: DataFrame, weights: DataFrame, item_factors: DataFrame,
                   k: int) -> DataFrame:
    """Top ``k`` unbought products per audience customer in the matrix, scored
    by (a V V^T)_p for the customer's interaction row a."""
    first = item_factors.select(F.size("vector")).first()
    sums = [F.sum(F.col("weight") * F.get("vector", F.lit(i))) for i in range(first[0] if first else 0)]
    rows = (weights.join(audience.select("customer_id"), "customer_id", "left_semi").join(item_factors, "product_id")
            .groupBy("customer_id").agg(F.array(*sums).cast("array<double>").alias("factors")))
    return topk.top_k(topk.with_exclusions(topk.dense_query(rows, "factors"), lines), item_factors, k)


# --- finishing ---------------------------------------------------------------------

def finish(candidates: DataFrame, catalog: DataFrame | None, n: int,
           season_filter: Sequence[str] | None = None) -> DataFrame:
    """Season filter (after the candidate cut, so lists may come up short),
    keep the first ``n`` by rank, renumber from 1 and attach catalog columns
    (null for products missing from the catalog)."""
    c = candidates
    if season_filter and catalog is not None:
        in_season = catalog.where(F.col("season").isin(list(season_filter))).select("product_id")
        c = c.join(in_season, "product_id", "left_semi")
    # Each customer's list holds at most the candidate cut, a few dozen rows.
    order = Window.partitionBy("customer_id").orderBy(F.col("rank").asc())
    kept = c.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    if catalog is None:
        return kept.select("customer_id", "product_id", "score", "rank")
    attrs = [a for a in CATALOG_ATTRIBUTES if a in catalog.columns]
    return (kept.join(catalog.select("product_id", *attrs), "product_id", "left")
            .select("customer_id", "product_id", "score", "rank", *attrs))
