"""What is bought in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_COMPANIONS = 10
PIECE = 500


def _pairs(baskets: DataFrame, piece: int) -> DataFrame:
    """Both products of every pair in a basket, the smaller id first.

    A basket of more than ``piece`` products is cut, and each pair of its pieces is
    dealt to a task of its own."""
    size = F.size("products")
    pieces = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / piece).cast("int")),
                         lambda i: F.slice("products", i * piece + 1, F.lit(piece)))
    whole = baskets.where(size.between(2, piece)).select(F.col("products").alias("ours"), F.col("products").alias("theirs"))
    cut = (baskets.where(size > piece).select(pieces.alias("pieces"))
           .select(F.posexplode("pieces").alias("i", "ours"), "pieces")
           .select("ours", F.explode(F.slice("pieces", F.col("i") + 1, F.size("pieces"))).alias("theirs"))
           .repartition(F.xxhash64("ours", "theirs")))
    return (whole.unionByName(cut).select(F.explode("ours").alias("a"), "theirs")
            .select("a", F.explode("theirs").alias("b")).where("a < b"))


def companions(lines: DataFrame, n: int = N_COMPANIONS, piece: int = PIECE) -> DataFrame:
    """The ``n`` products that share most baskets with each product.

    A basket is what one customer bought at one time.  ``score`` is the number of
    shared baskets over the geometric mean of both products' baskets, so products
    that are in every other basket anyway do not lead every list.  Ties go to the
    smaller companion id; lines without a customer or product are left out."""
    bought = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = (bought.groupBy("customer_id", "order_date")
               .agg(F.sort_array(F.collect_set("product_id")).alias("products")).select("products"))
    sizes = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: sizes.select(F.col("product").alias(side), F.col("n").cast("double").alias(f"n_{side}"))
    scored = (_pairs(baskets, piece).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_baskets"))
              .join(of("a"), "a").join(of("b"), "b")
              .withColumn("score", F.round(F.col("shared_baskets") / F.sqrt(F.col("n_a") * F.col("n_b")), 9)))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), F.asc("companion_id"))
    return (scored.select(F.inline(both), "shared_baskets", "score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n))
