"""Missing, unknown and repeated values in the purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import money_sum

CHECKED = ("customer_id", "product_id", "revenue", "discount_rate", "quantity", "category", "is_drop", "channel", "returns")
UNKNOWN = ("unknown_product", "unknown_category", "unknown_channel")
PROBLEMS = (*(f"missing_{c}" for c in CHECKED), *UNKNOWN, "repeated_line")


def input_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, distinct customers and gross revenue touched by each problem.

    One row per problem, also when it never occurs: a null in a checked column,
    a product that the catalog lacks, a category or channel without rates of
    its own (text must match exactly), and every row of a ``line_id`` beyond
    its first.  A line may have several problems."""
    known = catalog.select("product_id", F.lit(True).alias("_known")).distinct()
    found = {f"missing_{c}": F.col(c).isNull() for c in CHECKED} | {
        "unknown_product": F.col("product_id").isNotNull() & F.col("_known").isNull(),
        "unknown_category": ~F.col("category").isin(*P.CATEGORY_RETURN_MULTIPLIERS),
        "unknown_channel": ~F.col("channel").isin(*P.CAC_BY_CHANNEL)}
    named = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in found.items()]))
    rows = lines.join(known, "product_id", "left").select(F.explode(named).alias("problem"), "customer_id", "revenue")
    repeats = (lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("customer_id"),
                                            F.min("revenue").alias("revenue"))
               .where("n > 1").withColumn("_again", F.explode(F.sequence(F.lit(2), F.col("n"))))
               .select(F.lit("repeated_line").alias("problem"), "customer_id", "revenue"))
    counts = rows.unionByName(repeats).groupBy("problem").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("gross_revenue"))
    every = lines.sparkSession.createDataFrame([(p,) for p in PROBLEMS], "problem string")
    none = F.lit(0).cast("long")
    return every.join(counts, "problem", "left").select(
        "problem", F.coalesce("lines", none).alias("lines"), F.coalesce("customers", none).alias("customers"),
        F.coalesce("gross_revenue", F.lit(0.0)).alias("gross_revenue"))
