"""Recommendation queries over a folder of input tables.

Audience: the distinct non-null customers of all campaign lists.  The
``*_standin`` queries use product popularity in place of the factorisation
and stand-in quadrants, so they are fully deterministic; the others use the
fitted ALS model kept in the stage store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import ts_lit
from vestis.functions.ranking import materialise
from vestis.operators.recommend import collaborative, content, hybrid, interactions, rerank
from vestis.operators import profit
from vestis.plans.profitmap import STANDIN_MASTER_CTE, StandinRun, saved_master
from vestis.plans.segmentation import LINES_CTE
from vestis.plans.settings import RunSettings
from vestis.plans.store import StageStore
from vestis.sources import Tables, audience_customers

BACKTEST_CUTOFF = dt.datetime(2026, 3, 10)

# --- reference SQL -------------------------------------------------------------

WEIGHTS_TAIL = """
weights AS (
  SELECT customer_id, product_id,
         sum(coalesce(CASE WHEN quantity * (revenue * (1 - coalesce(discount_rate, 0.0))) > -1
                           THEN ln(1 + quantity * (revenue * (1 - coalesce(discount_rate, 0.0)))) ELSE 0.0 END
                      * CASE WHEN coalesce(discount_rate >= 0.4, false) THEN 0.3 ELSE 1.0 END, 0.0)) AS weight
  FROM lines WHERE product_id IS NOT NULL GROUP BY customer_id, product_id
),
audience AS (SELECT DISTINCT customer_id FROM campaign_audience WHERE customer_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_id FROM lines WHERE product_id IS NOT NULL)
"""
WEIGHTS_CTE = LINES_CTE + "," + WEIGHTS_TAIL

INTERACTION_WEIGHTS_SQL = "WITH" + WEIGHTS_CTE + "SELECT * FROM weights"

PRICE_TIER_EXPR_SQL = ("CASE WHEN price IS NULL OR isnan(price) OR price < 0 THEN 'nan' WHEN price < 30 THEN 'budget' "
                       "WHEN price < 80 THEN 'mid' WHEN price < 200 THEN 'premium' ELSE 'luxury' END")

PRICE_TIER_SQL = f"""
SELECT product_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, {PRICE_TIER_EXPR_SQL} AS price_tier
FROM product_catalog
"""

CATALOG_CTE = f"""
cat AS (
  SELECT product_id, name, category, season,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END AS discount_rate,
         is_drop, CASE WHEN isnan(margin_pct) THEN NULL ELSE margin_pct END AS margin_pct
  FROM product_catalog
),
flags AS (
  SELECT product_id, CASE WHEN coalesce(discount_rate, 0.0) < 0.15 THEN 1.0 ELSE 0.0 END AS fp,
         CASE WHEN coalesce(is_drop, false) THEN 1.0 ELSE 0.0 END AS dr,
         'season_' || coalesce(season, 'unknown') AS s, 'cat_' || coalesce(category, 'unknown') AS c,
         'tier_' || {PRICE_TIER_EXPR_SQL} AS t
  FROM cat
),
fstats AS (SELECT min(fp) AS fp_lo, max(fp) AS fp_hi, min(dr) AS dr_lo, max(dr) AS dr_hi FROM flags),
features AS (
  SELECT product_id, 'is_full_price' AS feature,
         CASE WHEN fp_hi = fp_lo THEN 0.0 ELSE (fp - fp_lo) / (fp_hi - fp_lo) END AS value FROM flags, fstats
  UNION ALL SELECT product_id, 'is_drop',
         CASE WHEN dr_hi = dr_lo THEN 0.0 ELSE (dr - dr_lo) / (dr_hi - dr_lo) END FROM flags, fstats
  UNION ALL SELECT product_id, s, 1.0 FROM flags
  UNION ALL SELECT product_id, c, 1.0 FROM flags
  UNION ALL SELECT product_id, t, 1.0 FROM flags
)
"""

PRODUCT_FEATURES_SQL = "WITH" + CATALOG_CTE + "SELECT * FROM features"

PROFILES_CTE = WEIGHTS_CTE + "," + CATALOG_CTE + """,
pw AS (
  SELECT customer_id, product_id,
         sum(CASE WHEN quantity * revenue > -1 THEN ln(1 + quantity * revenue) END
             * CASE WHEN coalesce(discount_rate >= 0.4, false) THEN 0.3 ELSE 1.0 END) AS w
  FROM lines WHERE product_id IN (SELECT product_id FROM cat)
    AND quantity IS NOT NULL AND revenue IS NOT NULL AND quantity * revenue > -1
  GROUP BY customer_id, product_id
),
wt AS (SELECT customer_id, sum(w) AS w_total FROM pw GROUP BY customer_id),
profiles AS (
  SELECT pw.customer_id, f.feature, sum(pw.w * f.value) / any_value(wt.w_total) AS value
  FROM pw JOIN features f ON f.product_id = pw.product_id JOIN wt ON wt.customer_id = pw.customer_id
  WHERE wt.w_total <> 0
  GROUP BY pw.customer_id, f.feature
)
"""

CUSTOMER_PROFILES_SQL = "WITH" + PROFILES_CTE + "SELECT * FROM profiles"


def _content_sql(candidate_filter: str, n: int = 10) -> str:
    return "WITH" + PROFILES_CTE + f""",
cands AS (SELECT product_id FROM cat WHERE {candidate_filter}),
pnorm AS (SELECT customer_id, sqrt(sum(value * value)) AS nrm FROM profiles GROUP BY customer_id),
inorm AS (SELECT product_id, sqrt(sum(value * value)) AS nrm FROM features GROUP BY product_id),
pairs AS (
  SELECT a.customer_id, c.product_id FROM audience a JOIN pnorm USING (customer_id) CROSS JOIN cands c
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = a.customer_id AND b.product_id = c.product_id)
),
dots AS (
  SELECT pr.customer_id, f.product_id, sum(pr.value * f.value) AS dot
  FROM profiles pr JOIN features f ON f.feature = pr.feature
  WHERE pr.customer_id IN (SELECT customer_id FROM audience)
  GROUP BY pr.customer_id, f.product_id
),
scored AS (
  SELECT p.customer_id, p.product_id,
         CASE WHEN pn.nrm * i.nrm > 0 THEN coalesce(d.dot, 0.0) / (pn.nrm * i.nrm) ELSE 0.0 END AS score
  FROM pairs p JOIN pnorm pn ON pn.customer_id = p.customer_id JOIN inorm i ON i.product_id = p.product_id
  LEFT JOIN dots d ON d.customer_id = p.customer_id AND d.product_id = p.product_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rk
  FROM scored
)
SELECT customer_id, product_id, score, rk::INTEGER AS rank FROM ranked WHERE rk <= {n}
"""


CONTENT_RECOMMENDATIONS_SQL = _content_sql("true")
CONTENT_RECOMMENDATIONS_FULL_PRICE_SQL = _content_sql(
    "coalesce(discount_rate, 0.0) < 0.15 AND (season = 'SS' OR NOT EXISTS (SELECT 1 FROM cat WHERE season = 'SS'))")

MULTIPLIERS_CTE = f"""
attrs AS (
  SELECT product_id, coalesce(CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END, 0.0) >= 0.4 AS outlet,
         coalesce(is_drop, false) AS drp,
         coalesce(CASE WHEN isnan(margin_pct) THEN NULL ELSE margin_pct END >= 45, false) AS hm
  FROM product_catalog
),
boosts(quadrant, b_full, b_outlet, b_drop, b_hm) AS (VALUES
  {", ".join(f"('{q}', {b[0]}, {b[1]}, {b[2]}, {b[3]})" for q, b in P.QUADRANT_BOOSTS.items())}),
mult AS (
  SELECT b.quadrant, a.product_id,
         (CASE WHEN a.outlet THEN b.b_outlet ELSE b.b_full END
          * CASE WHEN a.drp THEN b.b_drop ELSE 1.0 END * CASE WHEN a.hm THEN b.b_hm ELSE 1.0 END)::DOUBLE
           AS multiplier
  FROM attrs a CROSS JOIN boosts b
)
"""

QUADRANT_MULTIPLIER_SQL = "WITH" + MULTIPLIERS_CTE + "SELECT * FROM mult"

RECOMMENDER_ROUTING_SQL = "WITH" + WEIGHTS_CTE + """,
counts AS (SELECT customer_id, count(DISTINCT product_id) AS n FROM bought GROUP BY customer_id)
SELECT a.customer_id, coalesce(c.n, 0)::BIGINT AS distinct_products,
       CASE WHEN coalesce(c.n, 0) >= 3 THEN 'collaborative' ELSE 'content_based' END AS route
FROM audience a LEFT JOIN counts c ON c.customer_id = a.customer_id
"""


def _popularity_sql(keep: int) -> str:
    return f"""
popularity AS (SELECT product_id, sum(weight) AS score FROM weights GROUP BY product_id),
pop_pairs AS (
  SELECT a.customer_id, p.product_id, p.score
  FROM audience a JOIN (SELECT DISTINCT customer_id FROM weights) h ON h.customer_id = a.customer_id
  CROSS JOIN popularity p
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = a.customer_id AND b.product_id = p.product_id)
),
pop_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rk
  FROM pop_pairs
),
pop_lists AS (
  SELECT r.customer_id, r.product_id, r.score, r.rk::INTEGER AS rank, c.name, c.category,
         CASE WHEN isnan(c.price) THEN NULL ELSE c.price END AS price, c.season,
         CASE WHEN isnan(c.margin_pct) THEN NULL ELSE c.margin_pct END AS margin_pct
  FROM pop_ranked r LEFT JOIN product_catalog c ON c.product_id = r.product_id
  WHERE r.rk <= {keep}
)
"""


COLLABORATIVE_CANDIDATES_STANDIN_SQL = ("WITH" + WEIGHTS_CTE + "," + _popularity_sql(10) +
                                        "SELECT * FROM pop_lists")

RERANK_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + "," + WEIGHTS_TAIL \
    + "," + _popularity_sql(20) + "," + MULTIPLIERS_CTE + """,
withq AS (
  SELECT l.customer_id, l.product_id, l.score, coalesce(m.quadrant, 'PROTECT') AS quadrant
  FROM pop_lists l LEFT JOIN master m ON m.customer_id = l.customer_id
),
withm AS (
  SELECT w.*, coalesce(x.multiplier, 1.0) AS multiplier
  FROM withq w LEFT JOIN mult x ON x.product_id = w.product_id
   AND x.quadrant = CASE WHEN w.quadrant IN ('PROTECT', 'INVEST', 'HARVEST', 'REDUCE') THEN w.quadrant
                         ELSE 'PROTECT' END
),
mm AS (
  SELECT *, min(score) OVER c AS smin, max(score) OVER c AS smax,
         min(multiplier) OVER c AS mmin, max(multiplier) OVER c AS mmax
  FROM withm WINDOW c AS (PARTITION BY customer_id)
),
rr AS (
  SELECT customer_id, product_id, score, multiplier, quadrant,
         0.7 * CASE WHEN smax = smin THEN 0.5 ELSE (score - smin) / (smax - smin) END
       + 0.3 * greatest(0.0, CASE WHEN mmax = mmin THEN 0.5 ELSE (multiplier - mmin) / (mmax - mmin) END - 0.5)
         AS reranked_score
  FROM mm
)
SELECT customer_id, product_id, score, multiplier, reranked_score,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(reranked_score, 9) DESC, product_id)::INTEGER
         AS rank, quadrant
FROM rr
"""


# --- building blocks --------------------------------------------------------------

class RecommendRun:
    """Inputs and shared intermediate tables of a recommendation run."""

    def __init__(self, spark: SparkSession, folder: str, settings: RunSettings = RunSettings(),
                 tables: Tables | None = None):
        self.spark, self.settings = spark, settings
        self.tables = tables or Tables(spark, folder)
        self.store = StageStore(spark, self.tables, extra=settings.stage_key())

    @property
    def lines(self) -> DataFrame:
        return self.settings.known_lines(self.tables.lines)

    @property
    def catalog(self) -> DataFrame:
        return self.tables.catalog

    @property
    def audience(self) -> DataFrame:
        return audience_customers(self.tables.audience)

    def weights(self) -> DataFrame:
        return self.store.table("interaction_weights", lambda: interactions.interaction_weights(self.lines))

    def popularity_candidates(self, customers: DataFrame, k: int) -> DataFrame:
        weights = self.weights()  # has a row for every product that a customer bought
        return collaborative.popularity_candidates(customers, weights, weights, k)

    def als_factors(self, params: dict | None = None) -> DataFrame:
        tag = "-".join(f"{k}{v}" for k, v in sorted({**P.ALS_PARAMS, **(params or {})}.items()))

        def build():
            ratings, cust, prod = collaborative.als_inputs(self.weights())
            model = self.store.model(f"als-{tag}", lambda: collaborative.fit_als(ratings, params), ALSModel)
            return collaborative.als_factor_table(model, cust, prod)
        return self.store.table(f"als_factors-{tag}", build)

    def als_candidates(self, customers: DataFrame, k: int, params: dict | None = None) -> DataFrame:
        return collaborative.als_candidates(customers, self.lines, self.als_factors(params), k)

    def svd_factors(self) -> DataFrame:
        return self.store.table("svd_factors", lambda: collaborative.svd_item_factors(self.weights()))


# --- queries --------------------------------------------------------------------

def later_buyers(lines: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Products that customers with a product before ``cutoff`` first bought later, one
    row each, and those customers."""
    bought = (lines.where(F.col("product_id").isNotNull()).groupBy("customer_id", "product_id")
              .agg(F.min("order_date").alias("first_bought")))
    before = F.col("first_bought") < ts_lit(cutoff)
    known = bought.where(before).select("customer_id").distinct()
    new = materialise(bought.where(~before).select("customer_id", "product_id").join(known, "customer_id", "left_semi"))
    return new, new.select("customer_id").distinct()


def hit_rates(routes: DataFrame, bought: DataFrame, lists: DataFrame, popular: DataFrame) -> DataFrame:
    """Per route, the share of customers who ``bought`` a product on their list, and the
    same share with ``popular`` lists.  A customer without a list is a miss."""
    hit = lambda x, name: (x.join(bought, ["customer_id", "product_id"], "left_semi").select("customer_id").distinct()
                           .withColumn(name, F.lit(1.0)))
    share = lambda name: F.avg(F.coalesce(name, F.lit(0.0))).alias(name)
    return (routes.join(hit(lists, "hit_rate"), "customer_id", "left").join(hit(popular, "popularity_hit_rate"), "customer_id", "left")
            .groupBy("route").agg(F.count(F.lit(1)).alias("customers"), share("hit_rate"), share("popularity_hit_rate")))


def recommender_backtest(spark: SparkSession, folder: str, cutoff: dt.datetime = BACKTEST_CUTOFF,
                         als_params: dict | None = None) -> DataFrame:
    """How often customers later bought what the recommenders, knowing only purchases
    before ``cutoff``, would have shown them, next to plain popularity."""
    run = RecommendRun(spark, folder, RunSettings(snapshot=cutoff))
    bought, evaluated = later_buyers(run.tables.lines, cutoff)
    routes = materialise(interactions.route_audience(evaluated, run.lines).select("customer_id", "route"))
    on_route = lambda name: routes.where(F.col("route") == name).select("customer_id")
    fetch = P.N_RECOMMENDATIONS * P.CANDIDATE_OVERFETCH
    collected = collaborative.finish(run.als_candidates(on_route("collaborative"), fetch, als_params), run.catalog, P.N_RECOMMENDATIONS)
    similar = content.content_recommendations(on_route("content_based"), run.lines, run.catalog, P.N_RECOMMENDATIONS)
    popular = collaborative.finish(run.popularity_candidates(evaluated, fetch), run.catalog, P.N_RECOMMENDATIONS)
    columns = ["customer_id", "product_id"]
    return hit_rates(routes, bought, collected.select(columns).unionByName(similar.select(columns)), popular)


def interaction_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-by-product implicit-feedback strengths."""
    return interactions.interaction_weights(Tables(spark, folder).lines)


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """ALS factors of every customer and product of the interaction table."""
    return RecommendRun(spark, folder).als_factors()


def svd_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Top 30 unbought products per audience customer by truncated SVD."""
    run = RecommendRun(spark, folder)
    return collaborative.svd_candidates(run.audience, run.lines, run.weights(), run.svd_factors(),
                                        P.N_RECOMMENDATIONS * P.CANDIDATE_OVERFETCH)


def als_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Top 30 unbought products per audience customer by the factorisation."""
    run = RecommendRun(spark, folder)
    return run.als_candidates(run.audience, P.N_RECOMMENDATIONS * P.CANDIDATE_OVERFETCH)


def collaborative_candidates_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity-ranked unbought products, finished with catalog attributes."""
    run = RecommendRun(spark, folder)
    cands = run.popularity_candidates(run.audience, P.N_RECOMMENDATIONS * P.CANDIDATE_OVERFETCH)
    return collaborative.finish(cands, run.catalog, P.N_RECOMMENDATIONS)


def collaborative_recommendations(spark: SparkSession, folder: str, season_filter=None) -> DataFrame:
    """Ten ALS recommendations per audience customer with catalog attributes."""
    run = RecommendRun(spark, folder)
    cands = run.als_candidates(run.audience, P.N_RECOMMENDATIONS * P.CANDIDATE_OVERFETCH)
    return collaborative.finish(cands, run.catalog, P.N_RECOMMENDATIONS, season_filter)


def price_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Price band of every catalog product."""
    return content.price_tiers(Tables(spark, folder).catalog)


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Content vector of every catalog product, in long form."""
    return content.product_features(Tables(spark, folder).catalog)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's taste profile over content features."""
    t = Tables(spark, folder)
    return content.customer_profiles(t.lines, t.catalog)


def content_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten content-based recommendations per audience customer."""
    run = RecommendRun(spark, folder)
    return content.content_recommendations(run.audience, run.lines, run.catalog, P.N_RECOMMENDATIONS)


def content_recommendations_full_price(spark: SparkSession, folder: str, season: str = "SS") -> DataFrame:
    """Content-based recommendations among full-price products of one season."""
    run = RecommendRun(spark, folder)
    return content.content_recommendations(run.audience, run.lines, run.catalog, P.N_RECOMMENDATIONS,
                                           season_filter=[season], full_price_only=True)


def quadrant_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    """Boost of every catalog product under each quadrant."""
    return rerank.quadrant_multipliers(Tables(spark, folder).catalog)


def standin_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    master_base = StandinRun(spark, folder).base()
    return profit.add_quadrants(profit.profitability_band(master_base)).select("customer_id", "quadrant")


def rerank_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity lists of 20 re-ranked by the stand-in quadrants."""
    run = RecommendRun(spark, folder)
    cands = run.popularity_candidates(run.audience, P.N_RECOMMENDATIONS * P.CANDIDATE_OVERFETCH)
    lists = collaborative.finish(cands, None, 2 * P.N_RECOMMENDATIONS)
    out = rerank.rerank(lists, standin_quadrants(spark, folder), run.catalog)
    return out.select("customer_id", "product_id", "score", "multiplier", "reranked_score", "rank", "quadrant")


def recommender_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Collaborative or content route for every audience customer."""
    run = RecommendRun(spark, folder)
    return interactions.route_audience(run.audience, run.lines)


def hybrid_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both recommenders once and keep them: the ALS factors (customer and
    product rows) and the content vectors of the catalog (product rows)."""
    run = RecommendRun(spark, folder)
    factors = run.als_factors().select("entity", "id", F.col("factors").alias("vector"))
    feats = run.store.table("product_features", lambda: content.product_features(run.catalog))
    names = content.feature_index(feats)
    vectors = content.item_vectors(feats, names).select(
        F.lit("content").alias("entity"), F.col("product_id").alias("id"), "vector")
    return factors.unionByName(vectors)


def _model_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    return saved_master(spark, folder).select("customer_id", "quadrant")


def hybrid_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten routed, quadrant re-ranked recommendations per audience customer."""
    run = RecommendRun(spark, folder)
    return hybrid.hybrid(run.audience, run.lines, run.catalog, _model_quadrants(spark, folder),
                         run.als_candidates, mode="reranked")


def hybrid_recommendations_standin(spark: SparkSession, folder: str) -> DataFrame:
    """The hybrid lists with popularity and stand-in quadrants."""
    run = RecommendRun(spark, folder)
    return hybrid.hybrid(run.audience, run.lines, run.catalog, standin_quadrants(spark, folder),
                         run.popularity_candidates, mode="reranked")


def hybrid_for_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Batch hybrid lists as a full run makes them."""
    run = RecommendRun(spark, folder)
    return hybrid.hybrid(run.audience, run.lines, run.catalog, _model_quadrants(spark, folder),
                         run.als_candidates, mode="segment")


def campaign_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign list's customers with their hybrid recommendations."""
    run = RecommendRun(spark, folder)
    recs = hybrid_recommendations(spark, folder)
    return hybrid.campaign_lists(run.tables.audience, recs)
