"""Lifetime-value queries and the lifetime-value job over a folder of input tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import ts_lit
from vestis.functions.ranking import materialise
from vestis.operators import costs, ltv, rfm
from vestis.operators.boosting import BoostedTrees
from vestis.plans.registry import ModelRegistry
from vestis.plans.segmentation import LINES_CTE, RFM_SCORES_SQL, sql_rounded_avg, sql_rounded_sum
from vestis.plans.settings import RunSettings
from vestis.plans.store import StageStore, folder_key
from vestis.session import case_sensitive, new_run_dir
from vestis.sources import Tables, write_table

BACKTEST_CUTOFF = dt.datetime(2025, 6, 10)
BACKTEST_HORIZON_END = dt.datetime(2026, 6, 10)

# --- reference SQL -------------------------------------------------------------

BEHAVIOUR_CTE = LINES_CTE + """,
tot AS (
  SELECT customer_id, min(order_date) AS first_order,
         coalesce(sum(revenue), 0.0) AS total,
         coalesce(sum(revenue) FILTER (WHERE coalesce(discount_rate >= 0.4, false)), 0.0) AS outlet_rev,
         coalesce(sum(revenue) FILTER (WHERE coalesce(is_drop, false)), 0.0) AS drop_rev
  FROM lines GROUP BY customer_id
),
ts AS (SELECT DISTINCT customer_id, order_date FROM lines),
lagged AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
  FROM ts
),
gaps AS (
  SELECT customer_id, count(*) AS n,
         avg(floor((epoch_us(order_date) - epoch_us(prev)) / 86400000000.0)) FILTER (WHERE prev IS NOT NULL)
           AS mean_gap
  FROM lagged GROUP BY customer_id
),
behaviour AS (
  SELECT t.customer_id,
         floor((epoch_us(snap.s) - epoch_us(first_order)) / 86400000000.0)::BIGINT AS tenure_days,
         (month(first_order) BETWEEN 2 AND 7)::INTEGER AS first_season,
         CASE WHEN total = 0 THEN 0.0 ELSE outlet_rev / total END AS outlet_revenue_share,
         CASE WHEN total = 0 THEN 0.0 ELSE drop_rev / total END AS drop_revenue_share,
         total / g.n AS avg_order_value,
         CASE WHEN g.n >= 2 THEN mean_gap ELSE 0.0 END::DOUBLE AS avg_days_between_orders
  FROM tot t JOIN gaps g ON g.customer_id = t.customer_id, snap
)
"""

CUSTOMER_BEHAVIOUR_FEATURES_SQL = "WITH" + BEHAVIOUR_CTE + "SELECT * FROM behaviour"

CATEGORY_REVENUE_SHARE_SQL = "WITH" + LINES_CTE + """,
per_cat AS (
  SELECT customer_id, category, coalesce(sum(revenue), 0.0) AS rev
  FROM lines WHERE category IS NOT NULL GROUP BY customer_id, category
)
SELECT customer_id, category,
       coalesce(CASE WHEN sum(rev) OVER (PARTITION BY customer_id) = 0 THEN 0.0
                     ELSE rev / sum(rev) OVER (PARTITION BY customer_id) END, 0.0) AS share
FROM per_cat
"""

PROXY_LABELS_CTE = LINES_CTE + """,
proxy AS (
  SELECT customer_id,
         coalesce(sum(revenue * (1 - coalesce(discount_rate, 0.0))), 0.0)::DOUBLE AS forward_revenue_12m
  FROM lines GROUP BY customer_id
)
"""

PROXY_LTV_LABELS_SQL = "WITH" + PROXY_LABELS_CTE + "SELECT * FROM proxy"

FORWARD_REVENUE_LABELS_SQL = "WITH" + LINES_CTE + """
SELECT customer_id,
       coalesce(sum(revenue * (1 - coalesce(discount_rate, 0.0)))
                FILTER (WHERE order_date >= TIMESTAMP '2025-06-10 00:00:00'
                          AND order_date < TIMESTAMP '2026-06-10 00:00:00'), 0.0)::DOUBLE AS forward_revenue_12m
FROM lines GROUP BY customer_id
HAVING count(*) FILTER (WHERE order_date < TIMESTAMP '2025-06-10 00:00:00') > 0
"""

LTV_TRAINING_SET_SQL = "WITH" + LINES_CTE + """,
customers AS (SELECT DISTINCT customer_id FROM lines),
lab AS (
  SELECT c.customer_id, greatest(coalesce(r.forward_revenue_12m, 0.0), 0.0) AS label
  FROM customers c LEFT JOIN revenue_labels r ON r.customer_id = c.customer_id
)
SELECT customer_id, label, ln(1 + label) AS target FROM lab
"""

LTV_METRICS_STANDIN_SQL = f"""
WITH scores AS ({RFM_SCORES_SQL}),
t AS (
  SELECT s.customer_id, ln(1 + greatest(coalesce(r.forward_revenue_12m, 0.0), 0.0)) AS target,
         ln(1 + greatest(s.monetary, 0.0)) AS p
  FROM scores s LEFT JOIN revenue_labels r ON r.customer_id = s.customer_id
)
SELECT round_even(1 - sum((target - p) ^ 2) / sum((target - (SELECT avg(target) FROM t)) ^ 2), 4) AS train_r2,
       round_even(avg(abs(target - p)), 4) AS train_mae_log
FROM t
"""

TIERS_TAIL = """
proxy AS (
  SELECT customer_id,
         coalesce(sum(revenue * (1 - coalesce(discount_rate, 0.0))), 0.0)::DOUBLE AS forward_revenue_12m
  FROM lines GROUP BY customer_id
),
vals AS (SELECT customer_id, greatest(forward_revenue_12m, 0.0) AS predicted_ltv_12m FROM proxy),
cuts AS (SELECT quantile_cont(predicted_ltv_12m, [0.4, 0.7, 0.9]) AS q FROM vals),
tiers AS (
  SELECT customer_id, predicted_ltv_12m,
         CASE WHEN predicted_ltv_12m <= q[1] THEN 'bronze' WHEN predicted_ltv_12m <= q[2] THEN 'silver'
              WHEN predicted_ltv_12m <= q[3] THEN 'gold' ELSE 'platinum' END AS ltv_tier
  FROM vals, cuts
)
"""
TIERS_CTE = LINES_CTE + "," + TIERS_TAIL

LTV_TIERS_STANDIN_SQL = "WITH" + TIERS_CTE + "SELECT * FROM tiers"

SEGMENT_LTV_STANDIN_SQL = "WITH" + TIERS_CTE + f""",
scores AS ({RFM_SCORES_SQL})
SELECT s.segment, count(*)::BIGINT AS customers,
       {sql_rounded_avg("predicted_ltv_12m", 2)} AS avg_ltv,
       round_even(quantile_cont(predicted_ltv_12m, 0.5), 2) AS median_ltv,
       {sql_rounded_sum("predicted_ltv_12m", 2)} AS total_ltv,
       round_even(quantile_cont(predicted_ltv_12m, 0.9), 2) AS p90_ltv
FROM tiers t LEFT JOIN scores s ON s.customer_id = t.customer_id
GROUP BY s.segment ORDER BY avg_ltv DESC, s.segment
"""


# --- building blocks ------------------------------------------------------------

def build_features(lines: DataFrame, snapshot: dt.datetime, scores: DataFrame | None = None) -> DataFrame:
    """The compact feature table (category shares in a map) for ``lines`` at ``snapshot``."""
    if scores is None:
        scores = rfm.rfm_scores(lines, snapshot=snapshot)
    return ltv.feature_table(scores, ltv.behaviour_features(lines, snapshot), ltv.category_shares(lines))


def label_source(labels: DataFrame | None) -> str:
    return "labels" if labels is not None and not labels.isEmpty() else "proxy"


class LtvRun:
    """Features, training data, the fitted model and its outputs for one input
    folder, with the expensive pieces kept in the stage store."""

    def __init__(self, spark: SparkSession, folder: str, params: dict | None = None,
                 use_labels: bool = True, settings: RunSettings = RunSettings(), tables: Tables | None = None):
        self.spark, self.settings = spark, settings
        self.params = {**P.GBT_PARAMS, **settings.model, **(params or {})}
        self.tables = tables or Tables(spark, folder)
        self.store = StageStore(spark, self.tables, extra=settings.stage_key())
        self.use_labels = use_labels
        self._snapshot = settings.snapshot

    @property
    def lines(self) -> DataFrame:
        return self.settings.known_lines(self.tables.lines)

    @property
    def snapshot(self) -> dt.datetime:
        if self._snapshot is None:
            self._snapshot = rfm.snapshot_value(self.lines)
        return self._snapshot

    def scores(self) -> DataFrame:
        return self.store.table("rfm_scores", lambda: rfm.rfm_scores(
            self.lines, snapshot=self.snapshot, **self.settings.scoring))

    def features(self) -> DataFrame:
        return self.store.table("ltv_features", lambda: build_features(self.lines, self.snapshot, self.scores()))

    def categories(self) -> list[str]:
        """The category list the model's feature vector is laid out by, kept
        in the store with the model."""
        saved = self.store.table("ltv_categories", lambda: self.spark.createDataFrame(
            [(i, c) for i, c in enumerate(ltv.category_names(self.lines))], "position int, category string"))
        return [r["category"] for r in saved.orderBy("position").collect()]

    def feature_names(self) -> list[str]:
        return ltv.feature_names(self.categories())

    def assembled(self) -> DataFrame:
        return ltv.assemble(self.features(), self.categories())

    def given_labels(self) -> DataFrame | None:
        """Forward revenue if the run is given any."""
        labels = self.tables.find("revenue_labels") if self.use_labels else None
        return labels if label_source(labels) == "labels" else None

    def labels(self) -> DataFrame:
        """The given labels, or else what each customer has spent so far."""
        given = self.given_labels()
        return ltv.proxy_labels(self.lines) if given is None else given

    def customer_costs(self) -> DataFrame:
        """Each customer's P&L; service is estimated from the lines without a contact log or with an empty one."""
        contacts = self.tables.find("contact_log")
        if contacts is not None and contacts.isEmpty():
            contacts = None
        rate = {k: v for k, v in self.settings.costing.items() if k == "cost_per_contact"}
        return self.store.table("customer_costs", lambda: costs.customer_pnl(
            costs.line_costs(self.lines, self.snapshot, **self.settings.costing), self.scores(), contacts, **rate))

    def saved_predictions(self) -> DataFrame:
        """The predictions as the lifetime-value job wrote them, running it when it has not."""
        saved = self.store.read("ltv_predictions")
        return write_outputs(self) if saved is None else saved

    def training(self) -> DataFrame:
        return ltv.training_set(self.features(), self.labels())

    def _tag(self) -> str:
        return f"gbt-{'given' if self.use_labels else 'proxy'}-" + "-".join(f"{k}{v}" for k, v in sorted(self.params.items()))

    def model(self) -> BoostedTrees:
        data = ltv.model_frame(self.assembled(), self.training())
        return self.store.model(self._tag(), lambda: ltv.fit_model(data, self.params), BoostedTrees)

    def fit_and_validate(self) -> None:
        """Fit the final model and run the cross-validation concurrently (both
        are kept in the store); they share only the cached feature table."""
        self.features()
        self.categories()
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(self.model), pool.submit(self.cross_validation)]
            for job in jobs:
                job.result()

    def predictions_log(self) -> DataFrame:
        return ltv.predict_log(self.model(), self.assembled())

    def cross_validation(self) -> DataFrame:
        def build():
            data = ltv.model_frame(self.assembled(), self.training())
            res = ltv.cross_validate(data, self.params)
            return self.spark.createDataFrame([(res["cv_mae_log"], res["cv_baseline_mae_log"])],
                                              "cv_mae_log double, cv_baseline_mae_log double")
        return self.store.table(f"cv-{self._tag()}", build)

    def predictions(self) -> DataFrame:
        money = ltv.to_money(self.predictions_log())
        tiered = ltv.assign_tiers(money)
        return tiered.join(self.scores().select("customer_id", "segment"), "customer_id", "left").select(
            "customer_id", "predicted_ltv_12m", "ltv_tier", "segment")

    def metrics(self) -> DataFrame:
        scored = self.predictions_log().join(self.training().select("customer_id", "target"), "customer_id")
        train = ltv.fit_metrics(scored)
        return self.cross_validation().select("cv_mae_log").crossJoin(train)

    def importance(self) -> DataFrame:
        pairs = ltv.feature_importance(self.model(), self.feature_names())
        return self.spark.createDataFrame(pairs, "feature string, importance double")


# --- queries --------------------------------------------------------------------

def customer_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure, first season, outlet and drop shares, basket value and purchase gaps."""
    lines = Tables(spark, folder).lines
    return ltv.behaviour_features(lines, rfm.snapshot_value(lines))


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's share of gross revenue by category, in long form."""
    return ltv.category_shares(Tables(spark, folder).lines)


def ltv_features(spark: SparkSession, folder: str) -> DataFrame:
    """The wide lifetime-value feature table.

    Its share columns are named by the exact category text, which may differ in
    case alone, so it belongs to a session that tells such names apart."""
    lines = Tables(case_sensitive(spark), folder).lines
    compact = build_features(lines, rfm.snapshot_value(lines))
    return ltv.wide_features(compact, ltv.category_names(lines))


def proxy_ltv_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Historical net revenue per customer, the label when no forward labels exist."""
    return ltv.proxy_labels(Tables(spark, folder).lines)


def forward_revenue_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue in the twelve months after the backtest cutoff."""
    return ltv.forward_labels(Tables(spark, folder).lines, BACKTEST_CUTOFF, BACKTEST_HORIZON_END)


def ltv_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labels aligned to the feature customers, with the log target."""
    t = Tables(spark, folder)
    customers = t.lines.select("customer_id").distinct()
    return ltv.training_set(customers, t.labels)


def ltv_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the boosted-tree model (kept in the stage store) and return its
    in-sample log-space predictions."""
    return LtvRun(spark, folder).predictions_log()


def ltv_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated MAE of the model in log space."""
    return LtvRun(spark, folder).cross_validation().select("cv_mae_log")


def ltv_metrics_standin(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample metrics with ln(1 + max(monetary, 0)) as the prediction."""
    t = Tables(spark, folder)
    scores = rfm.rfm_scores(t.lines)
    train = ltv.training_set(scores.select("customer_id"), t.labels)
    pred = scores.select("customer_id", F.log1p(F.greatest("monetary", F.lit(0.0))).alias("prediction_log"))
    return ltv.fit_metrics(train.join(pred, "customer_id"))


def ltv_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted 12-month value, value tier and RFM segment for every customer."""
    return LtvRun(spark, folder).predictions()


def standin_values(lines: DataFrame) -> DataFrame:
    """Historical net revenue, floored at 0, standing in for predicted value."""
    return ltv.proxy_labels(lines).select(
        "customer_id", F.greatest("forward_revenue_12m", F.lit(0.0)).alias("predicted_ltv_12m"))


def ltv_tiers_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Value tiers by exact percentile cuts of the stand-in value."""
    return ltv.assign_tiers(standin_values(Tables(spark, folder).lines))


def ltv_tiers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Value tiers from approximate percentile cuts (one pass, bounded memory)."""
    return ltv.assign_tiers(standin_values(Tables(spark, folder).lines), approximate=True)


def segment_ltv_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Per RFM segment value statistics, with the stand-in value."""
    lines = Tables(spark, folder).lines
    return ltv.segment_value(standin_values(lines), rfm.rfm_scores(lines))


def ltv_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Feature importances of the fitted model, largest first."""
    return LtvRun(spark, folder).importance()


def ltv_backtest(spark: SparkSession, folder: str, cutoff: dt.datetime = BACKTEST_CUTOFF,
                 horizon_end: dt.datetime = BACKTEST_HORIZON_END) -> DataFrame:
    """Train on history before ``cutoff`` against the following twelve months'
    net revenue; report cross-validated and baseline errors."""
    held_out = backtest_predictions(spark, folder, cutoff, horizon_end)
    errors = ltv.fold_errors(held_out)
    stats = held_out.agg(F.count(F.lit(1)).alias("customers"), F.avg("target").alias("m")).first()
    base = held_out.agg(F.avg(F.abs(F.col("target") - F.lit(stats["m"])))).first()[0]
    return spark.createDataFrame([(int(stats["customers"]), float(errors["cv_mae_log"]), float(base))],
                                 "customers bigint, cv_mae_log double, baseline_mae_log double")


def backtest_data(spark: SparkSession, folder: str, cutoff: dt.datetime,
                  horizon_end: dt.datetime) -> tuple[DataFrame, list[str]]:
    """Features of the history before ``cutoff`` with the following net revenue as
    target, and the features' names."""
    lines = Tables(spark, folder).lines
    history = lines.where(F.col("order_date") < ts_lit(cutoff))
    features, categories = materialise(build_features(history, cutoff)), ltv.category_names(history)
    training = ltv.training_set(features, ltv.forward_labels(lines, cutoff, horizon_end))
    return ltv.model_frame(ltv.assemble(features, categories), training), ltv.feature_names(categories)


def backtest_predictions(spark: SparkSession, folder: str, cutoff: dt.datetime = BACKTEST_CUTOFF,
                         horizon_end: dt.datetime = BACKTEST_HORIZON_END, params: dict | None = None) -> DataFrame:
    """Held-out predictions of every backtest customer, kept in the stage store."""
    store = StageStore(spark, Tables(spark, folder), extra=("backtest", cutoff, horizon_end, sorted((params or {}).items())))
    return store.table("held_out", lambda: ltv.held_out_predictions(
        backtest_data(spark, folder, cutoff, horizon_end)[0], params))


def ltv_calibration(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Predicted against realised value per tenth of the backtest's customers."""
    realised = ltv.forward_labels(Tables(spark, folder).lines, BACKTEST_CUTOFF, BACKTEST_HORIZON_END)
    return ltv.calibration(backtest_predictions(spark, folder, params=params), realised)


def fit_value_model(spark: SparkSession, folder: str, name: str, cutoff: dt.datetime = BACKTEST_CUTOFF,
                    horizon_end: dt.datetime = BACKTEST_HORIZON_END, params: dict | None = None) -> None:
    """Fit a model on the history before ``cutoff`` against the revenue that followed
    and keep it under ``name``."""
    data, names = backtest_data(spark, folder, cutoff, horizon_end)
    ModelRegistry(spark).keep(name, ltv.fit_model(data, params), names)


def score_with_kept_model(spark: SparkSession, folder: str, name: str, out_dir: str) -> DataFrame:
    """Value, tier and segment of every customer by the model kept under ``name``.

    Fits nothing and fails if no such model is kept.  Writes ``ltv_predictions``
    under ``out_dir``."""
    model, names = ModelRegistry(spark).load(name)
    lines = Tables(spark, folder).lines
    snapshot = rfm.snapshot_value(lines)
    scores = materialise(rfm.rfm_scores(lines, snapshot=snapshot))
    values = ltv.to_money(ltv.predict_log(model, ltv.assemble_by_name(build_features(lines, snapshot, scores), names)))
    rows = ltv.assign_tiers(values).join(scores.select("customer_id", "segment"), "customer_id", "left")
    write_table(rows.select("customer_id", "predicted_ltv_12m", "ltv_tier", "segment"), f"{out_dir}/ltv_predictions")
    return spark.read.parquet(f"{out_dir}/ltv_predictions")


def ltv_scoring_job(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Score today's customers with the model an earlier run kept for this folder.

    The first run for a folder fits and keeps that model; later ones, in this
    application or another, only score, whatever lines have come since."""
    name = f"value-{folder_key(folder)}"
    if not ModelRegistry(spark).has(name):
        fit_value_model(spark, folder, name, params=params)
    return score_with_kept_model(spark, folder, name, new_run_dir(spark, "ltv_scoring"))


def ltv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lifetime-value job: features, model, predictions, tiers and metrics.
    Writes ``ltv_predictions``, ``ltv_metrics`` and ``ltv_feature_importance``
    to the stage store (replacing earlier output) and keeps the fitted model."""
    return write_outputs(LtvRun(spark, folder))


def write_outputs(run: LtvRun) -> DataFrame:
    """Fit and write everything the lifetime-value job gives; returns the predictions."""
    run.fit_and_validate()
    preds = run.store.write("ltv_predictions", run.predictions())
    run.store.write("ltv_metrics", run.metrics())
    run.store.write("ltv_feature_importance", run.importance())
    return preds
