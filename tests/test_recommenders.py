"""The top-k kernel, SVD scoring and ALS against brute force and properties."""

from __future__ import annotations

import datetime as dt
import gc
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from vestis.operators.recommend import collaborative, topk
from vestis.operators.recommend.interactions import interaction_weights
from vestis.operators.recommend.singular import right_singular_vectors
from vestis.session import garbage_collected, written


def _brute(queries, items, k, excl, cosine=False):
    out = {}
    ids = sorted(items)
    mat = np.array([items[i] for i in ids], dtype=float)
    for cust, q in queries.items():
        s = mat @ np.asarray(q, dtype=float)
        if cosine:
            d = np.linalg.norm(mat, axis=1) * np.linalg.norm(q)
            s = np.divide(s, d, out=np.zeros_like(s), where=d > 0)
        cand = [(round(float(s[j]), 9), ids[j]) for j in range(len(ids)) if ids[j] not in excl.get(cust, set())]
        cand.sort(key=lambda t: (-t[0], t[1]))
        out[cust] = [p for _, p in cand[:k]]
    return out


@pytest.mark.parametrize("block_rows", [topk.BLOCK_ROWS, 7])
@pytest.mark.parametrize("cosine", [False, True])
def test_top_k_matches_brute_force_with_ties(spark, block_rows, cosine):
    rng = np.random.default_rng(5)
    # Few distinct item vectors, so many scores tie exactly.
    protos = rng.integers(0, 3, size=(4, 2)).astype(float)
    items = {f"p{j:03d}": protos[j % 4].tolist() for j in range(40)}
    queries = {f"c{i}": rng.integers(-2, 3, size=2).astype(float).tolist() for i in range(25)}
    excl = {c: {f"p{j:03d}" for j in rng.choice(40, size=rng.integers(0, 40), replace=False)} for c in queries}
    excl["c0"] = set(items)  # bought everything: no rows
    qdf = spark.createDataFrame([(c, [0, 1], q, sorted(excl[c])) for c, q in queries.items()],
                                "customer_id string, q_keys array<int>, q_vals array<double>, exclude array<string>")
    idf = spark.createDataFrame(list(items.items()), "product_id string, vector array<double>")
    got = topk.top_k(qdf, idf, 7, cosine=cosine, block_rows=block_rows).toPandas()
    want = _brute(queries, items, 7, excl, cosine)
    for c in queries:
        rows = got[got.customer_id == c].sort_values("rank")
        assert list(rows.product_id) == want[c], c
        assert list(rows["rank"]) == list(range(1, len(rows) + 1))


def test_short_items_are_not_read_once_lists_are_full(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 3)) * np.repeat([10.0, 1.0, 0.1], 200)[:, None]
    items = spark.createDataFrame([(f"p{i:03d}", v.tolist()) for i, v in enumerate(vectors)], "product_id string, vector array<double>")
    monkeypatch.setattr(topk, "new_run_dir", lambda *_: str(tmp_path))
    queries = topk.dense_query(spark.createDataFrame([("c", [1.0, 2.0, 3.0])], "customer_id string, v array<double>"), "v")
    queries = queries.withColumn("exclude", F.array(F.lit("p001")))
    got = topk.top_k(queries, items, 5, block_rows=50).collect()
    assert [r.product_id for r in got] == _brute({"c": [1, 2, 3]}, {f"p{i:03d}": v for i, v in enumerate(vectors)}, 5, {"c": {"p001"}})["c"]
    read, blocks = [], topk._blocks
    monkeypatch.setattr(topk, "_blocks", lambda *a: (read.append(b.longest) or b for b in blocks(*a)))
    list(topk._search(str(tmp_path), 5, 3, False, 50)([queries.toPandas()]))
    assert len(read) < len(list(blocks(str(tmp_path), 50))) / 2 and read == sorted(read, reverse=True)


def _lines(spark):
    rng = np.random.default_rng(11)
    rows, line = [], 0
    for c in range(30):
        group = c % 3
        for p in rng.choice(12, size=rng.integers(2, 7), replace=False):
            if p % 3 == group or rng.random() < 0.2:
                line += 1
                rows.append((line, f"c{c:02d}", f"p{p:02d}", dt.datetime(2026, 1, 1), float(rng.integers(10, 100)),
                             int(rng.integers(1, 3)), float(rng.choice([0.0, 0.5]))))
    return spark.createDataFrame(rows, "line_id long, customer_id string, product_id string, "
                                       "order_date timestamp_ntz, revenue double, quantity int, discount_rate double")


def test_svd_scores_match_numpy(spark):
    lines = _lines(spark)
    weights = interaction_weights(lines)
    w = weights.toPandas()
    custs, prods = sorted(w.customer_id.unique()), sorted(w.product_id.unique())
    a = np.zeros((len(custs), len(prods)))
    for r in w.itertuples():
        a[custs.index(r.customer_id), prods.index(r.product_id)] = r.weight
    k = min(4, min(a.shape) - 1)
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    v = vt[:k].T
    scores = a @ v @ v.T
    factors = collaborative.svd_item_factors(weights, n_factors=4)
    audience = spark.createDataFrame([(c,) for c in custs], "customer_id string")
    got = collaborative.svd_candidates(audience, lines, weights, factors, 5).toPandas()
    assert len(got) > 0
    for r in got.itertuples():
        i, j = custs.index(r.customer_id), prods.index(r.product_id)
        assert a[i, j] == 0.0
        assert r.score == pytest.approx(scores[i, j], abs=1e-6)


def test_singular_vectors_match_numpy_after_several_blocks(spark):
    rng = np.random.default_rng(8)
    a = np.where(rng.random((400, 150)) < 0.1, rng.random((400, 150)), 0.0)
    a[0] = 5.0  # one customer with every product
    rows = [(f"c{i}", f"p{j:03d}", float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    weights = spark.createDataFrame(rows, "customer_id string, product_id string, weight double")
    got = right_singular_vectors(weights, 5).orderBy("product_id").toPandas()
    v = np.stack(got["vector"])
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    assert v.shape == (150, 5)
    assert np.abs(v @ v.T - vt[:5].T @ vt[:5]).max() < 1e-8


def test_singular_vectors_of_a_matrix_of_lower_rank(spark):
    """Every customer buys the same basket, once or twice: only one singular value is above 0."""
    rows = [(f"c{i}", f"p{j}", float((1 + i % 2) * (j + 1))) for i in range(6) for j in range(5)]
    weights = spark.createDataFrame(rows, "customer_id string, product_id string, weight double")
    got = collaborative.svd_item_factors(weights, 3).orderBy("product_id").toPandas()
    v, basket = np.stack(got["vector"]), np.arange(1, 6)
    assert v.shape == (5, 3)
    assert np.allclose(v @ (v.T @ basket), basket)
    assert collaborative.svd_item_factors(weights.where("product_id = 'p0'"), 3).isEmpty()


def _clustered_lines(spark):
    """Three groups of customers; each buys three of its group's four products."""
    rng = np.random.default_rng(2)
    rows, line = [], 0
    for c in range(90):
        group = c % 3
        own = [p for p in range(12) if p % 3 == group]
        for p in rng.choice(own, size=3, replace=False):
            line += 1
            rows.append((line, f"c{c:02d}", f"p{p:02d}", dt.datetime(2026, 1, 1), 50.0, 1, 0.0))
    return spark.createDataFrame(rows, "line_id long, customer_id string, product_id string, "
                                       "order_date timestamp_ntz, revenue double, quantity int, discount_rate double")


def test_als_frees_its_files_in_every_iteration(spark):
    assert collaborative.als_estimator(4).getCheckpointInterval() == 1


def test_queries_are_computed_once_for_search_and_exclusions(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    audience = spark.createDataFrame([(f"c{i:02d}",) for i in range(5)], "customer_id string")
    queries = topk.unit_query(audience.mapInArrow(counted, audience.schema))
    got = {r.customer_id: r.exclude for r in topk.with_exclusions(queries, _clustered_lines(spark)).collect()}
    assert sorted(got) == [f"c{i:02d}" for i in range(5)] and all(len(x) == 3 for x in got.values())
    assert made.value == 5


def test_repeated_purchases_are_combined_before_customers_are_chosen(spark):
    """One account may hold a large share of all lines; the choice sends its rows to one task."""
    lines = _clustered_lines(spark)
    queries = topk.unit_query(spark.createDataFrame([("c01",), ("c02",)], "customer_id string"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lists = topk.with_exclusions(queries, lines.unionByName(lines))
        plan = lists._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [customer_id" in plan.split("Join LeftSemi")[1]
        assert {r.customer_id: len(r.exclude) for r in lists.collect()} == {"c01": 3, "c02": 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _files_left(spark, most: float = float("inf")) -> int:
    """Shuffle and block files on disk, once they are down to ``most`` or after ten seconds."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    for _ in range(50):
        if disk.getAllFiles().size() <= most:
            break
        time.sleep(0.2)
    return disk.getAllFiles().size()


def test_written_tables_leave_no_shuffle_files(spark):
    before = _files_left(spark)
    _, rows = written(spark.range(1000).repartition(7, "id"), "numbers")
    assert _files_left(spark, before) <= before
    assert rows.count() == 1000


def test_shuffle_files_of_dropped_data_go_with_the_garbage(spark):
    before = _files_left(spark)
    assert spark.sparkContext.parallelize([(i, i) for i in range(100)], 8).groupByKey(8).count() == 100
    gc.collect()
    with garbage_collected(spark, 0.2):
        assert _files_left(spark, before) <= before


def test_als_recommends_only_unbought_and_favours_co_bought(spark):
    lines = _clustered_lines(spark)
    weights = interaction_weights(lines)
    ratings, cust, prod = collaborative.als_inputs(weights)
    model = collaborative.fit_als(ratings, {"rank": 3, "max_iter": 15})
    factors = collaborative.als_factor_table(model, cust, prod)
    audience = weights.select("customer_id").distinct()
    got = collaborative.als_candidates(audience, lines, factors, 1).toPandas()
    bought = {(r.customer_id, r.product_id) for r in lines.select("customer_id", "product_id").collect()}
    assert len(got) == 90
    assert not any((r.customer_id, r.product_id) in bought for r in got.itertuples())
    same_group = np.mean([int(r.product_id[1:]) % 3 == int(r.customer_id[1:]) % 3 for r in got.itertuples()])
    assert same_group > 0.8


def test_customers_without_history_get_no_candidates(spark):
    lines = _lines(spark)
    weights = interaction_weights(lines)
    audience = spark.createDataFrame([("nobody",)], "customer_id string")
    assert collaborative.popularity_candidates(audience, lines, weights, 5).count() == 0
    assert weights.where(F.col("weight").isNull()).count() == 0


def test_hybrid_lists_hold_their_properties(spark, sf001):
    from vestis.plans import recommending
    from vestis.sources import Tables
    recs = recommending.hybrid_recommendations_standin(spark, sf001).toPandas()
    t = Tables(spark, sf001)
    bought = {(r.customer_id, r.product_id) for r in t.lines.select("customer_id", "product_id").collect()}
    assert len(recs) > 0
    assert not any((r.customer_id, r.product_id) in bought for r in recs.itertuples())
    for _, rows in recs.groupby("customer_id"):
        assert len(rows) <= 10
        ordered = rows.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, len(rows) + 1))
        scores = list(ordered.reranked_score.round(9))
        assert scores == sorted(scores, reverse=True)
    cat = t.catalog.toPandas().set_index("product_id")
    invest_content = recs[(recs.quadrant == "INVEST") & (recs.source == "content_based")]
    assert all((cat.loc[p, "discount_rate"] if cat.loc[p, "discount_rate"] == cat.loc[p, "discount_rate"] else 0.0) < 0.15
               for p in invest_content.product_id)
