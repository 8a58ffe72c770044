"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, urls and vectors here are made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vestis.llm import (attention, language_model, mixing, near_duplicates, nearest, packing, quality, quality_rules,
                        substrings, toxicity, url_templates)
from vestis.llm import text as tx

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary, copied, nearly copied, repetitive, empty, null and long texts."""
    rng = random.Random(2)
    out: list[str | None] = [prose(rng, rng.randint(1, 220)) for _ in range(60)]
    passage = prose(rng, 45)
    out += [f"{prose(rng, 20)} {passage}\n{prose(rng, 30)}" for _ in range(3)]
    words = prose(rng, 200).split()
    out += [" ".join(words), " ".join(words), " ".join(words[:-2]), " ".join(["new", *words])]
    return [*out, None, "", " \t\n", "one", "one", "tick " * 300, prose(rng, 9000), "x" * 50_000, " é ü \x0b y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra", 7) for i, t in enumerate(texts)] + [(None, "no id here", None, None), (3, texts[3], "extra", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, bucket int").repartition(3)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_passages_match_brute_force(docs):
    rows = docs.collect()
    seen = collections.Counter(tuple(w[i:i + 35]) for r in rows for w in [split(r.text)] for i in range(len(w) - 34))
    expected = []
    for r in rows:
        w = split(r.text)
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((str(r.doc_id), len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    got = substrings.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(expected)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert substrings.remove_repeated_passages(docs.limit(0)).count() == 0


def test_packing_keeps_every_id(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = packing.pack_documents(docs, TOKENIZER, capacity=512).toPandas()
    places = packed.sort_values(["sequence_id", "offset"])
    for _, own in places.groupby("sequence_id"):
        assert list(own.offset) == list(np.cumsum(own.length) - own.length) and own.length.sum() <= 512
    one = packed[packed.doc_id.notna() & (packed.doc_id != 3)].sort_values("start")
    ids = {int(i): np.frombuffer(b"".join(own.ids), np.uint32).tolist() for i, own in one.groupby("doc_id")}
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
            for r in docs.where("doc_id <> 3").collect()}
    assert ids == want


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 10]), 10)
    assert sequence.tolist() == [1, 2, 1, 2, 0] and offset.tolist() == [0, 0, 6, 5, 0]


def test_text_measures_match_brute_force(docs):
    for r in quality_rules.text_measures(docs).collect():
        words = [w.decode() for w in split(r.text)]
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))


def test_rule_order_does_not_change_the_verdict(docs):
    measured, rules = quality_rules.text_measures(docs), quality_rules.standard_rules()
    ordered = quality_rules.order_rules(measured, rules)
    count = lambda r: quality_rules.apply_rules(measured, r).where("rejected_by IS NULL").count()
    assert {r.name for r in ordered} == {r.name for r in rules} and count(ordered) == count(rules[::-1])


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for r in docs.where("doc_id <> 3").collect():
        w = split(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    linked = {a: {b for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * max(len(sets[a] | sets[b]), 1)} for a in sets}
    got = near_duplicates.near_duplicates(docs.where("doc_id <> 3")).collect()
    assert {r.doc_id: r.n_links for r in got} == {a: len(b) for a, b in linked.items()}
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[a] == classes[b] for a in linked for b in linked[a])
    assert all(classes[a] == a for a in linked if not linked[a])


def test_vantage_point_search_is_exact_at_factor_one(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)).astype(np.float32) * rng.uniform(0.5, 2, (900, 1)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] + [1.0] * 7), (2003, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=400, block_rows=20).toPandas()
    exact = vectors.astype(float)
    for q, own in got.groupby("query_id"):
        score = (exact * exact[q]).sum(1)
        want = sorted((i for i in range(900) if i != q), key=lambda i: (-score[i], i))[:5]
        assert own.sort_values("rank").vec_id.tolist() == want
    assert got.query_id.nunique() == 45


def test_nearest_ties_go_to_the_smaller_id(spark):
    vectors = np.random.default_rng(4).integers(-1, 2, (1500, 5)).astype(float)
    vectors = vectors[(vectors != 0).any(1)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=7, shard_rows=500).toPandas()
    for q, own in got.groupby("query_id"):
        score = vectors @ vectors[q]
        want = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-score[i], i))[:7]
        assert own.sort_values("rank").vec_id.tolist() == want


def test_relaxed_search_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(30, 6))[rng.integers(0, 30, 3000)] + 0.1 * rng.normal(size=(3000, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {factor: {tuple(r) for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, factor=factor)
                      .select("query_id", "vec_id").collect()} for factor in (1.0, 0.6)}
    assert len(found[1.0]) == 1500 == len(found[0.6]) and len(found[0.6] & found[1.0]) >= 0.9 * 1500


def test_repeated_windows_meet_few_buckets():
    """Ten times the buckets must not give ten times the rows."""
    rng = random.Random(8)
    words = np.random.default_rng(5).integers(0, 2**63, 3_000).astype(np.uint64)
    anchors = substrings.window_anchors(words, np.array([0, 1_200, 1_210, 3_000]), 35)
    assert len(anchors) == 1_166 + 1_756 and len(np.unique(anchors)) < len(anchors) / 10
    text = prose(rng, 90)
    places = [substrings.window_anchors(tx.word_hashes(w), w.first, 35) for t in (text, "other words first " + text)
              for w in [tx.find_words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))]]
    assert (places[0] == places[1][3:]).all()


def test_terms_that_share_a_slot_are_all_found(monkeypatch):
    monkeypatch.setattr(toxicity, "SLOTS", 1)
    data = np.frombuffer(b"some ordinary words vilebrat", np.uint8)
    term = toxicity.distinct_terms(np.frombuffer(b"vilebrat", np.uint8), np.array([0, 8]))[1]
    assert set(term) <= set(toxicity.distinct_terms(data, np.array([0, len(data)]), np.ones(1, bool))[1])


def test_tasks_keep_no_tokenizer():
    import gc
    import pyarrow as pa
    schema = pa.schema([("start", pa.int64())])
    batch = pa.RecordBatch.from_pydict({"_vestis_body": ["some words"]})
    assert len([*packing._pack(TOKENIZER, 8, 2, 100, schema)([batch])]) == 1
    gc.collect()
    assert not [x for x in gc.get_objects() if isinstance(x, packing.WordTokenizer)]


def test_urls_by_rule_and_template(spark):
    pages = [(i, f"https://Shop.example.com/{'spam' if i % 2 else 'news'}/{i}.html?x=1") for i in range(400)]
    odd = [(1000, None), (1001, "no scheme"), (1002, "http://a.example.net"), (1003, "http://a.example.net/x#y/z")]
    table = spark.createDataFrame(pages + odd, "page_id long, url string")
    labelled = table.where("page_id < 200").withColumn("good", (F.col("page_id") % 2 == 0).cast("int"))
    got = {r.page_id: r for r in url_templates.judge_urls(table, labelled, [("net/", "block")]).collect()}
    assert all(got[i].verdict == ("block" if i % 2 else "allow") for i in range(400))
    assert (got[0].host, got[0].path, got[0].template) == ("shop.example.com", "/news/0.html", "/news/*")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (1000, 1001, 1002, 1003)] == [
        ("", "", None), ("", "", None), ("a.example.net", "", None), ("a.example.net", "/x", "net/")]


def test_classifiers_on_texts_not_learned_from(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        text, toxic, good = prose(rng, rng.randint(40, 120)), i % 6 == 0, i % 7 != 0
        if toxic:
            text += " " + rng.choice(["vilebrat", "vilestor", "grubface"])
        rows.append((i, text if good else " ".join(w + "%%%" for w in text.split()), int(toxic), int(good)))
    table = spark.createDataFrame(rows + [(-1, None, None, None), (-2, "", 0, 1)], "doc_id long, text string, toxic int, good int")
    scored = toxicity.score_toxicity(table, table.where("doc_id % 5 <> 0")).where("doc_id % 5 = 0 AND doc_id >= 0").toPandas()
    assert ((scored.toxicity >= 0.5) == (scored.toxic == 1)).mean() > 0.95
    judged = quality.score_quality(table).where("doc_id >= 0").toPandas()
    assert ((judged.quality_score >= 0.5) == (judged.good == 1)).mean() > 0.97


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(6)
    half = len(VOCABULARY) // 2
    make = lambda words: " ".join(rng.choice(words) for _ in range(rng.randint(20, 80)))
    rows = [(i, make(VOCABULARY[:half] if i % 4 else VOCABULARY[half:]), "a" if i % 4 else "b") for i in range(400)]
    table = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, domain string")
    mixed = mixing.mix_documents(table, table.select("text", "domain"), {"a": 0.5, "b": 0.5})
    tokens = mixed.select(*[F.sum(F.col("rate") * F.col("n_words") * F.col("membership")[k]) for k in (0, 1)]).first()
    assert tokens[0] / sum(tokens) == pytest.approx(0.5, abs=0.01) and mixed.where("rate < 0").count() == 0


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixing_of_mixed_documents_reaches_its_targets(spark, least):
    rng = np.random.default_rng(7)
    rows = [(int(n), (0.8 * np.eye(4)[k] + 0.2 * rng.dirichlet(np.ones(4))).tolist())
            for n, k in zip(rng.integers(0, 2_000, 600), rng.choice(4, 600, p=[0.7, 0.2, 0.06, 0.04]))]
    facts = spark.createDataFrame(rows, "n_words long, membership array<double>")
    weights, gap = mixing.find_rates(facts, [0.25] * 4, least, 40.0)
    rates = facts.withColumn("rate", mixing.rate(weights, least, 40.0))
    tokens = np.array(rates.select(*[F.sum(F.col("rate") * F.col("n_words") * F.col("membership")[k]) for k in range(4)]).first())
    assert gap < 1e-3 and tokens / tokens.sum() == pytest.approx([0.25] * 4, abs=2e-3) and rates.where(f"rate < {least}").count() == 0


def test_mixing_says_how_far_off_it_stays(spark):
    facts = spark.createDataFrame([(100, [0.9, 0.1])] * 5, "n_words long, membership array<double>")
    assert mixing.find_rates(facts, [0.5, 0.5])[1] > 0.2
    assert mixing.find_rates(facts.limit(0), [0.5, 0.5]) == ([0.0, 0.0], 0.0)


def test_labellers_disagree_and_their_accuracies_are_recovered():
    rng = np.random.default_rng(9)
    good = rng.random(6_000) < 0.7
    accuracy = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    right = rng.random((6_000, 5)) < accuracy
    votes = (np.where(right == good[:, None], 1, -1) * (rng.random((6_000, 5)) < 0.6)).astype(np.int8)
    model = quality.LabelModel(votes, prior=0.7)
    found = (model.chance[1, :, 2] / (1 - model.chance[1, :, 1]) + model.chance[0, :, 0] / (1 - model.chance[0, :, 1])) / 2
    assert found == pytest.approx(accuracy, abs=0.04)
    text = b"This is an odd text, with SOME words and ###### $$$$$$ %%%%%% signs in it."
    own = quality.votes_and_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]), False)[0][0]
    assert own.min() == -1 and own.max() == 1


def test_word_scores_are_exact_and_model_is_a_distribution(docs):
    rows = docs.where("doc_id <> 3").collect()
    got = {r.doc_id: r for r in language_model.score_texts(docs.where("doc_id <> 3"), F.col("doc_id") % 5 != 1, TOKENIZER).collect()}
    words = {r.doc_id: [*(w.lower() for w in split(r.text)), None] for r in rows}
    count = collections.Counter(w for i, own in words.items() if i % 5 != 1 for w in own)
    total, smooth = sum(count.values()), 0.5 * (len(count) + 1)
    for i, own in words.items():
        base = sum(np.log10((count[w] + 0.5) / (total + smooth)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_every_text_to_learn_from_counts_in_its_score(spark):
    rows = [(i, " ".join([w + VOCABULARY[-i]] * 60)) for i, w in enumerate(VOCABULARY)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True), TOKENIZER).collect()
    assert max(-r.score / r.n_tokens for r in scored) < 5


def test_classes_and_what_follows_come_from_every_text(spark):
    rows = [(i, np.array([i, i, 5_000 + i, 9], np.uint32).tobytes()) for i in range(10, 400)]
    model = language_model.train_attention(spark.createDataFrame(rows, "doc_id long, ids binary"), 6_000, first_texts=4)
    pairs = np.zeros((attention.CONTEXTS + 1, attention.CLASSES))
    for i, _ in rows:
        ids = np.array([i, i, 5_000 + i, 9])
        np.add.at(pairs, (attention.last_contexts(model.contexts[ids], np.array([4])), model.classes[ids]), 1)
    assert model.attention.after == pytest.approx(attention.Model.new(pairs).after)
    assert len(np.unique(model.contexts[10:400])) > attention.CONTEXTS - attention.CLASSES


def test_attention_weights_learn_from_every_text(spark):
    rows = [(i, np.array([i, 5_000 + i, 9], np.uint32).tobytes()) for i in range(10, 400)]
    model = language_model.train_attention(spark.createDataFrame(rows, "doc_id long, ids binary"), 6_000, first_texts=4)
    assert model.trained_tokens == 3 * len(rows)


def test_samples_take_copies_and_nulls_one_by_one(spark):
    text = F.when(F.col("id") % 2 == 0, "copied")
    table = spark.range(0, 20_000, 1, 8).select("id", text.alias("text"), F.create_map("id", "id").alias("more"))
    sample = quality.sample_rows(table, 1_000, "text")
    kinds = {r.text: r["count"] for r in sample.groupBy("text").count().collect()}
    assert set(kinds) == {None, "copied"} and all(350 < n < 650 for n in kinds.values())
    assert sample.rdd.getNumPartitions() == 1 and "Coalesce" not in sample._jdf.queryExecution().toString()


def test_only_similar_long_texts_share_buckets():
    n, size = 200, 20_000
    hashes = np.random.default_rng(3).integers(0, 2**64, (n, size), np.uint64)
    hashes[1, :18_000] = hashes[0, :18_000]
    _, buckets = near_duplicates.signatures(hashes.ravel(), np.full(n, size))
    assert set(buckets[0]) & set(buckets[1])
    assert len(np.unique(buckets[1:])) == buckets[1:].size


def test_urls_may_part_at_any_depth(spark):
    rows = [(i, f"http://deep.example.com/a/b/c/d/e/{i % 7}/{'spam' if i % 2 else 'news'}/{i}") for i in range(400)]
    table = spark.createDataFrame(rows, "page_id long, url string")
    labelled = table.where("page_id < 200").withColumn("good", (F.col("page_id") % 2 == 0).cast("int"))
    got = url_templates.judge_urls(table, labelled).collect()
    assert len(got) == 400 and all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)
