"""Periodic runs, web archives and hard negatives against brute force and round trips.

All texts, pages and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import uuid

import numpy as np
import pytest

from vestis.llm import hard_negatives, periodic_runs, queries, warc
from vestis.session import new_run_dir


def runs_of(words: list[str], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying each period."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            begin = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > begin and i + period - begin >= max(min_words, min_repeats * period):
                found.setdefault((begin, i + period - begin), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def stuttering(rng: random.Random) -> str:
    words: list[str] = []
    letters = "abc"[:rng.randint(1, 3)]
    for _ in range(rng.randint(0, 6)):
        words += [rng.choice(letters) for _ in range(rng.randint(1, 5))] * rng.choice([1, 2, 4, 7])
    return " ".join(words)


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (4, 2)])
def test_runs_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(3)
    texts = [stuttering(rng) for _ in range(400)]
    texts += [None, "", " \n", "é é é é é é é", "menu home\tmenu  home menu home menu home end", "no repeats " + " ".join(map(str, range(3000))),
              " ".join(["tick tock"] * 20_000)]
    rows = [(i, t, "kept", "replaced") for i, t in enumerate(texts)] + [(0, texts[0], "kept", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, Runs string")
    got = periodic_runs.collapse_runs(docs, min_words=min_words, min_repeats=min_repeats).collect()
    assert len(got) == len(rows) and got[0].other == "kept"
    for r in got:
        words = (r.text or "").split()
        want = [(0, 40_000, 2)] if len(words) == 40_000 else runs_of(words, min_words, min_repeats)
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a y b c b c b c b c"), (2, "a a a a a a - b b b b b b"), (3, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in queries.periodic_run_report(docs).collect()}
    assert tuple(got[1])[:6] == (1, 2, 8, 8, 2, 4000) and tuple(got[2])[:6] == (2, 2, 0, 6, 1, 6000)
    assert tuple(got[3])[:6] == (3, 0, None, None, None, None)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].runs_sha256, got[1].collapsed_sha256) == (digest("1,6,1\n8,8,2\n"), digest("x a y b c"))
    assert (got[3].runs_sha256, got[3].collapsed_sha256) == (digest(""), digest(""))
    assert queries.periodic_run_report(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(5)
    pages = [(i, f"http://example.com/{i}", "".join(rng.choice("<p>é\r\n x") for _ in range(rng.randint(0, 400)))) for i in range(200)]
    shared, small = "<p>shared</p>" * 20, "<p></p>"
    pages += [(1000 + i, "http://example.com/a b\nc", shared) for i in range(900)] + [(2000 + i, None, small) for i in range(5)]
    pages += [(2100, "", None), (2101, "x", ""), (None, "y", shared), (1000, "again", shared), (2200, "long", "z" * 3_000_000)]
    rng.shuffle(pages)
    return spark.createDataFrame([(*p, 1, "a") for p in pages], "page_id long, url string, html string, offset int, id string").repartition(5)


def test_archives_give_back_every_page(spark, pages):
    folder = new_run_dir(spark, "test-archives")
    index = warc.write_archives(pages, folder, archive_bytes=20_000)
    want = sorted(((r.page_id, r.url, r.html or "") for r in pages.collect()), key=str)
    got = warc.read_records(index, folder).collect()
    stored = {r.id: r.payload for r in got if r.record_type == "response"}
    assert sorted(((r.id, r.url, stored[r.refers_to] if r.payload is None else r.payload) for r in got), key=str) == want
    for r in got:
        text = (stored[r.refers_to] if r.payload is None else r.payload).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(text), hashlib.sha256(text).hexdigest())
        assert r.refers_to == (1000 if r.id is not None and 1000 < r.id < 2000 else None)
    assert index.select("archive").distinct().count() > 5


def test_readers_fetch_only_selected_records(spark, pages):
    folder = new_run_dir(spark, "test-archives")
    index = warc.write_archives(pages, folder)
    chosen = index.where("id % 7 = 0 AND id < 200")
    for gap in (0, 1 << 16):
        got = warc.read_records(chosen, folder, most_gap=gap).collect()
        assert sorted(r.id for r in got) == list(range(0, 200, 7))
    place = {"archive": "a", "offset": 0, "length": 10}
    places = [place, place | {"offset": 12}, place | {"offset": 40}, place | {"archive": "b"}]
    assert [len(r) for r in warc._ranges(places, 5, 100)] == [2, 1, 1]
    assert warc.read_records(warc.write_archives(pages.limit(0), f"{folder}/none"), f"{folder}/none").count() == 0


def test_damaged_records_are_an_error():
    fields = {"WARC-Type": "response", "WARC-Record-ID": warc.record_name(1), "WARC-Payload-Digest": "sha256:" + "0" * 64}
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(warc._member(fields, b"HTTP/1.1 200 OK\r\n\r\nbody"))


def expected_negatives(ids, labels, values, anchors):
    out = []
    for a in anchors:
        score = {i: int(values[i] @ values[a]) for i in ids if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize(("kind", "n_labels"), [("clustered", 4), ("few values", 3), ("clustered", 200)])
def test_hard_negatives_match_brute_force(spark, kind, n_labels):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(20, 12))[rng.integers(0, 20, 1200)] + rng.normal(size=(1200, 12)) * 0.3
    if kind == "few values":  # most scores are ties
        vectors = rng.integers(0, 2, (1200, 12)).astype(float)
        vectors[200:700] = vectors[200]
    vectors = vectors.astype(np.float32)
    labels = rng.integers(0, n_labels, 1200)
    rows = [(i, v.tolist(), int(b), "x") for i, (v, b) in enumerate(zip(vectors, labels))]
    odd = [(5000, None, 1, "x"), (5050, [0.0] * 12, 1, "x"), (5100, [float("inf")] * 12, 1, "x"), (5150, [None] + [1.0] * 11, 1, "x"),
           (5200, [1.0] * 12, None, "x"), (None, [1.0] * 12, 1, "x"), (5250, [1.0] * 3, 1, "x"), rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, curve string").repartition(4)
    got = hard_negatives.mine_negatives(table, table.where("vec_id % 50 = 0"), block_rows=64, anchor_rows=7).collect()
    values = {i: np.floor(256 * v.astype(float)) for i, v in enumerate(vectors)} | {5050: np.zeros(12)}
    label_of = dict(enumerate(labels.tolist())) | {5050: 1}
    assert sorted(map(tuple, got)) == expected_negatives(list(values), label_of, values, [i for i in values if i % 50 == 0])
    assert hard_negatives.mine_negatives(table.limit(0), table.limit(0)).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(cells, 3)]
    path = cells[np.array(sorted(range(len(keys)), key=keys.__getitem__))]
    assert len(set(keys)) == 512 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_distant_blocks_are_not_read(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(np.eye(8), 100, axis=0) + rng.normal(size=(800, 8)) * 0.01
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    folder = f"{new_run_dir(spark, 'test')}-{uuid.uuid4().hex}"
    monkeypatch.setattr(hard_negatives, "new_run_dir", lambda *_: folder)
    hard_negatives.mine_negatives(table, table.where("vec_id = 0"), block_rows=50)
    values = np.floor(256 * vectors.astype(np.float32).astype(float))
    search = hard_negatives._Search(folder, np.array([0]), np.array([0]), values[:1])
    read = []
    plain = search.blocks
    search.blocks = lambda needed: (read.append(1) or x for x in plain(needed))
    assert (search.positives(5).score[0] > 60_000).all() and 1 <= len(read) <= 4 < search.zones.count_rows()
