"""Operators that train a model: held-out accuracy and comparison with exact search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from areatrends.llm import neighbours, personal, tagger


def test_tagger_gradients_equal_finite_differences():
    chars, tags = personal.labelled_windows(3, seed=5)
    model = tagger.Tagger.fresh(7, seed=1)
    model.weights = [w.astype(np.float64) for w in model.weights]

    def loss():
        scores, moves = model.scores(chars), model.weights[9]
        every, own = scores[:, 0], scores[np.arange(3), 0, tags[:, 0]]
        for t in range(1, tagger.WINDOW):
            every = scores[:, t] + np.log(np.exp(every[:, :, None] + moves).sum(axis=1))
            own = own + scores[np.arange(3), t, tags[:, t]] + moves[tags[:, t - 1], tags[:, t]]
        return (np.log(np.exp(every).sum(axis=1)) - own).mean()

    for w, slope in zip(model.weights, model.slopes(chars, tags)):
        at = np.unravel_index(np.abs(slope).argmax(), w.shape)
        value = w[at]
        w[at] = value + 1e-4
        up = loss()
        w[at] = value - 1e-4
        assert (up - loss()) / 2e-4 == pytest.approx(slope[at], rel=1e-3)
        w[at] = value


def test_tagger_finds_held_out_spans():
    chars, tags = personal.labelled_windows(1000, seed=99)
    found, _ = personal.trained_tagger().decode(chars)
    assert (found == tags)[tags > 0].mean() > 0.9
    assert (found > 0)[tags == 0].mean() < 0.02


def test_fixed_formats_equal_plain_expressions():
    # All personal data here is made up for the test.
    text = (
        "a@b.co, x..y%z@mail.example.org@c.de @no.where q@w 1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.255 "
        "card 4111 1111 1111 1111, 4111-1111-1111-1112, +1 (555) 010-1234 +12 345 +49 30 1234567) "
    )
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    holds = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 16 <= len(d := re.sub(r"\D", "", s)) <= 19 and personal.passes_luhn(d),
        "phone": lambda s: 8 <= len(re.sub(r"\D", "", s)) <= 15,
    }
    expected = [(k, *m.span()) for k, e in plain.items() for m in re.finditer(e, text) if holds[k](m[0])]
    assert personal.rule_spans(text) == expected
    assert {k for k, *_ in expected} == set(plain)


def test_written_out_data_is_found_anywhere_in_a_long_text(spark):
    # All personal data here is made up for the test.
    filler = "plain words of no interest, " * 400
    texts = [None, "", filler, f"{filler}my number is (555) 010-1234, thanks. {filler}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", personal.find_personal_data(F.col("text")).alias("found")).collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["found"]] for r in rows}
    assert found == {0: [], 1: [], 2: [], 3: [("local_phone", "(555) 010-1234")]}


@pytest.mark.parametrize(
    "address",
    # All addresses here are made up for the test.
    [
        "bob at example dot com",
        "alexander.hamilton [at] protonmail [dot] com",
        "maria dot fernandez at mail dot example dot org",
        "wilhelmina.featherstonehaugh-cholmondeley (at) correspondence-department (dot) example (dot) com",
    ],
)
def test_spelled_out_addresses_are_found_whole_at_every_offset(address):
    filler = "plain words of no interest here and there, " * 5
    texts = [f"{filler[-64 - i:]}{address}, thanks. {filler}" for i in range(64)]
    found = personal.tagged_spans(texts, personal.trained_tagger())
    assert [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, found)] == [[address]] * 64


def test_skipped_windows_add_nothing(monkeypatch, sf001):
    table = pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].drop_null()
    texts = table.slice(0, 60).to_pylist()
    # Personal data made up for the test, between the words of ordinary texts.
    private = ("555-012-3456", "078 05 1120", "jo.van.der.berg.smith [at] some-very-long-host-name.example [dot] mail [dot] org")
    rng = random.Random(4)
    for i, text in enumerate(texts):
        words = text.split(" ")
        for value in (*private, "anecdote", "at", "12"):
            words.insert(rng.randrange(len(words) + 1), value)
        texts[i] = " ".join(words)
    model = personal.trained_tagger()
    found = personal.tagged_spans(texts, model)
    assert sum(map(len, found)) > 2 * len(texts)
    monkeypatch.setattr(personal, "_windows", lambda text: range(0, len(text), tagger.WINDOW // 2))
    assert found == personal.tagged_spans(texts, model)


def test_best_disjoint_takes_the_greatest_total():
    spans = {(0, 5, "a"): 3.0, (4, 9, "b"): 4.0, (9, 12, "c"): 1.0, (5, 9, "d"): 2.0}
    assert personal.best_disjoint(spans) == [("a", 0, 5), ("d", 5, 9), ("c", 9, 12)]


def test_neighbours_reach_nine_tenths_of_exact_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 9000)] + 0.3 * rng.normal(size=(9000, 16))).astype(np.float32)
    vectors[7] = vectors[50] = vectors[3]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [None] * 16), (9150, [float("nan")] * 16), (9200, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert set(found) == set(range(0, 9000, 50))
    hits = 0
    for q, matches in found.items():
        scores = units @ units[q]
        scores[q] = -2
        hits += len(set(np.argsort(-scores, kind="stable")[:5]) & {v for v, _ in matches})
        assert [s for _, s in matches] == pytest.approx([scores[v] for v, _ in matches])
    assert hits >= 0.9 * 5 * len(found)
    assert [v for v, _ in found[50][:2]] == [3, 7]


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in rows] == [(0, 1, 1)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_need_one_score_each(spark):
    ids = np.arange(3000)
    kinds = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    kept, vectors = neighbours._fewest_copies(ids[::-1], kinds[ids[::-1] % 3], 5)
    assert sorted(kept) == list(range(18)) and (vectors == kinds[kept % 3]).all()
    rows = [(int(i), kinds[i % 3].tolist()) for i in ids] + [(7, kinds[1].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    expected = [(int(q), int(v)) for q in ids[::50] for v in [i for i in ids[:30] if i % 3 == q % 3 and i != q][:5]]
    assert [(r.query_id, r.vec_id) for r in found] == expected


def test_queries_search_on_until_they_have_enough(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", 2)
    monkeypatch.setattr(neighbours, "SAMPLE_RECALL", 0.0)
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.lit(True)).groupBy("query_id").count().collect()
    assert len(found) == 40 and all(r["count"] == 5 for r in found)
