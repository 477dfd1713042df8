"""Near duplicates and vector searches against brute force, on rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from venuemart.llm.exact_search import exact_top_k, threshold_search
from venuemart.llm.near_search import nearest
from venuemart.llm.shared import flagged
from venuemart.llm.similarity import components, near_duplicates, one_of_each_class


def ngrams(text: str | None) -> set:
    words = (text or "").lower().split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        own = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(60, 120))]
        texts.append(" ".join(own))
        for _ in range(rng.randint(0, 6)):
            changed = own.copy()
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = "new"
            texts.append(" ".join(changed))
    texts += [None, None, "", " . ", "one two", "one two", "One, two!", texts[0].upper()]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    sets = [ngrams((t or "").replace(",", "").replace("!", "").replace(".", "")) for t in texts]
    linked = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [found[i]["links"] for i in range(len(texts))] == [sum(row) for row in linked]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j, yes in enumerate(row) if yes)]) for i, row in enumerate(linked)]
    assert [found[i]["class_id"] for i in range(len(texts))] == label
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))
    assert near_duplicates(docs.where("false")).count() == one_of_each_class(docs.where("false")).count() == 0


def test_classes_stay_apart_where_ids_are_null_or_repeated(spark):
    texts = ["red stone wall", "green river bank", "blue winter light", "seven paper boats"]
    ids = [None, None, 5, 5]
    rows = [*zip(ids, texts, strict=True), (None, "Red stone, wall!"), (5, "seven paper boats"), (9, "blue winter light"), (None, None), (None, "\u0301")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys: dict[str, set] = {}
    for r in near_duplicates(docs).join(docs.selectExpr("md5(text) text_key", "text").distinct(), "text_key").collect():
        keys.setdefault(r["class_key"], set()).add(r["text"].lower().replace(",", "").replace("!", ""))
    assert sorted(map(sorted, keys.values())) == sorted([t] for t in [*texts, "\u0301"])
    kept = one_of_each_class(docs).collect()
    assert sorted((r["text"] or "").lower().replace(",", "").replace("!", "") for r in kept) == sorted([*texts, "", "\u0301"])
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 0, 0, 5, 5]


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("kind", ["near", "exact"])
def test_vector_searches_equal_all_products(spark, kind):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[10:14] = vectors[9]  # ties
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, []]
    table = spark.createDataFrame(rows + [(5000 + 20 * i, v, 0.5) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, score double")
    search = nearest if kind == "near" else exact_top_k
    used = vectors if kind == "near" else np.floor(vectors * 256)
    got: dict[int, list] = {}
    for r in search(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 3000, 20):
        scores = used @ used[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:7]
        hits += len(set(best) & {i for i, _ in got[query]})
        assert all(s == pytest.approx(scores[i]) for i, s in got[query])
        assert kind == "near" or [i for i, _ in got[query]] == best.tolist()
    assert len(got) == 150 and hits >= (0.9 if kind == "near" else 1) * 150 * 7
    assert search(table.where("false"), table.where("false"), 7).count() == 0
    assert search(table.limit(3), table.limit(1), 7).count() == 2


@pytest.mark.parametrize("search", [nearest, exact_top_k])
def test_vectors_of_another_length_take_no_part(spark, search):
    rows = [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(1, 40)]
    odd = [(100, [1.0]), (101, []), (102, None), (103, [1.0, None, 2.0])]
    table = lambda own: spark.createDataFrame(own, "vec_id long, embedding array<double>")
    found, plain = (sorted(map(tuple, search(table(r), table(r), 3).collect())) for r in ([*rows, *odd], rows))
    assert found == plain and len(found) == 3 * len(rows)


def test_columns_with_clashing_names_stay(spark):
    rows = [(3, "one two three four five six", "a", 1), (2, "One two three four five six", "b", 2), (None, None, "c", 3), (None, None, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, links int")
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, rows[1:]))


def test_a_flag_is_never_missing(spark):
    rows = spark.range(20_000).selectExpr("id AS a", "if(id % 5 = 0, NULL, concat('x', id)) AS b")
    found = flagged(rows, rows.where("a % 50 = 7 OR a % 50 = 10"), ["a", "b"], "hit").where("hit")
    assert found.where("a % 50 = 7 OR a % 50 = 10").count() == 800 and found.count() < 850


def test_the_bound_ends_a_search_where_few_components_matter():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(6000, 8)) ** 3 / 4.0 ** np.arange(8))
    ids, lists = np.arange(6000), np.argsort(vectors, axis=0, kind="stable")
    ended = 0
    for own in range(60):
        found = threshold_search(vectors, ids, vectors[own], own, 5, lists)
        scores = vectors @ vectors[own]
        scores[own] = -np.inf
        ended += found is not None
        assert found is None or found[0].tolist() == np.lexsort((ids, -scores))[:5].tolist()
    assert ended > 30
