"""Resampling, manifests and the removal of repeats against plain computations, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tests.conftest import data_dir
from venuemart.llm import queries, resampling
from venuemart.llm.manifest import folded, leaf, manifest
from venuemart.llm.repeats import without_repeats
from venuemart.llm.resampling import Hasher, border_features, line_features, resampled
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def features(text: str | None, buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_line_and_border_features_are_those_of_the_text(monkeypatch):
    rng, hasher = random.Random(3), Hasher()
    for _ in range(1500):
        monkeypatch.setattr(resampling, "SLAB", rng.choice([1, 2, 3, 5, 1 << 18]))
        text = "".join(rng.choice(["a", "B", "\n", "\n", " ", "é", "7", "-", "word", "\0", "\x7f", "\r"]) for _ in range(rng.randint(0, 40)))
        found = Counter(border_features(hasher, text.encode(), 997).tolist())
        for _, buckets in line_features(hasher, [line.encode() for line in text.split("\n")], 997):
            found.update(buckets.tolist())
        assert found == Counter(features(text, 997)[1]), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resampled_documents_equal_a_plain_computation(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    target = Counter()
    for (text,) in spark.read.parquet(f"{data_dir(folder)}/benchmark.parquet").select("text").collect():
        target.update(features(text, 10000)[1])
    own = {r["doc_id"]: features(r["text"], 10000) for r in rows}
    every = Counter(bucket for _, found in own.values() for bucket in found)
    s, t = every.total(), target.total()
    gain = [math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((every[b] + 1) * (t + 10000)))) for b in range(10000)]
    weights = {i: sum(gain[b] for b in found) for i, (_, found) in own.items()}
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(sha(f"42:{i}")[:8], 16) + 0.5) / 2**32)))
    scores = {i: weight + noise(i) for i, weight in weights.items()}
    order = sorted((i for i, (words, _) in own.items() if words >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: at for at, i in enumerate(order[: 5 * len(order) // 100], 1)}
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.resampled_documents(spark, data_dir(folder)).collect()}
    assert found == {i: (len(own[i][1]), weights[i], scores[i], ranks.get(i)) for i in own}


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, "x\n\ny", 1), (1, "x\n\ny", 1)], "doc_id long, text string, score int")
    found = resampled(docs, docs.where("false"), percent=50, least_words=2).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [None, None, None, 1] and sorted(r["n_features"] for r in found) == [0, 0, 3, 3]
    assert resampled(docs.where("false"), docs).count() == 0


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over runs of three, and the siblings of each node, level by level."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            first = at - at % 3
            for i in below[at]:
                siblings[i] += nodes[first:at] + nodes[at + 1 : first + 3]
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


@pytest.mark.parametrize("block", [3, 9, 6561])
def test_manifest_is_the_tree_of_trees(spark, block):
    sizes = {None: 1, "": 2, "a": 3, "b": 31, "z": 1, "é": 10}
    rows = [(i, source, f"text {i}" if i % 5 else None) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    found = manifest(docs, "doc_id", "source", {"leaf": leaf(columns)}, block)
    siblings = F.flatten(F.transform("witness", lambda w: F.array(w["left"], w["right"])))
    found = found.select("*", F.array_join(siblings, "").alias("siblings"), folded(F.col("leaf"), F.col("witness")).alias("folded")).collect()
    said = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {s: [sha(*map(said, r)) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])] for s in sizes}
    trees = {s: tree(own) for s, own in leaves.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    want = {
        node: (trees[s][0], root, "".join([*below, *above[n]]), root)
        for n, s in enumerate(sizes)
        for node, below in zip(leaves[s], trees[s][1], strict=True)
    }
    assert {r["leaf"]: (r["subroot"], r["root"], r["siblings"], r["folded"]) for r in found} == want


def test_manifest_finds_lost_line_breaks_only(spark):
    found = queries.document_manifest(spark, data_dir("odd")).join(spark.read.parquet(f"{data_dir('odd')}/documents.parquet"), "doc_id")
    for r in found.select("doc_id", "verified", "text").collect():
        assert r["verified"] == (zlib.crc32(str(r["doc_id"]).encode()) % 2 != 0 or "\n" not in (r["text"] or ""))
    docs = spark.createDataFrame([(None, None), (None, None), (1, None)], "doc_id long, source string")
    assert manifest(docs, "doc_id", "source", {"leaf": leaf([F.col("doc_id")])}).select("root").distinct().count() == 1
    assert manifest(docs.where("false"), "doc_id", "source", {"leaf": leaf([F.col("doc_id")])}).count() == 0


def cleaned(rows: list[tuple], span: int) -> Counter:
    """Every row with its text without the strings that a smaller id has, by looking at all strings."""
    low = lambda i: -(2**63) if i is None else i
    least: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - span + 1):
            least[data[at : at + span]] = min(least.get(data[at : at + span], 2**63), low(i))
    out = Counter()
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - span + 1):
            if least[data[at : at + span]] < low(i):
                gone[at : at + span] = b"\1" * span
        runs = sum(now and not before for now, before in zip(gone, b"\0" + gone, strict=False))
        out[i, len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone, strict=True) if not g)] += 1
    return out


@pytest.mark.parametrize("span", [24, 50, 200])
def test_repeats_are_those_of_all_strings(spark, span):
    rng = random.Random(span)
    prose = lambda n: " ".join("".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 6))) for _ in range(n))
    passages = [prose(rng.randint(8, 90)) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages)[rng.choice([0, 0, 7]) :] if rng.random() < 0.6 else prose(rng.randint(1, 50)) for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 % 121, rng.choice([" ", "\n", "\0", ""]).join(parts)))
    rows += [(None, passages[0]), (None, passages[1] + "x"), (3, None), (500, ""), (501, "a" * 300), (502, "a" * span), (503, "a" * (span - 1))]
    rows += [(504, "ab" * 400), (505, "ab" * 30), (505, "ab" * 30), (505, passages[0] + passages[1]), (506, passages[0] * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_bytes int")
    found = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in without_repeats(docs, span).collect())
    assert found == cleaned(rows, span)
    assert without_repeats(docs.where("false"), span).count() == 0
