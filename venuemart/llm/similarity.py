"""Near-duplicate texts: all pairs whose sets of word n-grams are alike, without listing the pairs.

MinHash signatures are cut into bands, and texts that agree on a band are candidates. The numbers of
bands and rows follow from the similarity and the recall asked for. Candidates that hang together
form groups; each group is cut into blocks of bounded size, and every two blocks of it are compared
on the full n-gram sets by matrix products. From these come the number of links of each text and the
classes of texts that are linked, directly or through others.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.llm.shared import flagged, stored, worker_copy

WORD = re.compile(r"\w+")
CACHE = 50_000  # words remembered by a worker
BLOCK_TEXTS, BLOCK_CHARS = 1024, 4_000_000  # most texts and characters in a block, on average
SLAB = 1024  # n-grams, hash values or texts compared at once, which bounds what a worker holds


def banding(similarity: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """(bands, rows of a band) that find a pair of just this similarity with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows


class Shingler(dict):
    """Hashes of the word n-grams of a text, and MinHash signatures of sets of them.

    Words are compared in lower case and without what stands between them. A text of fewer than
    ``size`` words has one n-gram, which is all of them; a text without words has none.
    """

    def __init__(self, size: int, hashes: int):
        self.size, self.hashes = size, hashes
        rng = np.random.default_rng(7)
        self.factors = (rng.integers(0, 2**31, (hashes, 1)) * 2 + 1).astype(np.uint32)
        self.shifts = rng.integers(0, 2**32, (hashes, 1)).astype(np.uint32)

    def __reduce__(self):
        return worker_copy, (Shingler, self.size, self.hashes)

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number

    def shingles(self, text: str | None) -> np.ndarray:
        """The different n-gram hashes of the text, ascending."""
        words = WORD.findall((text or "").lower())
        if not words:
            return np.zeros(0, np.uint64)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(codes))
        found = codes[: len(codes) - size + 1].copy()
        for k in range(1, size):
            found *= np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(32)
            found += codes[k : len(codes) - size + 1 + k]
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        found.sort()
        return found[np.concatenate([[True], found[1:] != found[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each hash function over the set."""
        low = (shingles >> np.uint64(16)).astype(np.uint32)
        least = np.full(self.hashes, 2**32 - 1, np.uint32)
        for at in range(0, len(low), SLAB):
            values = self.factors * low[at : at + SLAB]
            values += self.shifts
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            np.minimum(least, values.min(axis=1), out=least)
        return least


def _signed(text: Column, shingler: Shingler, bands: int) -> Column:
    """The identity of the text's n-gram set (NULL without words) and a hash for each band."""

    @F.arrow_udf("same string, bands array<bigint>")
    def sign(batch: pa.Array) -> pa.Array:
        same, hashes, ends = [], [], [0]
        for text in batch.to_pylist():
            shingles = shingler.shingles(text)
            if len(shingles):
                same.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()))
                rows = shingler.signature(shingles).reshape(bands, -1)
                hashes += [xxhash.xxh3_64_intdigest(r.tobytes()) for r in rows]
            else:
                same.append(None)
            ends.append(len(hashes))
        values = pa.array(np.array(hashes, np.uint64).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([pa.array(same, pa.string()), lists], ["same", "bands"])

    return sign.asNondeterministic()(text)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with edges (``a``, ``b``) of whole numbers.

    Returns (``node``, ``root``) for every node with an edge, the root being the component's least
    node. Each round points neighbours at the least node around, first those above a node and then
    those below it; edges never multiply, and the rounds grow with the logarithm of the graph.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = stored(edges, "edges"), None
    # Taken from an aggregate as it is, the key would keep Spark from splitting the edges of a hub.
    anew = F.bitwise_not(F.bitwise_not("a")).alias("a")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        above = both.where("b > a").join(least.select(anew, "low"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(least.select(anew, "low"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(below.unionByName(least.withColumnRenamed("low", "b")).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each two sets share."""
    columns, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    number = np.cumsum(common) - 1
    keep = common[where]
    rows, where = rows[keep], number[where[keep]]
    order = np.argsort(where, kind="stable")
    rows, where = rows[order], where[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(common.sum()), SLAB):
        low, high = np.searchsorted(where, [at, at + SLAB])
        held = np.zeros((len(sets), min(SLAB, int(common.sum()) - at)), np.float32)
        held[rows[low:high], where[low:high] - at] = 1
        shared += held @ held.T
    return shared


def _compared(shingler: Shingler, similarity: float):
    """Compares the texts of two blocks (or of one with itself) of a group."""

    def compare(group: pa.Table) -> pa.Table:
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        sets = [shingler.shingles(t) for t in group["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        shared = _overlaps(sets)
        slabs = [slice(at, at + SLAB // 4) for at in range(0, len(sets), SLAB // 4)]
        linked = np.concatenate([shared[s] * (1 + similarity) >= similarity * (sizes[s, None] + sizes[None, :]) - 1e-3 for s in slabs])
        del shared, sets
        one, other = group["one"][0].as_py(), group["other"][0].as_py()
        linked &= ~np.eye(len(node), dtype=bool) if one == other else block[:, None] != block[None, :]
        low = node.copy()
        while True:  # hands the least node on until nothing changes
            around = [np.where(linked[s], low[None, :], np.iinfo(np.int64).max).min(axis=1) for s in slabs]
            least = np.minimum(low, np.concatenate(around))
            if (least == low).all():
                break
            low = least
        return pa.table({"node": node, "low": low, "links": np.concatenate([linked[s] @ copies for s in slabs])})

    return compare


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9995,
) -> DataFrame:
    """The class and the number of links of every row of ``docs``, repeated rows included.

    Two texts are linked if the Jaccard similarity of their sets of word n-grams is at least
    ``similarity``. Columns: the id, ``text_key`` (md5 of the text), ``class_id`` (the least id of
    all documents in the class) and ``links`` (the number of other documents linked to this one,
    copies included), and ``class_key``, which tells classes apart whose least ids are equal or NULL.
    A NULL text, or one without words, is a class of its own without links; its ``class_key`` is NULL.
    """
    bands, rows = banding(similarity, recall)
    shingler = Shingler(words, bands * rows)
    text = F.col(text_column)
    signed = stored(
        docs.select(
            F.col(id_column).alias("id"), F.md5(text).alias("text_key"), F.length(text).alias("chars"), _signed(text, shingler, bands).alias("s")
        ).select("id", "text_key", "chars", "s.*"),
        "signatures",
    )
    same = signed.where("same is not null").groupBy("same")
    sets = same.agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", F.col("id").alias("text_id"), "chars")).alias("t"), F.first("bands").alias("bands"), F.min("id").alias("id")
    )
    sets = stored(sets.select(F.monotonically_increasing_id().alias("node"), "same", "copies", "t.*", "bands", "id"), "sets")

    in_bands = sets.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = in_bands.groupBy("band", "hash").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    candidates = components(in_bands.join(buckets, ["band", "hash"]).select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = candidates.join(sets.select("node", "copies", "text_key", "text_id", "chars"), "node")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).alias("blocks")
    )
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # One document stands for its copies; texts without candidates stay where they are.
    texts = docs.select(F.md5(text).alias("text_key"), F.col(id_column).alias("text_id"), text.alias("text"))
    texts = flagged(texts, members, ["text_key", "text_id"], "wanted").where("wanted").withColumnsRenamed({"text_key": "_key", "text_id": "_id"})
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    compared = stored(
        texts.join(members, (F.col("_key") == F.col("text_key")) & F.col("_id").eqNullSafe(F.col("text_id")))
        .dropDuplicates(["node"])
        .select("root", "node", "copies", "block", "text", others)
        .withColumn("one", F.least("block", "with"))
        .withColumn("other", F.greatest("block", "with"))
        .groupBy("root", "one", "other")
        .applyInArrow(_compared(shingler, similarity), "node bigint, low bigint, links bigint"),
        "links",
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("low").alias("b")))
    found = sets.select("node", "same", "copies", "id").join(links, "node", "left").join(classes, "node", "left")
    found = found.withColumn("root", F.coalesce("root", "node"))
    names = found.groupBy("root").agg(F.min("id").alias("class_id"), F.min("same").alias("class_key"))
    found = found.join(names, "root").select("same", "class_id", "class_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    alone = signed.where("same is null").select("id", "text_key", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("links"))
    alone = alone.withColumn("class_key", F.lit(None).cast("string"))
    out = signed.where("same is not null").join(found, "same").select(alone.columns).unionByName(alone)
    return out.withColumnRenamed("id", id_column)


def one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row left of each class of near duplicates: the one with the least id.

    Rows without words are all kept. Ids may be NULL or repeated; different texts stay all the same. Where
    the least id is shared by several rows of the class, the one whose text has the least md5 stays. Only
    the rows that stay for a class of several are shuffled.
    """
    classes = stored(near_duplicates(docs, id_column, text_column).withColumnRenamed(id_column, "id"), "classes")
    key = ["text_key", "id"]
    several, alone = classes.where("links > 0"), classes.where("links = 0")
    least = F.min(F.when(F.col("id").eqNullSafe(F.col("class_id")), F.col("text_key"))).alias("text_key")
    first = several.groupBy("class_key").agg(least, F.first("class_id").alias("id")).select(key)

    has_words = F.coalesce(F.col(text_column).rlike(r"[\p{L}\p{N}_]"), F.lit(False))  # what WORD takes for words
    rows = docs.select(F.struct("*").alias("row"), F.md5(text_column).alias("text_key"), F.col(id_column).alias("id"), has_words.alias("words"))
    rows = flagged(rows, several, key, "has_links")
    # A row taken for one with links, but without any, is looked up like the first ones.
    stay = first.unionByName(flagged(alone.select(key), several, key, "has_links").where("has_links").select(key).distinct())
    stay = stored(stay, "first")
    looked_up = flagged(rows.where("words AND has_links"), stay, key, "stays").where("stays")
    stay = stay.withColumnsRenamed({"text_key": "_key", "id": "_id"})
    found = looked_up.join(stay, (F.col("text_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))).dropDuplicates(key)
    return rows.where("NOT (words AND has_links)").select("row.*").unionByName(found.select("row.*"))
