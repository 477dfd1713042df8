"""Approximate nearest neighbours: probed lists, scanned a block of dimensions at a time.

Vectors lie in lists around centres. In a list, a query compares itself with all candidates on the
first few dimensions of the rotated vectors only. As a random rotation spreads a distance evenly, the
partial distance tests the hypothesis that the whole one is within the k-th best; candidates that
fail are given up, and the others go on to the next dimensions. Largest inner products are nearest
neighbours once each vector gets one more component that makes all vectors equally long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.llm.vectors import best_of, block, matrix, ranked, search_blocks, usable, vector_size

CANDIDATES, QUERIES = 16384, 8192  # in a block of a list, on average
SLICE = 256  # queries that are compared at once
DIMENSIONS = 16  # compared at once
DOUBT = 2.1  # how far, in standard errors, a partial distance must lie above the k-th best


@dataclass
class Lists:
    """Centres of the lists, the rotation, the longest length, and how many lists a query probes."""

    centres: np.ndarray
    rotation: np.ndarray
    longest: float
    probes: int

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that makes them equally long, rotated."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest]) @ self.rotation

    def asked(self, queries: np.ndarray) -> np.ndarray:
        """The queries, which get no such component, rotated; their own length doesn't matter."""
        length = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        return np.column_stack([queries / length * self.longest, np.zeros(len(queries))]) @ self.rotation

    def _distances(self, turned: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * turned @ self.centres.T

    def home(self, turned: np.ndarray) -> np.ndarray:
        """The list with the nearest centre for each vector."""
        return self._distances(turned).argmin(axis=1)

    def order(self, turned: np.ndarray) -> np.ndarray:
        """The lists, nearest centre first, for each vector."""
        return np.argsort(self._distances(turned), axis=1, kind="stable")


def fit_lists(sample: np.ndarray, longest: float, lists: int, k: int, recall: float, seed: int = 5) -> Lists:
    """Centres by k-means over the sample, and the fewest probes that give the recall on it.

    Neighbours in a sample lie further apart than among all vectors, so more of them are in other
    lists than will be the case in the search.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Lists(np.zeros((0, len(rotation))), rotation, longest, 1)
    turned = index.turned(sample)
    index.centres = turned[rng.permutation(len(turned))[:lists]]
    for _ in range(8):
        near = index.home(turned)
        sums = np.zeros_like(index.centres)
        np.add.at(sums, near, turned)
        counts = np.bincount(near, minlength=len(sums))[:, None]
        index.centres = np.where(counts, sums / np.maximum(counts, 1), index.centres)
    near = index.home(turned)
    tests = rng.permutation(len(sample))[:300]
    order = np.argsort(index.order(index.asked(sample[tests])), axis=1)  # the place of each list
    products = sample[tests] @ sample.T
    products[np.arange(len(tests)), tests] = -np.inf
    best = np.argsort(-products, axis=1)[:, : min(k, max(1, len(sample) - 1))]
    places = np.take_along_axis(order, near[best], axis=1)
    index.probes = 1 + int(np.quantile(places, recall, method="higher"))
    return index


def choose_lists(sample: np.ndarray, longest: float, count: int, k: int, recall: float) -> Lists:
    """Lists in the number that suits ``count`` vectors like the sample.

    More lists are taken only if a query then meets a fifth fewer vectors at least. Vectors without
    clusters gain nothing from them: a query probes the same share, and finds ``k`` more in every list.
    """
    best = fit_lists(sample, longest, max(1, min(16, count // 500)), k, recall)
    for lists in (64, 256, 1024):
        if lists <= count // 500:
            finer = fit_lists(sample, longest, lists, k, recall)
            if finer.probes / len(finer.centres) < 0.8 * best.probes / len(best.centres):
                best = finer
    return best


def scan(turned: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the positions of its ``k`` nearest candidates, and of those as near as the last.

    While most candidates are left, a block of dimensions is compared by one matrix product; later only
    the pairs that are left are.
    """
    count, size = turned.shape
    if count <= k:
        return [np.arange(count)] * len(queries)
    if len(queries) > SLICE:
        return [near for at in range(0, len(queries), SLICE) for near in scan(turned, queries[at : at + SLICE], k)]

    def apart(dimensions: slice) -> np.ndarray:
        ours, theirs = queries[:, dimensions], turned[:, dimensions]
        return (ours**2).sum(axis=1)[:, None] + (theirs**2).sum(axis=1) - 2 * ours @ theirs.T

    partial = apart(slice(0, DIMENSIONS))
    promising = np.argpartition(partial, k - 1, axis=1)[:, :k]  # their whole distances set the limit
    limit = np.array([((turned[some] - query) ** 2).sum(axis=1).max() for some, query in zip(promising, queries, strict=True)])
    for seen in range(DIMENSIONS, size, DIMENSIONS):
        partial[partial > (limit * seen / size * (1 + DOUBT / np.sqrt(seen)) ** 2)[:, None]] = np.inf
        more = slice(seen, seen + DIMENSIONS)
        alive = partial < np.inf
        if 8 * np.count_nonzero(alive) > alive.size:
            partial += apart(more)
        else:
            asking, left = np.nonzero(alive)
            partial[asking, left] += ((turned[left, more] - queries[asking, more]) ** 2).sum(axis=1)
    last = np.minimum(limit, np.partition(partial, k - 1, axis=1)[:, k - 1]) + 1e-9 * (queries**2).sum(axis=1)
    return [np.flatnonzero(row <= most) for row, most in zip(partial, last, strict=True)]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    sample: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each query about its ``k`` candidates with the largest inner product.

    The lists are fitted on at most ``sample`` vectors, and every vector is put into one. ``recall``
    is the share of true neighbours that the probed lists are to hold. A query's own row, the one
    with its id, is no candidate for it. Vectors that are NULL, zero, or hold NULL or non-finite
    components take no part. Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    size = vector_size(vectors, vector_column)
    rows = usable(vectors, id_column, vector_column, zero=False, size=size)
    asked = usable(queries, id_column, vector_column, zero=False, size=size)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    if not count:
        return rows.select(*[F.lit(0).cast(t).alias(n) for n, t in _COLUMNS]).where("false")
    some = rows.orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()
    index = choose_lists(matrix(some["vector"]), longest, count, k, recall)

    @F.arrow_udf("bigint")
    def home(batch: pa.Array) -> pa.Array:
        return pa.array(index.home(index.turned(matrix(batch))))

    @F.arrow_udf("array<bigint>")
    def probed(batch: pa.Array) -> pa.Array:
        return pa.array(list(index.order(index.asked(matrix(batch)))[:, : index.probes]), pa.list_(pa.int64()))

    def search(ids: np.ndarray, found: np.ndarray, query_ids: np.ndarray, asks: np.ndarray) -> tuple:
        turned, out = index.turned(found), []
        for own, query, near in zip(query_ids, asks, scan(turned, index.asked(asks), k + 1), strict=True):
            near = near[ids[near] != own]
            scores = found[near] @ query
            best = best_of(ids[near], scores, k)
            out.append((np.full(len(best), own), ids[near[best]], scores[best]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    rows = rows.select("*", home("vector").alias("list"))
    asked = asked.select("*", F.explode(probed("vector")).alias("list"))
    sizes = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CANDIDATES).alias("parts"))  # 1024 rows at most
    asked_sizes = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("asked_parts"))
    both = F.broadcast(sizes.join(asked_sizes, "list"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    rows = rows.join(both, "list").select("*", block("id", F.col("parts")).alias("part"), every("asked_parts").alias("asked"))
    asked = asked.join(both, "list").select("*", block("id", F.col("asked_parts")).alias("asked"), every("parts").alias("part"))
    return ranked(search_blocks(rows, asked, ["list", "part", "asked"], search, "double"), k)


_COLUMNS = (("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double"))
