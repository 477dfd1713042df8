"""Exact top-k inner products by the threshold algorithm over sorted lists, one for each dimension.

Candidates and queries are cut into blocks of bounded size, and every two blocks meet once. In a
block each dimension has the candidates in the order of their component. A query reads all lists
from its favourable end in step and scores whom it meets; nobody further on can beat the sum of the
query's products with the components where the lists stand, so it stops once the k-th score does.
Queries that have met half of a block without an end get the scores of all the rest in one product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.llm.vectors import best_of, block, ranked, search_blocks, usable, vector_size

CANDIDATES, QUERIES = 16384, 8192  # in a block, on average
SLICE = 256  # queries whose scores are held at once


def threshold_search(candidates: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, lists: np.ndarray):
    """Positions and scores of the ``k`` best candidates but the query's own row.

    ``lists`` has the candidates' positions in ascending order of each component. The steps down the
    lists grow. None is returned if half of the candidates would be met before the bound ends the search.
    """
    count = len(candidates)
    upward = query < 0  # a small component is favourable
    used = np.flatnonzero(query)
    scored = ids == own
    found, scores = np.zeros(0, np.int64), np.zeros(0, candidates.dtype)
    at, step = 0, 16
    while 2 * (at + step) * len(query) <= count:
        end = at + step
        met = np.zeros(count, bool)
        met[lists[at:end, upward]] = True
        met[lists[count - end : count - at, ~upward]] = True
        fresh = np.flatnonzero(met & ~scored)
        scored[fresh] = True
        found = np.concatenate([found, fresh])
        scores = np.concatenate([scores, candidates[fresh] @ query])
        best = best_of(ids[found], scores, k)
        found, scores = found[best], scores[best]
        at, step = end, 4 * step
        border = np.where(upward, lists[end - 1], lists[count - end])
        if len(found) == k and (candidates[border[used], used] * query[used]).sum() < scores[-1]:
            return found, scores
    return None


def search_block(candidates: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list:
    """Positions and scores of the ``k`` best candidates for each query."""
    lists = np.argsort(candidates, axis=0, kind="stable")
    out = [threshold_search(candidates, ids, q, own, k, lists) for q, own in zip(queries, query_ids, strict=True)]
    left = [n for n, found in enumerate(out) if found is None]
    for at in range(0, len(left), SLICE):
        some = left[at : at + SLICE]
        for n, scores in zip(some, queries[some] @ candidates.T, strict=True):
            best = best_of(ids, scores, k + 1)  # one of them may be the query's own row
            best = best[ids[best] != query_ids[n]][:k]
            out[n] = best, scores[best]
    return out


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query its ``k`` candidates with the largest integer inner product.

    Components x become floor(``scale`` * x). A query's own row, the one with its id, is no candidate
    for it. Vectors that are NULL or hold NULL or non-finite components take no part.
    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    size = vector_size(vectors, vector_column)
    rows = usable(vectors, id_column, vector_column, zero=True, size=size).select("id", whole.alias("vector"))
    asked = usable(queries, id_column, vector_column, zero=True, size=size).select("id", whole.alias("vector"))
    parts, asked_parts = -(-vectors.count() // CANDIDATES) or 1, -(-queries.count() // QUERIES) or 1

    def search(ids: np.ndarray, found: np.ndarray, query_ids: np.ndarray, asks: np.ndarray) -> tuple:
        if found.shape[1] * np.abs(found).max() * np.abs(asks).max() >= 2**53:  # doubles would round
            found, asks = found.astype(np.int64), asks.astype(np.int64)
        out = search_block(found, ids, asks, query_ids, k)
        return (
            np.repeat(query_ids, [len(at) for at, _ in out]),
            ids[np.concatenate([at for at, _ in out])],
            np.concatenate([scores for _, scores in out]).astype(np.int64),
        )

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    rows = rows.select("*", block("id", parts).alias("part"), every(asked_parts).alias("asked"))
    asked = asked.select("*", block("id", asked_parts).alias("asked"), every(parts).alias("part"))
    return ranked(search_blocks(rows, asked, ["part", "asked"], search, "bigint"), k)
