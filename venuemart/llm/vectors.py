"""What both vector searches share: usable vectors, bounded blocks of them, and the final ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def vector_size(vectors: DataFrame, vector_column: str) -> int:
    """The number of components of the longest vector; 0 without vectors."""
    return vectors.agg(F.max(F.size(vector_column))).first()[0] or 0


def usable(vectors: DataFrame, id_column: str, vector_column: str, zero: bool, size: int) -> DataFrame:
    """(``id``, ``vector`` in doubles) of the vectors without NULL or non-finite components.

    All-zero vectors pass only if ``zero`` is set; empty vectors and NULL ids never do. An id that
    is repeated counts once, with the least of its vectors. Vectors of another length than ``size`` are
    left out, since they have no inner product with the others.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col(id_column).isNotNull() & finite & (F.size(vector) == size) & (F.size(vector) > 0))
    if not zero:
        good = good.where(F.exists(vector, lambda x: x != 0))
    return good.groupBy(F.col(id_column).alias("id")).agg(F.min(vector).alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of an array column as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_blocks(
    candidates: DataFrame,
    queries: DataFrame,
    keys: list[str],
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
) -> DataFrame:
    """Runs ``search`` on all candidates and queries (``keys``, ``id``, ``vector``) with equal keys.

    ``search`` gets the ids and vectors of the candidates and of the queries, and returns the query
    id, the candidate id and the score of what it found.
    """
    score = {"double": pa.float64(), "bigint": pa.int64()}[score_type]

    def run(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy(zero_copy_only=False).astype(bool)
        ids, vectors = group["id"].to_numpy(), matrix(group["vector"])
        none = (np.zeros(0, np.int64),) * 3
        found = search(ids[~asks], vectors[~asks], ids[asks], vectors[asks]) if 0 < asks.sum() < len(asks) else none
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True))).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", score)])
        )

    rows = candidates.select(*keys, "id", "vector", F.lit(False).alias("asks")).unionByName(
        queries.select(*keys, "id", "vector", F.lit(True).alias("asks"))
    )
    return rows.groupBy(*keys).applyInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def block(column: str, blocks: int | Column) -> Column:
    """A number below ``blocks`` that spreads the ids evenly."""
    return F.pmod(F.xxhash64(column), F.lit(blocks) if isinstance(blocks, int) else blocks)
