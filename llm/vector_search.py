"""Exact top-k search by inner product with an impact-ordered index.

Vectors are quantised to integers. A block of vectors is indexed as postings in segments of equal
impact class: all components of 32 and more, then 16 to 31, and so on down to 1, by absolute value.
A search adds up the products of one segment after the other. After each segment, the components
still to come are below a known size, which bounds every score from both sides. Once no vector of
the block can still reach a query's best scores, the block is done without the rest; otherwise the
last segments make all scores exact, and only possible members are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192  # queries that travel to the executors at a time
INDEX_ROWS = 2048
SEARCH_QUERIES = 512
SCALE = 64


class ImpactIndex:
    """Posting segments of a block of integer vectors, highest impact first."""

    def __init__(self, vectors: np.ndarray):
        size = np.abs(vectors)
        top = int(size.max(initial=0)).bit_length()
        self.segments = []
        for bits in range(top, 0, -1):
            held = (size >> (bits - 1)) == 1
            if held.any():
                self.segments.append((2 ** (bits - 1) - 1, np.where(held, vectors, 0).astype(np.float64).T.copy()))

    def search(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray | None:
        """Exact scores of all vectors, or None once it is proven that none reaches its query's floor."""
        scores = 0.0
        weight = np.abs(queries).sum(axis=1).astype(np.float64)
        queries = queries.astype(np.float64)
        for rest, postings in self.segments:
            scores = scores + queries @ postings
            if rest and (scores.max(axis=1) + rest * weight < floor).all():
                return None
        return np.broadcast_to(scores, (len(queries), len(self.segments[0][1].T))) if self.segments else None


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """(row, id, v): vectors as integers; those that are null or hold null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("embedding").isNotNull() & finite)
            .select("id", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_task(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, ids, queries = shared.value
        best_scores = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, len(batch), INDEX_ROWS):
                part = batch.slice(start, INDEX_ROWS)
                found, index = part["id"].to_numpy(), ImpactIndex(_matrix(part["v"]))
                if not index.segments:  # all components are 0, and so are all scores
                    index.segments = [(0, np.zeros((queries.shape[1], len(part))))]
                for first in range(0, len(queries), SEARCH_QUERIES):
                    some = slice(first, first + SEARCH_QUERIES)
                    scores = index.search(queries[some], best_scores[some].min(axis=1))
                    if scores is None:
                        continue
                    scores = np.where(found == ids[some, None], -np.inf, scores)
                    floor = best_scores[some].min(axis=1)
                    for at in np.flatnonzero((scores >= floor[:, None]).any(axis=1)):
                        possible = np.flatnonzero(scores[at] >= floor[at])
                        if len(possible) > k:
                            least = np.partition(scores[at][possible], -k)[-k]
                            possible = possible[scores[at][possible] >= least]
                        all_scores = np.concatenate((best_scores[first + at], scores[at][possible]))
                        all_ids = np.concatenate((best_ids[first + at], found[possible]))
                        order = np.lexsort((all_ids, -all_scores))[:k]
                        best_scores[first + at], best_ids[first + at] = all_scores[order], all_ids[order]
        query, place = np.nonzero(best_scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[query]), pa.array(ids[query]), pa.array(best_ids[query, place]),
                                          pa.array(best_scores[query, place].astype(np.int64))], names=["query", "query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query, k: int = 20, scale: int = SCALE) -> DataFrame:
    """The k vectors with the highest inner products for every query.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on its columns. Components
    count as floor(scale * x). Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id; all other vectors if there are fewer than k. A vector is no match for queries with its
    own vec_id. Vectors without a vec_id, without an embedding, or with null or non-finite components
    take no part; all others must have the same length.

    Queries are searched in blocks of bounded size, each against all vectors in one distributed pass.
    """
    spark = vectors.sparkSession
    rows = _quantise(vectors.where(F.col("vec_id").isNotNull()), scale)
    queries = _quantise(vectors.where(F.col("vec_id").isNotNull() & is_query), scale).dropDuplicates(["id", "v"])
    blocks = max(1, -(-2 * queries.count() // QUERY_BLOCK))
    best = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(some):
            continue
        column = some["v"].chunk(0) if some["v"].num_chunks else some["v"].combine_chunks()
        numbers = np.arange(len(some)) * blocks + block
        shared = spark.sparkContext.broadcast((numbers, some["id"].to_numpy(), _matrix(column)))
        found = rows.mapInArrow(_search_task(shared, k), "query bigint, query_id bigint, vec_id bigint, score bigint")
        best = found if best is None else best.unionByName(found)
    if best is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
