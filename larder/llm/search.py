"""Exact top-k search by inner product, with every vector scored against every query.

The scores themselves are never kept. Each partition of the vectors counts them in a histogram for every query; the summed
histograms tell which narrow range of scores holds a query's k-th best, and further histograms of that range alone close in
on it. One last pass then keeps just the vectors that reach it. Below its own k best scores a partition has nothing to
report, so what is shuffled grows with k and not with the vectors.

Queries are taken in blocks of bounded size, which every task gets whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read_corpus, saved, ship_package

SCALE = 1024
BEST = 10
QUERY_BLOCK = 4096  #: queries that meet the vectors at once
BINS = 1024  #: of a histogram
ENOUGH = 4  #: times k; so few scores need no narrower range
_SCORED = 512  #: vectors scored at once
_LARGEST = 2.0**62
_U = np.uint64


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def whole_components(column: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * component); shorter ones end in zeros, and values stop at 2**62."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.clip(flat, -_LARGEST, _LARGEST)
    return rows


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact scores of every row of ``a`` with every row of ``b``; beyond 64 bits they wrap around."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    size = lambda m: np.abs(m.astype(np.float64)).max(initial=0)
    if size(a) * size(b) * width < 2**53:  # every partial sum is exact in floating point
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Ranges(NamedTuple):
    """For each query: the ``span`` of scores from ``low`` on that is counted, and how many scores lie above it.

    Spans are unsigned, so that one may cover all 64-bit scores.
    """

    low: np.ndarray
    span: np.ndarray
    above: np.ndarray

    @property
    def width(self) -> np.ndarray:
        """Scores in one bin."""
        return (self.span - _U(1)) // _U(BINS) + _U(1)


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some vectors at a time, their scores with every query, and where a query met its own row."""
    for batch in batches:
        for at in range(0, batch.num_rows, _SCORED):
            part = batch.slice(at, _SCORED)
            found = part.column(0).to_numpy()
            yield found, inner_products(vectors, whole_components(part.column(1), scale)), ids[:, None] == found


def _histograms(queries: Broadcast, ranges: Broadcast, scale: int, k: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries.value
        low, span, width = (column[:, None] for column in ranges.value)
        counts = np.zeros((len(ids), BINS), np.int64)
        for _, scores, own in _scores(batches, ids, vectors, scale):
            offset = scores.view(_U) - low.view(_U)
            inside = (offset < span) & ~own
            slot = np.nonzero(inside)[0] * BINS + (offset // width)[inside].astype(np.int64)
            counts += np.bincount(slot, minlength=counts.size).reshape(counts.shape)
        # The k-th best score of all is no worse than the k-th best here.
        better = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
        query, slot = np.nonzero((counts > 0) & (better < k))
        yield pa.RecordBatch.from_pydict({"query": query, "slot": slot, "n": counts[query, slot]})

    return of


def _reaching(queries: Broadcast, least: Broadcast, scale: int, k: int):
    """Each query's scores that reach its least one, no more than the k best of those scored together."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries.value
        for found, scores, own in _scores(batches, ids, vectors, scale):
            query, row = np.nonzero((scores >= least.value[:, None]) & ~own)
            score, vec = scores[query, row], found[row]
            order = np.lexsort((vec, ~score, query))
            first = np.searchsorted(query, np.arange(len(ids)))
            order = order[np.arange(len(order)) - first[query] < k]
            yield pa.RecordBatch.from_pydict({"query_id": ids[query[order]], "vec_id": vec[order], "score": score[order]})

    return of


def _narrowed(ranges: Ranges, counts: DataFrame, k: int) -> tuple[Ranges, np.ndarray]:
    """Ranges cut to the bin that holds the k-th best score, and the number of scores in that bin or above.

    A query with fewer than k scores keeps its range; its number is 0.
    """
    best_first = Window.partitionBy("query").orderBy(F.desc("slot"))
    sums = counts.groupBy("query", "slot").agg(F.sum("n").alias("n")).withColumn("reach", F.sum("n").over(best_first))
    above = F.get(F.lit(ranges.above.tolist()).cast("array<bigint>"), F.col("query").cast("int"))
    kth = F.max(F.struct("slot", "n", (F.col("reach") + above).alias("reach")))
    found = sums.where(F.col("reach") + above >= k).groupBy("query").agg(kth.alias("kth")).select("query", "kth.*").toArrow()
    query, slot, n, reached = (found[c].to_numpy() for c in ("query", "slot", "n", "reach"))
    low, span, above, width = ranges.low.copy(), ranges.span.copy(), ranges.above.copy(), ranges.width[query]
    begin = slot.astype(_U) * width
    low[query] = (low[query].view(_U) + begin).view(np.int64)
    span[query] = np.minimum(width, span[query] - begin)
    above[query] = reached - n
    reach = np.zeros(len(low), np.int64)
    reach[query] = reached
    return Ranges(low, span, above), reach


def _search_block(vectors: DataFrame, ids: np.ndarray, block: np.ndarray, longest: float, scale: int, k: int) -> DataFrame:
    """The k best vectors of each query in a block, among some others."""
    send = vectors.sparkSession.sparkContext.broadcast
    queries = send((ids, block))
    most = np.sqrt((block.astype(np.float64) ** 2).sum(1)) * longest + 1
    small = most < _LARGEST
    low = np.where(small, -np.where(small, most, 0).astype(np.int64) - 1, np.iinfo(np.int64).min)
    ranges = Ranges(low, np.where(small, (-2 * low).view(_U) + _U(1), np.iinfo(_U).max), np.zeros(len(ids), np.int64))
    done = False
    while not done:
        sent, single = send((ranges.low, ranges.span, ranges.width)), ranges.width == 1
        counts = vectors.mapInArrow(_histograms(queries, sent, scale, k), "query bigint, slot bigint, n bigint")
        ranges, reach = _narrowed(ranges, counts, k)
        done = ((reach <= ENOUGH * k) | single).all()
    return vectors.mapInArrow(_reaching(queries, send(ranges.low), scale, k), "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, asked: Column, k: int = BEST, scale: int = SCALE, block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best other vectors for every row that ``asked`` selects: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and embedding. A score is the inner product of floor(scale * component); ties go to the smaller
    vec_id. Vectors that are null or have a null or non-finite component take no part, nor do rows without an id. Of
    vectors of different lengths, the shorter one counts as followed by zeros. Rows that share a vec_id are one query, with the
    least of their vectors, and never its own results; as results of others, each is listed. Other columns don't matter.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", asked.alias("asked"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    queries = vectors.where("asked").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = vectors.select("vec_id", "embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (F.abs(x.cast("double")) * scale + 1) ** 2))
    totals = vectors.agg(F.max(length).alias("longest")).first()
    queries = saved(queries)
    blocks = -(-queries.count() // block)
    found = None
    for n in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).toArrow()
        if part.num_rows:
            rows = saved(_search_block(vectors, part["vec_id"].to_numpy(), whole_components(part["embedding"], scale), totals.longest, scale, k))
            found = rows if found is None else found.union(rows)
    if found is None:
        found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best vectors for every hundredth one."""
    return top_k(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
