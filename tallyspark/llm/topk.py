"""Exact top-k search by refining histograms of scores.

Every query is scored against every candidate, in blocks of both. The scores
themselves are never gathered: a first round counts them in wide bins, and the
bin that holds a query's k-th best score becomes the range of the next, finer
round, until the k-th score is known exactly. Then one more round keeps what
reaches it, with ties decided by the smaller id.

A block reports only the counts of its own k best scores per query. Whatever
lies below them cannot hold the k-th best of all, so nothing is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.ordering import stored

BLOCK_ROWS = 4096
BINS = 2048  # per round


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Packs rows of (id, vector, low) into rows of up to BLOCK_ROWS of them, as ``ids``, ``vectors`` and ``lows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, lists, lows = (column.slice(at, BLOCK_ROWS) for column in batch.columns)
                vectors = np.zeros((len(ids), width))
                vectors[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
                found = ids.to_numpy().tobytes(), vectors.tobytes(), lows.to_numpy().tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in found], ["ids", "vectors", "lows"])

    return rows.select("_id", "_vector", "_low").mapInArrow(run, "ids binary, vectors binary, lows binary")


def _scored(pairs: DataFrame, width: int, schema: str, pick: Callable) -> DataFrame:
    """``pick(query ids, their lower limits, candidate ids, scores)`` for every pair of blocks; a query's own rows score minus infinity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, queries, lows, ids, vectors = (np.frombuffer(column[i].as_buffer(), kind) for column, kind in zip(batch.columns, ("i8", "f8", "i8", "i8", "f8")))
                queries, vectors = queries.reshape(-1, width), vectors.reshape(-1, width)
                for at in range(0, len(query_ids), 512):
                    own = slice(at, at + 512)
                    scores = queries[own] @ vectors.T
                    scores[query_ids[own, None] == ids] = -np.inf
                    found = pick(query_ids[own], lows[own, None], ids, scores)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], [c.split()[0] for c in schema.split(", ")])

    return pairs.mapInArrow(run, schema)


def search(vectors: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` highest inner products of each query with all other rows.

    ``vector_col`` holds whole numbers as doubles. Rows whose id or vector is
    null, or whose vector holds null, NaN or infinity, take no part. A shorter
    vector counts as filled up with zeros. Ties go to the smaller id; a query with
    fewer than ``k`` candidates returns them all. Candidates that share an id count
    each; queries that share an id count once, with the smaller vector. Raises
    ValueError if a score could pass 2**53, up to which doubles add exactly.
    """
    usable = vectors.select(vectors[id_col].cast("bigint").alias("_id"), vectors[vector_col].cast("array<double>").alias("_vector"), is_query.alias("_query")).where(
        F.col("_id").isNotNull() & F.col("_vector").isNotNull()
        & F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))))
    width, largest = usable.agg(F.max(F.size("_vector")), F.max(F.array_max(F.transform("_vector", F.abs)))).first()
    width, reach = width or 1, int((width or 1) * (largest or 0) ** 2)
    if reach >= 1 << 53:
        raise ValueError(f"scores of up to {reach} cannot be added exactly")
    lowest = F.lit(-reach).cast("bigint")
    packed = stored(_blocks(usable.withColumn("_low", lowest), width), "vectors")
    # Each slot gets a copy of all queries, so there are no more of them than keep all cores busy.
    slots = max(1, min(packed.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    candidates = packed.select(F.pmod(F.xxhash64("ids"), F.lit(slots)).alias("slot"), "ids", "vectors")
    queries = usable.where("_query").groupBy("_id").agg(F.min("_vector").alias("_vector")).withColumn("_low", lowest)

    def paired() -> DataFrame:
        """Each block of queries meets each block of candidates once. The hint keeps the copies of the queries out of Spark's driver."""
        blocks = _blocks(queries, width).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "lows",
                                                F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slots - 1).cast("bigint"))).alias("slot"))
        return blocks.hint("merge").join(candidates, "slot").select("query_ids", "queries", "lows", "ids", "vectors")

    rounds = max(1, math.ceil(math.log(2 * reach + 1, BINS) + 1e-9))
    for size in (BINS ** turn for turn in reversed(range(rounds))):

        def count(query_ids, lows, ids, scores, size=size):
            top = np.partition(scores, -k, axis=1)[:, -k:] if scores.shape[1] > k else scores
            rows, places = np.nonzero(top >= lows)
            # What lies above the range of this round counts in its last bin.
            bins = np.minimum((top[rows, places] - lows[rows, 0]) // size, BINS).astype(np.int64)
            keys, counts = np.unique(rows * (BINS + 1) + bins, return_counts=True)
            rows = keys // (BINS + 1)
            return query_ids[rows], lows[rows, 0] + keys % (BINS + 1) * size, counts

        counted = _scored(paired(), width, "_id bigint, low bigint, n bigint", count)
        above = Window.partitionBy("_id").orderBy(F.desc("low"))
        limits = (counted.groupBy("_id", "low").agg(F.sum("n").alias("n")).withColumn("reached", F.sum("n").over(above) >= k)
                  .where("reached").groupBy("_id").agg(F.max("low").alias("low")))
        queries = stored(queries.join(limits, "_id", "left").select("_id", "_vector", F.coalesce("low", "_low").alias("_low")), "queries")

    def keep(query_ids, lows, ids, scores):
        rows, places = np.nonzero(scores >= lows)
        found = scores[rows, places].astype(np.int64)
        order = np.lexsort((ids[places], -found, rows))
        rows, places, found = rows[order], places[order], found[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k  # of many ties, a block needs its own first k alone
        return query_ids[rows][first], ids[places][first], found[first]

    best = _scored(paired(), width, f"query_id bigint, {id_col} bigint, score bigint", keep)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
