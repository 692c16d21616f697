"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Candidates lie in buckets of similar length. A bucket keeps a sorted list of each coordinate of
its vectors, scaled to length one. A score that an anchor has to reach, divided by
both lengths, is a least cosine, and bounds the angle between the two
vectors. That leaves a range for each coordinate of a candidate. The anchor's largest
coordinates have the narrowest ranges: their sections of the sorted lists are
intersected, and only what is in all of them is multiplied out.

The bucket of the longest vectors is searched first. The scores found there are what
candidates of the other buckets have to reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.ordering import stored

BUCKET_ROWS = 2048
QUERY_ROWS = 512
FOCUS = 4  # coordinates whose ranges are looked up
SLACK = 1e-9  # of the rounding in ranges


def _packed(rows: DataFrame, kind: np.dtype, size: int, what) -> DataFrame:
    """Every ``size`` rows of a partition as one row of ``what``'s fields; the columns of ``rows`` are those of ``kind``, the vector last."""
    width = kind["vector"].shape[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            found = np.zeros(batch.num_rows, kind)
            for name, column in zip(kind.names[:-1], batch.columns):
                found[name] = column.to_numpy(zero_copy_only=False)
            lists = batch.column(batch.num_columns - 1)
            found["vector"][np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
            held.append(found)
            if sum(map(len, held)) >= size:
                every = np.concatenate(held)
                whole = len(every) - len(every) % size
                for at in range(0, whole, size):
                    yield what(every[at:at + size])
                held = [every[whole:]]
        if held and len(rest := np.concatenate(held)):
            yield what(rest)

    return rows.mapInArrow(run, "rows binary, lists binary, longest double")


def _bucket(rows: np.ndarray) -> pa.RecordBatch:
    """Candidates with the order of each coordinate."""
    lengths = np.linalg.norm(rows["vector"], axis=1)
    lists = np.argsort(rows["vector"] / np.maximum(lengths, 1e-300)[:, None], axis=0).T.astype(np.uint16)
    return pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([lists.tobytes()], pa.binary()), pa.array([lengths.max()])], ["rows", "lists", "longest"])


def _queries(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([b""], pa.binary()), pa.array([0.0])], ["rows", "lists", "longest"])


def feasible(query: np.ndarray, least: float, vectors: np.ndarray, lists: np.ndarray, lengths: np.ndarray) -> np.ndarray | None:
    """Positions of the vectors that may reach an inner product of ``least`` with ``query``; None stands for nearly all.

    ``vectors`` have length one (or zero) after division by ``lengths``; ``lists`` has the order of each coordinate.
    """
    own = math.sqrt(query @ query)
    if least == -math.inf or own == 0:
        return None if least <= 0 else np.empty(0, int)
    length = lengths.max() if least > 0 else lengths.min()
    if length == 0:
        return None if least <= 0 else np.empty(0, int)
    cosine = least / (own * length)
    if cosine > 1 + SLACK:
        return np.empty(0, int)
    angle = math.acos(max(-1.0, min(1.0, cosine)))
    focus = np.argsort(-np.abs(query))[:FOCUS]
    ranges = []
    for i in focus:
        to_axis = math.acos(max(-1.0, min(1.0, query[i] / own)))
        low, high = math.cos(min(math.pi, to_axis + angle)) - SLACK, math.cos(max(0.0, to_axis - angle)) + SLACK
        column = vectors[lists[i], i]
        start, end = np.searchsorted(column, low), np.searchsorted(column, high, "right")
        ranges.append((end - start, start, end, i, low, high))
    size, start, end, i, *_ = min(ranges)
    if size > len(vectors) // 2:
        return None
    found = lists[i, start:end].astype(int)
    for *_, i, low, high in ranges:
        found = found[(vectors[found, i] >= low) & (vectors[found, i] <= high)]
    return found


def _search(queries: DataFrame, buckets: DataFrame, n_slots: int, width: int, same: bool, k: int) -> DataFrame:
    """``anchor, part, candidate, score``: the ``k`` highest scores from ``low`` to ``high`` in each bucket for each query.

    A query is an anchor with one of its ranges of scores; ``part`` numbers them. Candidates have the
    same label, or else another one. Each block of queries meets the buckets of every slot.
    """
    sought = np.dtype([("anchor", "i8"), ("part", "i8"), ("label", "i8"), ("low", "f8"), ("high", "f8"), ("vector", "f8", (width,))])
    held = _candidate(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, rows, lists in zip(*batch.columns):
                asked, rows = np.frombuffer(asked.as_buffer(), sought), np.frombuffer(rows.as_buffer(), held)
                lists, lengths = np.frombuffer(lists.as_buffer(), np.uint16).reshape(width, -1), np.linalg.norm(rows["vector"], axis=1)
                units = rows["vector"] / np.maximum(lengths, 1e-300)[:, None]
                # Windows of one anchor stand together and share its scores.
                starts = np.flatnonzero(np.r_[True, asked["anchor"][1:] != asked["anchor"][:-1]])
                ends = np.r_[starts[1:], len(asked)]
                some = [feasible(asked["vector"][a], asked["low"][a:b].min(), units, lists, lengths) for a, b in zip(starts, ends)]
                whole = [j for j, found in enumerate(some) if found is None]
                scores = dict(zip(whole, asked["vector"][starts[whole]] @ rows["vector"].T)) if whole else {}
                best = []
                for j, (a, b) in enumerate(zip(starts, ends)):
                    places = np.arange(len(rows)) if some[j] is None else some[j]
                    values = scores[j] if some[j] is None else rows["vector"][places] @ asked["vector"][a]
                    usable = ((rows["label"][places] == asked["label"][a]) == same) & (rows["id"][places] != asked["anchor"][a]) & (values >= asked["low"][a:b].min())
                    places, values = places[usable], values[usable]
                    for at in range(a, b):
                        inside = (values >= asked["low"][at]) & (values <= asked["high"][at])
                        ids, reached = rows["id"][places[inside]], values[inside]
                        if len(reached) > k:
                            enough = reached >= np.partition(reached, -k)[-k]
                            ids, reached = ids[enough], reached[enough]
                        first = np.lexsort((ids, -reached))[:k]
                        best += [(asked["anchor"][at], asked["part"][at], i, value) for i, value in zip(ids[first], reached[first])]
                columns = list(zip(*best)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                                                 ["anchor", "part", "candidate", "score"])

    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    ordered = queries.select("anchor", "part", "label", "low", "high", "vector").repartition("anchor").sortWithinPartitions("anchor").coalesce(parts)
    slots = F.sequence(F.lit(0).cast("bigint"), F.lit(n_slots - 1).cast("bigint"))
    blocks = _packed(ordered, sought, QUERY_ROWS, _queries).select(F.col("rows").alias("asked"), F.explode(slots).alias("slot"))
    # Packed vectors take far more memory than their files: never a case for an automatic broadcast.
    placed = buckets.withColumn("slot", F.pmod("name", F.lit(n_slots).cast("bigint"))).hint("merge")
    return blocks.join(placed, "slot").select("asked", "rows", "lists").mapInArrow(run, "anchor bigint, part bigint, candidate bigint, score double")


def _candidate(width: int) -> np.dtype:
    return np.dtype([("id", "i8"), ("label", "i8"), ("vector", "f8", (width,))])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "candidate")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _first_then_all(queries: DataFrame, buckets: DataFrame, slots: int, longest: int, width: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best of all buckets: those in the bucket named ``longest`` raise what the others have to reach."""
    seen = _search(queries, buckets.where(F.col("name") == longest), 1, width, same, k)
    reached = _best(seen, k).where(F.col("rank") == k).select("anchor", "part", F.col("score").alias("reached"))
    raised = stored(queries.join(reached, ["anchor", "part"], "left").withColumn("low", F.greatest("low", "reached")).drop("reached"), "queries")
    return _best(_search(raised, buckets, slots, width, same, k), k)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str,
         positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each anchor, its ``positives`` rows of the same label with the highest inner products, and for each of
    those the ``negatives`` rows of other labels with the highest scores between ``least`` and ``most``
    percent of the positive's. Ties go to the smaller id; where there are fewer rows, all are returned.

    ``vector_col`` holds whole numbers as doubles, ``label_col`` whole numbers. Rows with a null in any of the three
    columns, or a null, NaN or infinity in the vector, take no part. A shorter vector counts as filled up with zeros.
    Rows that share an id count each as candidates, but not for an anchor of that id, and as one anchor, with
    the smallest label and vector. An empty table gives no rows. Raises ValueError if a score could pass 2**40, up to which the limits are exact.
    """
    usable = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[label_col].cast("bigint").alias("label"), vectors[vector_col].cast("array<double>").alias("vector"),
                            is_anchor.alias("is_anchor")).where(
        "id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = stored(usable, "vectors")
    width, largest = usable.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width = width or 1
    if width * (largest or 0) ** 2 >= 1 << 40:
        raise ValueError(f"scores of up to {width * largest ** 2:.0f} are too large to be exact")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    slots = max(1, math.ceil(usable.count() / BUCKET_ROWS))
    by_length = usable.withColumn("length", length).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id").coalesce(slots)
    buckets = stored(_packed(by_length.select("id", "label", "vector"), _candidate(width), BUCKET_ROWS, _bucket)
                     .withColumn("name", F.xxhash64("rows")), "buckets")
    longest = buckets.agg(F.max_by("name", "longest")).first()[0] or 0

    anchors = stored(usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        F.col("id").alias("anchor"), F.lit(0).cast("bigint").alias("part"), "row.label", F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), "row.vector"), "anchors")
    close = stored(_first_then_all(anchors, buckets, slots, longest, width, True, positives).select(
        "anchor", F.col("rank").cast("bigint").alias("part"), F.col("candidate").alias("positive"), F.col("score").alias("positive_score")), "positives")
    limits = anchors.drop("part", "low", "high").join(close, "anchor").select(
        "anchor", "part", "label", F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"), F.floor(F.col("positive_score") * most / 100).cast("double").alias("high"), "vector")
    found = _first_then_all(stored(limits.where("low <= high"), "limits"), buckets, slots, longest, width, False, negatives)
    return found.join(close, ["anchor", "part"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("candidate").alias("negative_id"),
        F.col("positive_score").cast("bigint").alias("positive_score"), F.col("score").cast("bigint").alias("negative_score"))
