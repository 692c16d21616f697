"""Toxicity by compression distance.

Two zstandard dictionaries are learnt from labelled texts: one of toxic, one of
ordinary words. A window of text that shrinks more with the toxic dictionary than
with the ordinary one is closer to toxic text. Thresholds on the lengths of a
document's windows are calibrated on labelled texts that the dictionaries have not
seen, and give a probability.

A word counts by the number of different words before it, so a copied text weighs no
more than one text, and each dictionary holds the words that are most typical of
its side against the other. Both have the same number of words, since a
larger dictionary compresses better whatever it holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ordering import stored

TRAIN_ROWS = 20_000  # labelled texts to learn from, about
WINDOW = 512
DICTIONARY_WORDS = 2000
TYPICAL = 10  # times as frequent as on the other side
CONTEXTS = 6  # different words before it, at least
SHORTEST = 4
MATCH = 6  # bytes that zstandard takes from a dictionary at least


@functools.lru_cache(8)
def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(9, dict_size=len(words), min_match=MATCH, write_checksum=0, write_content_size=0, write_dict_id=0)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@dataclass(frozen=True)
class Model:
    """The two dictionaries, and the calibration: weights of the features of :meth:`features`, the last one constant."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def features(self, text: str) -> list[float]:
        """How much shorter the toxic dictionary makes a text's windows: most, the three most, mean, number of windows, all clear gains."""
        data = text.lower().encode()
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        last = max(0, len(data) - WINDOW)  # a whole window ends the text, so no byte is left out
        gains = np.sort([len(ordinary.compress(data[i:i + WINDOW])) - len(toxic.compress(data[i:i + WINDOW])) for i in (*range(0, last, WINDOW), last)])
        return [gains[-1] / 10, gains[-3:].mean() / 10, gains.mean() / 10, np.log1p(len(gains)), np.log1p(np.maximum(gains - 4, 0).sum()), 1.0]

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def _contexts(texts: DataFrame) -> DataFrame:
    """``word, toxic, before``: each word with a hash of the word before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.lower().encode().split()
                found = list({(word, xxhash.xxh32_intdigest(before)) for before, word in zip([b"", *words], words) if SHORTEST <= len(word) <= 40})
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()), pa.array([toxic] * len(found), pa.bool_()),
                                                  pa.array([b for _, b in found], pa.int64())], ["word", "toxic", "before"])

    return texts.select("text", "toxic").mapInArrow(run, "word binary, toxic boolean, before bigint")


def fit(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Learns from rows of ``doc_id, text, toxic`` (boolean, not null).

    At most about ``train_rows`` rows are used, picked by a hash of the id: half
    for the words, half for the calibration. What reaches the driver are up to
    DICTIONARY_WORDS words for each side and a few numbers per calibration row.
    Without rows of both kinds, every text gets the share of toxic rows (one half if there are no rows).
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    counts = stored(_contexts(labelled.where(half)).distinct().groupBy("word")
                    .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary")).where(f"toxic + ordinary >= {CONTEXTS}"), "words")
    totals = {side: n or 1 for side, n in counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first().asDict().items()}

    def typical(side: str, other: str, times: float) -> DataFrame:
        return counts.where((F.col(side) >= CONTEXTS) & (F.col(side) / totals[side] > times * (F.col(other) + 0.5) / totals[other]))

    def top(found: DataFrame, side: str) -> list[bytes]:
        return [bytes(row[0]) for row in found.orderBy(F.desc(side), "word").limit(DICTIONARY_WORDS).select("word").collect()]

    toxic = top(typical("toxic", "ordinary", TYPICAL), "toxic")
    pieces = {word[i:i + MATCH] for word in toxic for i in range(len(word) - MATCH + 1)}

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(word[i:i + MATCH] in pieces for i in range(len(word) - MATCH + 1)) for word in batch.column(0).to_pylist()], pa.bool_()))

    ordinary = top(typical("ordinary", "toxic", 1).select("word", "ordinary").mapInArrow(alike, "word binary, ordinary bigint"), "ordinary")
    ordinary += top(typical("ordinary", "toxic", TYPICAL), "ordinary")
    # zstandard finds what stands last most cheaply: the most frequent words.
    model = Model(*(b" " + b" ".join(reversed(found[:max(len(toxic), 1)])) + b"       " for found in (toxic, ordinary)), (0.0,) * 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([model.features(text.as_py()) for text in batch.column(0)], pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    rows = labelled.where(~half).select("text", "toxic").mapInArrow(run, "x array<double>, toxic boolean").collect()
    x, y = np.array([row.x for row in rows]).reshape(-1, 6), np.array([row.toxic for row in rows], float)
    weights = np.zeros(6)
    if 0 < y.sum() < len(y):
        for _ in range(50):  # Newton's method for logistic regression with a small penalty
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(6), x.T @ (y - p) - 0.1 * weights)
    elif len(y):
        weights[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    return Model(model.toxic, model.ordinary, tuple(weights.tolist()))


def labelled_texts(docs: DataFrame, labels: DataFrame, usable: Column, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of about ``train_rows`` labelled documents for which ``usable`` (on the id) holds."""
    known = labels.where(labels["toxic"].isin(0, 1)).select(labels["doc_id"].alias("doc_id"), (labels["toxic"] == 1).alias("toxic")).where(usable)
    share = min(1.0, train_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).where("text is not null")
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic")  # the pick has a bounded size


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row; a null text scores like an empty one, repeated rows stay repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(text.as_py() or "") for text in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, "doc_id bigint, score double")


def keep_ordinary(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``limit``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(value.as_py() or "") < limit for value in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
