"""Document quality by the votes of similar labelled documents.

A text is described by how often its byte trigrams occur and its words repeat, and these counts are
projected on the directions in which labelled texts differ most (latent semantic analysis). Every document is compared with
all labelled vectors, in blocks; the nearest of them vote for their label, each with a
weight that grows with its cosine.

The labelled vectors are sent to every executor: at most about TRAIN_ROWS of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_ROWS = 6000  # labelled texts to learn from, about
TRIGRAMS = 2048  # counters that all trigrams share
TERMS = TRIGRAMS + 2  # and words like the one before, words like any of the last ones
TOPICS = 16
NEIGHBOURS = 31
SHARPNESS = 16  # power of the cosine in a vote
NEAR = 50  # words among which repeats are counted
PIECE = 1 << 20  # bytes of a text counted at once
BLOCK_ROWS = 512


def term_shares(text: str | None) -> np.ndarray:
    """The square root of each term's share of a text; zeros if the text has under three bytes."""
    data = (text or "").encode()
    counts, n_words = np.zeros(TERMS), 0
    for at in range(0, len(data) - 2, PIECE):
        piece = np.frombuffer(data, np.uint8, min(PIECE + 2, len(data) - at), at).astype(np.uint32)
        mixed = (piece[:-2] * 65_599 + piece[1:-1]) * 65_599 + piece[2:]
        counts[:TRIGRAMS] += np.bincount(mixed * np.uint32(2_654_435_769) >> np.uint32(21), minlength=TRIGRAMS)
        words = data[at:at + PIECE].split()
        n_words += len(words)
        counts[-2] += sum(map(eq, words, words[1:]))
        counts[-1] += sum(len(some) - len(set(some)) for some in (words[i:i + NEAR] for i in range(0, len(words), NEAR)))
    counts[:TRIGRAMS] /= max(1, len(data) - 2)
    counts[TRIGRAMS:] /= max(1, n_words)
    return np.sqrt(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Model:
    """Labelled texts as vectors of topics, their labels (1 or 0), and the share of label 1."""

    weights: np.ndarray  # of each term
    topics: np.ndarray  # terms x topics
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def place(self, shares: np.ndarray) -> np.ndarray:
        """Texts, given as rows of :func:`term_shares`, as unit vectors of topics."""
        return _unit(shares * self.weights @ self.topics)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 in the votes for each text; without any similar labelled text, the share among all."""
        found = np.full(len(texts), self.share)
        if not texts or not len(self.vectors):
            return found
        cosines = self.place(np.array([term_shares(text) for text in texts])) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float) ** SHARPNESS
        total = votes.sum(axis=1)
        voted = total > 1e-12
        found[voted] = (votes * self.labels[nearest]).sum(axis=1)[voted] / total[voted]
        return np.clip(found, 0, 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``text, label`` of about ``train_rows`` documents whose ``label`` is 0 or 1 and for which ``usable`` (on ``doc_id``) holds."""
    known = labels.where(labels[label].isin(0, 1)).select(labels["doc_id"].alias("doc_id"), labels[label].cast("int").alias("label")).where(usable)
    share = min(1.0, train_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("votes")), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label")  # the pick has a bounded size


def fit(labelled: DataFrame) -> Model:
    """Learns from ``text, label`` rows, of which TRAIN_ROWS or so reach the driver as term counts.

    Null texts count as empty. Without any rows, every text scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                texts, found = (column.slice(at, BLOCK_ROWS) for column in batch.columns)
                shares = [term_shares(text.as_py()).astype(np.float16).tobytes() for text in texts]
                yield pa.RecordBatch.from_arrays([pa.array(shares, pa.binary()), found], ["shares", "label"])

    rows = sorted((bytes(row.shares), row.label) for row in labelled.select("text", "label").mapInArrow(run, "shares binary, label int").collect())
    if not rows:
        return Model(np.ones(TERMS), np.zeros((TERMS, TOPICS)), np.zeros((0, TOPICS)), np.zeros(0), 0.5)
    shares = np.array([np.frombuffer(row[0], np.float16) for row in rows], np.float32)
    labels = np.array([row[1] for row in rows], float)
    weights = np.log((1 + len(rows)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + 1
    placed = _unit(shares * weights)
    topics = np.linalg.eigh(placed.T @ placed)[1][:, ::-1][:, :TOPICS].astype(np.float32)
    return Model(weights, topics, _unit(placed @ topics), labels, float(labels.mean()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row, from 0 to 1, higher where label 1 is likelier.

    A null text scores like an empty one, repeated rows stay repeated, very long texts are counted in pieces,
    and an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, texts = (column.slice(at, BLOCK_ROWS) for column in batch.columns)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sent.value.scores(texts.to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, "doc_id bigint, score double")
