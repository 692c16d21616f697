"""Sampling rates that bring a corpus to target shares of its domains.

A document rarely belongs to one domain alone. A classifier learnt from a labelled
table gives each document a probability for every domain, and the rates are chosen so
that the expected words of each domain match the targets: nonnegative least squares by projected
gradient. Rates start at 1. Each step measures how far every domain is off, moves all
rates against it, and sets those below 0 to 0. A domain's error counts in proportion to the words it has,
so scarce domains get there as fast as common ones.

Documents with equal probabilities get equal rates. So probabilities are rounded to
steps of 1/STEPS and the words of equal documents are added up first. The gradient is summed over
these, and a document's rate follows from the steps taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.ordering import stored

BUCKETS = 4096
EVIDENCE = 10  # a longer text is no surer of its domain than this many letter groups make it
STEPS = 32
PATIENCE = 20  # steps without a better result after which no rates come nearer
TRAIN_ROWS = 20_000


def letter_groups(text: str) -> np.ndarray:
    """How many of a text's groups of three bytes fall into each bucket."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    groups = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435769) >> np.uint32(20)
    return np.bincount(groups, minlength=BUCKETS)


@dataclass(frozen=True)
class Classifier:
    """Naive Bayes over letter groups."""

    domains: tuple[str, ...]
    prior: np.ndarray
    evidence: np.ndarray  # log probability of each bucket in each domain

    def posterior(self, text: str) -> np.ndarray:
        """Each domain's probability in whole steps that add up to STEPS."""
        counts = letter_groups(text)
        logs = counts @ self.evidence * min(1, EVIDENCE / max(1, counts.sum())) + self.prior
        shares = np.exp(logs - logs.max())
        ends = np.rint(np.cumsum(shares / shares.sum()) * STEPS).astype(np.int64)
        return np.diff(ends, prepend=0)


def fit(labelled: DataFrame, domains: list[str], train_rows: int = TRAIN_ROWS) -> Classifier:
    """Learns from rows of ``doc_id, text, domain``, of which about ``train_rows`` picked by a hash of the id are read.

    Rows of other domains are left out; a domain without rows counts as rare and even.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    share = min(1.0, train_rows / max(1, known.select("doc_id").count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(domains), BUCKETS + 1), np.int64)
        for batch in batches:
            for text, domain in zip(*(column.to_pylist() for column in batch.columns)):
                totals[domains.index(domain)] += np.append(letter_groups(text), 1)
        at, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bucket), pa.array(totals[at, bucket])], ["domain", "bucket", "n"])

    totals = np.zeros((len(domains), BUCKETS + 1))
    counts = picked.select("text", "domain").mapInArrow(run, "domain bigint, bucket bigint, n bigint").groupBy("domain", "bucket").agg(F.sum("n"))
    for at, bucket, n in counts.collect():  # a number for each domain and bucket
        totals[at, bucket] = n
    letters, rows = totals[:, :-1] + 0.5, totals[:, -1] + 0.5
    return Classifier(tuple(domains), np.log(rows / rows.sum()), np.log(letters / letters.sum(axis=1, keepdims=True)).T)


def _with_fields(ddl: str, rows: DataFrame, names: tuple[str, ...]) -> T.StructType:
    return T.StructType([*T.StructType.fromDDL(ddl), *rows.select(*names).schema])


def memberships(docs: DataFrame, classifier: Classifier, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_words, steps``: the size of each document and its probabilities, in steps of 1/STEPS; then the columns ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(text.split()) for text in texts], pa.int64()),
                                              pa.array([classifier.posterior(text) for text in texts], pa.list_(pa.int64())), *batch.columns[2:]], ["doc_id", "n_words", "steps", *others])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"], *others).mapInArrow(
        run, _with_fields("doc_id bigint, n_words bigint, steps array<bigint>", docs, others))


def _rates(steps: pa.Array, taken: np.ndarray) -> np.ndarray:
    """The rates after the steps ``taken``, each a change for every domain."""
    shares = steps.flatten().to_numpy().reshape(-1, taken.shape[1]) / STEPS
    rates = np.ones(len(shares))
    for change in taken:
        rates = np.maximum(0, rates - shares @ change)
    return rates


def mix(docs: DataFrame, classifier: Classifier, targets: dict[str, float], close: float = 1e-5, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_words, memberships, rate``, the columns ``others`` and ``copies`` of every document.

    ``rate`` is how often a document should appear on average, so that the expected
    words of each domain make up its share in ``targets`` while their sum stays. ``copies``
    is the rate rounded up or down by a hash of the id, right on average. Steps end
    once each share is within ``close`` of its target, or when they no longer bring the shares
    nearer. A domain that no document belongs to cannot be reached. A null text counts as empty.
    Without words, every rate is 1.
    """
    wanted = np.array([targets.get(domain, 0.0) for domain in classifier.domains])
    wanted = wanted / wanted.sum()
    members = stored(memberships(docs, classifier, others), "memberships")
    cells = stored(members.groupBy("steps").agg(F.sum("n_words").alias("n_words")).where("n_words > 0").coalesce(8), "cells")
    size = len(wanted)

    def summed(taken: np.ndarray) -> np.ndarray:
        """Expected words by domain at the present rates, then the sums of products of the shares of documents in use."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shares, words, rates = batch.column(0).flatten().to_numpy().reshape(-1, size) / STEPS, batch.column(1).to_numpy(), _rates(batch.column(0), taken)
                sums = words * rates @ shares, ((shares.T * words) @ shares).ravel()
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(sums)], pa.list_(pa.float64()))], ["sums"])

        parts = cells.select("steps", "n_words").mapInArrow(run, "sums array<double>")
        total = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
        return np.array([n for _, n in sorted(map(tuple, total))])

    taken = best = np.zeros((0, size))
    now = summed(taken)
    if len(now):
        whole, least = now[:size].sum(), np.inf
        wanted = np.where(now[:size] > 0, wanted, 0)
        products = now[size:].reshape(size, size) / whole
        scale = np.maximum(products.diagonal(), 1e-12)
        # In these units every domain weighs alike, and this is the longest step that can't overshoot.
        length = 1 / np.linalg.eigvalsh(products / np.sqrt(np.outer(scale, scale))).max()
        while len(taken) < len(best) + PATIENCE:
            off = now[:size] / whole - wanted
            if np.abs(off).max() < 0.99 * least:
                best, least = taken, np.abs(off).max()
            if least <= close:
                break
            taken = np.vstack([taken, length * off / scale])
            now = summed(taken)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = pa.array([[x / STEPS for x in steps] for steps in batch.column(2).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), shares, pa.array(_rates(batch.column(2), best)), *batch.columns[3:]],
                                             ["doc_id", "n_words", "memberships", "rate", *others])

    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return (members.mapInArrow(run, _with_fields("doc_id bigint, n_words bigint, memberships array<double>, rate double", members, others))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))
