"""Near-duplicate documents by SimHash and a covering code.

Two fingerprints of 64 bits are linked if at most ``max_bits`` differ. Comparing
all pairs is out of the question, so the words of a covering code serve as meeting
points: 46 of the bits are read as two words of the binary Golay code, in which
every word lies within 3 bits of exactly one code word. Of two linked fingerprints,
the smaller one waits at its own anchor, at most 3 + 3 bits away, and the
larger one visits every anchor within that radius plus ``max_bits``. So they meet
exactly once, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import roots
from tallyspark.llm.hashing import bit_counts
from tallyspark.llm.ordering import stored

GOLAY, LENGTH, CHECKS, RADIUS = 0b110001110101, 23, 11, 3
SEED = 42


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words; see :func:`fingerprints`."""
    found = text.encode().lower().split()
    if not found:
        return 0
    whole = b" ".join(found)
    ends = list(itertools.accumulate([len(word) + 1 for word in found]))
    starts, ends = [0, *ends], ends[min(words, len(found)) - 1:]
    hashes = [xxhash.xxh64_digest(whole[a:b - 1], SEED) for a, b in zip(starts, ends)]
    bits = 2 * bit_counts(b"".join(hashes), 64) > len(hashes)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` (64 bits as a signed number) of every row.

    A-Z are lower-cased, words are separated by ASCII white space, and a shingle is
    ``words`` of them with single spaces, or all if there are fewer. A bit is set if it
    is set in more than half the shingles' XXH64 hashes, repeats included. A text
    without words, or a null one, has no bit set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py() or "", words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(docs[id_col].cast("bigint"), docs[text_col]).mapInArrow(run, "doc_id bigint, bits bigint")


@functools.lru_cache(4)
def _patterns(slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome, the patterns of up to RADIUS + slack bits that lead to a code word, those of fewer bits first.

    Returns the syndrome of each word, the patterns, how many bits beyond RADIUS each
    has, and for each syndrome where its patterns with at most 0, 1 ... ``slack`` such bits end (after the start).
    """
    syndrome = np.arange(1 << LENGTH, dtype=np.uint32)
    for bit in reversed(range(CHECKS, LENGTH)):
        syndrome ^= (syndrome >> np.uint32(bit) & np.uint32(1)) * np.uint32(GOLAY << bit - CHECKS)
    words = np.array([sum(1 << i for i in ones) for n in range(RADIUS + slack + 1) for ones in itertools.combinations(range(LENGTH), n)], np.int64)
    beyond = np.maximum(np.bitwise_count(words).astype(np.int64) - RADIUS, 0)
    order = np.lexsort((beyond, syndrome[words]))
    words, beyond = words[order], beyond[order]
    keys = syndrome[words].astype(np.int64) * (slack + 1) + beyond
    ends = np.searchsorted(keys, np.arange((1 << CHECKS) * (slack + 1)), side="right").reshape(-1, slack + 1)
    starts = np.concatenate([[0], ends[:-1, -1]])
    return syndrome, words, beyond, np.column_stack([starts, ends])


def _near(word: np.ndarray, left: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words within RADIUS + ``left`` bits of each word: the word's place, the code word's number, the bits beyond RADIUS."""
    syndrome, words, beyond, ends = _patterns(slack)
    own = syndrome[word]
    starts = ends[own, 0]
    counts = ends[own, 1 + left] - starts
    place = np.repeat(np.arange(len(word)), counts)
    at = np.arange(len(place)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    return place, (word[place] ^ words[at]) >> CHECKS, beyond[at]


def anchors(bits: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``bits`` and the numbers of all anchors within the covering radius plus ``slack``."""
    first, second = bits & (1 << LENGTH) - 1, bits >> LENGTH & (1 << LENGTH) - 1
    place, anchor, beyond = _near(first, np.full(len(bits), slack), slack)
    again, other, _ = _near(second[place], slack - beyond, slack)
    return place[again], anchor[again] << LENGTH - CHECKS | other


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``bits, other``: every pair of different fingerprints with at most ``max_bits`` differing bits, once, smaller first."""

    def at_anchors(slack: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 2000):
                    bits = batch.column(0).slice(start, 2000).to_numpy()
                    place, anchor = anchors(bits, slack)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int32)), pa.array(bits[place])], ["anchor", "bits"])

        return distinct.select("bits").mapInArrow(run, "anchor int, bits bigint")

    # A fingerprint visits dozens of anchors, more than Spark expects. Without the hint it would send all visits through its driver.
    home, visitors = at_anchors(0).hint("merge").alias("home"), at_anchors(max_bits).withColumnRenamed("bits", "other").alias("visitor")
    near = F.expr(f"home.anchor = visitor.anchor and bits < other and bit_count(bits ^ other) <= {max_bits}")
    return home.join(visitors, near).select("bits", "other")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits, component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and the component is the smallest id reachable over links. Rows without
    an id are left out; rows that share an id are separate documents. Texts without words are linked like any others.
    """
    found = stored(fingerprints(docs.where(docs[id_col].isNotNull()), words, id_col, text_col), "fingerprints")
    groups = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "groups")
    pairs = links(groups, max_bits)
    named = (pairs.join(groups.withColumnRenamed("first", "a"), "bits")
             .join(groups.select(F.col("bits").alias("other"), F.col("first").alias("b")), "other").select("a", "b"))
    component = groups.join(roots(named), F.col("first") == F.col("node"), "left").select("bits", F.coalesce("root", "first").alias("component_id"))
    return found.join(component, "bits").select("doc_id", "bits", "component_id")
