"""Document fingerprints that add up: a multiset hash with a measure of likeness.

A paragraph (or a stretch of ``WORDS`` words of a longer one) is hashed to a vector
of ``LANES`` times plus or minus one. A document's fingerprint is the sum of these
vectors modulo 2**16. So the order of paragraphs does not matter, a paragraph is put in or
taken out by one addition or subtraction, and fingerprints of parts add up to that
of the whole. The squared length of a difference estimates how many paragraphs
differ, which gives the likeness of two fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyspark.llm.hashing import bit_counts
from tallyspark.llm.ordering import with_successors

LANES = 256
WORDS = 4


def paragraphs(text: str) -> list[bytes]:
    """What is hashed: lines with single spaces, cut after every ``WORDS`` words. White space alone is a paragraph of its own."""
    found = []
    for line in text.encode().split(b"\n"):
        words = line.split()
        found += [b" ".join(words[i:i + WORDS]) for i in range(0, len(words), WORDS)]
    return found or ([text.encode()] if text else [])


def fingerprint(text: str) -> np.ndarray:
    """The lanes of a text; an empty text has zeros alone. Neither the order of paragraphs nor the kind of white space counts."""
    parts = paragraphs(text)
    hashes = b"".join([xxhash.xxh3_128_digest(part, seed) for part in parts for seed in (0, 1)])
    return (2 * bit_counts(hashes, LANES) - len(parts)).astype(np.uint16)


def insert(lanes: np.ndarray, text: str) -> np.ndarray:
    """The fingerprint after adding the paragraphs of ``text``."""
    return lanes + fingerprint(text)


def delete(lanes: np.ndarray, text: str) -> np.ndarray:
    """The fingerprint after taking away the paragraphs of ``text``."""
    return lanes - fingerprint(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (nothing in common) to 1 (equal)."""
    if np.array_equal(a, b):
        return 1.0
    signed = lambda lanes: lanes.astype(np.int16).astype(float)
    total = (signed(a) ** 2).sum() + (signed(b) ** 2).sum()
    return float(np.clip(1 - (signed(a - b) ** 2).sum() / total, 0, 1))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``following``."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its fingerprint, that of its edited text, and their likeness, and its likeness to the next document.

    The next document is the one with the next higher id (after the last: the
    first), whose beginning also replaces the last quarter in the edited text. A null
    text counts as empty. A single document is its own next. Rows without an id are
    left out; rows that share an id follow each other. An empty table gives no rows.
    """
    source = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text")).where("doc_id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, tail in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                lanes = fingerprint(text)
                if held:
                    before, old, own = held
                    new = edited(old, text)
                    changed = fingerprint(new)
                    rows.append((before, len(old), hashlib.sha256(new.encode()).hexdigest(), own.astype("<u2").tobytes().hex(),
                                 changed.astype("<u2").tobytes().hex(), likeness(own, changed), likeness(own, lanes)))
                if tail:
                    held = None
                    break  # more copies of the first row may follow
                held = doc_id, text, lanes
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], NAMES)

    return with_successors(source, "doc_id").mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
