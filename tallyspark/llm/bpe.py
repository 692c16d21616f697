"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

The encoder never replays merges over a text. An Aho-Corasick automaton finds
the longest token that starts at each byte; walking from left to right, a token
is accepted if it may stand after the one before it, otherwise its next shorter
prefix is tried, and if none is left the walk steps back one token. Whether two
tokens may stand side by side depends on the merge table alone, so each pair is
worked out once and kept. The walk visits each end position at most once, which
makes it linear in the length of the text, and its result is exactly the one
that applying the merges in order gives.

Texts are cut at single spaces first, where no token can reach across, and the
ids of a word that occurs again are taken from a bounded memo.

Decoding looks up each id's place in one string of all token bytes.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

# How byte-level tokenizers cut a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MEMO_WORDS = 250_000
# Beyond this letter, libraries differ in which letters of late Unicode versions they know.
LAST_SURE = "\u052f"
CUT = ByteLevel(add_prefix_space=False)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def pieces(text: str) -> list[str]:
    """The pieces of a text, cut as the tokenizers library cuts them."""
    if text.isascii() or max(text) <= LAST_SURE:
        return PIECES.findall(text)
    return [text[start:end] for _, (start, end) in CUT.pre_tokenize_str(text)]


class WordMemo(dict):
    """Ids (little-endian unsigned 32-bit) of ``" " + word``; None where a cut before it is not safe."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self.encode(" " + word) if word and not word[0].isspace() else None
        return ids

    def trim(self) -> None:
        """Forgets everything once there are too many words."""
        if len(self) > MEMO_WORDS:
            self.clear()

    def text_ids(self, text: str) -> bytes:
        """Ids of a whole text. A run of white space is one piece, so a text in
        which a space meets other white space is encoded uncut."""
        first, *rest = text.split(" ")
        parts = [self[word] for word in rest]
        return self.encode(text) if None in parts else self.encode(first) + b"".join(parts)


class Vocabulary:
    """Tables made from the text of a byte-level BPE ``tokenizer.json``.

    Inside, a token is numbered by age: bytes first, then one per merge.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], pre.get("type"), pre.get("add_prefix_space"), spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a plain byte-level BPE tokenizer")
        alphabet, vocab = byte_alphabet(), model["vocab"]
        spelled = [c for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        ages = {c: i for i, c in enumerate(spelled)}
        self.halves: list[tuple[int, int]] = [(i, i) for i in range(256)]
        self.joined: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ages[left], ages[right]), left + right
            if whole not in ages:
                ages[whole] = len(self.halves)
                self.halves.append(pair)
                spelled.append(whole)
            self.joined.setdefault(pair, ages[whole])
        self.bytes = [bytes(alphabet[c] for c in token) for token in spelled]
        self.age_of = {token: age for age, token in enumerate(self.bytes)}
        self.ids = [vocab[token].to_bytes(4, "little") for token in spelled]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.longest = ahocorasick.Automaton()
        for age, token in enumerate(self.bytes):
            self.longest.add_word(token.decode("latin-1"), age)
        self.longest.make_automaton()
        self.follows = functools.lru_cache(1 << 17)(self._follows)
        self.sizes = [len(token) for token in self.bytes]
        self.shorter = [self._shorter(token) for token in self.bytes]
        self.words = WordMemo(self._plain_ids)
        by_id = {vocab[token]: self.bytes[age] for age, token in enumerate(spelled)}
        by_id |= {i: content.encode() for content, i in self.specials.items()}
        sizes = [len(by_id.get(i, b"")) for i in range(max(by_id) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.spelling = np.frombuffer(b"".join(by_id.get(i, b"") for i in range(len(sizes))), np.uint8)

    def _follows(self, left: int, right: int) -> bool:
        """True if merging the bytes of ``left + right`` ends in exactly these two tokens.

        Goes back in time: the younger of the two tokens at the boundary is
        split again, and no merge across the boundary may have been due before
        the moment at which that token came to be. Equal merges run from left to right.
        """
        due = len(self.halves)
        while True:
            if self.joined.get((left, right), due) < due:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                due, left = left, self.halves[left][1]
            else:
                due, right = right + 1, self.halves[right][0]

    def _shorter(self, text: bytes) -> int:
        """The longest token that is a proper prefix of ``text``, -1 for single bytes."""
        return next((self.age_of[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.age_of), -1)

    def tokens(self, piece: bytes) -> list[int]:
        """The tokens of one piece, by age."""
        text, sizes, follows = piece.decode("latin-1"), self.sizes, self.follows
        out = [token for _, token in self.longest.iter_long(text)]
        if all(map(follows, out, out[1:])):
            return out
        start_at = [0] * len(piece)
        for end, token in self.longest.iter(text):
            start_at[end + 1 - sizes[token]] = token  # the longest comes last
        useful, out, at, token = bytearray(b"\1" * (len(piece) + 1)), [], 0, start_at[0]
        while at < len(piece):
            end = at + sizes[token]
            if useful[end] and (not out or follows(out[-1], token)):
                out.append(token)
                at, token = end, start_at[end] if end < len(piece) else 0
            elif (prefix := self.shorter[token]) >= 0:
                token = prefix
            else:
                useful[at] = 0
                token = out.pop()
                at -= sizes[token]
        return out

    def _plain_ids(self, text: str) -> bytes:
        ids, tokens = self.ids, self.tokens
        return b"".join([ids[token] for piece in pieces(text) for token in tokens(piece.encode())])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; the names of
        special tokens in it stand for these tokens."""
        self.words.trim()
        if self.special is None or not any(s in text for s in self.specials):
            return self.words.text_ids(text)
        return b"".join(self.specials[part].to_bytes(4, "little") if part in self.specials else self.words.text_ids(part)
                        for part in self.special.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        found, parts = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(found), 1 << 20):
            some = found[at:at + (1 << 20)]
            sizes = self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(sizes)
            parts.append(self.spelling[np.arange(ends[-1]) + np.repeat(self.offsets[some] - ends + sizes, sizes)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@functools.lru_cache(2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    """The tables of a tokenizer, made once per Python process."""
    return Vocabulary(tokenizer_json)


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row.

    A null text counts as empty and has no ids. Repeated rows stay repeated;
    other columns are left out.
    """
    source = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_json)
        for batch in batches:
            ids = pa.array([words.encode(text or "") for text in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])
        words.words.clear()  # the process lives on and serves other tasks

    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer_json: str, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` and the decoded ``text``; null ids decode to an empty text."""
    source = encoded.select(*keep, encoded[ids_col].alias("_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_json)
        for batch in batches:
            text = pa.array([words.decode(ids or b"") for ids in batch.column(len(keep)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], text], [*keep, "text"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:len(keep)]]
    return source.mapInArrow(run, ", ".join([*columns, "text string"]))
