"""Token-id files compressed by a grammar (Re-Pair), readable from any position.

Documents are encoded in ascending id order and their ids are written in blocks
of about ``BLOCK_IDS``. Each block has its own grammar: frequent pairs of symbols
are replaced by new symbols until no pair is frequent any more. Many pairs are
replaced in one pass; where two of them overlap, the more frequent one goes first.
A block keeps the rules, the number of ids each rule stands for, and the final
sequence, so a reader finds any position by adding up those numbers and expands
only what it needs.

The files are Parquet, one row per block.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 20
GROUP_BYTES = 8 << 20  # text encoded at once, about
MEMO_PIECES = 600_000
MEMO_LETTERS = 40  # longer pieces are not remembered
LEAST_COUNT = 12  # a rule must save more than it costs
SCHEMA = ("part int, block int, start_in_part long, n_ids long, doc_ids array<bigint>, doc_sizes array<bigint>, "
          "vocabulary int, left_symbols binary, right_symbols binary, expanded_sizes binary, symbols binary")


def _runs(symbols: np.ndarray) -> np.ndarray:
    """Places of non-overlapping pairs of one symbol, from the left of each run."""
    same = np.flatnonzero(symbols[:-1] == symbols[1:])
    if not len(same):
        return same
    first = np.concatenate([[True], np.diff(same) > 1])
    return same[(same - np.maximum.accumulate(np.where(first, same, 0))) % 2 == 0]


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A place for each pair in a table of 2 ** 20."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Left and right symbols of the rules, ids each rule stands for, and the sequence.

    Rule ``i`` makes the symbol ``vocabulary + i``. In the sequence no pair occurs
    ``LEAST_COUNT`` times without overlaps.
    """
    symbols, known = ids.astype(np.uint32), vocabulary
    rules = [np.zeros(0, np.uint64)]
    hopeful = np.ones(len(symbols), bool)  # places whose pair may be frequent
    while len(symbols) > 1:
        twins = symbols[:-1] == symbols[1:]
        counted = hopeful[:-1] & ~twins
        counted[_runs(symbols)] = True
        places = np.flatnonzero(counted)
        pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
        kinds, counts = np.unique(pairs, return_counts=True)
        kinds, counts = kinds[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
        if not len(kinds):
            break
        kinds = kinds[np.lexsort((_slot(kinds), counts))]
        # Of the frequent pairs that share a slot, the most frequent one takes it; the others wait for the next pass.
        ranks = np.zeros(1 << 20, np.int32)
        ranks[_slot(kinds)] = np.arange(1, len(kinds) + 1)
        rank = ranks[_slot(pairs)]
        around = np.zeros(len(symbols) + 1, np.int32)  # the last one stands before the first
        around[places] = np.where(kinds[rank - 1] == pairs, rank, 0)
        own = around[places]
        first = (own > around[places - 1]) & (own > around[places + 1])
        pays = np.bincount(own[first], minlength=len(kinds) + 1) >= LEAST_COUNT
        first &= pays[own]
        starts = places[first]

        made = np.zeros(len(kinds) + 1, np.uint32)
        made[pays] = np.arange(known, known + pays.sum())
        rules.append(kinds[pays[1:]])
        known += int(pays.sum())
        hopeful[places] = rank > 0
        hopeful[starts] = hopeful[np.maximum(starts - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[starts + 1] = False
        symbols[starts] = made[own[first]]
        symbols, hopeful = symbols[keep], hopeful[keep]

    pairs = np.concatenate(rules)
    left, right = (pairs >> np.uint64(32)).astype(np.uint32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    sizes = [1] * vocabulary
    for a, b in zip(left.tolist(), right.tolist()):
        sizes.append(sizes[a] + sizes[b])
    return left, right, np.array(sizes[vocabulary:], np.uint32), symbols


class Block:
    """A stored block, for reading any stretch of its ids."""

    def __init__(self, vocabulary: int, left: bytes, right: bytes, sizes: bytes, symbols: bytes):
        self.symbols = np.frombuffer(symbols, "<u4")
        rules: list[bytes] = []

        def expanded(symbol: int) -> bytes:
            return symbol.to_bytes(4, "little") if symbol < vocabulary else rules[symbol - vocabulary]

        for a, b in zip(np.frombuffer(left, "<u4").tolist(), np.frombuffer(right, "<u4").tolist()):
            rules.append(expanded(a) + expanded(b))
        # Plain ids stand for themselves; the ids of all rules follow them.
        self.table = np.concatenate([np.arange(vocabulary, dtype="<u4"), np.frombuffer(b"".join(rules), "<u4")])
        self.sizes = np.concatenate([np.ones(vocabulary, np.int64), np.frombuffer(sizes, "<u4")])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.ends = np.cumsum(self.sizes[self.symbols])

    def ids(self, start: int, stop: int) -> bytes:
        """Ids ``start`` to ``stop`` (little-endian unsigned 32-bit), expanding only the symbols that reach into them."""
        if start >= stop:
            return b""
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        symbols = self.symbols[first:last + 1]
        begin, sizes = int(self.ends[first - 1]) if first else 0, self.sizes[symbols]
        found = self.table[np.arange(begin, begin + sizes.sum()) + np.repeat(self.places[symbols] - self.ends[first:last + 1] + sizes, sizes)]
        return found[start - begin:stop - begin].tobytes()


# Kinds of characters, as far as the bytes around a place tell them.
UNSURE, SPACE, BREAK, LETTER, DIGIT, SIGN, APOSTROPHE, OTHER = range(8)  # OTHER: anything but white space


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of the character that begins with a byte, and of the one that ends with two bytes (the first is the low one)."""
    begins = np.full(256, UNSURE, np.uint8)
    begins[33:127] = SIGN
    begins[[*range(65, 91), *range(97, 123)]] = LETTER
    begins[48:58], begins[9:14], begins[32], begins[39] = DIGIT, BREAK, SPACE, APOSTROPHE
    ends = np.repeat(begins, 256).reshape(256, 256)  # by last byte and the one before it
    ends[128:192] = OTHER
    letters = [*range(0xC3, 0xCA), 0xD0, 0xD1]  # Latin and Cyrillic
    ends[128:192, letters] = LETTER
    ends[[0x97, 0xB7], 0xC3] = OTHER
    ends[128:192, [0xC2, 0x80, 0x81, 0x9A]] = UNSURE  # white space may end so
    begins[letters[1:]], begins[0xC3] = LETTER, OTHER
    return begins, ends.ravel()


def _cuts() -> np.ndarray:
    """Whether a piece surely ends between two characters of these kinds."""
    cuts = np.zeros((8, 8), bool)
    cuts[LETTER:, [SPACE, BREAK]] = True
    cuts[LETTER, [DIGIT, SIGN, APOSTROPHE]] = cuts[DIGIT, [LETTER, SIGN, APOSTROPHE]] = cuts[SIGN, [LETTER, DIGIT]] = True
    return cuts.ravel()


BEGINS, ENDS = _kinds()
CUTS = _cuts()


class PieceMemo(dict):
    """Ids (little-endian unsigned 32-bit) of the pieces met so far; it begins anew once there are too many."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode

    def ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of different pieces."""
        if len(self) > MEMO_PIECES:
            self.clear()
        found = list(map(self.get, pieces))
        places = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(places, self.encode([pieces[i] for i in places])):
            found[i] = ids
            if len(pieces[i]) <= MEMO_LETTERS:
                self[pieces[i]] = ids
        return found


class LibraryEncoder:
    """Encodes with the tokenizers library, each different piece of the texts once as long as it is remembered.

    Texts are cut where a byte-level tokenizer surely cuts them too. Those that name a
    special token, and all texts of other tokenizers, are encoded uncut.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        spec = json.loads(tokenizer_json)
        pre = spec["pre_tokenizer"] or {}
        plain = (spec["model"]["type"], spec["model"].get("dropout"), pre.get("type"), pre.get("add_prefix_space"), pre.get("use_regex", True), spec["normalizer"])
        specials = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = ("|".join(specials) or "$^a") if plain == ("BPE", None, "ByteLevel", False, True, None) else ""
        self.word = re.compile(rf" (?!\S*(?:{self.uncut}))\S+")
        self.after_space = np.zeros(self.size, bool)  # the ids that begin with a space
        self.after_space[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120" and i < self.size]] = True
        self.memo = PieceMemo(self._encode)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Those that are a space and a word are encoded as one text, in which a new one begins with each space."""
        joined = [bool(self.uncut and self.word.fullmatch(piece)) for piece in pieces]
        table = self._ids("".join(itertools.compress(pieces, joined)))
        starts = (4 * np.flatnonzero(self.after_space[table])).tolist()
        if len(starts) != sum(joined):
            raise ValueError("a token of this tokenizer reaches across a space")
        table = table.tobytes()
        words = (table[a:b] for a, b in zip(starts, [*starts[1:], len(table)]))
        return [next(words) if is_word else self._ids(piece).tobytes() for piece, is_word in zip(pieces, joined)]

    def _starts(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start in the bytes of all texts, and the number of pieces before each text."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        cut = np.zeros(last - first + 1, bool)
        if self.uncut and last - first > 2:
            data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
            begins = BEGINS[data]
            ends = ENDS[data[1:-1].astype(np.uint16) << 8 | data[:-2]]  # of the characters before the third byte and later ones
            cut[2:-1] = CUTS[ends << 3 | begins[2:]]
            cut[1] = CUTS[begins[0] << 3 | begins[1]] and data[0] < 128
        cut[offsets - first] = True
        if self.uncut and last - first > 2:
            # A single line break is a piece of its own.
            cut[1:-1] |= cut[:-2] & (begins[:-1] == BREAK) & (begins[1:] >= LETTER)
            for i in np.flatnonzero(pc.match_substring_regex(texts, self.uncut)).tolist():
                cut[offsets[i] - first + 1:offsets[i + 1] - first] = False
        starts = np.flatnonzero(cut)
        return starts + first, np.searchsorted(starts, offsets - first)

    def encode(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text in two parts: those of its first piece, and the rest."""
        texts = texts.cast(pa.large_string())
        starts, before = self._starts(texts)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2]).dictionary_encode()
        ids = self.memo.ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        table = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places, used = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        n = sizes[used]
        ends = np.concatenate([[0], np.cumsum(n)])
        found = table[np.arange(ends[-1]) + np.repeat(places[used] - ends[:-1], n)]
        for start, first, stop in zip(ends[before[:-1]].tolist(), ends[np.minimum(before[:-1] + 1, before[1:])].tolist(), ends[before[1:]].tolist()):
            yield found[start:first], found[first:stop]


@functools.lru_cache(2)
def _library_encoder(tokenizer_json: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_json)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """Ids and texts of about GROUP_BYTES at a time; null texts are empty."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 50):
            held.append(batch.slice(at, 50))
            size += held[-1].nbytes
            if size >= GROUP_BYTES:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, pa.StringArray]:
    ids, texts = (pa.concat_arrays([batch.column(i) for batch in batches]) for i in range(2))
    return ids, pc.fill_null(texts, "")


def write(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
          block_ids: int = BLOCK_IDS) -> None:
    """Encode every text with the tokenizers library, append ``end_id``, and store the ids in ascending ``id_col`` order.

    A null text counts as empty: its document holds ``end_id`` alone. Rows with a
    null id come first, equal ids stay together. An empty table gives no blocks.
    The tokenizer must be byte-level BPE, in which no token reaches across a
    single space. Long texts are encoded whole, and a block holds whole documents.
    """
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _library_encoder(tokenizer_json)
        vocabulary = max(encoder.size, end_id + 1)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        names, sizes, parts, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            left, right, expanded, symbols = compress(np.concatenate(parts), vocabulary)
            row = dict(part=part, block=number, start_in_part=before, n_ids=held, doc_ids=names, doc_sizes=sizes, vocabulary=vocabulary,
                       left_symbols=left.astype("<u4").tobytes(), right_symbols=right.astype("<u4").tobytes(),
                       expanded_sizes=expanded.astype("<u4").tobytes(), symbols=symbols.astype("<u4").tobytes())
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for ids, texts in _groups(batches):
            for name, (head, rest) in zip(ids.to_pylist(), encoder.encode(texts)):
                parts += [head, rest, end]
                names.append(name)
                sizes.append(len(head) + len(rest) + 1)
                held += sizes[-1]
                if held >= block_ids:
                    yield block()
                    number, before = number + 1, before + held
                    names, sizes, parts, held = [], [], [], 0
        if names:
            yield block()

    ordered = docs.select(docs[id_col].cast("bigint").alias("_id"), docs[text_col].alias("_text")).orderBy("_id")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "zstd").parquet(folder)


BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("vocabulary", pa.int32()),
                    *((name, pa.binary()) for name in ("left_symbols", "right_symbols", "expanded_sizes", "symbols"))])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary,
    little-endian unsigned 32-bit) of every stored document."""
    blocks = spark.read.schema(SCHEMA).parquet(folder)
    per_part = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row per written file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    columns = ["part_start", "start_in_part", "doc_ids", "doc_sizes", "vocabulary", "left_symbols", "right_symbols", "expanded_sizes", "symbols"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part_start, start, names, sizes, *stored = (column[i].as_py() for column in batch.columns)
                block, ends = Block(*stored), np.cumsum(sizes)
                for some in range(0, len(names), 1000):
                    own = slice(some, some + 1000)
                    firsts = (ends[own] - np.array(sizes[own])).tolist()
                    ids = [block.ids(a, b) for a, b in zip(firsts, ends[own].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(names[own], pa.int64()), pa.array([part_start + start + a for a in firsts], pa.int64()),
                                                      pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(starts), "part").select(*columns)
            .mapInArrow(run, "doc_id bigint, start bigint, ids binary"))
