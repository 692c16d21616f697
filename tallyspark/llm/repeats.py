"""Removal of long strings that occur more than once in a corpus.

Every string of ``least`` bytes that starts at two places is found, whatever lies
around it. A string is filed under an anchor: the place in it whose eight bytes have the
lowest hash. Equal strings have equal anchors at equal offsets, so they are
filed together, while neighbouring strings share one and travel as a single
stretch of text. Three cases follow:

* a stretch whose filing key occurs once holds nothing that repeats;
* if all stretches under a key are equal, they repeat from end to end;
* different stretches under one key overlap in part. One copy of each is sent
  to a task that sorts their suffixes and finds the common strings on the
  Burrows-Wheeler transform (:mod:`tallyspark.llm.suffixes`).

A key with very many different stretches (a passage that occurs in countless
contexts) is split first: its stretches are cut finer and filed anew under longer
keys, down to single strings if need be, until equal ones fall together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ordering import stored
from tallyspark.llm.suffixes import join_texts, repeats

GRAM = 8
FINER = (25, 4, 1)
CROWDED = 1000  # different stretches under one key
PER_TASK = 1500  # stretches sorted together
SHARES = 64  # parts in which the stretches of one key meet a list of keys
STRETCH = "key bigint, region bigint, start bigint, n_starts bigint, ahead bigint"


def _stretches(text: memoryview, start: int, n_starts: int, anchor: int, least: int, width: int) -> Iterator[tuple]:
    """Files the strings that start at ``start`` and the following places: key, hash of the stretch, first start, starts, distance to the anchor.

    The key is the hash of what all strings at such a distance have in common.
    """
    farthest = anchor - start
    for part in range((farthest - n_starts + 1) // width, farthest // width + 1):
        first = max(start, anchor - part * width - width + 1)
        last = min(start + n_starts - 1, anchor - part * width)
        common = text[anchor - part * width:anchor - part * width - width + 1 + least]
        yield (xxhash.xxh3_64_intdigest(common, part), xxhash.xxh3_64_intdigest(text[first:last + least], anchor - first),
               first, last - first + 1, anchor - first)


def _anchors(text: bytes, begin: int, end: int, least: int) -> np.ndarray:
    """The anchor of each string that starts from ``begin`` up to ``end``: its eight bytes with the lowest hash, the first of equal ones."""
    span = least - GRAM + 1
    size = end - begin + span - 1
    grams = np.ndarray(size, "<u8", text, begin, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams = grams >> np.uint64(33) << np.uint64(32) | np.arange(size, dtype=np.uint64)
    rows = np.full(-(-size // span) * span, np.uint64(2**64 - 1))
    rows[:size] = grams
    rows = rows.reshape(-1, span)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(to_right[:end - begin], from_left[span - 1:span - 1 + end - begin])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64) + begin


def file_text(text: bytes, least: int) -> list[tuple]:
    """All stretches of one text, as :func:`_stretches` gives them."""
    found, view = [], memoryview(text)
    for begin in range(0, len(text) - least + 1, 1 << 20):
        end = min(begin + (1 << 20), len(text) - least + 1)
        anchors = _anchors(text, begin, end, least)
        cuts = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist(), len(anchors)]
        for a, b, anchor in zip(cuts, cuts[1:], anchors[cuts[:-1]].tolist()):
            found += _stretches(view, begin + a, b - a, anchor, least, least // 2)
    return found


def _columns(rows: list[tuple]) -> list[pa.Array]:
    """STRETCH columns; the two hashes keep their bits as signed numbers."""
    columns = list(zip(*rows)) or [()] * 5
    return [*(pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns[:2]), *(pa.array(c, pa.int64()) for c in columns[2:])]


def _file(docs: DataFrame, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some, rows, own = batch.slice(at, 200), [], []
                for i, text in enumerate(some.column(2)):
                    filed = file_text(text.as_py().encode(), least)
                    rows += filed
                    own += [i] * len(filed)
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(own, pa.int64())), some.column(1).take(pa.array(own, pa.int64())), *_columns(rows)],
                                                 ["doc", "mark", "key", "region", "start", "n_starts", "ahead"])

    return docs.mapInArrow(run, f"doc bigint, mark bigint, {STRETCH}")


def _with_text(stretches: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """One copy of each different stretch with its text; ``several`` tells whether there were more."""
    one = stretches.groupBy("key", "region").agg(F.min(F.struct("doc", "mark", "start", "n_starts", "ahead")).alias("at"), (F.count(F.lit(1)) > 1).alias("several"))
    wanted = one.groupBy("at.doc", "at.mark").agg(F.collect_list(F.struct("key", "region", "at.start", "at.n_starts", "at.ahead", "several")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(*batch.columns):
                text, rows = text.as_py().encode(), wanted.values
                starts, counts = (rows.field(name).to_pylist() for name in ("start", "n_starts"))
                texts = pa.array([text[a:a + n - 1 + least] for a, n in zip(starts, counts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(rows.field(name) for name in ("key", "region", "n_starts", "ahead", "several")), texts],
                                                 ["key", "region", "n_starts", "ahead", "several", "text"])

    return docs.join(wanted, ["doc", "mark"]).select("text", "wanted").mapInArrow(
        run, "key bigint, region bigint, n_starts bigint, ahead bigint, several boolean, text binary")


ANSWER = "root_key bigint, root_region bigint, first bigint, n_starts bigint"


def _compare(rows: DataFrame, least: int) -> DataFrame:
    """Starts in each stretch whose strings also start in another one under its key. Those with ``several`` copies are only compared with."""
    tasks = rows.count() // PER_TASK + 1
    # Few bytes, but much to sort: each group gets a partition of its own, up to a number that Spark handles well.
    parts = min(tasks, 16 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def run(table: pa.Table) -> pa.Table:
        texts, counts = table["text"].to_pylist(), table["n_starts"].to_pylist()
        found, at, out = repeats(join_texts(texts), least), 0, []
        for i, (text, count, several) in enumerate(zip(texts, counts, table["several"].to_pylist())):
            if not several:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], found[at:at + count], [False]]))).tolist()
                out += [(i, a, b - a) for a, b in zip(edges[::2], edges[1::2])]
            at += len(text) + 1
        rows, firsts, sizes = (pa.array(x, pa.int64()) for x in (zip(*out) if out else ((), (), ())))
        return pa.table({"root_key": table["root_key"].take(rows), "root_region": table["root_region"].take(rows),
                         "first": pa.compute.add(table["first"].take(rows), firsts), "n_starts": sizes})

    grouped = rows.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks))).repartition(parts, "task")
    return grouped.groupBy("task").applyInArrow(run, ANSWER)


def _finer(rows: DataFrame, least: int, width: int) -> DataFrame:
    """Stretches cut into shorter ones, filed under longer keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut, own, texts = [], [], []
            for i, (text, count, ahead) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("text", "n_starts", "ahead")))):
                parts = list(_stretches(memoryview(text), 0, count, ahead, least, width))
                cut += parts
                own += [i] * len(parts)
                texts += [text[a:a + n - 1 + least] for _, _, a, n, _ in parts]
            own, (key, region, start, count, ahead) = pa.array(own, pa.int64()), _columns(cut)
            kept = [batch.column(name).take(own) for name in ("root_key", "root_region", "first", "several")]
            yield pa.RecordBatch.from_arrays([kept[0], kept[1], pa.compute.add(kept[2], start), key, region, count, ahead, kept[3], pa.array(texts, pa.binary())], ROW)

    return rows.select(*ROW).mapInArrow(run, "root_key bigint, root_region bigint, first bigint, key bigint, region bigint, n_starts bigint, ahead bigint, several boolean, text binary")


ROW = ["root_key", "root_region", "first", "key", "region", "n_starts", "ahead", "several", "text"]


def _resolve(stretches: DataFrame, least: int) -> DataFrame:
    """The repeated starts of each stretch, as places in it."""
    rows = stretches.select(F.col("key").alias("root_key"), F.col("region").alias("root_region"), F.lit(0).cast("bigint").alias("first"), "*")
    # What has equal copies repeats from end to end, whatever else it meets. From here on it is a partner for the rest.
    answers = [rows.where("several").select("root_key", "root_region", "first", "n_starts")]
    for width in FINER:
        crowded = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED).select("key")
        if crowded.isEmpty():
            break
        # A crowded key has very many rows, so each share of them meets its own copy of the list.
        shared = rows.withColumn("share", F.pmod("region", F.lit(SHARES)).cast("int"))
        listed = crowded.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        answers.append(_compare(shared.join(listed, ["key", "share"], "left_anti").select(rows.columns), least))
        cut = stored(_finer(shared.join(listed, ["key", "share"], "left_semi"), least, width), "finer")
        equal = cut.groupBy("key", "region").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("root_key", "root_region", "first")).alias("at"))
        answers.append(cut.where("not several").join(equal.where("n > 1").select("key", "region"), ["key", "region"]).select("root_key", "root_region", "first", "n_starts"))
        partly = equal.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key")
        one = equal.select(F.col("at.*"), "key", "region", (F.col("n") > 1).alias("more")).join(partly, "key")
        rows = stored(cut.join(one, ["root_key", "root_region", "first", "key", "region"])
                      .select(*[c for c in ROW if c != "several"], (F.col("several") | F.col("more")).alias("several")), "finer")
    else:
        # Cut to single strings, equal keys mean equal strings.
        return _union(answers)
    return _union([*answers, _compare(rows, least)])


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def remove_repeats(docs: DataFrame, least: int = 400, id_col: str = "doc_id", text_col: str = "text", others: tuple[str, ...] = (),
                   words: int = 0, long: int = 0) -> DataFrame:
    """``doc_id, n_bytes, removed, kept, kept_text`` and the columns ``others``: each text without the bytes of strings that start more than once.

    A byte goes if it lies in any string of ``least`` bytes (in UTF-8) that also
    starts elsewhere in the corpus, the same text included; strings may overlap, and
    all are judged on the texts as given. ``removed`` lists the longest runs of
    removed bytes (``start``, ``stop``), ``kept`` is the rest as binary, which can
    cut a character in two, and ``kept_text`` the same as a string without such parts of characters. Runs of fewer than ``words`` words stay if they are also shorter
    than ``long`` bytes; words cut at the ends of a run count. A null text counts as empty. Rows may repeat, and then
    repeat each other; a row with a null id takes part like any other.
    """
    source = docs.select(docs[id_col].cast("bigint").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), F.struct(F.lit(0), *(docs[name] for name in others)).alias("others"))
    source = source.select(F.coalesce("id", F.lit(-1 << 63)).alias("doc"), F.xxhash64("text").alias("mark"), "text", "others", F.col("id").isNull().alias("unnamed"))
    filed = stored(_file(source.select("doc", "mark", "text"), least), "stretches")
    keys = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("region") != F.max("region")).alias("partly")).where("n > 1")
    keys = stored(keys, "keys")
    # Fewer than 1,000 keys can have over a thousandth of all stretches each. They are listed once for each share of their rows.
    common = [row["key"] for row in keys.where(F.col("n") > filed.count() / 1000).select("key").collect()]
    is_common = F.col("key").isin(common)
    listed = keys.select("key", "partly", F.explode(F.sequence(F.lit(0), F.when(is_common, SHARES - 1).otherwise(0))).alias("share"))
    share = F.when(is_common, F.pmod(F.xxhash64("doc", "start"), F.lit(SHARES)).cast("int")).otherwise(0)
    repeated = stored(filed.withColumn("share", share).join(listed, ["key", "share"]).drop("share"), "repeated")
    partly = repeated.where("partly")
    resolved = _resolve(stored(_with_text(partly, source.select("doc", "mark", "text"), least), "partly"), least)
    inside = (partly.join(resolved.select(F.col("root_key").alias("key"), F.col("root_region").alias("region"), "first", F.col("n_starts").alias("n")), ["key", "region"])
              .select("doc", "mark", (F.col("start") + F.col("first")).alias("start"), F.col("n").alias("n_starts")))
    spans = (repeated.where("not partly").select("doc", "mark", "start", "n_starts").union(inside)
             .groupBy("doc", "mark").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n_starts") - 1 + least).alias("stop"))).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(*batch.columns[2:]):
                text, runs = text.as_py().encode(), []
                if spans.is_valid:
                    for start, stop in sorted(zip(*(spans.values.field(i).to_pylist() for i in (0, 1)))):
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(stop, runs[-1][1])
                        else:
                            runs.append([start, stop])
                    runs = [(a, b) for a, b in runs if b - a >= long or len(text[a:b].decode("utf-8", "ignore").split()) >= words]
                edges = [0, *(x for run in runs for x in run), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                              pa.array(kept, pa.binary()), pa.array([rest.decode("utf-8", "ignore") for rest in kept], pa.string())],
                                             ["doc_id", "others", "n_bytes", "removed", "kept", "kept_text"])

    found = source.join(spans, ["doc", "mark"], "left").select(F.when(~F.col("unnamed"), F.col("doc")).alias("doc_id"), "others", "text", "spans")
    kind = found.schema["others"].dataType.simpleString()
    return (found.mapInArrow(run, f"doc_id bigint, others {kind}, n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary, kept_text string")
            .select("doc_id", "n_bytes", "removed", "kept", "kept_text", *(F.col("others")[name].alias(name) for name in others)))
