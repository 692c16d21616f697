"""What each filter of a chain removes, whatever the order of the chain.

A state is the set of filters applied so far, so all orders of n filters run through
the same 2**n states: a lattice in which each edge applies one more filter. One pass
over the rows finds what every edge removes. Counting the orders that reach an edge's
start and those that leave its end gives the number of orders that use the edge, which
weighs its removals in the filter's Shapley value. The steps of a single order are the
edges along its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_FILTERS = 8  # 8 filters have 40,320 orders


def lattice(n: int) -> list[tuple[int, int, int]]:
    """``state, filter, orders`` of every edge; a state has bit i set if filter i was applied."""
    everything = (1 << n) - 1
    reaching, leaving = {0: 1}, {everything: 1}
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in range(n) if state >> i & 1)
    for state in reversed(range(everything)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n) if not state >> i & 1)
    return [(state, i, reaching[state] * leaving[state | 1 << i]) for state in range(everything) for i in range(n) if not state >> i & 1]


def edges(rows: DataFrame, filters: Sequence[str], part: str, losses: Sequence[str] = ()) -> DataFrame:
    """Counts of each edge for each value of ``part``, zeros included.

    ``filters`` and ``losses`` name boolean columns of ``rows``: whether a row fails a filter,
    and whether losing it is of interest. Null counts as false, a null ``part`` as a part of its own, and
    repeated rows count each. Columns: ``part, state, filter`` (its position), ``kept`` after the
    edge, ``removed`` by it, ``redundant`` (fail the filter, removed before), ``unique_fails`` (fail
    no other filter), one column for each of ``losses`` (removed by the edge) and ``shapley``: what the
    filter removes, summed over all orders. No rows give no parts.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders; at most {MOST_FILTERS} can be audited")
    names = [f"_loss{i}" for i in range(len(losses))]
    failed = sum((F.when(F.col(f"`{name}`"), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    # At most 2**n rows for each part go on from here.
    counted = rows.select(F.col(f"`{part}`").alias("part"), failed.alias("failed"), *(F.col(f"`{x}`").alias(name) for x, name in zip(losses, names))).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(name).alias(name) for name in names))
    every = F.array(*(F.struct(F.lit(state).alias("state"), F.lit(i).alias("filter"), F.lit(1 << i).alias("bit"), F.lit(orders).cast("bigint").alias("orders")) for state, i, orders in lattice(len(filters))))
    met = counted.withColumn("edge", F.explode(every)).select("*", "edge.*")
    fails, before = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(where: Column, what: str = "n") -> Column:
        return F.sum(F.when(where, F.col(what)).otherwise(0))

    found = met.groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~before).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), *(total(fails & ~before, name).alias(name) for name in names))
    own = Window.partitionBy("part", "filter")
    return found.select("part", "state", "filter", "kept", "removed", "redundant", "unique_fails", *(F.col(name).alias(x) for x, name in zip(losses, names)),
                        F.sum(F.col("removed") * F.col("orders")).over(own).alias("shapley"))


def orders(found: DataFrame, filters: Sequence[str]) -> DataFrame:
    """The steps of every order, read from :func:`edges`: ``part, filter_order`` (the filters' names one
    after the other), ``step`` from 1, and the counts of the edge."""
    steps = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, i in enumerate(order, 1):
            steps.append((state, i, "".join(filters[x] for x in order), step))
            state |= 1 << i
    table = found.sparkSession.createDataFrame(steps, "state int, filter int, filter_order string, step int")
    counts = [name for name in found.columns if name not in ("part", "state", "filter")]
    # The steps depend on the number of filters alone: 322,560 rows at most.
    return found.join(F.broadcast(table), ["state", "filter"]).select("part", "filter_order", "step", *counts)


def text_faults(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the faults of each whole text; a null text counts as empty.

    A: under 200 words. B: over half of the words are repeats. C: over 2 % capital letters A to Z.
    D: a symbol of ``#$%&*|``. E: a smaller id has the same text. Words end at ASCII white space.
    Rows without an id are never copies; of rows that share the smallest id, none is.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    read = docs.select(docs["doc_id"].alias("doc_id"), docs["source"].alias("source"), text.alias("text"),
                       F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    faults = read.select(
        "doc_id", "source", F.sha2("text", 256).alias("digest"), (F.size("words") < 200).alias("A"),
        (2 * F.size(F.array_distinct("words")) < F.size("words")).alias("B"),
        (50 * F.regexp_count("text", F.lit("[A-Z]")) > F.char_length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"))
    return with_copies(faults, "digest", "E").drop("digest")


def with_copies(rows: DataFrame, digest: str, name: str) -> DataFrame:
    """``rows`` of ``doc_id`` and other columns with one more, ``name``: whether a smaller id has the same ``digest``.

    The first id of a digest is found by a pre-aggregated minimum and joined on digest and id
    together, so a text with very many copies puts no load on a single task.
    """
    firsts = rows.where("doc_id is not null").groupBy(F.col(digest).alias("_digest")).agg(F.min("doc_id").alias("_first"))
    return rows.join(firsts, (rows[digest] == firsts["_digest"]) & (rows["doc_id"] == firsts["_first"]), "left").select(
        *(rows[c] for c in rows.columns), (F.col("_first").isNull() & rows["doc_id"].isNotNull()).alias(name))
