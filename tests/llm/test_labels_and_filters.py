"""Filter audits, hard negatives and quality votes against plain versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import filter_audit, hard_negatives, jobs, quality

DOCS = "doc_id bigint, text string, source string, part string, words int"


def plain_audit(rows, names):
    """Runs every order over rows of one part, given as (failed filters, lost)."""
    found, removals = {}, Counter()
    for order in permutations(range(len(names))):
        left = rows
        for step, i in enumerate(order, 1):
            gone, left = [r for r in left if r[0][i]], [r for r in left if not r[0][i]]
            removals[i] += len(gone)
            found["".join(names[x] for x in order), step] = (
                len(left), len(gone), sum(r[0][i] for r in rows) - len(gone), sum(r[0][i] and sum(r[0]) == 1 for r in rows), sum(r[1] for r in gone), i)
    return {key: (*counts[:-1], removals[counts[-1]]) for key, counts in found.items()}


def test_audit_matches_running_every_order(spark):
    pick = random.Random(4)
    rows = [("a" if pick.random() < 0.7 else None, [pick.random() < 0.4 for _ in range(3)], pick.random() < 0.5) for _ in range(200)]
    table = spark.createDataFrame([(part, *fails, lost, "x") for part, fails, lost in rows], "source string, A boolean, B boolean, C boolean, lost boolean, n string")
    out = filter_audit.orders(filter_audit.edges(table, "ABC", "source", ["lost"]), "ABC").collect()
    want = {}
    for part in ("a", None):
        want |= {(part, *key): counts for key, counts in plain_audit([r[1:] for r in rows if r[0] == part], "ABC").items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in out} == want and len(out) == 2 * 18
    assert filter_audit.edges(table.limit(0), "ABC", "source", ["lost"]).count() == 0
    with pytest.raises(ValueError):
        filter_audit.edges(table, "ABCDEFGHI", "source")


def test_edges_are_used_by_every_order():
    for n in range(1, 7):
        for state in range((1 << n) - 1):
            assert all(orders == math.factorial(state.bit_count()) * math.factorial(n - 1 - state.bit_count()) for at, _, orders in filter_audit.lattice(n) if at == state)


def test_text_faults(spark):
    long = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", long, long, "the the the\x0bthe", "É" * 49 + "A", "É" * 50 + "A", "x|y", " \t\n", long + " x", "A" * 70_000]
    rows = [(i, text, "made up", "p", 1) for i, text in enumerate(texts)] + [(None, long, "made up", "p", 1), (2, long, "made up", "p", 1)]
    out = filter_audit.text_faults(spark.createDataFrame(rows, DOCS)).collect()
    firsts = {text or "": i for i, text in reversed(list(enumerate(texts)))}

    def faults(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                bool(re.search(r"[#$%&*|]", text)), i is not None and firsts[text] < i)

    assert sorted(map(repr, ((r.doc_id, r.A, r.B, r.C, r.D, r.E) for r in out))) == sorted(map(repr, ((r[0], *faults(r[0], r[1] or "")) for r in rows)))


@pytest.mark.parametrize("spread", [3, 60])
def test_negatives_match_trying_all(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    pick = np.random.default_rng(spread)
    centres = pick.integers(-9, 10, (5, 6))
    rows = [(i, [float(x) for x in centres[i % 5] * pick.integers(1, spread) // 2 + pick.integers(-2, 3, 6)], int(pick.integers(0, 3))) for i in range(300)]
    odd = [(900, None, 1), (901, [1.0], None), (902, [math.nan], 1), (None, [1.0], 1), (903, [None], 1), (904, [5.0], 1), (905, [], 2), (910, [0.0] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "id bigint, v array<double>, label int").withColumn("low", F.lit("a clashing name"))
    out = hard_negatives.mine(table, F.col("id") % 10 == 0, "id", "v", "label", positives=4, negatives=2)
    usable = [(i, np.array(v + [0.0] * (6 - len(v))), label) for i, v, label in [*rows, *odd[5:]]]
    want = []
    for i, v, label in usable:
        if i % 10:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, w, other in usable if j != i)
        for score, j, _ in [x for x in ranked if x[2] == label][:4]:
            near = [x for x in ranked if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:2]
            want += [(i, j, rank, x[1], -score, -x[0]) for rank, x in enumerate(near, 1)]
    assert sorted(map(tuple, out.collect())) == sorted(want) and want
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0, "id", "v", "label").count() == 0


def test_ranges_of_coordinates_lose_no_candidate():
    pick = np.random.default_rng(1)
    rows = pick.normal(size=(500, 8))
    rows *= pick.uniform(2, 2.1, (500, 1)) / np.linalg.norm(rows, axis=1, keepdims=True)
    lengths = np.linalg.norm(rows, axis=1)
    units = rows / lengths[:, None]
    lists, narrowed = np.argsort(units, axis=0).T.astype(np.uint16), 0
    for row in rows[:50]:
        query = row * pick.uniform(0.9, 1.1, 8)
        scores = rows @ query
        for least in (*np.quantile(scores, [0.1, 0.9, 0.99]), 0.9 * scores.max(), scores.max(), scores.max() + 99):
            found = hard_negatives.feasible(query, least, units, lists, lengths)
            narrowed += found is not None
            assert found is None or set(np.flatnonzero(scores >= least)) <= set(found)
    assert narrowed > 100


def test_quality_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = jobs.quality_scores(spark, root).join(jobs.table(spark, root, "labels"), "doc_id").where("held_out and quality is not null").collect()
    good, poor = ([r.predicted for r in found if r.quality == kind] for kind in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(poor) < 0.05


def test_quality_of_odd_texts(spark):
    rows = [(1, None, "s", "p", 1), (1, None, "s", "p", 1), (None, "plain words here " * 9, "s", "p", 1), (3, "$$$ %%% " * 300_000, "s", "p", 1), (4, "x", "s", "p", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    taught = spark.createDataFrame([("plain words stand here " * 4, 1), ("other plain words " * 5, 1), ("$$$ %%% " * 9, 0)], "text string, label int")
    out = quality.score(docs, quality.fit(taught)).collect()
    scores = {r.doc_id: r.score for r in out}
    assert len(out) == 5 and scores[None] > 0.9 and scores[3] < 0.1 and scores[1] == scores[4] == pytest.approx(2 / 3)
    nothing = quality.fit(taught.limit(0))
    assert [r.score for r in quality.score(docs, nothing).collect()] == [0.5] * 5 and quality.score(docs.limit(0), nothing).count() == 0
