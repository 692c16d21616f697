"""The text operators against plain versions of the same task, on small rows made up here, odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyspark.llm import (bpe, fingerprints, jobs, mixing, perspectives, repeats, simhash, suffixes, token_store, topk, toxicity,
                            url_filter)
from tallyspark.llm.ordering import new_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string"


def documents(spark, texts):
    """A table with one column more than documents have, under a name that operators use themselves."""
    return spark.createDataFrame([(i, text, "en", "made up", len(text or ""), "x") for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["the", "car", "Été", "run-", "a b", "x\x00y", "<|endoftext|>", "12", "\n", "", "naïve", "don't", "日本語", "zzzzzz"]
    made = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(60)]
    return [None, "", " ", "\n\n  \t", "a", "word " * 3000, "aaaa" * 500, *made, *made[:10], made[3] + " tail"]


def test_encoding_decoding_and_files_match_the_tokenizers_library(spark, texts):
    source = jobs.tokenizer_file()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    docs = documents(spark, texts)
    encoded = bpe.encode(docs, source)
    assert {r.doc_id: bytes(r.ids) for r in encoded.collect()} == dict(enumerate(want))
    assert {r.doc_id: r.text for r in bpe.decode(encoded, source, ["doc_id"]).collect()} == {i: text or "" for i, text in enumerate(texts)}
    folder, at = new_folder(spark, "tokens"), 0
    token_store.write(docs, folder, source, end_id=2, block_ids=500)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_store.read(spark, folder).collect()}
    for i, ids in enumerate(want):
        assert found[i] == (at, ids + b"\2\0\0\0")
        at += len(ids) // 4 + 1
    assert bpe.encode(docs.limit(0), source).count() == 0


def test_words_are_cut_only_where_the_tokenizers_library_cuts():
    source, pick = jobs.tokenizer_file(), random.Random(3)
    library, encoder = Tokenizer.from_str(source), token_store.LibraryEncoder(source)
    signs = [*"   aZ9.|\n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u2003\u2028\u200b\u3000\ufeff\u0120é日", "the", "'s", "<|endoftext|>"]
    texts = ["", *("".join(pick.choices(signs, k=pick.randint(0, 14))) for _ in range(5000))]  # made up
    for group in (texts[:1], texts):
        found = [[*first.tolist(), *rest.tolist()] for first, rest in encoder.encode(pa.array(group, pa.string()))]
        assert found == [library.encode(text, add_special_tokens=False).ids for text in group]


def test_pieces_are_encoded_once():
    encoder, asked = token_store.LibraryEncoder(jobs.tokenizer_file()), []
    library = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    texts = pa.array(["a few words, made up", "more  words\nand white space "])
    first = [[*a, *b] for a, b in encoder.encode(texts)]
    assert any(asked)
    asked.clear()
    assert [[*a, *b] for a, b in encoder.encode(texts)] == first and not any(asked)


def test_grammar_reads_any_stretch():
    pick = np.random.default_rng(0)
    for ids in ([], [5], [5] * 999, pick.integers(0, 40, 5000), np.repeat(pick.integers(0, 9, 500), pick.integers(1, 9, 500))):
        ids = np.array(ids, np.uint32)
        block = token_store.Block(50, *(part.astype("<u4").tobytes() for part in token_store.compress(ids, 50)))
        for _ in range(20):
            a, b = sorted(pick.integers(0, len(ids) + 1, 2))
            assert block.ids(a, b) == ids[a:b].tobytes()


def test_grammar_leaves_no_frequent_pair():
    pick = np.random.default_rng(1)
    phrases = [pick.integers(0, 3000, pick.integers(2, 90)) for _ in range(300)]
    ids = np.concatenate([phrases[i] for i in pick.zipf(1.3, 9000) % 300] + [np.arange(3000)] * 15 + [np.full(1000, 7)])
    symbols = token_store.compress(ids, 3000)[3].tolist()
    counts, last = Counter(), None
    for pair in zip(symbols, symbols[1:]):  # in a run of one symbol, pairs do not overlap
        last = None if pair == last and pair[0] == pair[1] else pair
        counts[pair] += last is not None
    assert max(counts.values()) < token_store.LEAST_COUNT and len(symbols) < len(ids) / 5


def test_best_matches_with_ties_and_unusable_vectors(spark):
    pick = random.Random(1)
    rows = [(i, [float(pick.randint(-3, 3)) for _ in range(4)]) for i in range(120)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (None, [1.0]), (203, [float("inf")]), (204, [2.0]), (205, [])]
    out = topk.search(spark.createDataFrame(rows + odd, "id bigint, v array<double>"), F.col("id") % 20 == 0, 5, "id", "v").collect()
    usable = {i: v + [0.0] * (4 - len(v)) for i, v in [*rows, (204, [2.0]), (205, [])]}
    want = []
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, out)) == sorted(want)


def test_fingerprints_add_up_and_compare(spark):
    a, b = "one two three\nfour five", "six seven"
    assert (fingerprints.insert(fingerprints.fingerprint(a), b) == fingerprints.fingerprint(b + "\n" + a)).all()
    assert (fingerprints.delete(fingerprints.fingerprint(a + "\n" + b), b) == fingerprints.fingerprint(a)).all()
    texts = ["abcdefgh", None, "abcdefgh", "xyz"]
    out = {r.doc_id: r for r in fingerprints.compare_with_next(documents(spark, texts)).collect()}
    assert out[0].fingerprint == out[2].fingerprint and out[1].n_chars == 0 and len(out) == 4
    assert fingerprints.edited("abcdefgh", "xyz") == "abcdefxy"
    assert fingerprints.compare_with_next(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicates_link_all_close_fingerprints(spark):
    pick = np.random.default_rng(3)
    centre = int(pick.integers(0, 2**62))
    near = [centre ^ sum(1 << int(b) for b in pick.integers(0, 64, pick.integers(0, 5))) for _ in range(60)]
    bits = sorted({x - 2**64 if x >= 2**63 else x for x in [*near, *map(int, pick.integers(-2**63, 2**63, 200))]})
    found = {tuple(r) for r in simhash.links(spark.createDataFrame([(x,) for x in bits], "bits bigint"), 2).collect()}
    assert found == {(a, b) for a in bits for b in bits if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    text = " ".join(f"word{i}" for i in range(400))
    out = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, ["", text, None, text.upper(), "other words entirely", text])).collect()}
    assert out == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4, 5: 1}


@pytest.mark.parametrize("crowded", [1000, 2])
def test_repeats_go_and_nothing_else(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    pick = random.Random(7)
    letters = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    shared = letters(500)
    texts = [None, "", "short", letters(900), *(letters(pick.randint(0, 300)) + shared[pick.randint(0, 90):] + letters(200) for _ in range(8)), "ab" * 400, shared]
    for footer in (letters(250) for _ in range(4)):
        signed = [letters(500) + footer for _ in range(5)]
        texts += [*signed, *signed[:2]]
    out = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), 400).collect()}
    data = [(text or "").encode() for text in texts]
    count = Counter(text[i:i + 400] for text in data for i in range(len(text) - 399))
    for i, text in enumerate(data):
        gone = {j for at in range(len(text) - 399) if count[text[at:at + 400]] > 1 for j in range(at, at + 400)}
        assert bytes(out[i].kept) == bytes(c for j, c in enumerate(text) if j not in gone)


def test_interval_expansion_against_counting():
    pick = random.Random(2)
    for _ in range(100):
        texts, least = [bytes(pick.choices(b"ab\0", k=pick.randint(0, 40))) for _ in range(4)], pick.randint(1, 9)
        found, at = suffixes.repeats(suffixes.join_texts(texts), least), 0
        count = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
        for t in texts:
            assert [bool(found[at + i]) for i in range(len(t) - least + 1)] == [count[t[i:i + least]] > 1 for i in range(len(t) - least + 1)]
            at += len(t) + 1


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = jobs.toxicity_scores(spark, root).join(jobs.table(spark, root, "labels"), "doc_id").where("held_out and toxic is not null").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.9
    toxic, clean = ([r.score for r in found if r.toxic == kind] for kind in (1, 0))
    assert np.mean(np.array(toxic)[:, None] > np.array(clean)) > 0.8
    nothing = toxicity.fit(spark.createDataFrame([], "doc_id bigint, text string, toxic boolean"))
    assert nothing.score("") == nothing.score("any text") == 0.5


def test_toxic_words_count_up_to_the_end_of_a_text():
    model = toxicity.Model(b" vilestword foulestword       ", b" plain ordinary       ", (1.0,) * 6)  # made-up words
    for size in (0, 500, 520, 600, 1100):
        start = "".join(random.Random(size).choices("abcdefgh ", k=size))
        assert model.features(start + " vilestword foulestword")[0] > model.features(start + " qzjxkvwpym tnrqzlkjxwv")[0]


def test_rates_reach_the_targets(spark):
    texts = ["the cat and the dog " * 5] * 30 + ["der hund und die katze " * 5] * 10 + [None, ""]
    docs = documents(spark, texts)
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") < 30, "en").otherwise("de").alias("domain"))
    out = mixing.mix(docs, mixing.fit(labelled, ["en", "de"]), {"en": 0.4, "de": 0.6}).collect()
    words = np.array([[m * r.n_words * r.rate for m in r.memberships] for r in out]).sum(axis=0)
    assert len(out) == 42 and np.allclose(words / words.sum(), [0.4, 0.6], atol=0.01) and min(r.rate for r in out) >= 0


def test_scarce_domains_reach_their_targets(spark):
    docs = documents(spark, ["the cat and the dog " * 5] * 1996 + ["der hund und die katze " * 5] * 4)
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") < 1996, "en").otherwise("de").alias("domain"))
    out = mixing.mix(docs, mixing.fit(labelled, ["en", "de", "fr"]), {"en": 0.88, "de": 0.12}).collect()
    words = np.array([[m * r.n_words * r.rate for m in r.memberships] for r in out]).sum(axis=0)
    assert np.allclose(words / sum(r.n_words for r in out), [0.88, 0.12, 0], atol=0.001)


def test_every_speaker_gets_a_turn_as_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, None, None, "alone"), (3, 0, "system", "x")]  # made up
    out = {(r.conv_id, r.speaker): r for r in perspectives.rotate(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(out) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = out[1, "ann"]
    assert [ann.text[m["start"]:m["start"] + m["size"]] for m in ann["mask"]] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n<|im_end|>" in ann.text and ann.text.startswith("<|im_start|>system\nBe kind.")
    long = spark.range(150).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "ann").otherwise("bob").alias("role"), F.lit("x").alias("text"))
    whole = {r.speaker: r for r in perspectives.rotate(long).collect()}
    assert {name: (r.part, r.n_turns, len(r["mask"])) for name, r in whole.items()} == {"ann": (0, 150, 50), "bob": (0, 150, 100)}


def test_long_conversations_are_whole_for_everyone(spark):
    turns = [(1, 0, "system", "Be kind."), *((1, i, "ann" if i < 5 else "bob", f"t{i}") for i in range(1, 10))]  # made up
    out = {(r.speaker, r.part): r for r in perspectives.rotate(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"), 4).collect()}
    assert set(out) == {(name, part) for name in ("ann", "bob") for part in range(3)}
    assert all(r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and r.text.count("Be kind.") == 1 for r in out.values())
    for name in ("ann", "bob"):
        assert all(f"t{i}<|im_end|>" in out[name, i // 4].text for i in range(1, 10))
    assert out["ann", 2].mask == [] and out["ann", 2].n_turns == 2


def test_addresses_by_rule_and_by_words(spark):
    assert url_filter.segment("cheapcars", {"cheap": 5, "cars": 5, "car": 9, "heap": 2}, 100) == ["cheap", "cars"]
    rules = jobs.URL_RULES
    urls = {"http://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/"), "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
            "http://b.com": ("b.com", "", None), "no address": ("", "", None), None: ("", "", None), "http://x.net/es/1#t": ("x.net", "/es/1", "net/es/")}
    pages = spark.createDataFrame([(i, url, "<p>cheap cars</p>") for i, url in enumerate(urls)], "page_id bigint, url string, html string")
    out = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(len(urls))] == list(urls.values())
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in out.values())


def test_verdicts_do_not_depend_on_the_size_of_the_table(spark, data_dir):
    pages = jobs.table(spark, f"{data_dir}/sf0.01", "pages").select("page_id", "url", "html")
    extra = spark.createDataFrame([(-1, "http://casino.org/best/news/today", ""), (-2, "http://news.example.net/en/7", ""), (-3, "http://www.onlinecasino.org/", "online")], "page_id bigint, url string, html string")
    once = pages.union(extra)
    many = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("copy")
    found = [{(r.url, r.verdict) for r in url_filter.judge(rows, jobs.URL_RULES).join(rows.select("page_id", "url"), "page_id").select("url", "verdict").distinct().collect()} for rows in (once, many)]
    assert found[0] == found[1] and len(found[0]) == len({url for url, _ in found[0]})
    verdicts = dict(found[0])
    assert [verdicts[url] for url in ("http://casino.org/best/news/today", "http://news.example.net/en/7", "http://www.onlinecasino.org/")] == ["block", "allow", "block"]


def test_cuts_match_trying_all():
    pick = random.Random(8)
    counts = {"a": 5, "ab": 3, "ba": 4, "aba": 2, "bb": 1}

    def cuts(name):
        return [[]] if not name else [[name[:n], *rest] for n in range(1, len(name) + 1) for rest in cuts(name[n:])]

    def chance(words):
        return sum(np.log(counts[w] / 15) if w in counts else -url_filter.UNKNOWN - 3 * len(w) for w in words)

    for _ in range(60):
        name = "".join(pick.choices("abc", k=pick.randint(1, 9)))
        assert np.isclose(chance(url_filter.segment(name, counts, 15)), max(map(chance, cuts(name))))


def test_words_count_up_to_the_end_of_a_long_name(spark):
    pages = spark.createDataFrame([(1, "http://a.org/" + "cheapcars" * 8 + "casino", "<p>cheap cars casino</p>")], "page_id bigint, url string, html string")
    words = Counter(url_filter.judge(pages, {}).first().words)
    assert words["cheap"] == words["cars"] == 8 and words["casino"] == 1


def test_repeated_passages_of_51_short_words_go(spark):
    passage, short = " ".join("abcdefghijklmnopq"[i * i % 17] for i in range(51)), "these few words are long enough to be found again but they are not a passage of over fifty words at all"
    docs = documents(spark, [f"first {passage} one", f"second {passage} two", f"third {short} three", f"fourth {short} four"])
    out = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert passage not in out[0] and passage not in out[1] and short in out[2] and short in out[3]


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = (" ".join(f"{start}{i}" for i in range(100)) for start in ("one", "two"))
    rows = [(5, text), (5, text), (None, text), (7, text), (None, other), (None, other), (5, "something else entirely")]
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(5, text), (None, other), (5, "something else entirely")])
