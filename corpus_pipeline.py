"""Prepares a folder of documents for training: filter, deduplicate, mix, tokenize.

Each stage takes all documents that the one before it kept, as a Parquet table, and its
decisions take effect in what it returns. All but the last return the columns of
``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, jobs, mixing, repeats, simhash, toxicity
from tallyspark.llm.ordering import stored, with_row_ids

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose compression distance speaks for ordinary text. Labels of all documents may teach, save for the held-out ones."""
    labels = jobs.table(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels, ~jobs.held_out(F.col("doc_id"))))
    return toxicity.keep_ordinary(docs.select(COLUMNS), model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id. Rows may share an id or have none."""
    rows = with_row_ids(docs.select(COLUMNS), "row")
    found = stored(simhash.near_duplicates(rows, words=3, max_bits=2, id_col="row").select(F.col("doc_id").alias("row"), "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = found.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("row"))
    copies = found.select("row").join(kept.select("row"), "row", "left_anti")
    return rows.join(copies, "row", "left_anti").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words, or of 400 bytes, that occur more than once. A character that the cut leaves in part goes too."""
    shortest = 51 + 50  # bytes of 51 words of one letter, with the spaces between them
    kept = repeats.remove_repeats(docs, shortest, others=("lang", "source"), words=51, long=400)
    return kept.withColumnRenamed("kept_text", "text").withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the target shares of languages and poor text call for.

    Rates go by id and text together, so rows that share an id or have none get their own; equal rows share one.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct(COLUMNS).alias("document"))
    classifier = jobs.domain_classifier(docs, jobs.table(spark, sf_dir, "labels"))
    drawn = mixing.mix(rows, classifier, jobs.DOMAIN_SHARES, others=("document",)).where("copies > 0")
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document; decoding the ids gives its text again."""
    ids = bpe.encode(docs, jobs.tokenizer_file())
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("domain mix", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the table ``documents`` in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
