"""Ready-made jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, filter_audit, fingerprints, hard_negatives, mixing, perspectives, quality, repeats, simhash, token_store, topk, toxicity, url_filter
from tallyspark.llm.ordering import new_folder

END_OF_TEXT = 2
ROWS_PER_BATCH = 1000
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# Each language with enough good text is a domain; poor text of any language is one more.
DOMAIN_SHARES = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.12, "poor": 0.08}


def table(spark: SparkSession, root: str, name: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """A table of ``root``. Texts can be long, so Python workers get few rows at a time from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the byte-level BPE tokenizer in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into grammar-compressed token files, read these back, and give each document's place and checksum."""
    folder = new_folder(spark, "token-files")
    token_store.write(table(spark, root, "documents"), folder, tokenizer_file(), END_OF_TEXT)
    return token_store.read(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode the ids again, and give checksums of both."""
    tokenizer = tokenizer_file()
    ids = bpe.encode(table(spark, root, "documents"), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(ids, tokenizer, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 other vectors with the highest inner product, on a scale of 64 steps per unit."""
    rows = table(spark, root, "embeddings", topk.BLOCK_ROWS)
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = rows.select("vec_id", F.when(finite, steps).alias("steps"))
    return topk.search(rows, F.col("vec_id") % 20 == 0, 20, "vec_id", "steps")


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered once for each participant in the role of the assistant."""
    return perspectives.rotate(table(spark, root, "conversations"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return fingerprints.compare_with_next(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(table(spark, root, "documents"), words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once in the corpus; ``text`` lacks characters cut in part."""
    return repeats.remove_repeats(table(spark, root, "documents"), 400).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    return url_filter.judge(table(spark, root, "pages"), URL_RULES)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels serve for measuring alone."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labels that are not held out."""
    docs = table(spark, root, "documents")
    model = toxicity.fit(toxicity.labelled_texts(docs, table(spark, root, "labels"), ~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def domain_classifier(docs: DataFrame, labels: DataFrame) -> mixing.Classifier:
    """The domains of DOMAIN_SHARES, learnt from the labelled documents."""
    known = labels.select(labels["doc_id"].alias("doc_id"), labels["quality"].alias("quality"))
    labelled = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"), docs["lang"].alias("lang")).join(known, "doc_id").select(
        "doc_id", "text", F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang")).alias("domain"))
    return mixing.fit(labelled, list(DOMAIN_SHARES))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rates of all documents for the target shares of languages and poor text."""
    docs = table(spark, root, "documents")
    return mixing.mix(docs, domain_classifier(docs, table(spark, root, "labels")), DOMAIN_SHARES)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source in every order, with the good and toxic documents among it."""
    faults = filter_audit.text_faults(table(spark, root, "documents"))
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good_lost"), F.bool_or(F.col("toxic") == 1).alias("toxic_lost"))
    rows = faults.withColumn("source", F.coalesce("source", F.lit(""))).join(labels, "doc_id", "left")
    found = filter_audit.edges(rows, "ABCDE", "source", ["good_lost", "toxic_lost"])
    return filter_audit.orders(found, "ABCDE")


def label_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, on a scale of 256 steps per unit. A seventh of the labels is moved on by one, as mislabelled rows would be."""
    rows = table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")))
    return hard_negatives.mine(rows.select("vec_id", label.alias("label"), steps.alias("steps")), F.col("vec_id") % 50 == 0, "vec_id", "steps", "label")


def kept_for_measuring(doc_id: Column) -> Column:
    """A quarter of the documents, whose quality labels serve for measuring alone."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, by the votes of labelled documents that are not held out."""
    docs = table(spark, root, "documents")
    model = quality.fit(quality.labelled_texts(docs, table(spark, root, "labels"), "quality", ~kept_for_measuring(F.col("doc_id"))))
    return quality.score(docs, model).select("doc_id", kept_for_measuring(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
