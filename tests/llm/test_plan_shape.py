"""Plans of the text operators: what grows faster than a table's files suggest isn't sent through Spark's driver."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import simhash, topk
from tallyspark.llm.ordering import new_folder, stored


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_visits_to_anchors_are_not_broadcast(spark):
    plan = plan_text(simhash.links(stored(spark.range(100).select(F.col("id").alias("bits")), "bits"), 2))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_of_queries_are_not_broadcast(spark):
    vectors = stored(spark.range(100).select("id", F.array(F.col("id").cast("double")).alias("v")), "vectors")
    plan = plan_text(topk.search(vectors, F.col("id") % 20 == 0, 5, "id", "v"))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mixing_moves_no_texts(spark):
    """Texts are drawn where they are read, without a join that sorts them all."""
    docs = spark.range(40).select("id", F.concat(F.lit("made up text "), F.col("id").cast("string")).alias("text"))
    docs = stored(docs.selectExpr("id doc_id", "text", "'en' lang", "'made up' source", "length(text) n_chars"), "documents")
    folder = new_folder(spark, "tables")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "0 toxic").write.parquet(f"{folder}/labels.parquet")
    mixed = corpus_pipeline.mix_domains(spark, docs, folder)
    assert mixed.columns == corpus_pipeline.COLUMNS and mixed.join(docs, docs.columns, "left_anti").isEmpty()
    assert "Join" not in plan_text(mixed) and "Exchange" not in plan_text(mixed)


def test_passages_are_cut_out_in_one_python_step(spark):
    """A task with two such steps starts two Python processes, which stay and take memory from the steps after it."""
    docs = stored(spark.range(4).selectExpr("id doc_id", "repeat('made up ', 100) text", "'en' lang", "'made up' source", "800L n_chars"), "documents")
    assert plan_text(corpus_pipeline.drop_repeated_passages(spark, docs, "")).count("MapInArrow") == 1
