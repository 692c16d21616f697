"""Shared folders for intermediate tables, and neighbours in a global order."""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import require_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder in ``spark.checkpoint.dir``."""
    return f"{require_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read again: cuts lineage and
    lets several later steps use one computation."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number for each row that every reading gives anew: a hash of its file and its place there.

    Only a table that doesn't come straight from files is written to some first.
    """
    try:
        return df.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(name))
    except AnalysisException:
        return with_row_ids(stored(df, "rows"), name)


def with_successors(df: DataFrame, key: str) -> DataFrame:
    """``df`` spread over sorted partitions in which each row is followed by its successor.

    ``key`` is a whole number without nulls. The column ``_tail`` is true for one
    extra row at the end of each partition: a copy of the next partition's first
    row (after the last partition: of the very first row). It is there to be looked
    at, not to be returned. The rows move once; the boundaries, one number per
    partition, come from passes over ``key`` alone.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(key, shares, 100 * parts)).first()[0] if shares else []
    bounds = sorted(set(found or []))
    # Two steps of about the square root of the number of bounds place a row.
    step = max(1, math.isqrt(len(bounds)))
    below = lambda among: F.size(F.filter(among, lambda x: x <= F.col(key)))
    if bounds:
        every, coarse = F.array(*map(F.lit, bounds)), F.array(*map(F.lit, bounds[::step]))
        group = F.greatest(below(coarse) - 1, F.lit(0)) * step
        part = group + below(F.slice(every, group + 1, F.lit(step)))
    else:
        part = F.lit(0)
    placed = df.withColumn("_part", part.cast("int"))
    firsts = sorted(map(tuple, placed.groupBy("_part").agg(F.min(key)).collect()))  # a row per partition
    if not firsts:
        return df.withColumn("_tail", F.lit(False))
    before = F.create_map(*(F.lit(x) for i, (_, first) in enumerate(firsts) for x in (first, firsts[i - 1][0])))
    copies = F.array(F.struct("_part", F.lit(False).alias("_tail")), F.struct(before[F.col(key)].alias("_part"), F.lit(True).alias("_tail")))
    return (placed.withColumn("_copy", F.explode(F.filter(copies, lambda x: x["_part"].isNotNull())))
            .withColumn("_part", F.col("_copy._part")).withColumn("_tail", F.col("_copy._tail"))
            .repartitionById(parts, F.col("_part")).sortWithinPartitions("_tail", *df.columns)
            .select(*df.columns, "_tail"))
