"""Consecutive numbering of rows in a global order, without a single-task window.

An unpartitioned ``row_number()`` moves every row into one task. Here the rows
are range-partitioned and sorted by the order columns, the sorted result is
checkpointed to the shared checkpoint folder (so the partition layout is fixed
and lineage is cut), and each row gets

    id = start + (rows in earlier partitions) + (position inside its partition)

The per-partition row counts form a table with one row per partition, which
is the only data broadcast; its size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import require_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def consecutive_ids(df: DataFrame, order_cols: list, start: int = 1, id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` = start, start + 1, ... following ``order_cols`` ascending."""
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*df.columns,
                    (F.lit(start) + F.coalesce(F.col("_offset"), F.lit(0)) + position)
                    .cast("bigint").alias(id_col)))
