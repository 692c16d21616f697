"""Key handling for loads: first-write-wins inserts and serial surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.arrivals import keep_first
from tallyspark.operators.numbering import consecutive_ids
from tallyspark.sources.schemas import FACT_KEY


def insert_if_absent(existing: DataFrame, incoming: DataFrame, revenue: str, attendance: str,
                     keys: tuple[str, ...] = FACT_KEY) -> DataFrame:
    """The incoming rows a load may append: keys not stored yet, first arrival per key.

    Restatements of stored keys are dropped, never applied, so appending the
    result and running again yields nothing. ``existing`` needs only the key
    columns; when it is a date-partitioned table, restrict it to the incoming
    dates first so only those partitions are read.
    """
    first = keep_first(incoming, revenue, attendance, keys)
    return first.join(existing.select(*keys), list(keys), "left_anti")


def assign_ids(rows: DataFrame, order_by: list[str], start: int = 1, id_col: str = "id") -> DataFrame:
    """Consecutive surrogate ids from ``start`` in ``order_by`` order, as a serial key gives.

    Ids have no gaps or repeats whatever the partitioning; see
    :func:`tallyspark.operators.numbering.consecutive_ids`.
    """
    numbered = consecutive_ids(rows, [F.col(c) for c in order_by], start=start, id_col=id_col)
    return numbered.select(id_col, *rows.columns)
