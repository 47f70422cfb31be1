"""How many tasks share the rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups, or keeps in memory, of a table with many.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` dealt out so that a task gets about ``ROWS_PER_TASK`` of them, however large the table is.

    Rows equal in ``keys`` meet in one task, so what groups by them needs no
    further shuffle. ``n_rows`` is their number, or a little more. What the
    cluster's task slots can take at that size stays as it is.
    """
    spark = rows.sparkSession
    tasks = -(-n_rows // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
