"""Received item-stream lines turned into integer items.

Each received line carries a sender sequence number ``seq``. A replayed
delivery repeats the whole row, so rows with the same ``seq`` are one item.
A value is valid when, without surrounding white space, it is an optional sign
and ASCII digits within the signed 64-bit range.

Invalid values are filtered out before the de-duplication shuffle, and only the
four columns the jobs need cross it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairsketch.functions.parsing import strict_long
from fairsketch.functions.spreading import spread

STREAM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("emitted_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)


def classify_item_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``item``: the value as a signed 64-bit integer, or null if invalid."""
    return lines.withColumn("item", strict_long(F.col(value_col)))


def parse_items(lines: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with a valid value: ``seq, batch_id, arrived_at, item``."""
    valid = classify_item_lines(lines).where(F.col("item").isNotNull()).select("seq", "batch_id", "arrived_at", "item")
    return spread(valid, lines.count(), "seq").dropDuplicates(["seq"])


def items(lines: DataFrame) -> DataFrame:
    """The item stream as a table: ``batch_id, item``, one row per delivery."""
    return parse_items(lines).select("batch_id", "item")
