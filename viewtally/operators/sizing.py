"""Broadcast only what is proven small.

``checked_broadcast`` measures at most ``max_rows + 1`` rows of a DataFrame.
When rows and bytes stay within their bounds the DataFrame is marked for a
broadcast join; otherwise it is returned unchanged and Spark plans a
shuffled join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 << 20


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether the rows are few enough and, by the length of their texts, small enough."""
    width = F.lit(8 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= BROADCAST_BYTES


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if fits(df, max_rows) else df
