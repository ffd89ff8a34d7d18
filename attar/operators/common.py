"""Small DataFrame building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows in ``order`` and number them from 1 in a ``rank`` column.

    ``orderBy().limit()`` plans as a bounded top-k per partition plus one merge
    of at most ``k`` rows per partition, so the numbering window only ever
    sees ``k`` rows. ``order`` must end with a unique key for a stable cut.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
