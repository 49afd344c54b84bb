"""Previews of large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.joins import join_null_safe


def numbered_head(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, ascending with nulls first.

    A one-based `row_no` is added as the first column.
    """
    head = df.orderBy(*order_by).limit(limit)
    row_no = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return head.select(row_no.alias("row_no"), *df.columns)


def preview_groups(
    df: DataFrame, key_col: str, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return up to `limit` arbitrary rows per key, with `row_no` and the group's full `row_count`.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles few
    rows. Since the choice of rows is arbitrary, they are not sorted within their group.
    """
    row_no = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    samples = df.select(key_col, row_no.alias("row_no"), *columns).filter(
        F.col("row_no") <= limit
    )
    group_sizes = df.groupBy(key_col).agg(F.count("*").alias("row_count"))
    samples = samples.withColumn("row_no", F.col("row_no").cast("bigint"))
    return join_null_safe(samples, group_sizes, [key_col])
