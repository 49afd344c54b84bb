"""Split weighted rows into batches of roughly equal weight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 4096


def assign_balanced_batches(
    df: DataFrame, key_col: str, weight_col: str, num_batches: int
) -> DataFrame:
    """Add a zero-based `batch_no`; no batch exceeds the mean weight by more than its last row.

    Rows are ordered deterministically by `key_col`, which must be unique, and the cumulative weight
    is split into equal ranges. Each row is assigned to the range containing its start offset.
    Running totals are computed in parallel within hash shards, and only the `SHARDS` subtotals are
    moved to one partition and broadcast as shard offsets.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    sharded = df.withColumn("_shard", F.pmod(F.hash(key_col), F.lit(SHARDS)))
    subtotals = sharded.groupBy("_shard").agg(F.sum(weight_col).alias(weight_col))
    shard_offsets = subtotals.select(
        "_shard",
        (F.sum(weight_col).over(Window.orderBy("_shard")) - F.col(weight_col)).alias(
            "_offset"
        ),
        F.sum(weight_col).over(Window.partitionBy()).alias("_total"),
    )
    offset_in_shard = F.sum(weight_col).over(
        Window.partitionBy("_shard").orderBy(key_col)
    ) - F.col(weight_col)
    batch_weight_sql = f"greatest((_total + {num_batches - 1}) div {num_batches}, 1)"
    batch_no = F.least(
        F.expr(f"_start div {batch_weight_sql}"), F.lit(num_batches - 1)
    ).cast("int")
    return (
        sharded.join(F.broadcast(shard_offsets), "_shard")
        .withColumn("_start", F.col("_offset") + offset_in_shard)
        .select(*df.columns, batch_no.alias("batch_no"))
    )
