"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.joins import SALTS, join_null_safe
from probelake.schemas import quoted


def sanitized_text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, the sanitized `text` and `extra_cols`, to avoid name collisions."""
    return documents.select(F.col("doc_id").cast("long"), sanitized_text(), *extra_cols)


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share a `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def filter_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of `documents` for each `(doc_id, text_hash)` in `keys_df`."""

    # A string key has the same type on both sides, so the join reuses the window's shuffle.
    def join_key(hash_col: Column | str) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("long"), hash_col).alias("key")

    metadata = F.struct(*(quoted(name) for name in documents.columns if name != "text"))
    keyed_df = documents.select(
        join_key(text_hash()),
        F.xxhash64(F.to_json(metadata)).alias("others"),
        F.struct("*").alias("row"),
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("others"))
    deduped_df = keyed_df.withColumn("place", row_num).filter(F.col("place") == 1)
    return deduped_df.join(keys_df.select(join_key("text_hash")), "key").select("row.*")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, using salting to mitigate key skew.

    The salt is derived from `spread_by`. Each lookup row is replicated only for the salts in use,
    so rare keys add no overhead. The join is null-safe.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), SALTS))
    replicated_df = join_null_safe(
        salted_df.select(join_key, "salt").distinct(), lookup_df, [join_key]
    )
    return join_null_safe(salted_df, replicated_df, [join_key, "salt"], "left").drop(
        "salt"
    )


def running_sums(
    df: DataFrame, block: Column, order: Sequence[Column], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a global cumulative sum for each entry in `sums`, ordered by `block` and then `order`.

    The window is partitioned by block, so only the block totals pass through a single partition.
    """
    df = df.withColumns({"block": block, **sums})
    window = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = df.groupBy("block").agg(*(F.sum(name).alias(name) for name in sums))
    offsets = [
        (F.sum(n).over(Window.orderBy("block")) - F.col(n)).alias(n) for n in sums
    ]
    return (
        df.join(totals_df.select("block", F.struct(*offsets).alias("earlier")), "block")
        .withColumns(
            {name: F.sum(name).over(window) + F.col("earlier")[name] for name in sums}
        )
        .drop("block", "earlier")
    )
