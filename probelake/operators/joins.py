"""Skew-aware joins that stay balanced when one key holds much of the data."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.workspace import stage_as_table

SALTS = 1024
BROADCAST_BYTES = 64 << 20

# Maximum Bloom filter size, in 64-bit words. The false positive rate is 1% at 20 million selected
# keys and 16% at 70 million.
FILTER_WORDS = 1 << 22

# Spark's window operator buffers a group of up to this many rows without a spillable buffer.
SMALL_GROUP_ROWS = 4096

_GROUP_SLOTS = 1 << 16
_MAX_HOT_KEYS = 1024
_FILTER_BITS_PER_KEY = 4
_KEY_OVERHEAD_BYTES = 64

Aggregator = Callable[[DataFrame], DataFrame]


def aggregate_selected_keys(
    df: DataFrame,
    keys: DataFrame,
    aggregate: Aggregator,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Apply `aggregate` to the wide rows of `df` whose key is in the single-column table `keys`.

    `aggregate` must preserve the key column and process each key independently. Other rows are
    filtered out in the scan, before aggregation or shuffling, and a key range predicate enables
    data skipping. Keys totaling at most `broadcast_bytes` are applied as a broadcast semi join.
    Larger key sets use a Bloom filter of bounded size. Its false positives are identified from the
    key column alone, so `df` is read twice and must not change, but no hot key is shuffled to a
    single task.
    """
    (key_col,) = keys.columns
    total_bytes = F.sum(
        F.octet_length(F.col(key_col).cast("string")) + _KEY_OVERHEAD_BYTES
    )
    key_count, key_bytes, min_key, max_key = keys.agg(
        F.count("*"), total_bytes, F.min(key_col), F.max(key_col)
    ).first()
    df = df.filter(F.col(key_col).between(min_key, max_key))
    if (key_bytes or 0) <= broadcast_bytes:
        return aggregate(df.join(F.broadcast(keys), key_col, "left_semi"))

    keys = stage_as_table(keys, "chosen-keys")
    candidates = _apply_bloom_filter(
        df, keys, key_col, words=min(key_count, FILTER_WORDS)
    )
    row_counts = _count_rows_by_key(candidates, keys, key_col)
    false_positives = stage_as_table(
        row_counts.filter(~F.col("_chosen")).select(key_col), "stray-keys"
    )
    (false_positive_bytes,) = false_positives.agg(total_bytes).first()
    if not false_positive_bytes:
        return aggregate(candidates)
    if false_positive_bytes <= broadcast_bytes:
        return aggregate(
            candidates.join(F.broadcast(false_positives), key_col, "left_anti")
        )
    return _skew_aware_semi_join(aggregate(candidates), keys, key_col, row_counts)


def _count_rows_by_key(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """For each key in either table, count its `_rows` in `df` and set `_chosen` if in `keys`."""
    is_selected = F.col("_chosen")
    combined = df.select(key_col, F.lit(False).alias("_chosen")).union(
        keys.select(key_col, F.lit(True))
    )
    return combined.groupBy(key_col).agg(
        F.count_if(~is_selected).alias("_rows"), F.bool_or(is_selected).alias("_chosen")
    )


def _skew_aware_semi_join(
    df: DataFrame, keys: DataFrame, key_col: str, row_counts: DataFrame
) -> DataFrame:
    """Semi join `df` with `keys`, broadcasting the hot keys so that their rows skip the shuffle."""
    hot_keys = stage_as_table(
        row_counts.orderBy(F.desc("_rows")).limit(_MAX_HOT_KEYS), "busiest-keys"
    )
    hot_rows = df.join(F.broadcast(hot_keys.filter("_chosen")), key_col, "left_semi")
    remaining_rows = df.join(F.broadcast(hot_keys), key_col, "left_anti")
    return hot_rows.union(remaining_rows.join(keys.hint("merge"), key_col, "left_semi"))


def _apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, words: int
) -> DataFrame:
    """Filter `df` with a Bloom filter built from `keys` and broadcast as a table.

    Each key hashes to one of `words` 64-bit words, stored one per row, and a few bits within it.
    """
    word_index = F.pmod(F.xxhash64(key_col), words)
    bit_hash = F.hash(key_col)
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.shiftright(bit_hash, 6 * i)
        )
        for i in range(_FILTER_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but salted to avoid skew.

    Rows are salted by `spread_by`, which should vary within a group. Each group's result is
    replicated only to the salts that the group uses, so small groups add no overhead. Rows with a
    null key and groups that fail `having` are dropped.
    """
    salted = df.withColumn("_salt", F.hash(spread_by).bitwiseAND(SALTS - 1))
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def split_by_group_size(
    df: DataFrame, key_col: str, small_rows: int = SMALL_GROUP_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of groups small enough for a single task, and all other rows.

    Keys are counted in a fixed number of hash slots, which bounds the broadcast at any data size.
    A slot is skewed if its row count exceeds both `small_rows` and twice the mean. All groups in a
    skewed slot are treated as large, so no group is split across the two results.
    """
    slotted = df.withColumn("_slot", F.xxhash64(key_col).bitwiseAND(_GROUP_SLOTS - 1))
    slot_sizes = slotted.groupBy("_slot").count()
    mean_slot_size = slot_sizes.agg(F.sum("count") / _GROUP_SLOTS).scalar()
    threshold = F.greatest(F.lit(small_rows), 2 * mean_slot_size)
    skewed_slots = F.broadcast(
        slot_sizes.filter(F.col("count") > threshold).select("_slot")
    )
    small, large = (
        slotted.join(skewed_slots, "_slot", how) for how in ("left_anti", "left_semi")
    )
    return small.drop("_slot"), large.drop("_slot")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_on_prefix(objects: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each object to every row of `prefixes` where the object key starts with `prefix`.

    A `startswith` join condition would compare all pairs. Truncating each key to the few distinct
    prefix lengths turns it into an equi-join.
    """
    prefixes = stage_as_table(prefixes, "prefixes")
    lengths = [
        row[0] for row in prefixes.select(F.length("prefix")).distinct().collect()
    ]
    key_prefixes = F.array(
        *(F.substring("object_key", 1, length) for length in lengths)
    )
    candidates = objects.withColumn("prefix", F.explode(F.array_distinct(key_prefixes)))
    return candidates.join(prefixes, "prefix").drop("prefix")
