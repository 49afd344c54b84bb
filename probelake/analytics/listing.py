"""Archive reports computed from the object listing, without fetching object contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.defaults import PREFIX_ROOT, TARGET_TESTS
from probelake.functions.keys import naming, select_by_prefixes
from probelake.functions.times import utc_date
from probelake.operators.joins import join_on_prefix, with_group_aggregates
from probelake.operators.key_parts import with_key_parts


def archive_volume(listing: DataFrame) -> DataFrame:
    """Count objects and bytes per upload date and test, for planning fetches.

    Irregular keys are grouped into one row.
    """
    return (
        with_key_parts(listing)
        .groupBy("folder_date", "test_name")
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("max_bytes"),
        )
    )


def upload_lag_distribution(listing: DataFrame) -> DataFrame:
    """Compute the distribution of days between report start and upload for each test.

    `cumulative_share` at lag 0 is an upper bound on the coverage of a same-day timestamp scan.
    """
    lag_days = F.datediff("folder_date", utc_date(F.col("stamp_time"))).alias(
        "lag_days"
    )
    lag_counts = (
        with_key_parts(listing)
        .groupBy("test_name", lag_days)
        .agg(
            F.count_if("is_regular").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .filter(F.col("object_count") > 0)
    )
    test_window = Window.partitionBy("test_name")
    share = F.sum("object_count").over(test_window.orderBy("lag_days")) / F.sum(
        "object_count"
    ).over(test_window)
    return lag_counts.withColumn("cumulative_share", share)


def find_duplicate_objects(listing: DataFrame) -> DataFrame:
    """Find non-empty duplicate objects by ETag and size, treating the earliest as the original."""
    duplicate_groups = with_group_aggregates(
        listing.filter(F.col("size_bytes") > 0),
        keys=["etag", "size_bytes"],
        aggregates=[
            F.min(F.struct("last_modified", "object_key"))["object_key"].alias(
                "original_key"
            ),
            F.count("*").alias("copies"),
        ],
        spread_by="object_key",
        having=F.col("copies") > 1,
    )
    duplicates = duplicate_groups.filter(F.col("object_key") != F.col("original_key"))
    return duplicates.select("object_key", "original_key", "size_bytes", "copies")


def detect_manifest_drift(
    manifest_lines: DataFrame,
    listing: DataFrame,
    root: str = PREFIX_ROOT,
    test_names: Sequence[str] | None = TARGET_TESTS,
) -> DataFrame:
    """Find differences between saved manifests and those the current listing would produce.

    The `finding` is `missing` (expected but absent), `gone` (no longer listed), `unwanted`
    (listed but not expected in that manifest) or `repeated`. `copies` is the number of times the
    key appears in the manifest.
    """
    key = F.col("object_key")
    prefix = F.concat(F.lit(root), "postfix")
    is_target = select_by_prefixes(root, keep=naming(test_names)).matches(key)
    entries = manifest_lines.filter(key != "")
    entry_counts = entries.groupBy("postfix", key).agg(F.count("*").alias("copies"))

    prefixes = manifest_lines.select("postfix", prefix.alias("prefix")).distinct()
    missing_entries = (
        join_on_prefix(listing.filter(is_target).select(key), prefixes)
        .join(entry_counts, ["postfix", "object_key"], "left_anti")
        .select(
            "postfix", key, F.lit("missing").alias("finding"), F.lit(0).alias("copies")
        )
    )
    finding = (
        F.when(F.col("listed").isNull(), "gone")
        .when(~(is_target & key.startswith(prefix)), "unwanted")
        .when(F.col("copies") > 1, "repeated")
    )
    invalid_entries = (
        entry_counts.join(
            listing.select(key, F.lit(True).alias("listed")), "object_key", "left"
        )
        .select("postfix", key, finding.alias("finding"), "copies")
        .filter(F.col("finding").isNotNull())
    )
    return invalid_entries.unionByName(missing_entries)
