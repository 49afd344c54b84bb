"""Jobs that write manifests, the key lists that tell downstream jobs which objects to fetch."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from probelake.defaults import POSTFIXES, PREFIX_ROOT, TARGET_TESTS, YEAR_PREFIX
from probelake.functions.keys import KeyPredicate, naming, select_by_prefixes
from probelake.operators.joins import join_on_prefix
from probelake.operators.packing import assign_balanced_batches
from probelake.schemas import nullable_struct
from probelake.sources.archive import Archive
from probelake.sources.manifests import ManifestFolder
from probelake.workspace import checkpoint, store

log = logging.getLogger(__name__)

CONFIG_PARTITION_SCHEMA = nullable_struct(config_id=LongType(), postfix=StringType())
BATCH_PARTITION_SCHEMA = nullable_struct(batch_no=IntegerType())

_MAX_LOGGED_REJECTIONS = 100


def list_by_postfix(
    archive: Archive,
    root: str,
    postfixes: Sequence[str],
    key_filter: KeyPredicate | None = None,
) -> DataFrame:
    """List `(postfix, object_key, size_bytes)` for the objects under each `root + postfix`.

    The postfixes are independent: an object under two overlapping ones is listed for both.
    """
    key = F.col("object_key")
    objects = archive.list(
        select_by_prefixes(*(root + postfix for postfix in postfixes), keep=key_filter)
    )
    matches = [F.when(key.startswith(root + p), p) for p in dict.fromkeys(postfixes)]
    postfix = F.explode(F.array(*matches).cast("array<string>")).alias("postfix")
    return objects.select(postfix, key, "size_bytes").filter(
        F.col("postfix").isNotNull()
    )


def build_manifests(
    archive: Archive,
    output: str,
    root: str = PREFIX_ROOT,
    postfixes: Sequence[str] = POSTFIXES,
    test_names: Sequence[str] | None = TARGET_TESTS,
    append: bool = False,
) -> DataFrame:
    """Write one manifest per postfix with the keys matching `test_names`; return all manifests.

    By default each postfix's manifest is overwritten, so the job can be rerun without duplicating
    keys. With `append`, keys are appended to the existing manifests.
    """
    manifests = ManifestFolder(archive.spark, output)
    keys = list_by_postfix(archive, root, postfixes, naming(test_names))
    if append:
        manifests.append(keys)
    else:
        manifests.replace(keys, postfixes)
    return manifests.read()


def build_configured_manifests(
    listing: DataFrame, configs: DataFrame, output: str
) -> DataFrame:
    """Build and return the manifests for multiple user configs from one shared listing.

    Each row of `configs` has a `config_id`, a `prefix_root`, `prefix_postfixes` and optional
    `target_test_names`. Manifests are written to `output/manifests`, which a rerun fully
    overwrites. Invalid configs are written to the table `output/rejected` with their reason and do
    not block the others.
    """
    validated = configs.withColumn("reason", _config_validation_error())
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        "config_id", "reason"
    )
    for row in store(rejected, f"{output}/rejected").take(_MAX_LOGGED_REJECTIONS):
        log.warning("rejected config %s: %s", row.config_id, row.reason)

    prefixes = (
        validated.filter(F.col("reason").isNull())
        .withColumn("postfix", F.explode(F.array_distinct("prefix_postfixes")))
        .withColumn("prefix", F.concat("prefix_root", "postfix"))
        .select("config_id", "postfix", "prefix", "target_test_names")
    )
    test_names = F.col("target_test_names")
    key = F.col("object_key")
    keys = join_on_prefix(listing.select(key), prefixes).filter(
        test_names.isNull() | F.exists(test_names, lambda name: key.contains(name))
    )
    manifests = ManifestFolder(
        listing.sparkSession, f"{output}/manifests", CONFIG_PARTITION_SCHEMA
    )
    manifests.replace_all(keys)
    return manifests.read()


def build_balanced_manifests(
    archive: Archive,
    output: str,
    prefix: str = YEAR_PREFIX,
    test_names: Sequence[str] | None = TARGET_TESTS,
    batches: int = 16,
) -> DataFrame:
    """Split the selected keys into manifests of roughly equal total bytes, to balance fetch times.

    Writes `output/manifests` and returns each object's `size_bytes` and `batch_no`.
    """
    objects = archive.list(select_by_prefixes(prefix, keep=naming(test_names)))
    sizes = objects.select("object_key", "size_bytes")
    assignments = checkpoint(
        assign_balanced_batches(sizes, "object_key", "size_bytes", batches)
    )
    ManifestFolder(
        archive.spark, f"{output}/manifests", BATCH_PARTITION_SCHEMA
    ).replace_all(assignments)
    return assignments


def _config_validation_error() -> Column:
    error = F.when(F.col("prefix_root").isNull(), "prefix_root is null")
    error = error.when(F.col("prefix_postfixes").isNull(), "prefix_postfixes is null")
    for name in ("prefix_postfixes", "target_test_names"):
        error = error.when(F.size(name) == 0, f"{name} is empty")
        error = error.when(
            F.exists(name, lambda item: item.isNull()), f"{name} holds a null"
        )
    return error
