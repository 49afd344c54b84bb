"""Mix corpus sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.frames import join_salted, running_sums, sanitized_text
from probelake.operators.joins import join_null_safe
from probelake.workspace import stage_as_table

# Adds a `weight` column to a DataFrame with one row per `source`.
Weigher = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"

# Estimated broadcast size per source, excluding its name.
_SOURCE_BYTES = 128


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weigher:
    """Build a weigher that looks up each source in `weights`, defaulting to `others`."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda df: df.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))


def cyclic_weights(weights: Sequence[float]) -> Weigher:
    """Build a weigher that assigns `weights` round-robin in source code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned_df = sources_df.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        )
        numbered_df = running_sums(
            stage_as_table(partitioned_df, "source-ranges"),
            F.col("range"),
            [order],
            {"number": F.lit(1)},
        )
        weight = F.lit(list(map(float, weights)))[(F.col("number") - 1) % len(weights)]
        return numbered_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def plan_mixture(
    documents: DataFrame,
    weigher: Weigher,
    total_share: float,
    max_repeats: float,
    seed: int = 0,
    trials: int = 16,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `(document, size, source_size, target, copies)` per row; `document` is the full row.

    Sizes are counts of words separated by ASCII whitespace. A budget of `total_share` times the
    corpus size is allocated to sources by weight. Each target is capped at `max_repeats` times the
    source size; the excess is redistributed, or dropped once all sources are capped. With
    `rate = target / source_size`, a document gets `floor(rate)` copies, plus one with probability
    equal to the fractional part. Sampling uses a hash of `seed`, `doc_id` and the text, so it is
    deterministic across reruns and retries.

    A few long documents can push a source far from its target by chance, so each source is sampled
    with `trials` additional seeds and the closest trial is kept, the first on ties. This biases
    sampling for documents that make up a large part of their source; a single trial is unbiased.

    Null and empty texts have size 0. Null is treated as a regular source. Sources with no words or
    no positive weight get no copies. Duplicate rows are each counted and sampled identically. Empty
    input returns no rows. Source rates are broadcast if their estimated size is at most
    `broadcast_bytes`; otherwise a salted join is used.
    """
    if trials < 1:
        raise ValueError("trials must be at least 1")
    sized_docs_df = documents.select(
        F.struct("*").alias("document"),
        "source",
        F.regexp_count(sanitized_text(), F.lit(_WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    sizes_df = stage_as_table(sized_docs_df.drop("document"), "sizes")
    sources_df = stage_as_table(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets_df = source_targets(
        stage_as_table(weigher(sources_df), "source-weights"), total_share, max_repeats
    )

    name_bytes = F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0))
    source_bytes = sources_df.agg(F.sum(name_bytes + _SOURCE_BYTES)).first()[0] or 0

    def join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if source_bytes <= broadcast_bytes:
            return join_null_safe(df, F.broadcast(lookup_df), ["source"], "left")
        return join_salted(df, lookup_df, "source", spread_by="draw")

    best_trials_df = stage_as_table(
        _select_best_trials(join_on_source(sizes_df, targets_df), trials),
        "source-trials",
    )
    copies = _sample_copy_count(F.col("trial")).alias("copies")
    return join_on_source(sized_docs_df, best_trials_df).select(
        "document", "size", "source_size", "target", copies
    )


def replicate_documents(plan_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document `copies` times in its original schema."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan_df.select("document", repeats).select("document.*")


def source_targets(
    sources_df: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute `(source, source_size, target)` from `sources_df(source, source_size, weight)`.

    Uses water-filling: all uncapped targets are the same multiple of their weights. Each iteration
    finds the sources capped at the current multiple and redistributes the remaining budget, until
    no more sources reach their cap.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_repeats)).otherwise(0.0)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= scale * weight
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(cap, scale * weight)
            return sources_df.select("source", "source_size", target.alias("target"))
        scale = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sample_copy_count(trial: Column) -> Column:
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    uniform = F.shiftrightunsigned(F.xxhash64("draw", trial), 11) / 2**53
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _select_best_trials(sizes_df: DataFrame, trials: int) -> DataFrame:
    """Return `(source, source_size, target, trial)` for the trial closest to each word target."""
    group_cols = ["source", "source_size", "target"]
    trials_df = sizes_df.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(trials)))
    )
    sampled_size = F.sum(F.col("size") * _sample_copy_count(F.col("trial")))
    errors_df = trials_df.groupBy(*group_cols, "trial").agg(
        F.abs(sampled_size - F.col("target")).alias("miss")
    )
    return errors_df.groupBy(*group_cols).agg(
        F.min_by("trial", F.struct("miss", "trial")).alias("trial")
    )
