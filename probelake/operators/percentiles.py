"""Exact percentiles per group, using iterative histogram refinement instead of a sort."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.keys import any_of
from probelake.operators.joins import join_null_safe
from probelake.workspace import stage_as_table

CELLS_PER_SPLIT = 256
SORTABLE_ROWS = 200_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_conditions: Mapping[str, Column],
    sortable_rows: int = SORTABLE_ROWS,
) -> DataFrame:
    """Compute a linearly interpolated percentile per group for each of `fractions`.

    Also counts the rows that match each of `count_conditions`.

    Spark's `percentile` holds a whole group in one task's memory. Here the first pass builds a
    log-scale histogram of the finite values in `value_col` and keeps only the cells that contain a
    target rank. Further passes split those cells until each has at most `sortable_rows` rows, and
    the last pass counts the occurrences of each value. Every pass aggregates before it shuffles.
    """
    df = df.withColumn("_value", F.col(value_col).cast("double"))
    values = df.select(*keys, "_value")
    group_window = Window.partitionBy(*keys)
    x = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    needs_split = (F.col("rows") > sortable_rows) & (low < high)

    log_cell_id = F.floor(F.signum(x) * F.log1p(F.abs(x)) * CELLS_PER_SPLIT)
    count_aggs = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    cells = _count_cells(
        df.withColumn("rank", F.lit(0)), keys, log_cell_id, *count_aggs
    ).withColumns(
        {
            "total": F.sum("rows").over(group_window),
            **{name: F.sum(name).over(group_window) for name in count_conditions},
        }
    )
    converged = False
    while not converged:
        target_cells = stage_as_table(
            _filter_cells_by_rank(cells, fractions.values()), "percentile-cells"
        )
        converged = target_cells.filter(needs_split).isEmpty()
        candidates = join_null_safe(values, target_cells, keys).filter(
            x.between(low, high)
        )
        refined_cell_id = F.when(
            needs_split, F.floor((x - low) / (high - low) * CELLS_PER_SPLIT)
        ).otherwise(x)
        cells = _count_cells(
            candidates, [*keys, "total", *count_conditions], refined_cell_id
        )

    percentiles = (
        _interpolate(fraction).alias(name) for name, fraction in fractions.items()
    )
    return cells.groupBy(*keys, *count_conditions).agg(*percentiles)


def _count_cells(
    values: DataFrame, keys: Sequence[str], cell_id: Column, *extra_aggs: Column
) -> DataFrame:
    """Bin each range of values that starts at `rank` into cells with their own starting ranks."""
    bounds = (F.min("_value").alias("low"), F.max("_value").alias("high"))
    grouped = values.groupBy(*keys, "rank", cell_id.alias("_cell"))
    cells = grouped.agg(F.count("*").alias("rows"), *bounds, *extra_aggs)
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*keys, "rank").orderBy("low")
    )
    return cells.withColumn(
        "rank", F.col("rank") + cumulative_rows - F.col("rows")
    ).drop("_cell")


def _position(fraction: float) -> Column:
    return (F.col("total") - 1) * float(fraction)


def _contains_rank(rank: Column) -> Column:
    return (F.col("rank") <= rank) & (rank < F.col("rank") + F.col("rows"))


def _filter_cells_by_rank(cells: DataFrame, fractions: Iterable[float]) -> DataFrame:
    ranks = [
        round_fn(_position(fraction))
        for fraction in fractions
        for round_fn in (F.floor, F.ceil)
    ]
    return cells.filter(any_of([_contains_rank(rank) for rank in ranks]))


def _interpolate(fraction: float) -> Column:
    position = _position(fraction)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("low")))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
