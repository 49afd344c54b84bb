"""Detect when blocking starts and ends using binary segmentation of daily success rates."""

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

from probelake.operators.attempts import (
    select_attempts,
    all_not_null,
    success_rate,
    count_outcomes,
)


def success_change_points(measurements: DataFrame, min_gain: float = 3) -> DataFrame:
    """Segment each country's time series into periods with a stable success rate.

    A period is split at the point that most reduces the squared error of its outcomes, provided the
    reduction exceeds `min_gain`. Spark aggregates attempts by country and day, so a task's input is
    bounded by the number of days. Gains are exact fractions; ties go to the earliest split.
    """

    def segment_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("bucket_date")
        country = series["country"].iloc[0]
        days = series["bucket_date"].tolist()
        cum_attempts = [0, *accumulate(series["attempts"].tolist())]
        cum_successes = [0, *accumulate(series["successes"].tolist())]

        def compute_gain(start: int, split: int, end: int) -> Fraction:
            n_left = cum_attempts[split] - cum_attempts[start]
            n_right = cum_attempts[end] - cum_attempts[split]
            scaled_diff = (cum_successes[split] - cum_successes[start]) * n_right - (
                cum_successes[end] - cum_successes[split]
            ) * n_left
            return Fraction(
                scaled_diff * scaled_diff, n_left * n_right * (n_left + n_right)
            )

        periods, pending_ranges = [], [(0, len(series))]
        while pending_ranges:
            start, end = pending_ranges.pop()
            split = max(
                range(start + 1, end),
                key=lambda i: compute_gain(start, i, end),
                default=None,
            )
            if split is not None and compute_gain(start, split, end) > min_gain:
                pending_ranges += [(start, split), (split, end)]
            else:
                totals = (
                    cum_attempts[end] - cum_attempts[start],
                    cum_successes[end] - cum_successes[start],
                )
                periods.append((country, days[start], days[end - 1], *totals))
        return pd.DataFrame(periods)

    attempts = select_attempts(measurements).where(
        all_not_null("country", "bucket_date")
    )
    output_schema = "country string, first_day date, last_day date, attempts bigint, successes bigint"
    daily_counts = count_outcomes(attempts, "country", "bucket_date")
    periods = daily_counts.groupBy("country").applyInPandas(
        segment_series, output_schema
    )
    return periods.select(
        "country", "first_day", "last_day", "attempts", success_rate()
    )
