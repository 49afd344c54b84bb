"""Tests validating fitted models against brute-force references or held-out data."""

import random
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from probelake.models import forecasts
from probelake.models.change_points import success_change_points
from probelake.models.effects import runtime_effects
from probelake.models.failure_clusters import cluster_network_failures
from probelake.models.log_templates import mine_client_log_templates, mine_log_templates
from probelake.queries import estimates
from probelake.queries.sql_parts import ATTEMPTS, DIRECT_RUNS
from probelake.sources.tables import read_measurements
from tests.building import make_dataframe, make_measurement
from tests.comparing import assert_same_rows, rows_of, run_sql

APRIL, MAY = date(2020, 4, 1), date(2020, 5, 1)

BOOTSTRAPS = f"(FROM {DIRECT_RUNS} WHERE success AND isfinite(test_runtime) AND test_runtime > 0)"


def reference_least_squares(runs_pdf: pd.DataFrame) -> list[tuple]:
    design_matrix = pd.get_dummies(runs_pdf[["probe_asn", "platform"]]).to_numpy(float)
    log_runtimes = np.log(runs_pdf.test_runtime)
    runs_pdf = runs_pdf.assign(
        log=log_runtimes,
        fit=design_matrix
        @ np.linalg.lstsq(design_matrix, log_runtimes, rcond=1e-10)[0],
    )
    return [
        (
            *group_key,
            len(group_pdf),
            np.exp(group_pdf.log.mean()),
            np.exp(group_pdf.fit.mean()),
        )
        for group_key, group_pdf in runs_pdf.groupby(["probe_asn", "platform"])
    ]


def test_effects_match_dense_least_squares_fit(spark, tables):
    runs = run_sql(
        f"SELECT probe_asn, platform, test_runtime FROM {BOOTSTRAPS}", tables
    )
    expected = reference_least_squares(runs.to_pandas().dropna())
    assert_same_rows(estimates.runtime_effects(spark, tables), expected)


@pytest.mark.parametrize("chained_platforms", [0, 200])
def test_effects_match_reference_for_chained_and_disconnected_networks(
    spark, chained_platforms
):
    rng = random.Random(10)
    group_keys = [
        "1a",
        "1b",
        "2a",
        "2b",
        "2c",
        "3c",
        "3a",
        "4d",
        "4e",
        "5d",
        "5e",
        "6f",
        "1g",
    ]
    group_keys += [
        (f"n{n}", f"p{n + offset}")
        for n in range(chained_platforms)
        for offset in range(3)
    ]
    runs = [
        {"probe_asn": network, "platform": platform, "test_runtime": rng.uniform(1, 90)}
        for network, platform in group_keys
        for _ in range(rng.choice([1, 2, 40]))
    ]
    measurements_df = make_dataframe(
        spark, "measurements", [make_measurement(success=True, **run) for run in runs]
    )
    assert_same_rows(
        runtime_effects(measurements_df), reference_least_squares(pd.DataFrame(runs))
    )


def reference_segments(days: list[tuple]) -> list[tuple]:
    def count_attempts(segment):
        return sum(attempts for _, attempts, _ in segment)

    def success_rate(segment):
        return Fraction(
            sum(successes for _, _, successes in segment), count_attempts(segment)
        )

    splits = [(days[:i], days[i:]) for i in range(1, len(days))]
    gains = [
        (success_rate(a) - success_rate(b)) ** 2
        * count_attempts(a)
        * count_attempts(b)
        / count_attempts(days)
        for a, b in splits
    ]
    if max(gains, default=0) <= 3:
        return [
            (days[0][0], days[-1][0], count_attempts(days), float(success_rate(days)))
        ]
    return [
        period
        for segment in splits[gains.index(max(gains))]
        for period in reference_segments(segment)
    ]


def test_change_points_match_reference_binary_segmentation(spark, tables):
    daily_counts = rows_of(
        run_sql(
            f"""
            SELECT country, bucket_date, count(*), count(*) FILTER (success) FROM {ATTEMPTS}
            WHERE country IS NOT NULL AND bucket_date IS NOT NULL GROUP BY ALL""",
            tables,
        )
    )
    expected = [
        (country, *period)
        for country in {row[0] for row in daily_counts}
        for period in reference_segments(
            [row[1:] for row in daily_counts if row[0] == country]
        )
    ]
    assert_same_rows(estimates.success_change_points(spark, tables), expected)


def test_change_point_requires_gain_above_threshold(spark):
    rows = [
        make_measurement(probe_cc=country, bucket_date=day, success=day == APRIL)
        for country, attempts in [("at three", 6), ("above", 7)]
        for day in [APRIL, MAY] * attempts
    ]
    assert rows_of(
        success_change_points(make_dataframe(spark, "measurements", rows))
    ) == [
        ("above", APRIL, APRIL, 7, 1.0),
        ("above", MAY, MAY, 7, 0.0),
        ("at three", APRIL, MAY, 12, 0.5),
    ]


def test_failure_forecast_outperforms_training_rate_baseline(spark, sample_tables):
    baseline_sql = (
        f"SELECT 1 - avg(success::INT) FROM {ATTEMPTS} WHERE bucket_date < '{MAY}'"
    )
    ((baseline_rate,),) = rows_of(run_sql(baseline_sql, sample_tables))
    predictions_pdf = estimates.predict_tor_failure(spark, sample_tables).toPandas()

    def log_loss(p):
        successes = predictions_pdf.attempts - predictions_pdf.failures
        return -(predictions_pdf.failures * np.log(p) + successes * np.log(1 - p)).sum()

    assert log_loss(predictions_pdf.failure_probability) <= 0.95 * log_loss(
        baseline_rate
    )


def test_runtime_forecast_outperforms_training_mean_baseline(spark, sample_tables):
    runs_pdf = run_sql(
        f"FROM {BOOTSTRAPS} WHERE bucket_date IS NOT NULL", sample_tables
    ).to_pandas()
    baseline_runtime = np.exp(
        np.log(runs_pdf[runs_pdf.bucket_date < MAY].test_runtime).mean()
    )
    predictions_pdf = estimates.predict_bootstrap_runtime(
        spark, sample_tables
    ).toPandas()
    scored_pdf = runs_pdf[runs_pdf.bucket_date >= MAY].merge(
        predictions_pdf, on=["country", "probe_asn", "platform"]
    )

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / scored_pdf.test_runtime)).mean()

    assert len(scored_pdf) == predictions_pdf.attempts.sum()
    assert mean_abs_log_error(
        scored_pdf.predicted_runtime
    ) <= 0.85 * mean_abs_log_error(baseline_runtime)


@pytest.mark.parametrize(
    ("forecast", "observed", "upper"),
    [
        (
            forecasts.predict_failure,
            f"tor_version, count(*), count(*) FILTER (NOT success) FROM {ATTEMPTS}",
            1,
        ),
        (
            forecasts.predict_runtime,
            f"count(*), geomean(test_runtime) FROM {BOOTSTRAPS}",
            np.inf,
        ),
    ],
    ids=["failure", "runtime"],
)
def test_forecasts_cover_edge_case_rows_without_holdout_leakage(
    spark, awkward_tables, forecast, observed, upper
):
    measurements_df = read_measurements(spark, awkward_tables)
    is_holdout = F.col("bucket_date") >= MAY
    actual = rows_of(forecast(measurements_df))
    holdout_sql = (
        f"SELECT country, probe_asn, platform, {observed} WHERE bucket_date >= '{MAY}'"
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        run_sql(f"{holdout_sql} GROUP BY ALL", awkward_tables),
    )
    assert all(0 < row[-1] < upper for row in actual)

    holdout_successes_df = measurements_df.where(
        is_holdout & F.col("test_keys.success")
    )
    perturbed_df = measurements_df.union(
        holdout_successes_df.withColumn("test_runtime", F.col("test_runtime") * 2)
    )
    assert [row[-1] for row in rows_of(forecast(perturbed_df))] == pytest.approx(
        [r[-1] for r in actual]
    )


@pytest.mark.parametrize("earlier", [0, 500])
def test_forecasts_handle_training_data_without_failures(spark, earlier):
    training_rows = [
        make_measurement(bucket_date=APRIL, success=True, test_runtime=2.0)
    ] * earlier
    measurements_df = make_dataframe(
        spark,
        "measurements",
        [*training_rows, make_measurement(success=True, test_runtime=9.0)],
    )
    assert (
        0
        < forecasts.predict_failure(measurements_df).first().failure_probability
        <= 0.5
    )
    assert forecasts.predict_runtime(measurements_df).first()[-1] == pytest.approx(
        2 if earlier else 1
    )


def test_failure_clusters_converge_with_low_inertia(spark, tables):
    failure_stages = run_sql(
        f"SELECT probe_asn, tor_progress FROM {DIRECT_RUNS} WHERE NOT success", tables
    )
    counts_pdf = pd.crosstab(
        *(column for _, column in failure_stages.to_pandas().dropna().items())
    )
    clusters_pdf = (
        estimates.cluster_network_failures(spark, tables)
        .toPandas()
        .set_index("probe_asn")
    )
    assert clusters_pdf.failures.to_dict() == counts_pdf.sum(axis=1).to_dict()

    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    labels = clusters_pdf.cluster_no[counts_pdf.index].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assigned_distances = np.linalg.norm(profiles - centroids[labels], axis=1)
    assert (
        assigned_distances
        <= np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1) + 1e-9
    ).all()
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_profiles", [1, 3, 4, 5000])
def test_clustering_converges_to_one_cluster_per_dominant_stage(
    spark, distinct_profiles
):
    rng = np.random.default_rng(8)
    failure_stages = [
        (n % 4, 4 + rng.integers(2500)) for n in range(distinct_profiles)
    ] * 2
    rows = [
        make_measurement(probe_asn=f"{n:05}", success=False, tor_progress=stage)
        for n, (dominant, rare) in enumerate(failure_stages)
        for stage in (dominant, dominant, dominant, rare)
    ]
    clusters_df = cluster_network_failures(make_dataframe(spark, "measurements", rows))
    labels = [label for *_, label in rows_of(clusters_df)]
    stage_label_pairs = {
        (dominant, label)
        for (dominant, _), label in zip(failure_stages, labels, strict=True)
    }
    assert len(stage_label_pairs) == len(set(labels)) == min(distinct_profiles, 4)


def test_log_templates_group_variants_and_separate_fragments_and_similar_messages(
    spark,
):
    # The messages and their truncated fragments are synthetic.
    tags = ["wake", "dial", "greet", "join", "fetch", "lay"]
    messages = [f"[notice] progress {n}% ({tag})" for n, tag in enumerate(tags)]
    messages += ["[warn] stuck at (wake)", "[err] died in (wake)"]
    fragments = ["ice] progress 0% (wake)", "30:00 [notice] progress 0% (wake)"]
    log = "\n".join(
        [*fragments, *(f"2020-05-01 09:30:00 {message}" for message in messages)]
    )
    attempts_df = make_dataframe(
        spark, "measurements", [make_measurement(success=False, tor_log=log)]
    )
    assert rows_of(mine_log_templates(attempts_df)["template", "line_count"]) == [
        ("<fragment>", 2),
        ("[err] died in (wake)", 1),
        ("[notice] progress <*> <*>", 6),
        ("[warn] stuck at (wake)", 1),
    ]


def test_known_log_templates_are_recovered_with_counts(spark):
    # The messages are synthetic.
    rng = random.Random(11)
    format_by_template = {
        "[warn] cannot resolve <*> via <*> resolver": "[warn] cannot resolve {0} via {1} resolver",
        "[warn] link to <*> cut after <*> tries": "[warn] link to 192.0.2.{2} cut after {2} tries",
        "[warn] disk is full": "[warn]  disk is full",
        "[warn] clock is wrong": "[warn] clock is wrong",
    }
    rows, expected = [], {}
    for n in range(300):
        country, day = rng.choice(["DE", None]), APRIL + timedelta(n // 10)
        sampled_templates = rng.choices(list(format_by_template), k=3)
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2)]
        lines = [
            f"{day} 09:30:00 {format_by_template[template].format(*words, n)}"
            for template in sampled_templates
        ]
        log = "\n".join([*lines, " ", ""])
        rows.append(
            make_measurement(
                probe_cc=country, bucket_date=day, success=False, tor_log=log
            )
        )
        for template in sampled_templates:
            count, first_date, _ = expected.get((country, template), (0, day, day))
            expected[country, template] = (count + 1, first_date, day)
    rows += [
        make_measurement(success=True, tor_log="all is well"),
        make_measurement(success=False),
    ]

    templates_df = mine_log_templates(make_dataframe(spark, "measurements", rows))
    assert_same_rows(
        templates_df["country", "template", "line_count", "first_date", "last_date"],
        [(*group_key, *values) for group_key, values in expected.items()],
    )


def test_client_log_templates_replace_covarying_words_with_wildcards(spark):
    # The messages are synthetic.
    rng = random.Random(12)
    states = ["idle", "ready", "asleep", "banned", "opening"]
    relay_names = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    messages = [
        f"[warn] relay {name} went from {' to '.join(rng.sample(states, 2))}"
        for name in relay_names
    ]
    messages += [
        "[warn] relay list went  missing",
        "[warn] relay list went stale",
        None,
        " ",
    ] * 5
    rows = [(1, line_no, False, message) for line_no, message in enumerate(messages)]
    logs_df = make_dataframe(
        spark, "client_logs", [*rows, *rows[:9], (2, 0, True, "[notice] all is well")]
    )
    assert rows_of(mine_client_log_templates(logs_df)["template", "line_count"]) == [
        ("[warn] relay <*> went from <*> to <*>", 200),
        ("[warn] relay list went missing", 5),
        ("[warn] relay list went stale", 5),
    ]
