"""Brute-force checks of smoothing, calendar factors, level shifts, clusters, ridge and sketches."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from demandcast.operators import clusters, structure
from demandcast.plans import reports, studies
from demandcast.runtime import create_small_df


@pytest.fixture(scope="module")
def known(checker, odd_source):
    """Provide a function that runs SQL on the edge-case tables and returns a pandas DataFrame."""
    return lambda sql: checker(odd_source).query(sql).to_pandas()


def to_sorted_pandas(df, *sort_keys):
    return df.toArrow().to_pandas().sort_values(list(sort_keys), ignore_index=True)


def compute_smoothed_levels(counts, weight, period=1):
    smoothed = list(counts[:period])
    for count in counts[period:]:
        smoothed.append(weight * count + (1 - weight) * smoothed[-period])
    return np.array(smoothed)


@pytest.mark.parametrize(
    "job",
    [
        reports.smoothed_baselines,
        reports.smoothing_weight_fit,
        reports.calendar_factor_fit,
        reports.level_shift_segments,
        reports.demand_profile_clusters,
        reports.approx_distinct_rollups,
        studies.per_agency_linear_models,
    ],
)
def test_empty_source_returns_no_rows(job, spark, empty_source):
    assert job(spark, empty_source).collect() == []


def test_smoothed_baselines_match_recurrence_relations(spark, odd_source, known):
    actual = to_sorted_pandas(
        reports.smoothed_baselines(spark, odd_source), "agency_code", "asof_date"
    )
    daily_counts = known(
        "SELECT agency_code, asof_date, requests FROM agency_days ORDER BY 1, 2"
    )
    assert actual[daily_counts.columns].equals(daily_counts)
    for _, series in actual.groupby("agency_code"):
        counts = series["requests"].tolist()
        weekday_levels = compute_smoothed_levels(counts, 0.1, period=7)
        np.testing.assert_allclose(
            series["level"], compute_smoothed_levels(counts, 0.1)
        )
        np.testing.assert_allclose(series["weekday_level"], weekday_levels)
        np.testing.assert_allclose(
            series["baseline_tomorrow"], [*[np.nan] * 6, *weekday_levels[:-6]]
        )


def test_smoothing_weight_minimizes_mse_over_grid(spark, odd_source, known):
    actual = {
        row[:2]: row
        for row in reports.smoothing_weight_fit(spark, odd_source).collect()
    }
    series = known(
        "SELECT agency_code, complaint_type_normalized, list(requests ORDER BY asof_date) "
        "FROM complaint_daily_metrics GROUP BY ALL HAVING sum(requests) > 0"
    )
    assert len(actual) == len(series)
    for agency, complaint_type, counts in series.itertuples(index=False):
        row = actual[agency, complaint_type]
        smoothed = {
            step / 100: compute_smoothed_levels(counts.tolist(), step / 100)
            for step in range(1, 100)
        }
        errors = {
            weight: np.mean((counts[1:] - levels[:-1]) ** 2)
            for weight, levels in smoothed.items()
        }
        assert (row.days, row.requests) == (len(counts), counts.sum())
        assert row.mean_squared_error == pytest.approx(errors[row.weight])
        assert row.mean_squared_error == pytest.approx(min(errors.values()))
        assert row.forecast == pytest.approx(smoothed[row.weight][-1])


def test_calendar_factors_reproduce_marginal_totals(spark, odd_source, known):
    columns = ("asof_year", "asof_month", "asof_dayofweek", "is_holiday")
    factors = ["year_factor", "month_factor", "weekday_factor", "holiday_factor"]
    actual = to_sorted_pandas(
        reports.calendar_factor_fit(spark, odd_source), "agency_code", *columns
    )
    cells = known("SELECT * FROM calendar_cells ORDER BY ALL")
    assert actual[cells.columns].equals(cells)
    np.testing.assert_allclose(
        actual["expected_requests"], actual[["days", *factors]].prod(axis=1)
    )
    for column, factor in zip(columns, factors):
        groups = actual.groupby(["agency_code", column])
        assert groups[factor].nunique().eq(1).all() and actual[factor].ge(0).all()
        totals = groups[["expected_requests", "requests"]].sum()
        np.testing.assert_allclose(
            totals["expected_requests"], totals["requests"], atol=0.01
        )


def test_calendar_factors_converge_when_cell_tends_to_zero(spark):
    # January and 2020 have the same marginal total, which forces January 2021 to zero.
    requests = {(2020, 1): 3000, (2021, 1): 0, (2021, 2): 2000, (2021, 3): 0}
    rows = [
        ("PARKS", year, month, 1, False, count)
        for (year, month), count in requests.items()
    ]
    schema = (
        "agency_code string, asof_year long, asof_month long, asof_dayofweek long, "
        "is_holiday boolean, requests long"
    )
    fit_df = structure.fit_calendar_factors(create_small_df(spark, rows, schema))
    actual = to_sorted_pandas(fit_df, "asof_year", "asof_month")
    factors = actual.filter(like="_factor")
    assert np.isfinite(factors).all(axis=None) and factors.ge(0).all(axis=None)
    assert actual.groupby("asof_year")["year_factor"].nunique().eq(1).all()
    assert actual.groupby("asof_month")["month_factor"].nunique().eq(1).all()
    np.testing.assert_allclose(
        actual["expected_requests"], actual["days"] * factors.prod(axis=1)
    )
    np.testing.assert_allclose(
        actual["expected_requests"], list(requests.values()), atol=0.01
    )


def test_level_shifts_match_reference_binary_segmentation(spark, odd_source, known):
    def compute_sse(values):
        mean = Fraction(sum(values), len(values))
        return sum((value - mean) ** 2 for value in values)

    def find_segments(values, min_gain):
        costs = {
            n: compute_sse(values[:n]) + compute_sse(values[n:])
            for n in range(26, len(values) - 25)
        }
        split = min(costs, key=costs.get, default=None)
        if split is None or compute_sse(values) - costs[split] <= min_gain:
            return [(len(values), sum(values))]
        return find_segments(values[:split], min_gain) + find_segments(
            values[split:], min_gain
        )

    series = known(
        "SELECT agency_code, list(requests ORDER BY asof_week) FROM agency_weekly_metrics "
        "WHERE request_days = 7 GROUP BY 1 ORDER BY 1"
    )
    expected = [
        (agency, *segment)
        for agency, counts in series.itertuples(index=False)
        for segment in find_segments(counts.tolist(), compute_sse(counts.tolist()) / 50)
    ]
    actual = sorted(reports.level_shift_segments(spark, odd_source).collect())
    assert [(row.agency_code, row.weeks, row.requests) for row in actual] == expected
    assert len(expected) > len(series)


def test_profiles_are_assigned_to_nearest_centroid(spark, odd_source, known):
    keys = ["agency_code", "complaint_type_normalized"]
    actual = to_sorted_pandas(reports.demand_profile_clusters(spark, odd_source), *keys)
    series = known(
        f"SELECT {', '.join(keys)}, "
        "list(dayofweek(created_on)) || list(6 + month(created_on)) AS slots FROM dated_requests "
        "WHERE created_on IS NOT NULL AND complaint_type_normalized IS NOT NULL "
        "GROUP BY ALL HAVING count(*) >= 28 ORDER BY 1, 2"
    )
    counts = np.array([np.bincount(slots, minlength=19) for slots in series["slots"]])
    profiles = counts / counts[:, :7].sum(axis=1, keepdims=True)
    np.testing.assert_allclose(np.stack(actual["profile"]), profiles)
    centroids = np.array(
        [
            profiles[actual["cluster"] == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual["distance"], distances[actual.index, actual["cluster"] - 1]
    )
    np.testing.assert_allclose(actual["distance"], distances.min(axis=1))


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    profiles_df = create_small_df(
        spark, [([0.0, 1.0],), ([1.0, 0.0],)] * 3, "profile array<double>"
    )
    clustered_df = (
        clusters.cluster_profiles(profiles_df).select("cluster", "distance").distinct()
    )
    assert sorted(clustered_df.collect()) == [(1, 0.0), (2, 0.0)]


def test_ridge_models_match_normal_equation_solution(
    spark, odd_source, known, warehouse
):
    forecasts_df = studies.per_agency_linear_models(spark, odd_source, warehouse.root)
    actual = to_sorted_pandas(forecasts_df, "agency_code", "asof_date")
    daily_metrics = known(
        "FROM agency_daily_metrics JOIN holiday_calendar USING (asof_date) "
        "WHERE asof_year >= 2019 ORDER BY agency_code, asof_date"
    )
    feature_columns = [
        "requests",
        "avg_requests_last_7day",
        "avg_requests_last_28day",
        "is_holiday",
    ]
    expected = []
    for _, series in daily_metrics.groupby("agency_code"):
        terms = [
            np.ones(len(series)),
            series[feature_columns],
            pd.get_dummies(series["asof_dayofweek"]),
        ]
        x = np.column_stack(terms).astype(float)
        y = series["requests_next_1day"].to_numpy()
        is_train = series["asof_year"] <= 2020
        normal_matrix = x[is_train].T @ x[is_train] + np.diag([0] + [0.1] * 11)
        expected.extend(
            x[~is_train] @ np.linalg.solve(normal_matrix, x[is_train].T @ y[is_train])
        )
    np.testing.assert_allclose(
        actual["predicted_requests_next_1day"], expected, atol=1e-8
    )
    coefficients_df = warehouse.table("agency_linear_coefficients").read()
    assert coefficients_df.count() == daily_metrics["agency_code"].nunique()


def test_approx_distinct_counts_are_within_tolerance(
    spark, larger_source, odd_source, checker
):
    keys = ["agency_code", "grain", "period_start"]
    for source in (larger_source, odd_source):
        actual = to_sorted_pandas(reports.approx_distinct_rollups(spark, source), *keys)
        exact = (
            checker(source)
            .query("FROM exact_distinct_rollups ORDER BY 1, 2, 3")
            .to_pandas()
        )
        assert actual[[*keys, "log_rows"]].equals(exact[[*keys, "log_rows"]])
        for column in ("distinct_requests", "distinct_addresses"):
            np.testing.assert_allclose(actual[column], exact[column], rtol=0.05)
