"""Calendar, gap-filling and rolling measure tests against closed-form and brute-force results."""

import math
import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from demandcast.operators import rolling
from demandcast.operators.calendars import DateSpan, build_calendar
from demandcast.operators.daily import DAILY_MEASURES, DAY_SPANS, WEEKDAY_SPANS
from demandcast.operators.rolling import Frame
from demandcast.operators.series import COMPLAINT_KEYS, fill_gaps, sort_series
from demandcast.runtime import create_small_df
from tests.made_up import DAY, to_dataframe

EPOCH = date(1970, 1, 1)
SERIES_SCHEMA = "key string, asof_date date, requests long"


def compute_measures(spark, values, measures):
    """Compute measures for one daily series, starting before 1970 to cover negative day numbers."""
    rows = [("a", EPOCH + DAY * (day - 10), value) for day, value in enumerate(values)]
    series_df = rolling.with_measures(
        create_small_df(spark, rows, SERIES_SCHEMA), ["key"], "asof_date", measures
    )
    return sorted(series_df.collect())


def test_calendar_uses_nearest_holiday_and_prefers_earlier_on_tie(spark):
    rows = [
        ("US", "NewYear", date(2021, 1, 1), 1, 1),
        ("US", "Fair", date(2021, 1, 3), 1, None),
    ]
    start_day = (date(2020, 12, 31) - EPOCH).days
    calendar_df = build_calendar(
        DateSpan(start_day, start_day + 4), to_dataframe(spark, "holiday_events", rows)
    )
    columns = (
        "holiday_name",
        "is_holiday",
        "days_since_holiday",
        "asof_dayofweek",
        "day_number",
    )
    assert calendar_df.orderBy("asof_date").select(*columns).collect() == [
        ("NewYear", False, -1, 5, 727_591),
        ("NewYear", True, 0, 6, 727_591),
        ("NewYear", False, 1, 7, 727_592),
        ("Fair", True, 0, 1, 727_593),
        ("none", False, 0, 2, 727_594),
    ]


def test_fill_gaps_drops_out_of_range_counts_but_keeps_their_series(spark):
    counts = [("inside", EPOCH + DAY * day, day + 10) for day in (-5, -1, 1, 3, 9)]
    counts += [
        ("undated", None, 7),
        ("early", EPOCH - DAY, 7),
        ("late", EPOCH + DAY * 8, 7),
    ]
    filled_df = fill_gaps(
        create_small_df(spark, counts, SERIES_SCHEMA), ["key"], DateSpan(0, 2)
    )
    series = {}
    for key, _, requests in sorted(filled_df.collect()):
        series.setdefault(key, []).append(requests)
    assert series == {
        "inside": [0, 11, 0],
        **dict.fromkeys(("undated", "early", "late"), [0] * 3),
    }


def test_daily_window_frames_match_closed_form_on_linear_series(spark):
    *_, last_row = compute_measures(spark, range(1, 801), DAILY_MEASURES)
    for n in DAY_SPANS:
        assert last_row[f"avg_requests_last_{n}day"] == 800 - (n - 1) / 2
        assert last_row[f"avg_requests_prev_{n}day"] == 800 - 1.5 * n
        assert last_row[f"stddev_requests_last_{n}day"] == pytest.approx(
            math.sqrt(n * (n + 1) / 12)
        )
    for n in WEEKDAY_SPANS:
        assert last_row[f"avg_requests_last_{n}day_dow"] == 800 - 3.5 * (n - 1)
        assert last_row[f"avg_requests_prev_{n}day_dow"] == 800 - 10.5 * n
    assert rolling.get_lookback_and_lookahead(DAILY_MEASURES) == (730, 7)


@pytest.mark.parametrize(
    "frame", [Frame(0, 0), Frame(-4, 0), Frame(-9, -3), Frame(-4, -2, 7)]
)
def test_measures_match_brute_force_after_very_large_counts(spark, frame):
    rng = random.Random(3)
    values = [rng.randrange(10**9, 10**10) for _ in range(60)]
    values += [rng.choice((0, 0, 1, 5)) for _ in range(60)] + [3] * 40
    factories = {
        "total": rolling.total,
        "mean": rolling.mean,
        "deviation": rolling.stddev,
    }
    factories["active"] = rolling.active_periods
    measures = {name: factory(frame) for name, factory in factories.items()}
    for index, row in enumerate(compute_measures(spark, values, measures)):
        frame_values = [
            values[index + offset] for offset in frame.offsets if index + offset >= 0
        ]
        if not frame_values:
            assert (row.total, row.mean, row.deviation, row.active) == (None,) * 4
            continue
        assert (row.total, row.active) == (
            sum(frame_values),
            sum(value > 0 for value in frame_values),
        )
        assert row.mean == pytest.approx(statistics.mean(frame_values), rel=1e-12)
        if len(frame_values) == 1:
            assert row.deviation is None
        else:
            assert row.deviation == pytest.approx(
                statistics.stdev(frame_values), rel=1e-9, abs=0
            )


def test_label_windows_are_truncated_at_end_of_series(spark):
    rows = compute_measures(
        spark, [2, 0, 0, 1, 4], {"label": rolling.total(rolling.ahead(3))}
    )
    assert [row.label for row in rows] == [1, 5, 5, 4, None]


@pytest.mark.parametrize("series_count", [0, 1, 2, 2_000])
def test_sort_series_balances_partitions_despite_skewed_counts(spark, series_count):
    keys_df = spark.range(series_count).selectExpr(
        "string(id DIV 2) AS agency_code",
        "if(id % 2 = 1, NULL, 'é') AS complaint_type_normalized",
    )
    counts_df = keys_df.union(keys_df.limit(1).crossJoin(spark.range(5_000).select()))
    daily_df = keys_df.selectExpr(
        "*", "explode(array(DATE'2021-01-02', DATE'2021-01-01')) AS asof_date"
    )
    sorted_df = sort_series(daily_df, counts_df, COMPLAINT_KEYS, 5)
    rows = sorted_df.select("*", spark_partition_id().alias("task")).collect()
    assert [row[:-1] for row in rows] == daily_df.orderBy(*daily_df.columns).collect()
    partition_sizes = Counter(row.task for row in rows).values()
    assert max(partition_sizes, default=0) <= max(1.5 * len(rows) / 5, 2)
