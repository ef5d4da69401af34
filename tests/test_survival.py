"""Tests for time-to-close survival curves against hand-computed values."""

import pytest

from demandcast.operators.service import compute_closing_curves
from tests.made_up import to_dataframe, at, make_request


def test_closing_curve_handles_open_requests_and_future_or_invalid_close_dates(spark):
    log = [
        make_request(1, "2021-01-01T12:00", closed_date=at("2021-01-02T12:00")),
        make_request(2, "2021-01-01T00:05", closed_date=at("2021-01-02T23:55")),
        make_request(3, "2021-01-01", closed_date=at("1900-01-01")),
        make_request(4, "2021-01-01", closed_date=at("2099-01-01")),
        make_request(5, "2021-01-19T18:00"),
        make_request(6, "2021-01-20T23:00"),
    ]
    (curve,) = compute_closing_curves(
        to_dataframe(spark, "service_requests", log), horizons=(1, 7)
    ).collect()
    assert (curve.requests, curve.invalid_closings, curve.still_open) == (6, 1, 3)
    # Request 6 is censored after 1 hour, so four are at risk when request 1 closes at 24 hours.
    assert curve.closed_within_1day == pytest.approx(1 / 4)
    # Request 5 is censored after 30 hours, so two are at risk when request 2 closes in hour 48.
    assert curve.closed_within_7day == pytest.approx(1 - 3 / 4 * 1 / 2)
    assert curve.median_hours == 48
