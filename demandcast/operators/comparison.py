"""Comparison of stored forecasts with actuals.

The comparison is written in SQL so that it can also back a view that Spark re-resolves on every
read. A view created from a DataFrame would keep its original file listing and go stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FORECAST_VIEW = "agency_daily_forecast"
BASELINE = "avg_requests_last_28day_dow"
REQUIRED_MEASURES = ("requests_next_1day", BASELINE)

_LATEST_PREDICTIONS_SQL = """
    SELECT * EXCEPT (age)
    FROM (
        SELECT *, row_number() OVER newest_first AS age
        FROM {predictions}
        WINDOW newest_first AS (
            PARTITION BY agency_code, asof_date
            ORDER BY predicted_at DESC, model_run_id DESC,
                     predicted_requests_next_1day DESC NULLS LAST, model_id DESC
        )
    )
    WHERE age = 1
"""

_ACTUALS_SQL = f"""
    SELECT agency_code, asof_date,
           date_sub(asof_date, dayofweek(asof_date) - 1) AS week_date,
           trunc(asof_date, 'month') AS month_date,
           requests AS requests_today,
           {BASELINE} AS baseline_today,
           lead({BASELINE}) OVER calendar_days AS baseline_tomorrow,
           requests_next_1day AS requests_tomorrow
    FROM {{metrics}}
    WINDOW calendar_days AS (PARTITION BY agency_code ORDER BY asof_date)
"""


def _error_columns_sql(day: str) -> str:
    error = f"predicted_requests_{day} - requests_{day}"
    actual = f"requests_{day}"
    formulas = {
        "error": error,
        "abs_error": f"abs({error})",
        "pct_error": f"try_divide({error}, {actual})",
        "abs_pct_error": f"try_divide(abs({error}), {actual})",
    }
    return ", ".join(
        f"{formula} AS {metric}_{day}" for metric, formula in formulas.items()
    )


_COMPARISON_SQL = f"""
    SELECT *, {_error_columns_sql("today")}, {_error_columns_sql("tomorrow")}
    FROM (
        SELECT * EXCEPT (baseline_tomorrow, requests_tomorrow),
               lag(predicted_requests_next_1day) OVER scored_days AS predicted_requests_today,
               predicted_requests_next_1day AS predicted_requests_tomorrow,
               baseline_tomorrow, requests_tomorrow
        FROM ({_LATEST_PREDICTIONS_SQL}) JOIN ({_ACTUALS_SQL}) USING (agency_code, asof_date)
        WINDOW scored_days AS (PARTITION BY agency_code ORDER BY asof_date)
    )
"""


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per agency and day across all models, even if it is null."""
    return predictions.sparkSession.sql(
        _LATEST_PREDICTIONS_SQL, predictions=predictions
    )


def compare_with_actuals(
    predictions: DataFrame, agency_metrics: DataFrame
) -> DataFrame:
    """Return the latest prediction per known agency and day, with actuals, baselines and errors.

    ``predicted_requests_today`` comes from the agency's previous scored row, even across a gap.
    Errors are predicted minus actual, and the ``pct_`` columns are fractions of the actual.
    """
    spark = predictions.sparkSession
    return spark.sql(_COMPARISON_SQL, predictions=predictions, metrics=agency_metrics)


def comparison_sql(predictions: str, agency_metrics: str) -> str:
    """Build the comparison query over two SQL relations, ordered by agency and date."""
    query = _COMPARISON_SQL.format(predictions=predictions, metrics=agency_metrics)
    return f"{query} ORDER BY agency_code, asof_date"
