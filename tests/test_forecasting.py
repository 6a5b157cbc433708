"""Model checks that SQL cannot state: least squares against numpy, forests
against a held-out baseline, and the shape of the published forecast table."""

from __future__ import annotations

import datetime as dt

import numpy as np

from urbanpulse import jobs


def test_forecast_series_aggregates_per_date_and_scenario(spark, small_dir):
    series = jobs.forecast_series(spark, small_dir, metric="AQI").toPandas()
    assert set(series["scenario"]) == {"Actual", "Forecast (ML)"}
    assert not series.duplicated(["date", "scenario"]).any()
