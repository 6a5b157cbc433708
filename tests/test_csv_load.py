"""CSV feeds: quoting, strict types, missing columns and feeds. All cells are
made up for the tests, deliberately broken ones included."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import types as T

from urbanpulse.schemas import FEED_SCHEMAS
from urbanpulse.sources import csv_load, feeds

TEXTS = ['plain', ' two  spaces ', 'comma, "quoted" word', '"', '""', 'back\\slash', '\\', '\\"', 'line\nbreak',
         'carriage\r\nreturn', 'ends with quote"', 'été 漢字 🙂', "'", '#comment', 'null', 'tab\tinside', '\n']
NUMBERS = {"5": 5.0, "5d": None, "5e": None, "5e2": 500.0, "-1.5": -1.5, "+2": 2.0, "41,5": None, "n/a": None,
           " 7 ": 7.0, "1e999": None, "-1e999": None, "NaN": None, "0x1F": None, "1_0": None, "1.": None, "": None, "  ": None}
DATES = {"2025-01-05": dt.date(2025, 1, 5), "2025-1-5": None, "2025-02-30": None, "31/12/2025": None,
         " 2025-03-01 ": dt.date(2025, 3, 1), "2025": None, "2025-01-05 10:00": None, "": None}
WHOLE = {"3": 3, "3.0": None, "99999999999": None, " -4": -4, "٣": None, "": None}


def write(path, rows, header):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
        out.writerows([header, *rows])


def cells(name: str, n: int, **given) -> list[dict]:
    """Rows of text cells for feed ``name``; columns not given stay blank."""
    return [{c: (given[c][i] if c in given and i < len(given[c]) else "") for c in FEED_SCHEMAS[name].fieldNames()}
            for i in range(n)]


@pytest.fixture()
def loaded(spark, scratch):
    folder = f"{scratch}/csv"
    os.mkdir(folder)
    n = 20
    weather = cells("weather_feed", n, weather=TEXTS, temperature=list(NUMBERS), date=list(DATES),
                    uv_index=list(WHOLE))
    # Header in another order and case, one renamed column, two further ones.
    header = ["Extra", *reversed(FEED_SCHEMAS["weather_feed"].fieldNames()), "remark"]
    write(f"{folder}/weather_feed.csv", [["x", *[r[c] for c in header[1:-1]], "a\nb"] for r in weather],
          ["Rain (mm)" if c == "rainfall_mm" else c.upper() for c in header])
    for name in ("city_master", "water_feed", "sensor_readings"):
        write(f"{folder}/{name}.csv", [], FEED_SCHEMAS[name].fieldNames())
    with pytest.warns(UserWarning, match="no file for feed traffic_feed"):
        report = csv_load.load_csv_warehouse(spark, folder, f"{scratch}/warehouse",
                                             {"weather_feed": {"Rain (mm)": "rainfall_mm"}})
    return {(r.feed, r.column_name): r[2:] for r in report.collect()}, f"{scratch}/warehouse", n


def test_each_cell_is_trimmed_and_matched_once(spark, scratch):
    fields = FEED_SCHEMAS["water_feed"].fields
    write(f"{scratch}/water_feed.csv", [], [f.name for f in fields])
    typed = csv_load.typed_feed(feeds.read_csv(spark, f"{scratch}/water_feed.csv"), "water_feed", Observation())
    plan = typed._jdf.queryExecution().executedPlan().toString()
    not_text = sum(not isinstance(f.dataType, T.StringType) for f in fields)
    assert plan.count("trim(") == plan.count("RLIKE(") == not_text > 0
