"""Property checks of the column rules against a plain statement of each
rule, over generated values (including nulls and the band edges)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urbanpulse.functions import rules

EDGES = [15.0, 25.0, 40.0, 50.0, 51.0, 100.0, 200.0, 300.0, 400.0, 401.0, 0.0]
values = st.lists(st.one_of(st.none(), st.sampled_from(EDGES),
                            st.floats(min_value=-10, max_value=600, allow_nan=False)),
                  min_size=1, max_size=200)
labels = st.lists(st.one_of(st.none(), st.sampled_from(
    ["08:00", "8:00", "08:30", "18:00:00", "23:00", "24:00", "00:00", "7", "", " 9:00", "x"])),
    min_size=1, max_size=60)


def congestion(v):
    if v is None:
        return None
    return "Severe" if v < 15 else "High" if v < 25 else "Moderate" if v < 40 else "Low"


def aqi(v):
    if v is None:
        return None
    for bound, label in ((50, "Good"), (100, "Satisfactory"), (200, "Moderate"), (300, "Poor"),
                         (400, "Very Poor")):
        if v <= bound:
            return label
    return "Severe"


def battery(v):
    if v is None:
        return None
    return "Critical" if v < 25 else "Warning" if v < 50 else "Normal"


@settings(max_examples=15, deadline=None)
@given(values)
def test_band_rules(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = df.select(rules.congestion_level(F.col("v")), rules.aqi_category(F.col("v")),
                    rules.battery_status(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(congestion(x), aqi(x), battery(x)) for x in xs]


def clock_label(t):
    return t is not None and len(t) == 5 and t[2:] == ":00" and t[:2].isdigit() \
        and 0 <= int(t[:2]) <= 23


def part_of_day(h):
    if h is None:
        return None
    return "Morning" if 5 <= h <= 11 else "Afternoon" if 12 <= h <= 16 \
        else "Evening" if 17 <= h <= 20 else "Night"


@settings(max_examples=15, deadline=None)
@given(labels)
def test_clock_rules(spark, ts):
    df = spark.createDataFrame([(t,) for t in ts], "t string")
    hour = rules.slot_hour(F.col("t"))
    got = df.select(rules.is_clock_label(F.col("t")), rules.daypart(hour)).collect()
    for t, (is_label, part) in zip(ts, got):
        assert is_label == clock_label(t)
        if is_label:
            assert part == part_of_day(int(t[:2]))
