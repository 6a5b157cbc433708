"""Every job that has a DuckDB statement beside its code must return the same
rows as DuckDB, on the regular feeds and on the dirty copy (nulls, repeated
rows, repeated keys, unknown zones). Where the statement sorts its result, the
job's rows must come in that order."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from urbanpulse import jobs

LIBRARY = Path(jobs.__file__).resolve().parent
SQL_FILES = sorted(p for p in LIBRARY.rglob("*.sql") if hasattr(jobs, p.stem))
SORTED = re.compile(r"\border by\b[^()]*$", re.IGNORECASE)

# Rounded columns may differ in their last digit on binary ties.
LAST_DIGIT = {"expected_fuel_liters": 0.01}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_sql(spark, data_root, sql_file, folder):
    source_dir = f"{data_root}/{folder}"
    actual = spark_rows(getattr(jobs, sql_file.stem)(spark, source_dir))
    statement = sql_file.read_text()
    assert_same_rows(actual, duckdb_rows(statement, source_dir), last_digit=LAST_DIGIT,
                     ordered=bool(SORTED.search(statement)))
