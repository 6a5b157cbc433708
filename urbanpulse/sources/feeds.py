"""Scan raw feeds with their explicit schemas.

Parquet feeds are bound to the schema by column name, so column order in the
file does not matter and extra columns are never read. CSV feeds are read as
text by header name and then cast, so a malformed value becomes a null that
the constraint checks report, instead of a silently shifted column.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanpulse.schemas import FEED_SCHEMAS


def feed_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` under ``source_dir`` (``<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str,
              columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet feed with its declared schema.

    Passing ``columns`` narrows the read schema itself, so the scan's
    ReadSchema holds only those columns even before Catalyst prunes.
    """
    schema = FEED_SCHEMAS[name]
    if columns is not None:
        wanted = set(columns)
        missing = wanted - set(schema.fieldNames())
        if missing:
            raise KeyError(f"{name} has no columns {sorted(missing)}")
        schema = type(schema)([f for f in schema.fields if f.name in wanted])
    return spark.read.schema(schema).parquet(feed_path(source_dir, name))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a CSV file or folder with a header row, every column as text.

    Quoted values may hold commas, line breaks and doubled quotes; backslashes
    are ordinary characters and spaces stay. All files of a folder must have the
    same header, otherwise the scan fails. One file is one task, because a line
    break does not always end a record.
    """
    return spark.read.options(header=True, inferSchema=False, enforceSchema=False, multiLine=True,
                              quote='"', escape='"', lineSep="\n").csv(path)


# How a value of each type is written in full; what looks otherwise is no value.
# A cast alone would also take "2025-1-5" for a date and "5d" for a number.
_WRITTEN = {
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$",
    T.IntegerType: r"^[+-]?[0-9]+$",
    T.LongType: r"^[+-]?[0-9]+$",
    T.DoubleType: r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$",
}


def filled(cell: Column, kind: T.DataType) -> Column:
    """The content of a text cell, or null when there is none. Text is taken as
    it is; around other values white space does not count."""
    content = cell if isinstance(kind, T.StringType) else F.btrim(cell, F.lit(" \t\r\n\f\v"))
    return F.nullif(content, F.lit(""))


def parsed(content: Column, kind: T.DataType) -> Column:
    """The value of a filled text cell, or null when it does not fit its type."""
    if isinstance(kind, T.StringType):
        return content
    value = F.when(content.rlike(_WRITTEN[type(kind)]), content).try_cast(kind)
    if isinstance(kind, T.DoubleType):
        # nullif works the value out once; a condition on it would match and cast the cell again.
        value = F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))
    return value


def bind(raw: DataFrame, name: str, renames: dict[str, str] | None = None) -> dict[str, Column]:
    """The column of ``raw`` that holds each column of feed ``name``.

    ``renames`` maps header names to schema names (for example
    ``{"Tank_Level_%": "tank_level_pct"}``); headers are otherwise matched
    whatever their case, order and outer spaces. A schema column missing from
    the header raises ``KeyError``.
    """
    renames = renames or {}
    by_name = {renames.get(header, header).strip().lower(): header for header in raw.columns}
    missing = [c for c in FEED_SCHEMAS[name].fieldNames() if c not in by_name]
    if missing:
        raise KeyError(f"{name}: columns {missing} missing from the header")
    return {c: F.col("`{}`".format(by_name[c].replace("`", "``"))) for c in FEED_SCHEMAS[name].fieldNames()}


def conform(raw: DataFrame, name: str, renames: dict[str, str] | None = None) -> DataFrame:
    """A text feed with the columns and types of feed ``name``, bound as in
    :func:`bind`. Columns the schema lacks are dropped. Values that do not parse
    become nulls; ``sources.csv_load`` counts them."""
    cells = bind(raw, name, renames)
    return raw.select(*[parsed(filled(cells[f.name], f.dataType), f.dataType).alias(f.name)
                        for f in FEED_SCHEMAS[name].fields])
