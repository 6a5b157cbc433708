"""Load the warehouse's source feeds from CSV files.

Every feed is read by its header, typed strictly and written under its warehouse
names. Cells that do not fit their type load as null, and are counted while the
table is written, so that a faulty export shows without a second scan. The
tables are published together (see ``urbanpulse.sources.publish``): a load that
breaks off leaves the current ones as they are.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanpulse.schemas import FEED_SCHEMAS, WAREHOUSE_SOURCES
from urbanpulse.sources.feeds import bind, filled, parsed, read_csv
from urbanpulse.sources.publish import exists, publish
from urbanpulse.sources.warehouse import to_warehouse

REPORT = ("feed string, column_name string, loaded_rows bigint, loaded_values bigint, "
          "unparsed_values bigint, total double")


def typed_feed(raw: DataFrame, name: str, counts: Observation,
               renames: dict[str, str] | None = None) -> DataFrame:
    """Feed ``name`` from its text cells. ``counts`` receives, once the result is
    written, the number of rows and for each column its filled cells, its values
    and their total."""
    fields, cells = FEED_SCHEMAS[name].fields, bind(raw, name, renames)
    contents = raw.select(*[filled(cells[f.name], f.dataType).alias(f.name) for f in fields])
    both = contents.select(*[parsed(F.col(f.name), f.dataType).alias(f.name) for f in fields],
                           *[F.col(f.name).isNotNull().alias(f"filled_{f.name}") for f in fields])
    measures = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        value = F.col(f.name)
        size = F.length(value) if isinstance(f.dataType, T.StringType) else value
        dated = isinstance(f.dataType, (T.DateType, T.TimestampNTZType))
        total = F.lit(None) if dated else F.sum(size.cast("double"))
        measures += [F.count_if(f"filled_{f.name}").alias(f"filled_{f.name}"),
                     F.count(value).alias(f"values_{f.name}"), F.max(total).alias(f"total_{f.name}")
                     if dated else total.alias(f"total_{f.name}")]
    return both.observe(counts, *measures).select(*[f.name for f in fields])


def load_csv_warehouse(spark: SparkSession, folder: str, root: str,
                       renames: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Load ``<feed>.csv`` (a file or a folder of files) of every source feed in
    ``folder`` and publish one typed table for each under ``root``.

    ``renames`` maps, for each feed, header names to schema names. A feed without
    a file raises a warning and leaves an empty table; a column missing from a
    header fails the load. Returns one row per feed and column: loaded_rows,
    loaded_values (not null), unparsed_values (filled cells that loaded as null)
    and total (sum of numbers, characters of texts).
    """
    tables, counts = {}, {}
    for table, feed in WAREHOUSE_SOURCES.items():
        if feed is None:
            continue
        path = os.path.join(folder, f"{feed}.csv")
        if exists(spark, path):
            counts[feed] = Observation()
            rows = typed_feed(read_csv(spark, path), feed, counts[feed], (renames or {}).get(feed))
        else:
            warnings.warn(f"no file for feed {feed}; its table {table} is empty", stacklevel=2)
            rows = spark.createDataFrame([], FEED_SCHEMAS[feed])
        tables[table] = to_warehouse(rows, feed)
    publish(spark, root, tables)
    report = []
    for feed in filter(None, WAREHOUSE_SOURCES.values()):
        found = counts[feed].get if feed in counts else {}
        for column in FEED_SCHEMAS[feed].fieldNames():
            cells, values = (found.get(f"{kind}_{column}", 0) for kind in ("filled", "values"))
            report.append((feed, column, found.get("rows", 0), values, cells - values,
                           found.get(f"total_{column}")))
    return spark.createDataFrame(report, REPORT)
