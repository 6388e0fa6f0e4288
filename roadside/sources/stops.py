"""Reading the stop table across its two layouts.

The table was created with 14 columns and later extended by three
(driver_age_raw, driver_race, violation_raw). Rows stored before the change
live in a first-layout table whose date column is spelled Stop_date. Both are
read here as one DataFrame in the current 17-column layout: columns map by
name regardless of letter case, and missing columns read as typed NULLs.
The union is a narrow operation (no shuffle); Catalyst pushes filters and
column pruning through it into both Parquet scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.schema import STOP_COLUMNS

CURRENT_TABLE = "stop_log"
LEGACY_TABLE = "stop_log_v1"
LANDED_TABLE = "stop_csv_drops"
CSV_FILES_TABLE = "stop_csv_files"
REQUESTS_TABLE = "prediction_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as `<name>.parquet` under a folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform_layout(df: DataFrame) -> DataFrame:
    """Map any layout of the stop table onto the current 17 columns.

    Names match regardless of case; absent columns become NULL of the
    declared type; values are cast to the declared type.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, sql_type in STOP_COLUMNS:
        source = by_lower.get(name.lower())
        if source is None:
            cols.append(F.lit(None).cast(sql_type).alias(name))
        else:
            cols.append(F.col(f"`{source}`").cast(sql_type).alias(name))
    return df.select(*cols)


def merge_layouts(*frames: DataFrame) -> DataFrame:
    """Union stop-table frames of any layout into the current layout."""
    conformed = [conform_layout(f) for f in frames]
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f)
    return out


def load_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored stop: current-layout rows plus first-layout rows."""
    return merge_layouts(
        read_table(spark, tables_dir, CURRENT_TABLE),
        read_table(spark, tables_dir, LEGACY_TABLE),
    )


def load_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV rows, every field as text, with their landing keys."""
    return read_table(spark, tables_dir, LANDED_TABLE)


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted prediction forms."""
    return read_table(spark, tables_dir, REQUESTS_TABLE)
