"""Catalog tables and Parquet folders holding the stop table.

The table is a Parquet data-source table: created if absent, extended with
columns if absent, appended to by column name. Appends never deduplicate.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.schema import STOP_COLUMNS
from roadside.sources import files


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t.upper()}" for n, t in columns)


def create_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: list[tuple[str, str]] = STOP_COLUMNS,
    partitioned_by: list[str] | None = None,
    nested: bool = False,
) -> None:
    """Create a Parquet table at `location` unless the name is already taken.

    A nested table also holds the files in folders inside its own, for append_once.
    """
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    options = " OPTIONS (recursiveFileLookup 'true')" if nested else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(columns)}) USING parquet{options}{parts} "
        f"LOCATION '{location}'"
    )


def add_columns(spark: SparkSession, name: str, columns: list[tuple[str, str]]) -> list[str]:
    """Add the columns the table lacks; existing ones are left alone.

    Returns the names that were added, so a repeated call adds nothing.
    """
    present = {c.lower() for c in spark.table(name).columns}
    missing = [(n, t) for n, t in columns if n.lower() not in present]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(missing)})")
    return [n for n, _ in missing]


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    columns = df.sparkSession.table(name).columns
    df.select(*columns).write.mode("append").insertInto(name)


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest id in a frame, 0 when empty (one scalar to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def by_partition(
    df: DataFrame, partition_cols: list[str], records_per_file: int, counted: DataFrame | None = None
) -> DataFrame:
    """Bring the rows of each partition value together, so that it gets few files.

    A value with more than `records_per_file` rows is split over as many tasks as
    it needs. Rows are counted in `counted`, if given: the same rows, or at least
    their partition columns, where they cost less to compute. There are several tasks
    for each file that fills up, so that few of them meet in one task.
    """
    counts = (counted or df).groupBy(*partition_cols).agg(F.ceil(F.count(F.lit(1)) / records_per_file).alias("_files"))
    counts = counts.select("_files", *[F.col(c).alias(f"_of_{c}") for c in partition_cols])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_cols]
    # One row for each folder to write, which stay few however many rows there are.
    files = df.join(F.broadcast(counts), reduce(and_, same), "left")
    part = F.pmod(F.xxhash64(*df.columns), F.col("_files")).alias("_file")
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, 4 * (counted or df).count() // records_per_file)
    return files.select(*df.columns, part).repartition(tasks, *partition_cols, "_file").drop("_file")


def write_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], records_per_file: int = 1_000_000,
    counted: DataFrame | None = None,
) -> None:
    """Write a new folder partitioned by `partition_cols`, with files sized by row count.

    The rows of a file are sorted in one task, so they should fit into its memory.
    """
    (
        by_partition(df, partition_cols, records_per_file, counted)
        .sortWithinPartitions(*partition_cols)
        .write.partitionBy(*partition_cols)
        .parquet(path)
    )


def location(spark: SparkSession, name: str) -> str:
    """The folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'")
    return rows.first()["data_type"]


def append_once(df: DataFrame, name: str, batch: str) -> bool:
    """Append rows to a table under the name of their batch, unless that batch is in it already.

    The table must have been created with nested=True. Its rows are written beside it
    and moved into its folder by one rename, so the folder of a batch holds all of its
    rows and is the record that they were appended. A run that was stopped before
    leaves nothing that readers see.
    """
    spark = df.sparkSession
    folder = location(spark, name)
    if files.exists(spark, f"{folder}/{batch}"):
        return False
    attempt = f"{folder}/_attempts/{uuid.uuid4().hex}"
    df.select(*spark.table(name).columns).write.parquet(attempt)
    appended = files.rename(spark, attempt, f"{folder}/{batch}")
    spark.catalog.refreshTable(name)
    return appended
