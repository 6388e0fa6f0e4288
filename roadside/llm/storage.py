"""Intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadside.session import fresh_path


def stored(rows: DataFrame) -> DataFrame:
    """The rows as written to a new table in the shared folder.

    Later steps read the table instead of computing the rows again, also after
    an executor is lost.
    """
    path = fresh_path(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
