"""Bringing equal rows together in tasks of bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Rows that one task groups. A stop takes about 300 bytes there.
ROWS_PER_TASK = 500_000


def together(rows: DataFrame, columns: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows, with those that agree in `columns` in one partition, to be grouped by them.

    Grouping wide rows that are mostly distinct saves nothing before the shuffle, but
    fills the memory of tasks that read compressed files with millions of rows. So rows
    are shuffled first, into as many tasks as their number asks for. They are counted
    for that, which costs little for stored tables. Copies pass through a task one by
    one and take no memory there.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-rows.count() // rows_per_task)), *columns)


def packed(rows: DataFrame, columns: list[str]) -> Column:
    """The values of some columns as one line of tab-separated text; equal values give equal lines.

    A row of many short values takes much less room so, in a shuffle and in the memory
    of the task that groups it. NULL is written as \\N, and tabs and backslashes inside
    texts are escaped. `unpacked` gives the values back. Columns are texts, dates, times,
    whole numbers and flags.
    """
    def text(name: str) -> Column:
        value = F.col(name)
        if isinstance(rows.schema[name].dataType, StringType):
            value = F.replace(F.replace(value, F.lit("\\"), F.lit("\\b")), F.lit("\t"), F.lit("\\t"))
        return F.coalesce(value.cast("string"), F.lit("\\N"))

    return F.concat_ws("\t", *map(text, columns))


def unpacked(rows: DataFrame, line: str, schema: StructType, columns: list[str]) -> DataFrame:
    """The rows with the columns that were packed in `line`, of their types in `schema`, in its place.

    The values come from an array with one element per line, which keeps later filters
    on them above it. Worked back into the packed line, two such filters took Spark
    gigabytes to plan.
    """
    def value(at: int, name: str) -> Column:
        text = F.col("_values")[at]
        kind = schema[name].dataType
        if isinstance(kind, StringType):
            whole = F.replace(F.replace(text, F.lit("\\t"), F.lit("\t")), F.lit("\\b"), F.lit("\\"))
        else:
            whole = text.cast(kind)
        return F.when(text != "\\N", whole).alias(name)

    others = [c for c in rows.columns if c != line]
    split = rows.select(*others, F.explode(F.array(F.split(line, "\t"))).alias("_values"))
    return split.select(*others, *[value(i, c) for i, c in enumerate(columns)])
