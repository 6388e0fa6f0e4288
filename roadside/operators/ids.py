"""Consecutive ids in a given row order, without a single-partition window.

A global row_number() moves every row into one task. Instead:

1. rows are cut into chunks (the leading order columns plus ranges of the
   last, numeric, order column); chunk totals get running offsets in two
   levels: chunks within a span of the first order column (a day, if it is a
   time), then the spans, so that one task sees one row per span only;
2. inside a chunk, each row's id is the chunk offset plus the rows before it.

Only copies can make a chunk large. If they do, two more steps keep it in bounds:

* before the numbering, identical rows collapse into one row with its number of
  copies (partial aggregation first, so a group of copies never meets in one
  task as rows);
* after it, copies are expanded back in blocks, which are spread over tasks
  first, so a large group of copies is written by many tasks.

Rows equal in every column are interchangeable, so which copy receives which
id does not matter; rows with equal order keys but different content are
ordered by a hash of their other columns, which keeps the ids repeatable.
The two steps for copies cost two more shuffles of all distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values of the last order column that share one numbering chunk.
CHUNK_SPAN = 100_000
# Chunks whose offsets are summed together where only a number orders the rows.
SPAN_CHUNKS = 1_000
# Copies of one row expanded by one task.
COPY_BLOCK = 1_000_000


def _orderable(field: T.StructField) -> bool:
    return not isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))


def _span(df: DataFrame, lead: list[str]) -> Column:
    """A coarser key in the same order as the chunks."""
    if not lead:
        return F.floor(F.col("_chunk") / SPAN_CHUNKS)
    is_time = isinstance(df.schema[lead[0]].dataType, (T.TimestampType, T.TimestampNTZType))
    return F.to_date(lead[0]) if is_time else F.col(lead[0])


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    start: int,
    id_col: str = "id",
    chunk_span: int = CHUNK_SPAN,
    copy_block: int = COPY_BLOCK,
) -> DataFrame:
    """Add `id_col` = start, start + 1, ... in the order of `order_by`.

    The last order column must be integral. Rows are counted right away, so rows that
    are costly to compute should be persisted or stored.
    """
    *lead, last = order_by
    others = [f.name for f in df.schema.fields if f.name not in order_by and _orderable(f)]
    chunk_cols = [*lead, "_chunk"]
    chunk = F.floor(F.col(last) / chunk_span).alias("_chunk")
    totals = df.groupBy(*lead, chunk).agg(F.count(F.lit(1)).alias("_chunk_rows"))
    # Without copies, a chunk has about one row for each value of the last order column at most.
    crowded = (totals.agg(F.max("_chunk_rows")).first()[0] or 0) > 2 * chunk_span
    if crowded:
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).select("*", chunk)
    else:
        distinct = df.select("*", F.lit(1).cast("bigint").alias("_copies"), chunk)
    totals = totals.withColumn("_span", _span(df, lead))
    earlier_chunks = Window.partitionBy("_span").orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier_spans = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = totals.groupBy("_span").agg(F.sum("_chunk_rows").alias("_span_rows")).select(
        "_span", F.coalesce(F.sum("_span_rows").over(earlier_spans), F.lit(0)).alias("_span_offset")
    )
    within = F.coalesce(F.sum("_chunk_rows").over(earlier_chunks), F.lit(0))
    offsets = totals.withColumn("_within", within).join(spans, "_span").select(
        *chunk_cols, (F.col("_span_offset") + F.col("_within")).alias("_offset")
    )
    # Distinct rows sharing an order key are ordered by a hash of their other
    # columns: cheaper to sort than the columns themselves, and repeatable.
    tie = F.xxhash64(*others) if others else F.lit(0)
    before = Window.partitionBy(*chunk_cols).orderBy(last, tie).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Numbered before the join, which then finds the rows sorted.
    numbered = distinct.withColumn("_before", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    firsts = numbered.join(offsets, chunk_cols).withColumn("_first", F.lit(start) + F.col("_offset") + F.col("_before"))
    firsts = firsts.drop("_chunk", "_offset", "_before")
    if not crowded:
        return firsts.withColumn(id_col, F.col("_first").cast("bigint")).drop("_copies", "_first")
    # Copies are cut into blocks that spread over tasks before they are expanded.
    block = F.lit(copy_block).cast("long")
    blocks = firsts.withColumn(
        "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / block)))
    ).repartition("_first", "_b")
    last_in_block = F.least((F.col("_b") + 1) * block, F.col("_copies")) - 1
    return (
        blocks.withColumn("_k", F.explode(F.sequence(F.col("_b") * block, last_in_block)))
        .withColumn(id_col, (F.col("_first") + F.col("_k")).cast("bigint"))
        .drop("_copies", "_first", "_b", "_k")
    )
