"""Exactly-once micro-batch outputs.

A micro-batch may be executed again after a failure with the same batch id.
Each batch's rows are written to a fresh attempt folder (hidden from readers
by its leading '_') and moved to `batch=<id>` by one rename, the batch's
commit. A replayed batch whose folder is already committed writes nothing,
so a replay never duplicates rows, and nothing written is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadside.sources import files

BATCH_PREFIX = "batch="


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH_PREFIX}{batch_id:012d}"


def write_batch(
    df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None
) -> None:
    """Write one micro-batch's rows once; a committed batch is left as it is."""
    spark = df.sparkSession
    target = batch_folder(base, batch_id)
    if files.exists(spark, target):
        return
    attempt = f"{base}/_attempt-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(attempt)
    files.rename(spark, attempt, target)


def batch_ids(spark: SparkSession, base: str) -> list[int]:
    """Batch ids written under `base`, ascending."""
    return sorted(
        int(f[len(BATCH_PREFIX):]) for f in files.list_folders(spark, base) if f.startswith(BATCH_PREFIX)
    )


def read_batches(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """All written batches (optionally only those before a batch id)."""
    ids = [b for b in batch_ids(spark, base) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(base, b) for b in ids])


def read_latest(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """The most recent batch's snapshot (optionally the latest before a batch id)."""
    ids = [b for b in batch_ids(spark, base) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(base, ids[-1]))
