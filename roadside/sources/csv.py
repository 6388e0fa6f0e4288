"""Landed CSV files read as text.

Every field is read as text with the declared 16-column schema, so nothing
is guessed: flags such as 1/0 and dates in two formats survive until the
parsing rules (roadside.functions.parsing) decide. Each row carries the file
it came from, that file's modification time as its delivery time, and its
position in the file (the header is line 1).
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadside.schema import CSV_FIELDS, csv_text_schema

MALFORMED = "malformed_record"
BYTE_ORDER_MARK = "\ufeff"
BLANKS = " \t\r\n"
LONGEST_FIELD = 2**31 - 1
RECORDS_PER_BATCH = 5_000


def read_csv_text(spark: SparkSession, path: str, quoted_line_breaks: bool = True) -> DataFrame:
    """CSV files with a header: landing keys plus all 16 fields as text.

    A quoted field may hold line breaks, so each file is read by one task.
    Very large files known to have none can be read in several splits by
    passing quoted_line_breaks=False. `malformed_record` holds the text of a
    record with too few or too many fields and is NULL for all others.

    A record's line number is its position in the file, the header being 1
    (blank lines do not count). Rows are numbered by their position inside
    their split plus the rows of the file's earlier splits, taken from a table
    with one row per split.
    """
    raw = (
        spark.read.schema(csv_text_schema().add(MALFORMED, "string"))
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("multiLine", quoted_line_breaks)
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_modification_time").alias("_modified"),
            F.monotonically_increasing_id().alias("_pos"),
            *CSV_FIELDS,
            MALFORMED,
        )
    )
    splits = raw.groupBy("file_name", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split")
    splits = splits.withColumn("_before", F.sum("_rows").over(earlier) - F.col("_rows"))
    numbered = raw.join(splits, ["file_name", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_before") + (F.col("_pos") - F.col("_first")) + 2).alias("line_number"),
        F.to_timestamp_ntz(F.date_format("_modified", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(
            "received_at"
        ),
        *CSV_FIELDS,
        MALFORMED,
    )


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write the 16 CSV fields as text files with a header, text unchanged.

    Spark's CSV writer trims surrounding spaces unless told not to.
    """
    (
        df.select(*[F.col(c).cast("string") for c in CSV_FIELDS])
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def split_records(content: str) -> Iterator[tuple[int, list[str], str, bool]]:
    """Each record of a CSV text: its first line, its fields, its own text, and whether it is complete.

    A field that starts with a quote lasts up to the next undoubled one, line breaks
    included; any other quote is text. Lines end in LF, CR or CRLF. Lines between
    records that are empty or blank are skipped. A record is incomplete if the text
    ends inside quotes.
    """
    csv.field_size_limit(LONGEST_FIELD)
    at_end, taken = False, []

    def lines() -> Iterator[str]:
        nonlocal at_end
        for line in io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline=""):
            taken.append(line)
            yield line
        at_end = True  # asked for more after the last line

    first = 1
    for fields in csv.reader(lines()):
        text = "".join(taken)
        if text.strip(BLANKS):
            yield first, fields, text, not at_end
        first += len(taken)
        taken.clear()


def split_csv_texts(texts: DataFrame) -> DataFrame:
    """The records of CSV files that are held as one text value each (`content`).

    Returns `file_id`, `file_name`, `received_at`, `line_number` (where the record
    starts, counted from 1), the 16 fields and `malformed_record`. The first record of a
    file is its header and gives no row. Empty and missing fields are NULL. A record with
    too many fields or an open quote has only NULL fields and its text in
    `malformed_record`. Files are split side by side; one file is one task's work.
    """
    schema = texts.select("file_id", "file_name", "received_at").schema.add("line_number", "long")
    for name in [*CSV_FIELDS, MALFORMED]:
        schema = schema.add(name, "string")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                records = split_records(batch["content"][at].as_py() or "")
                next(records, None)
                while rows := [
                    (line, *(fields + [""] * (len(CSV_FIELDS) - len(fields))), None)
                    if complete and len(fields) <= len(CSV_FIELDS) else (line, *[""] * len(CSV_FIELDS), text)
                    for line, fields, text, complete in islice(records, RECORDS_PER_BATCH)
                ]:
                    lines, *columns = zip(*rows)
                    of_file = [pa.repeat(batch[name][at], len(rows)) for name in ("file_id", "file_name", "received_at")]
                    texts = [pa.array([value or None for value in column], pa.string()) for column in columns]
                    yield pa.RecordBatch.from_arrays([*of_file, pa.array(lines, pa.int64()), *texts], names=schema.names)

    return texts.select("file_id", "file_name", "received_at", "content").mapInArrow(split, schema)
