"""Loading landed CSV rows into the stop table.

Landed rows are parsed by the field rules; rejected rows go to a quarantine
folder unchanged; accepted rows get consecutive ids after the largest stored
id, in (received_at, file_name, line_number) order, and are appended.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.operators import landing as L
from roadside.operators.ids import assign_ids
from roadside.schema import (
    ADDED_COLUMNS,
    CSV_FIELDS,
    LANDING_KEYS,
    LOADED_COLUMNS,
    STOP_COLUMN_NAMES,
    STOP_COLUMNS,
    STOP_TYPES,
    stop_schema,
)
from roadside.session import fresh_path, run_id
from roadside.sources import files
from roadside.sources.csv import read_csv_text, split_csv_texts
from roadside.sources.stops import (
    CSV_FILES_TABLE,
    CURRENT_TABLE,
    LEGACY_TABLE,
    conform_layout,
    load_landed,
    load_stops,
    read_table,
)
from roadside.sources.tables import add_columns, append_once, append_rows, create_table, max_id, write_partitioned

LOAD_ORDER = ["received_at", "file_name", "line_number"]

# Commits of one run of the resumable load, each of many deliveries if there are more.
LOAD_COMMITS = 256


def numbered_accepted_rows(accepted: DataFrame, after_id: int) -> DataFrame:
    """Accepted rows with consecutive ids after `after_id` in load order."""
    return assign_ids(accepted, LOAD_ORDER, after_id + 1)


def load_landed_rows(
    spark: SparkSession,
    landed: DataFrame,
    stored: DataFrame,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Append landed rows to a catalog table of stops; return this run's new rows.

    The table is created over `table_dir` if absent; without a name it gets
    one that belongs to the folder. Ids start after the largest id of `stored`
    and of the table, so repeated loads never reuse an id. Rejected rows go to
    the quarantine folder with their text unchanged and the names of their
    broken fields.
    """
    table_dir = table_dir or fresh_path(spark, "stop_table")
    quarantine_dir = quarantine_dir or fresh_path(spark, "quarantine")
    table = table or f"stops_{hashlib.sha256(table_dir.encode()).hexdigest()[:16]}"
    create_table(spark, table, table_dir)
    spark.catalog.refreshTable(table)  # another session may have appended
    last = max(max_id(stored), max_id(spark.table(table)))
    # Parsed once and kept (spilling to disk) for the quarantine write and
    # the passes of id numbering; a lost block is recomputed from lineage.
    parsed = L.parse_landed(landed, keep_text=True)
    record = ["malformed_record"] if "malformed_record" in landed.columns else []
    if record:
        parsed = L.reject_malformed(parsed)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.rejected_rows(parsed).select(
            *LANDING_KEYS, *[F.col(f"raw_{c}").alias(c) for c in CSV_FIELDS], *record, "rejected_fields"
        ).write.mode("append").parquet(quarantine_dir)
        accepted = L.accepted_rows(parsed.drop(*record, *[f"raw_{c}" for c in CSV_FIELDS]))
        append_rows(numbered_accepted_rows(accepted, last), table)
    finally:
        parsed.unpersist()
    return spark.table(table).select(*LOADED_COLUMNS).filter(F.col("id") > last)


def load_stop_csv(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load the landed rows table into a stop table (see load_landed_rows)."""
    landed, stored = load_landed(spark, tables_dir), load_stops(spark, tables_dir)
    return load_landed_rows(spark, landed, stored, table_dir, quarantine_dir, table)


def load_csv_files(
    spark: SparkSession,
    csv_path: str,
    tables_dir: str,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load CSV files (header plus 16 text fields) into a stop table.

    Records with too few or too many fields go to the quarantine with their text.
    """
    landed, stored = read_csv_text(spark, csv_path), load_stops(spark, tables_dir)
    return load_landed_rows(spark, landed, stored, table_dir, quarantine_dir, table)


def _split_csv_files(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Split the delivered files once into `folder`: records in broken=false, others in broken=true."""
    records = split_csv_texts(read_table(spark, tables_dir, CSV_FILES_TABLE))
    records = records.withColumn("broken", F.col("malformed_record").isNotNull())
    records.write.partitionBy("broken").parquet(folder)
    return spark.read.schema(records.schema).parquet(folder)


def read_raw_csv_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The records of all delivered CSV files as text, with the line where each starts.

    Every run splits the files into a new folder. Broken records, with more fields than
    the header names or a quote that is never closed, stay in its quarantine
    (broken=true) with their text unchanged.
    """
    folder = f"{output_dir or fresh_path(spark, 'csv_records')}/run={run_id()}"
    records = _split_csv_files(spark, tables_dir, folder)
    return records.filter("not broken").drop("broken", "malformed_record")


def load_file_records(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """The accepted records of the delivered CSV files, typed and filled.

    Broken and rejected records go to a new run folder in the quarantine with their
    text unchanged. The accepted ones are kept as parsed in the work folder, since
    later steps read them several times.
    """
    run_dir, parsed_dir = f"{quarantine_dir}/run={run_id()}", fresh_path(spark, "accepted_records")
    records = _split_csv_files(spark, tables_dir, f"{run_dir}/records")
    parsed = L.parse_landed(records.filter("not broken").drop("broken", "malformed_record"), keep_text=True)
    L.rejected_rows(parsed).select(
        "file_id", *LANDING_KEYS, *[F.col(f"raw_{c}").alias(c) for c in CSV_FIELDS], "rejected_fields"
    ).write.parquet(f"{run_dir}/rejected")
    accepted = L.accepted_rows(parsed.drop(*[f"raw_{c}" for c in CSV_FIELDS]))
    accepted.write.parquet(parsed_dir)
    return spark.read.schema(accepted.schema).parquet(parsed_dir)


def build_stop_table(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None,
    quarantine_dir: str | None = None, table: str | None = None,
) -> DataFrame:
    """Build the stop table from all sources; return it, read by its name.

    The table is created in its first layout and then given the three later columns.
    Stops stored before and after that change are appended with all their values, then
    the accepted records of the delivered CSV files, with ids after the largest stored
    one in order of arrival, file and line. Broken and rejected records go to the
    quarantine with their text unchanged.

    Every source is appended as a whole and once: a run that finds it in the table
    skips it, so that the job can be repeated, also after it was stopped anywhere.
    """
    table_dir = table_dir or fresh_path(spark, "stop_table")
    quarantine_dir = quarantine_dir or fresh_path(spark, "quarantine")
    table = table or f"stops_{hashlib.sha256(table_dir.encode()).hexdigest()[:16]}"
    create_table(spark, table, table_dir, [c for c in STOP_COLUMNS if c[0] not in ADDED_COLUMNS], nested=True)
    add_columns(spark, table, [(name, STOP_TYPES[name]) for name in ADDED_COLUMNS])
    append_once(conform_layout(read_table(spark, tables_dir, LEGACY_TABLE)), table, "first_layout")
    append_once(conform_layout(read_table(spark, tables_dir, CURRENT_TABLE)), table, "current_layout")
    if not files.exists(spark, f"{table_dir}/csv_files"):
        accepted = load_file_records(spark, tables_dir, quarantine_dir)
        last = max_id(load_stops(spark, tables_dir))
        numbered = assign_ids(accepted, ["received_at", "file_id", "line_number"], last + 1)
        append_once(numbered, table, "csv_files")
    return spark.table(table).select(*STOP_COLUMN_NAMES)


def redelivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.redelivery_corrections(load_landed(spark, tables_dir))


def quarantine_invalid_stop_rows(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Fields that break their rule; the rejected lines go to a quarantine folder.

    Each run writes a new folder holding the rejected lines, unchanged, and
    the list of broken fields, which is read back as the result.
    """
    run_dir = f"{quarantine_dir or fresh_path(spark, 'quarantine')}/run={run_id()}"
    landed = load_landed(spark, tables_dir)
    parsed = L.parse_landed(landed, keep_text=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.rejected_rows(parsed).select(
            *LANDING_KEYS, *[F.col(f"raw_{c}").alias(c) for c in CSV_FIELDS]
        ).write.parquet(f"{run_dir}/lines")
        L.invalid_fields(landed, parsed).write.parquet(f"{run_dir}/fields")
    finally:
        parsed.unpersist()
    return spark.read.schema(
        "file_name string, line_number long, received_at timestamp_ntz, column_name string, "
        "raw_value string"
    ).parquet(f"{run_dir}/fields")


def profile_stop_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.profile_landed(load_landed(spark, tables_dir))


def csv_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.delivery_audit(load_landed(spark, tables_dir))


def late_csv_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_rows_by_delivery(load_landed(spark, tables_dir))


def upsert_redelivered_stops(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Merge landed lines into a table keyed by (file_name, line_number).

    The newest delivery of a line wins, also against versions merged earlier.
    A rejected winner removes the key and goes to the quarantine; it stays on
    record beside the table, so an older version that lands later cannot
    bring the key back. Each run writes a new version of the table into an
    attempt folder and commits it by one rename, so a run that was killed
    leaves nothing that a later run would read. (Its quarantined lines may
    then be listed twice.)
    """
    base = table_dir or fresh_path(spark, "current_lines")
    quarantine_dir = quarantine_dir or fresh_path(spark, "quarantine")
    versions = [int(v[8:]) for v in files.list_folders(spark, base) if v.startswith("version=")]
    landed = load_landed(spark, tables_dir).select(*LANDING_KEYS, *CSV_FIELDS)
    candidates = L.parse_landed(landed).withColumn("_merged", F.lit(False))
    schema = candidates.drop("_merged").schema
    if versions:
        merged = f"{base}/version={max(versions):06d}"
        earlier = spark.read.schema(schema).parquet(f"{merged}/lines", f"{merged}/rejected")
        candidates = candidates.unionByName(earlier.withColumn("_merged", F.lit(True)))
    latest = L.latest_versions(candidates, ("received_at", "_merged")).persist(StorageLevel.MEMORY_AND_DISK)
    attempt = f"{base}/_attempts/{uuid.uuid4().hex}"
    version = f"{base}/version={max(versions, default=0) + 1:06d}"
    try:
        rejected = L.rejected_rows(latest)
        rejected.filter(~F.col("_merged")).drop("_merged").write.mode("append").parquet(quarantine_dir)
        rejected.drop("_merged").write.parquet(f"{attempt}/rejected")
        latest.filter(F.size("rejected_fields") == 0).drop("_merged").write.parquet(f"{attempt}/lines")
    finally:
        latest.unpersist()
    if not files.rename(spark, attempt, version):
        raise RuntimeError(f"another run has committed {version}; run again to merge with it")
    lines = spark.read.schema(schema).parquet(f"{version}/lines")
    return L.accepted_rows(lines).select("file_name", "line_number", "received_at", *CSV_FIELDS)


class LoadInterrupted(RuntimeError):
    """Raised when a resumable load is told to stop part-way (for drills)."""


def _recorded_first_id(spark: SparkSession, tables_dir: str, table_dir: str) -> int:
    """The load's first id: fixed by its first run, whatever is stored since."""
    recorded = f"{table_dir}/_state/first_id"
    if not files.exists(spark, recorded):
        attempt = f"{table_dir}/_attempts/{uuid.uuid4().hex}"
        first_id = max_id(load_stops(spark, tables_dir)) + 1
        spark.createDataFrame([(first_id,)], "first_id long").coalesce(1).write.parquet(attempt)
        files.rename(spark, attempt, recorded)
    return spark.read.schema("first_id long").parquet(recorded).first()["first_id"]


def resume_stop_load(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Resumable load: each delivery is appended exactly once across restarts.

    Ids are computed for all accepted rows the same way as a one-shot load,
    from a first id that the first run records, so they depend neither on
    where an earlier run stopped nor on stops stored since. Pending
    deliveries are written in one job into a fresh attempt folder (ignored
    by readers, since its name starts with '_'), dealt over at most
    LOAD_COMMITS folders. Each folder is renamed into `deliveries/`; the
    rename is the atomic commit of all deliveries in it, and the name of its
    delivery in every row is the record that it was committed. A run stopped
    before a rename leaves those deliveries uncommitted, and the next run
    writes them again from scratch. `stop_after` stops a run after that many
    commits, to rehearse interruptions.
    """
    table_dir = table_dir or fresh_path(spark, "resumable_stop_table")
    committed_dir = f"{table_dir}/deliveries"
    landed = load_landed(spark, tables_dir)
    # Kept before rejected rows are left out: Spark would parse once to filter and once more for the values.
    parsed = L.parse_landed(landed).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = L.accepted_rows(parsed)
    try:
        rows = numbered_accepted_rows(accepted, _recorded_first_id(spark, tables_dir, table_dir) - 1)
        key = F.substring(
            F.sha2(F.concat_ws("|", "file_name", F.col("received_at").cast("string")), 256), 1, 32
        )
        # A delivery always has the same part of the load, and a part's folders are numbered. So of
        # two runs at the same time only one can commit it.
        earlier = files.list_folders(spark, committed_dir)
        numbers = Counter(name.removeprefix("delivery=").split("-")[0] for name in earlier)
        part = F.pmod(F.xxhash64("loaded"), F.lit(LOAD_COMMITS)).cast("int")
        number = F.array(*[F.lit(numbers[f"{i:03d}"]) for i in range(LOAD_COMMITS)])[part]
        folder = F.format_string("%03d-%06d", part, number)
        rows = rows.withColumn("loaded", key)
        counted = accepted.select(key.alias("loaded")).select(folder.alias("delivery"))
        if earlier:
            rows = rows.join(_committed(spark, committed_dir).select("loaded").distinct(), "loaded", "left_anti")
        attempt = f"{table_dir}/_attempts/{uuid.uuid4().hex}"
        rows = rows.select(*LOADED_COLUMNS, "loaded", folder.alias("delivery"))
        write_partitioned(rows, attempt, ["delivery"], counted=counted)
    finally:
        parsed.unpersist()
    commits = 0
    for name in sorted(files.list_folders(spark, attempt)):
        if not name.startswith("delivery="):
            continue
        if stop_after is not None and commits >= stop_after:
            raise LoadInterrupted(f"stopped after {commits} commits")
        if not files.rename(spark, f"{attempt}/{name}", f"{committed_dir}/{name}"):
            raise RuntimeError(f"another run has committed {name}; run again to load what it left")
        commits += 1
    if not files.exists(spark, committed_dir):
        return spark.createDataFrame([], stop_schema())
    return _committed(spark, committed_dir).select(*LOADED_COLUMNS)


def _committed(spark: SparkSession, committed_dir: str) -> DataFrame:
    """The committed rows, with the delivery that each was `loaded` from.

    Folders of tables begun when each delivery had its own are named by it.
    """
    schema = stop_schema().add("loaded", "string").add("delivery", "string")
    rows = spark.read.schema(schema).parquet(committed_dir)
    return rows.withColumn("loaded", F.coalesce("loaded", "delivery"))
