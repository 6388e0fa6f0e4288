"""Streaming jobs: load, figures, counts, sessions, de-duplication, alerts."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadside.functions import canonical_plate, count_true
from roadside.functions.bands import epoch_micros, event_time
from roadside.operators import condensed as C
from roadside.operators import landing as L
from roadside.operators import predict as P
from roadside.operators import reports as R
from roadside.operators.ids import assign_ids
from roadside.operators.oracle_sql import STOPS_CTE, plate_sql
from roadside.schema import CSV_FIELDS, LANDING_KEYS, MATCH_KEYS, STOP_TYPES, csv_text_schema, stop_schema
from roadside.session import fresh_path
from roadside.sources import files
from roadside.sources.stops import LANDED_TABLE, REQUESTS_TABLE, load_stops
from roadside.sources.tables import max_id
from roadside.streaming import sinks

# A new session starts at a gap of two hours or more. Spark merges events
# whose gap is at most the session gap, so the gap is one microsecond less.
SESSION_GAP = "7199999999 microseconds"
MERGE_SESSIONS_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
# Rows up to this far behind the latest event time are always counted.
ALLOWED_LATENESS = "30 days 1 hour"
ALERT_WINDOW_MICROS = 24 * 3600 * 1_000_000
ALERT_MIN_STOPS = 3
# Buckets of file names in the output of stream_dedupe_csv_rows.
FILE_BUCKETS = 32
# Buckets of plates in the stops that stream_predict_outcomes knows.
PLATE_BUCKETS = 32


def landing_path(tables_dir: str) -> str:
    """Glob of the landed-rows files inside a folder of tables."""
    return os.path.join(tables_dir, f"{LANDED_TABLE}*.parquet")


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed rows as a stream of files in arrival order.

    `files_per_batch` caps the files taken into one micro-batch (all that
    have landed by default).
    """
    reader = spark.readStream.schema(csv_text_schema(with_landing=True))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _accepted(stream: DataFrame) -> DataFrame:
    return L.accepted_rows(L.parse_landed(stream))


def _parsed(stream: DataFrame) -> DataFrame:
    """Parsed streamed rows, each marked as accepted or not."""
    return L.parse_landed(stream).withColumn("_accepted", F.size("rejected_fields") == 0)


def _with_event_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_time", event_time("stop_date", "stop_time")).filter(
        F.col("event_time").isNotNull()
    )


def _timed_rows(stream: DataFrame) -> DataFrame:
    """Accepted streamed rows with an event time."""
    return _with_event_time(_parsed(stream).filter("_accepted"))


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _dirs(spark: SparkSession, name: str, output_dir: str | None) -> tuple[str, str]:
    base = output_dir or fresh_path(spark, name)
    return f"{base}/result", f"{base}/_checkpoint"


# --------------------------------------------------------- complete results


def _snapshot_job(spark, frame: DataFrame, result: str, checkpoint: str, available_now: bool,
                  small: bool = True):
    def write(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df.coalesce(1) if small else df, result, batch_id)

    return _run(frame.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def stream_headline_metrics(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running total stops, warnings and arrests; a snapshot after every batch."""
    result, checkpoint = _dirs(spark, "stream_headline_metrics", output_dir)
    parsed = _parsed(landing_stream(spark, source or landing_path(tables_dir), files_per_batch))
    ok = F.col("_accepted")
    figures = parsed.agg(
        count_true(ok).alias("total_stops"),
        count_true(ok & F.lower("stop_outcome").contains("warning")).alias("total_warnings"),
        count_true(ok & F.col("is_arrested")).alias("total_arrests"),
    )
    _snapshot_job(spark, figures, result, checkpoint, True)
    return sinks.read_latest(spark, result, "total_stops long, total_warnings long, total_arrests long")


def stream_country_violation_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running stops and arrests per (country, violation)."""
    result, checkpoint = _dirs(spark, "stream_country_violation_counts", output_dir)
    parsed = _parsed(landing_stream(spark, source or landing_path(tables_dir), files_per_batch))
    ok = F.col("_accepted")
    counts = (
        parsed.groupBy("country_name", "violation")
        .agg(count_true(ok).alias("stops"), count_true(ok & F.col("is_arrested")).alias("arrests"))
        .filter(F.col("stops") > 0)
    )
    _snapshot_job(spark, counts, result, checkpoint, True)
    return sinks.read_latest(
        spark, result, "country_name string, violation string, stops long, arrests long"
    )


def stream_vehicle_stop_sessions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per plate, sessions of stops separated by two hours or more.

    A session window aggregation in complete mode keeps every session in the
    state store, so a late stop still extends or joins sessions correctly.
    Each task merges its own rows into sessions before the shuffle, so a plate
    with many stops sends sessions, not stops.
    """
    result, checkpoint = _dirs(spark, "stream_vehicle_stop_sessions", output_dir)
    rows = _timed_rows(landing_stream(spark, source or landing_path(tables_dir), files_per_batch))
    sessions = (
        rows.withColumn("vehicle", canonical_plate("vehicle_number"))
        .filter(F.col("vehicle").isNotNull())
        .groupBy("vehicle", F.session_window("event_time", SESSION_GAP).alias("s"))
        .agg(F.count(F.lit(1)).alias("stops"))
        .select(
            "vehicle",
            F.col("s.start").cast("timestamp_ntz").alias("session_start"),
            (F.col("s.end").cast("timestamp_ntz") + F.expr("INTERVAL 1 MICROSECOND")).alias(
                "session_end"
            ),
            "stops",
        )
    )
    before = spark.conf.get(MERGE_SESSIONS_FIRST)
    spark.conf.set(MERGE_SESSIONS_FIRST, "true")  # a query copies the settings when it starts
    try:
        _snapshot_job(spark, sessions, result, checkpoint, True, small=False)
    finally:
        spark.conf.set(MERGE_SESSIONS_FIRST, before)
    return sinks.read_latest(
        spark,
        result,
        "vehicle string, session_start timestamp_ntz, session_end timestamp_ntz, stops long",
    )


# --------------------------------------------------- watermarked windows


def stream_hourly_stop_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stops and arrests per event-time hour, tolerating 30 days of lateness.

    State of windows older than the watermark is dropped. Each batch's
    updated windows replace their earlier counts in the next snapshot.
    """
    result, checkpoint = _dirs(spark, "stream_hourly_stop_counts", output_dir)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, stops long, arrests long"
    rows = _timed_rows(landing_stream(spark, source or landing_path(tables_dir), files_per_batch))
    # Watermarks need a TIMESTAMP column: the same instant read as UTC, built
    # from time-zone-free epoch microseconds, so hour windows align on UTC
    # hours, which are the NTZ hours. The reported bounds come from the NTZ time.
    hourly = (
        rows.withColumn("_et", F.timestamp_micros(epoch_micros("event_time")))
        .withWatermark("_et", ALLOWED_LATENESS)
        .groupBy(F.window("_et", "1 hour").alias("w"))
        .agg(
            F.min(F.date_trunc("hour", "event_time")).alias("window_start"),
            F.count(F.lit(1)).alias("stops"),
            count_true("is_arrested").alias("arrests"),
        )
        .select(
            F.col("window_start").cast("timestamp_ntz").alias("window_start"),
            (F.col("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "stops",
            "arrests",
        )
    )

    def merge(updates: DataFrame, batch_id: int) -> None:
        previous = sinks.read_latest(spark, result, schema, before=batch_id)
        merged = previous.join(updates.select("window_start"), "window_start", "left_anti").unionByName(updates)
        sinks.write_batch(merged, result, batch_id)

    _run(hourly.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return sinks.read_latest(spark, result, schema)


# ---------------------------------------------------------- batch-keyed


def stream_dedupe_csv_rows(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pass each (file_name, line_number) once: its earliest delivery wins.

    Within a batch the earliest version per key is kept; keys already passed
    in earlier batches (the stored output) are dropped. The output is the
    state that survives restarts. It is stored in FILE_BUCKETS buckets by file
    name, and a batch reads only the buckets of the files it delivers.
    """
    result, checkpoint = _dirs(spark, "stream_dedupe_csv_rows", output_dir)
    schema = csv_text_schema(with_landing=True)
    stored = csv_text_schema(with_landing=True).add("batch", "long").add("bucket", "integer")
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int").alias("bucket")

    def dedupe(batch: DataFrame, batch_id: int) -> None:
        first = L.earliest_versions(batch).select(*LANDING_KEYS, *CSV_FIELDS, bucket)
        if sinks.batch_ids(spark, result):
            delivered = F.broadcast(batch.select(bucket).distinct())  # at most FILE_BUCKETS rows
            seen = (
                spark.read.schema(stored).parquet(result)
                .filter(F.col("batch") < batch_id)
                .join(delivered, "bucket", "left_semi")
            )
            first = first.join(seen, ["file_name", "line_number"], "left_anti")
        sinks.write_batch(first, result, batch_id, ["bucket"])

    stream = landing_stream(spark, source or landing_path(tables_dir), files_per_batch)
    _run(stream.writeStream.foreachBatch(dedupe), checkpoint)
    if not sinks.batch_ids(spark, result):
        return spark.createDataFrame([], schema)
    return spark.read.schema(stored).parquet(result).select(*schema.names)


STREAM_LOAD_COLUMNS = ["id", *LANDING_KEYS, *CSV_FIELDS]


def stream_load_stop_csv(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load landed rows continuously: accepted rows appended with new ids.

    Ids of a batch start after those of all earlier batches and after the
    largest id stored by then, so stops that were stored in other ways between
    two runs keep their ids to themselves. The first id is recorded before the
    batch is written, so a replayed batch gets the same ids again. Rejected rows
    go to a quarantine folder keyed by batch.
    """
    base = output_dir or fresh_path(spark, "stream_load_stop_csv")
    table, quarantine = f"{base}/table", f"{base}/quarantine"
    offsets, checkpoint = f"{base}/_offsets", f"{base}/_checkpoint"
    stored_last = max_id(load_stops(spark, tables_dir))
    table_schema = T.StructType(
        [T.StructField("id", T.LongType())]
        + csv_text_schema(with_landing=True).fields[:3]
        + [f for f in stop_schema().fields if f.name != "id"]
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in sinks.batch_ids(spark, offsets):
            last = max(max_id(sinks.read_batches(spark, table, table_schema, before=batch_id)), stored_last)
            first = spark.createDataFrame([(last + 1,)], "first_id long").coalesce(1)
            sinks.write_batch(first, offsets, batch_id)
        start = spark.read.schema("first_id long").parquet(sinks.batch_folder(offsets, batch_id)).first()[0]
        parsed = L.parse_landed(batch, keep_text=True).persist()
        try:
            # Written first: this parses every row once and keeps it. Numbering reads the rows in
            # several stages at the same time, which would each parse what isn't kept yet.
            rejected = L.rejected_rows(parsed).select(
                *LANDING_KEYS, *[F.col(f"raw_{c}").alias(c) for c in CSV_FIELDS]
            )
            sinks.write_batch(rejected, quarantine, batch_id)
            accepted = L.accepted_rows(parsed.drop(*[f"raw_{c}" for c in CSV_FIELDS]))
            numbered = assign_ids(accepted, ["received_at", "file_name", "line_number"], start)
            sinks.write_batch(numbered.select(*STREAM_LOAD_COLUMNS), table, batch_id)
        finally:
            parsed.unpersist()

    stream = landing_stream(spark, source or landing_path(tables_dir), files_per_batch)
    _run(stream.writeStream.foreachBatch(load), checkpoint)
    return sinks.read_batches(spark, table, table_schema).select(*STREAM_LOAD_COLUMNS)


# The version of condensed stops that holds those stored before the stream began.
STORED = -1


def stream_dashboard_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the twenty dashboard reports current over stored and arriving stops.

    The state is the condensed sets of all stops so far, starting with the stored
    ones. Each batch is condensed, added to the sets of the batch before, and stored
    as their next version; the reports are computed from that and written as tables of
    their own (`reports/<name>`). So a batch reads its new rows and the state, never
    earlier stops, and a replayed batch starts from the same version again.
    Returns the newest reports as one table of measures.
    """
    base = output_dir or fresh_path(spark, "stream_dashboard_reports")
    checkpoint = f"{base}/_checkpoint"
    stops = load_stops(spark, tables_dir)

    def refresh(added: DataFrame, version: int) -> None:
        sets = {}
        for name, columns in C.SETS.items():
            folder, new = f"{base}/_state/{name}", C.condense(added, columns)
            if version > STORED:
                new = C.merge(sinks.read_latest(spark, folder, new.schema, before=version), new)
            sinks.write_batch(new, folder, version)
            sets[name] = spark.read.schema(new.schema).parquet(sinks.batch_folder(folder, version))
        results = R.dashboard_results(sets)
        with ThreadPoolExecutor(max_workers=4) as pool:  # small jobs, run side by side
            list(pool.map(
                lambda name: sinks.write_batch(results[name].coalesce(1), f"{base}/reports/{name}", version), R.REPORTS
            ))

    def update(batch: DataFrame, batch_id: int) -> None:
        accepted = _accepted(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            refresh(accepted, batch_id)
        finally:
            accepted.unpersist()

    if any(STORED not in sinks.batch_ids(spark, f"{base}/reports/{name}") for name in R.REPORTS):
        refresh(stops, STORED)
    stream = landing_stream(spark, source or landing_path(tables_dir), files_per_batch)
    _run(stream.writeStream.foreachBatch(update), checkpoint)
    newest = [
        R.as_measures(name, sinks.read_latest(spark, f"{base}/reports/{name}", report(stops).schema))
        for name, report in R.REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, newest)


def _form_stream(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    """Submitted forms as a stream, with the fields that a prediction needs."""
    fields = ", ".join(f"{c} {STOP_TYPES[c]}" for c in MATCH_KEYS)
    reader = spark.readStream.schema(f"request_id bigint, submitted_at timestamp_ntz, {fields}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).withColumn("driver_gender", P.form_gender("driver_gender"))


def stream_predict_outcomes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    forms: str | None = None,
    all_arrived: bool = True,
) -> DataFrame:
    """Answer each form once, from the stops that had arrived when it was submitted.

    Forms and landed rows are two streams, each in order of arrival. A form waits until
    a row has landed that was received after it, since only then are all rows before it
    known; so how arrivals fall into batches changes no answer. With `all_arrived`,
    the forms still waiting at the end are answered too. Pass False while more stops are
    to come that were received before those forms.

    Stops are kept as counts per match fields and time of arrival, in buckets by plate:
    the stored ones once, then each batch's. A batch reads the buckets of its forms.
    """
    base = output_dir or fresh_path(spark, "stream_predict_outcomes")
    known, clock, waiting = f"{base}/_known", f"{base}/_clock", f"{base}/_waiting"
    answers, last_answers, checkpoint = f"{base}/answers", f"{base}/last_answers", f"{base}/_checkpoint"
    bucket = F.pmod(F.xxhash64("vehicle_number"), F.lit(PLATE_BUCKETS)).cast("int")
    answer_schema = "request_id long, match_count long, predicted_outcome string, predicted_violation string"

    def remember(stops: DataFrame, received_at: Column, batch_id: int) -> None:
        counts = P.count_known_stops(stops.dropna(subset=MATCH_KEYS), received_at).withColumn("bucket", bucket)
        # Rebalancing splits large buckets and joins small ones by their size.
        sinks.write_batch(counts.hint("rebalance", F.col("bucket")), known, batch_id, ["bucket"])

    def answer(asked: DataFrame, folder: str, batch_id: int) -> None:
        schema = ", ".join(f"{c} {STOP_TYPES[c]}" for c in [*MATCH_KEYS, "stop_outcome", "violation"])
        stops = spark.read.schema(f"{schema}, received_at timestamp_ntz, stops long, batch long, bucket int").parquet(known)
        buckets = F.broadcast(asked.select(bucket.alias("bucket")).distinct())  # at most PLATE_BUCKETS rows and NULL
        stops = stops.filter(F.col("batch") <= batch_id).join(buckets, "bucket", "left_semi")
        sinks.write_batch(P.predict_as_of(stops.drop("batch", "bucket"), asked), folder, batch_id)

    def take(batch: DataFrame, batch_id: int) -> None:
        landed = batch.filter("landed is not null").select("landed.*")
        arrived = batch.filter("form is not null").select("form.*")
        remember(_accepted(landed), F.col("received_at"), batch_id)
        newest = landed.select("received_at").unionByName(
            sinks.read_latest(spark, clock, "received_at timestamp_ntz", before=batch_id)
        ).agg(F.max("received_at").alias("received_at"))
        sinks.write_batch(newest, clock, batch_id)
        now = spark.read.schema("received_at timestamp_ntz").parquet(sinks.batch_folder(clock, batch_id)).first()[0]
        earlier = [b for b in sinks.batch_ids(spark, waiting) if b < batch_id]
        if earlier and earlier[-1] not in sinks.batch_ids(spark, last_answers):
            arrived = arrived.unionByName(sinks.read_latest(spark, waiting, arrived.schema, before=batch_id))
        ready = F.coalesce(F.col("submitted_at") < F.lit(now).cast("timestamp_ntz"), F.lit(False))
        answer(arrived.filter(ready), answers, batch_id)
        sinks.write_batch(arrived.filter(~ready), waiting, batch_id)

    if STORED not in sinks.batch_ids(spark, known):
        remember(load_stops(spark, tables_dir), F.lit(None).cast("timestamp_ntz"), STORED)
    landed = landing_stream(spark, source or landing_path(tables_dir), files_per_batch)
    submitted = _form_stream(spark, forms or os.path.join(tables_dir, f"{REQUESTS_TABLE}*.parquet"), files_per_batch)
    both = landed.select(F.struct("*").alias("landed")).unionByName(
        submitted.select(F.struct("*").alias("form")), allowMissingColumns=True
    )
    _run(both.writeStream.foreachBatch(take), checkpoint)
    if all_arrived and sinks.batch_ids(spark, waiting):
        last = sinks.batch_ids(spark, waiting)[-1]
        answer(sinks.read_latest(spark, waiting, submitted.schema), last_answers, last)
    return sinks.read_batches(spark, answers, answer_schema).unionByName(
        sinks.read_batches(spark, last_answers, answer_schema)
    )


def repeat_alerts(events: DataFrame) -> DataFrame:
    """Rows whose plate has at least 3 stops in the 24 hours up to them.

    events: vehicle, event_time. Counting is done inside (plate, day)
    buckets; every row is also copied into the next day's bucket as context,
    so a bucket sees all rows within 24 hours before any of its own rows and
    no task holds more than two days of one plate.
    """
    keyed = events.select("vehicle", "event_time", F.to_date("event_time").alias("day"))
    own = keyed.withColumn("_own", F.lit(True))
    context = keyed.withColumn("day", F.date_add("day", 1)).withColumn("_own", F.lit(False))
    both = own.unionByName(context).withColumn("_t", epoch_micros("event_time"))
    w = (
        Window.partitionBy("vehicle", "day")
        .orderBy("_t")
        .rangeBetween(-(ALERT_WINDOW_MICROS - 1), 0)
    )
    counted = both.withColumn("stops_in_24h", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_own") & (F.col("stops_in_24h") >= ALERT_MIN_STOPS)).select(
        "vehicle", "event_time", "stops_in_24h"
    )


def stream_repeat_vehicle_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alerts for plates stopped three times or more within 24 hours.

    Each batch's events are stored under the batch, by month. A new stop can
    change the counts of stops up to 24 hours after it, so a batch recomputes
    the alerts of each plate it brings, for the day of the stop and the next,
    from the plate's stored events of those days and the day before. Only the
    months holding them are read. The current alerts of a plate's day are
    those of the latest batch that recomputed it. Counts only grow as stops
    arrive, so a newer version holds every alert of the older ones.
    """
    base = output_dir or fresh_path(spark, "stream_repeat_vehicle_alerts")
    events_dir, alerts_dir, checkpoint = f"{base}/events", f"{base}/alerts", f"{base}/_checkpoint"
    event_schema = "vehicle string, event_time timestamp_ntz, batch long, month date"
    alert_schema = "vehicle string, event_time timestamp_ntz, stops_in_24h long, batch long, month date"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = _with_event_time(_accepted(batch)).select(
            canonical_plate("vehicle_number").alias("vehicle"), "event_time"
        ).filter(F.col("vehicle").isNotNull())
        # The batch's parsed rows feed the event write and the affected days.
        staged = rows.withColumn("month", F.trunc("event_time", "month")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            sinks.write_batch(staged.repartition("month"), events_dir, batch_id, ["month"])
            day = F.to_date("event_time")
            affected = staged.select(
                "vehicle", F.explode(F.array(day, F.date_add(day, 1))).alias("day")
            ).distinct()
            needed = affected.unionByName(
                affected.select("vehicle", F.date_sub("day", 1).alias("day"))
            ).distinct()
            months = needed.select(F.trunc("day", "month").alias("month")).distinct()  # one row a month
            events = (
                spark.read.schema(event_schema).parquet(events_dir)
                .join(F.broadcast(months), "month", "left_semi")
                .withColumn("day", day)
                .join(needed, ["vehicle", "day"], "left_semi")
            )
            alerts = (
                repeat_alerts(events)
                .withColumn("day", day)
                .join(affected, ["vehicle", "day"], "left_semi")
                .select("vehicle", "event_time", "stops_in_24h", F.trunc("day", "month").alias("month"))
            )
            sinks.write_batch(alerts.repartition("month"), alerts_dir, batch_id, ["month"])
        finally:
            staged.unpersist()

    stream = landing_stream(spark, source or landing_path(tables_dir), files_per_batch)
    _run(stream.writeStream.foreachBatch(process), checkpoint)
    if not sinks.batch_ids(spark, alerts_dir):
        return spark.createDataFrame([], "vehicle string, event_time timestamp_ntz, stops_in_24h long")
    versions = spark.read.schema(alert_schema).parquet(alerts_dir).withColumn("day", F.to_date("event_time"))
    latest = versions.groupBy("vehicle", "day").agg(F.max("batch").alias("batch"))
    return versions.join(latest, ["vehicle", "day", "batch"], "left_semi").select(
        "vehicle", "event_time", "stops_in_24h"
    )


# ------------------------------------------------------------ reference SQL
# Final results over all landed rows, restated in DuckDB SQL.
_PARSED = L.PARSED_CTE
_ACCEPTED = "(SELECT * FROM checked WHERE NOT rejected)"
_EVENTS = (
    "(SELECT *, CAST(stop_date AS TIMESTAMP) + (stop_time - date_trunc('day', stop_time)) AS event_time "
    f"FROM {_ACCEPTED} WHERE stop_date IS NOT NULL AND stop_time IS NOT NULL)"
)
_PLATE = plate_sql("vehicle_number")

STREAM_HEADLINE_METRICS_SQL = _PARSED + f"""
SELECT count(*) AS total_stops,
       count(*) FILTER (WHERE lower(stop_outcome) LIKE '%warning%') AS total_warnings,
       count(*) FILTER (WHERE is_arrested) AS total_arrests
FROM {_ACCEPTED}"""

STREAM_COUNTRY_VIOLATION_COUNTS_SQL = _PARSED + f"""
SELECT country_name, violation, count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests
FROM {_ACCEPTED} GROUP BY country_name, violation"""

STREAM_HOURLY_STOP_COUNTS_SQL = _PARSED + f"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests
FROM {_EVENTS} GROUP BY 1, 2"""

STREAM_DEDUPE_CSV_ROWS_SQL = f"""
SELECT file_name, line_number, received_at, {', '.join(CSV_FIELDS)}
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY received_at) AS rn
      FROM stop_csv_drops) WHERE rn = 1"""

STREAM_VEHICLE_STOP_SESSIONS_SQL = _PARSED + f""",
e AS (SELECT {_PLATE} AS vehicle, event_time FROM {_EVENTS} WHERE {_PLATE} IS NOT NULL),
g AS (SELECT vehicle, event_time,
             CASE WHEN event_time - lag(event_time) OVER (PARTITION BY vehicle ORDER BY event_time)
                       < INTERVAL 2 HOUR THEN 0 ELSE 1 END AS new_session FROM e),
s AS (SELECT vehicle, event_time,
             sum(new_session) OVER (PARTITION BY vehicle ORDER BY event_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT vehicle, min(event_time) AS session_start, max(event_time) + INTERVAL 2 HOUR AS session_end,
       count(*) AS stops
FROM s GROUP BY vehicle, sid"""

STREAM_REPEAT_VEHICLE_ALERTS_SQL = _PARSED + f""",
e AS (SELECT {_PLATE} AS vehicle, event_time FROM {_EVENTS} WHERE {_PLATE} IS NOT NULL),
c AS (SELECT a.vehicle, a.event_time,
             (SELECT count(*) FROM e b WHERE b.vehicle = a.vehicle
                AND b.event_time > a.event_time - INTERVAL 24 HOUR AND b.event_time <= a.event_time)
             AS stops_in_24h
      FROM e a)
SELECT vehicle, event_time, stops_in_24h FROM c WHERE stops_in_24h >= 3"""


STREAM_PREDICT_OUTCOMES_SQL = _PARSED + "," + STOPS_CTE.removeprefix("WITH") + f""",
k AS (SELECT {', '.join(MATCH_KEYS)}, stop_outcome, violation, CAST(NULL AS TIMESTAMP) AS received_at FROM stops
      UNION ALL SELECT {', '.join(MATCH_KEYS)}, stop_outcome, violation, received_at FROM {_ACCEPTED}),
r AS (SELECT * REPLACE (CASE driver_gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE driver_gender END
                        AS driver_gender) FROM prediction_requests),
m AS (SELECT r.request_id, k.stop_outcome, k.violation FROM r JOIN k
      ON (k.received_at IS NULL OR k.received_at <= r.submitted_at) AND {' AND '.join(f'r.{c} = k.{c}' for c in MATCH_KEYS)}),
o AS (SELECT request_id, stop_outcome, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, stop_outcome) AS n
      FROM m WHERE stop_outcome IS NOT NULL GROUP BY request_id, stop_outcome),
v AS (SELECT request_id, violation, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, violation) AS n
      FROM m WHERE violation IS NOT NULL GROUP BY request_id, violation)
SELECT r.request_id, (SELECT count(*) FROM m WHERE m.request_id = r.request_id) AS match_count,
       coalesce(o.stop_outcome, 'warning') AS predicted_outcome, coalesce(v.violation, 'speeding') AS predicted_violation
FROM r LEFT JOIN o ON o.request_id = r.request_id AND o.n = 1 LEFT JOIN v ON v.request_id = r.request_id AND v.n = 1"""
