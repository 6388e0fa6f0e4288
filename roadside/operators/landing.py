"""Landed CSV rows: parsing, rejection, quarantine, profiling and audits.

Landed rows carry the 16 CSV fields as text plus their landing keys
(file_name, line_number, received_at). A delivery is one (file_name,
received_at). Parsing follows roadside.functions.parsing; a row with any
present value that breaks its rule is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions import count_true
from roadside.functions.parsing import FIELD_RULES, is_missing, is_missing_trimmed, parse_date
from roadside.functions.text import strip_space
from roadside.operators.copies import packed, together, unpacked
from roadside.operators.oracle_sql import trim_sql
from roadside.schema import CSV_FIELDS, LANDING_KEYS, STOP_TYPES

DELIVERY = ["file_name", "received_at"]
FILL_VALUES = {"search_type": "unknown"}


def parse_landed(landed: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed fields plus `rejected_fields`, the names of fields that break a rule.

    Extra columns (landing keys) are kept. With keep_text the raw field texts
    are kept as `raw_<field>`. Work is staged so each field is trimmed once
    and matched once: trimmed texts, then missing flags and rule results,
    then values and the list of broken fields.
    """
    extra = [c for c in landed.columns if c not in CSV_FIELDS]
    trimmed = landed.select(
        *extra,
        *[F.col(n).alias(f"raw_{n}") for n in CSV_FIELDS],
        *[strip_space(n).alias(f"_t_{n}") for n in CSV_FIELDS],
    )
    staged = []
    for n in CSV_FIELDS:
        t = F.col(f"_t_{n}")
        staged.append(is_missing_trimmed(t).alias(f"_m_{n}"))
        rule = FIELD_RULES.get(n)
        if rule is not None:
            value, bad = rule(t)
            staged += [value.cast(STOP_TYPES[n]).alias(f"_v_{n}"), bad.alias(f"_b_{n}")]
    checked = trimmed.select(*extra, *[f"raw_{n}" for n in CSV_FIELDS], *staged)
    typed, broken = [], []
    for n in CSV_FIELDS:
        missing = F.col(f"_m_{n}")
        if n in FIELD_RULES:
            typed.append(F.when(~missing, F.col(f"_v_{n}")).alias(n))
            broken.append(F.when(~missing & F.col(f"_b_{n}"), F.lit(n)))
        else:
            typed.append(F.when(~missing, F.col(f"raw_{n}")).alias(n))
    raw = [f"raw_{n}" for n in CSV_FIELDS] if keep_text else []
    return checked.select(
        *extra, *typed, *raw, F.array_compact(F.array(*broken)).alias("rejected_fields")
    )


def accepted_rows(parsed: DataFrame, fill: bool = True) -> DataFrame:
    """Rows without a broken field, with missing search types filled."""
    ok = parsed.filter(F.size("rejected_fields") == 0).drop("rejected_fields")
    return ok.fillna(FILL_VALUES) if fill else ok


def reject_malformed(parsed: DataFrame) -> DataFrame:
    """Mark rows whose CSV record was malformed (`malformed_record` holds its text) as rejected."""
    return parsed.withColumn(
        "rejected_fields",
        F.when(
            F.col("malformed_record").isNotNull(),
            F.array_append("rejected_fields", F.lit("malformed_record")),
        ).otherwise(F.col("rejected_fields")),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows with at least one broken field."""
    return parsed.filter(F.size("rejected_fields") > 0)


def invalid_fields(landed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per distinct (landing key, field) whose present value breaks its rule.

    `parsed` may pass in `parse_landed(landed, keep_text=True)` already built.
    """
    parsed = parsed if parsed is not None else parse_landed(landed, keep_text=True)
    exploded = rejected_rows(parsed).select(
        *LANDING_KEYS,
        F.explode("rejected_fields").alias("column_name"),
        *[F.col(f"raw_{n}") for n in FIELD_RULES],
    )
    raw_value = F.lit(None).cast("string")
    for n in FIELD_RULES:
        raw_value = F.when(F.col("column_name") == n, F.col(f"raw_{n}")).otherwise(raw_value)
    return exploded.select(*LANDING_KEYS, "column_name", raw_value.alias("raw_value")).distinct()


def profile_landed(landed: DataFrame) -> DataFrame:
    """Per CSV field: rows, present and missing values before and after filling."""
    counts = landed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[count_true(is_missing(n)).alias(f"_miss_{n}") for n in CSV_FIELDS],
    )
    stack_args = ", ".join(f"{i}, '{n}', _miss_{n}" for i, n in enumerate(CSV_FIELDS, start=1))
    return counts.selectExpr(
        f"stack({len(CSV_FIELDS)}, {stack_args}) AS (position, column_name, missing_before)",
        "_rows AS row_count",
    ).select(
        F.col("position").cast("int"),
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("missing_before")).alias("present"),
        "missing_before",
        F.when(F.col("column_name").isin(list(FILL_VALUES)), F.lit(0).cast("bigint"))
        .otherwise(F.col("missing_before"))
        .alias("missing_after"),
    )


def delivery_audit(landed: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct lines, repeats, rejects, line range, redelivery."""
    parsed = parse_landed(landed)
    per_delivery = parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("line_number").alias("distinct_lines"),
        count_true(F.size("rejected_fields") > 0).alias("rejected_rows"),
        F.min("line_number").alias("first_line"),
        F.max("line_number").alias("last_line"),
    )
    # Landed rows equal in their landing keys are copies, so distinct whole
    # rows per delivery are distinct line numbers.
    earlier = F.min("received_at").over(Window.partitionBy("file_name"))
    return per_delivery.select(
        *DELIVERY,
        "row_count",
        "distinct_lines",
        (F.col("row_count") - F.col("distinct_lines")).alias("repeated_rows"),
        "rejected_rows",
        "first_line",
        "last_line",
        (earlier < F.col("received_at")).alias("redelivery"),
    )


def late_rows_by_delivery(landed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivery: dated rows, rows more than `late_after_days` late, max lag."""
    stop_date, _ = parse_date("stop_date")
    lag = F.datediff(F.to_date("received_at"), stop_date)
    return (
        landed.select(*DELIVERY, lag.alias("_lag"))
        .groupBy(*DELIVERY)
        .agg(
            F.count("_lag").alias("dated_rows"),
            count_true(F.col("_lag") > late_after_days).alias("late_rows"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def latest_versions(parsed: DataFrame, newest_by: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """The latest delivered version of each (file_name, line_number) of parsed rows.

    Copies of a line within one delivery are identical, so any of them is
    the version. The result still carries `rejected_fields`.
    """
    keys = ["file_name", "line_number"]
    fields = [c for c in parsed.columns if c not in (*keys, "rejected_fields")]
    version = F.struct(packed(parsed, fields).alias("line"), "rejected_fields")
    lines = together(parsed.select(*keys, F.struct(*newest_by).alias("newest"), version.alias("version")), keys)
    best = lines.groupBy(*keys).agg(F.max_by("version", "newest").alias("v")).select(*keys, "v.*")
    return unpacked(best, "line", parsed.schema, fields).select(*parsed.columns)


def redelivery_corrections(landed: DataFrame) -> DataFrame:
    """Every field that a later delivery of a line changed, with its text before and after.

    Each version of a (file_name, line_number) is compared with the one just before
    it; exact copies count once. Texts are compared as they are, NULL equal to NULL.
    """
    before = Window.partitionBy("file_name", "line_number").orderBy("received_at")
    versions = landed.select(*LANDING_KEYS, F.struct(*CSV_FIELDS).alias("new")).distinct()
    pairs = versions.withColumn("old", F.lag("new").over(before)).filter("old is not null and old != new")
    changes = F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.struct(
            F.lit(name).alias("column_name"), F.col(f"old.{name}").alias("old_value"), F.col(f"new.{name}").alias("new_value")
        )) for name in CSV_FIELDS
    ])
    return pairs.select(*LANDING_KEYS, F.inline(F.array_compact(changes)))


def earliest_versions(landed: DataFrame) -> DataFrame:
    """The first delivered occurrence of each (file_name, line_number), unparsed."""
    fields = [c for c in landed.columns if c not in ("file_name", "line_number")]
    first = landed.groupBy("file_name", "line_number").agg(
        F.min_by(F.struct(*fields), "received_at").alias("v")
    )
    return first.select("file_name", "line_number", *[F.col(f"v.{c}").alias(c) for c in fields])


# ------------------------------------------------------------ reference SQL
# The parsing rules restated in DuckDB SQL.


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {trim_sql(c)} IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'))"


def _date_sql(c: str) -> str:
    t = trim_sql(c)
    iso = (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN "
           f"[CAST(split_part({t}, '-', 1) AS INTEGER), CAST(split_part({t}, '-', 2) AS INTEGER), "
           f"CAST(split_part({t}, '-', 3) AS INTEGER)] "
           f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN "
           f"[CAST(split_part({t}, '/', 3) AS INTEGER), CAST(split_part({t}, '/', 1) AS INTEGER), "
           f"CAST(split_part({t}, '/', 2) AS INTEGER)] END")
    return (f"(SELECT CASE WHEN ymd IS NOT NULL AND ymd[2] BETWEEN 1 AND 12 AND ymd[3] >= 1 "
            f"AND ymd[1] >= 1 "
            f"AND ymd[3] <= day(last_day(make_date(ymd[1], ymd[2], 1))) "
            f"THEN make_date(ymd[1], ymd[2], ymd[3]) END FROM (SELECT {iso} AS ymd))")


def _time_sql(c: str) -> str:
    t = trim_sql(c)
    h = f"TRY_CAST(regexp_extract({t}, '^(\\d{{1,2}}):(\\d{{2}})(:(\\d{{2}}))?$', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({t}, '^(\\d{{1,2}}):(\\d{{2}})(:(\\d{{2}}))?$', 2) AS INTEGER)"
    s = f"coalesce(TRY_CAST(nullif(regexp_extract({t}, '^(\\d{{1,2}}):(\\d{{2}})(:(\\d{{2}}))?$', 4), '') AS INTEGER), 0)"
    ok = f"(regexp_full_match({t}, '\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?') AND {h} <= 23 AND {m} <= 59 AND {s} <= 59)"
    return f"(CASE WHEN {ok} THEN make_timestamp(1970, 1, 1, {h}, {m}, {s}) END)", ok


def _int_sql(c: str) -> str:
    t = trim_sql(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+(\\.0)?') THEN "
            f"TRY_CAST(regexp_extract({t}, '^([+-]?\\d+)', 1) AS INTEGER) END)")


def _flag_sql(c: str) -> str:
    t = f"lower({trim_sql(c)})"
    return f"(CASE WHEN {t} IN ('true', '1') THEN true WHEN {t} IN ('false', '0') THEN false END)"


def _typed_sql() -> tuple[list[str], list[str]]:
    typed, bad = [], []
    for n in CSV_FIELDS:
        miss = _missing_sql(n)
        if n == "stop_date":
            v = _date_sql(n)
            broken = f"(NOT {miss} AND {v} IS NULL)"
        elif n == "stop_time":
            v, ok = _time_sql(n)
            broken = f"(NOT {miss} AND NOT coalesce({ok}, false))"
        elif n in ("driver_age_raw", "driver_age"):
            v = _int_sql(n)
            broken = f"(NOT {miss} AND {v} IS NULL)"
        elif n in ("search_conducted", "is_arrested", "drugs_related_stop"):
            v = _flag_sql(n)
            broken = f"(NOT {miss} AND {v} IS NULL)"
        else:
            v = n
            broken = None
        typed.append(f"CASE WHEN {miss} THEN NULL ELSE {v} END AS {n}")
        if broken:
            bad.append(f"{broken} AS bad_{n}")
    return typed, bad


_TYPED, _BAD = _typed_sql()
RULE_FIELDS = list(FIELD_RULES)

# Landed rows parsed: typed fields, raw texts, one bad_<field> flag per rule.
PARSED_CTE = (
    "WITH parsed AS (SELECT file_name, line_number, received_at, "
    + ", ".join(_TYPED)
    + ", "
    + ", ".join(_BAD)
    + ", "
    + ", ".join(f"{n} AS raw_{n}" for n in CSV_FIELDS)
    + " FROM stop_csv_drops),\n"
    + "checked AS (SELECT *, ("
    + " OR ".join(f"bad_{n}" for n in RULE_FIELDS)
    + ") AS rejected FROM parsed)\n"
)

_FILLED = ", ".join(
    "coalesce(search_type, 'unknown') AS search_type" if n == "search_type" else n
    for n in CSV_FIELDS
)

QUARANTINE_INVALID_STOP_ROWS_SQL = PARSED_CTE + " UNION ".join(
    f"SELECT file_name, line_number, received_at, '{n}' AS column_name, raw_{n} AS raw_value "
    f"FROM checked WHERE bad_{n}"
    for n in RULE_FIELDS
)

PROFILE_STOP_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{n}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(n)}) AS present, "
    f"count(*) FILTER (WHERE {_missing_sql(n)}) AS missing_before, "
    + ("CAST(0 AS BIGINT)" if n == "search_type" else f"count(*) FILTER (WHERE {_missing_sql(n)})")
    + " AS missing_after FROM stop_csv_drops"
    for i, n in enumerate(CSV_FIELDS, start=1)
)

CSV_DELIVERY_AUDIT_SQL = PARSED_CTE + """,
d AS (SELECT file_name, received_at, count(*) AS row_count, count(DISTINCT line_number) AS distinct_lines,
             count(*) FILTER (WHERE rejected) AS rejected_rows,
             min(line_number) AS first_line, max(line_number) AS last_line
      FROM checked GROUP BY file_name, received_at),
w AS (SELECT file_name, received_at, count(*) AS whole
      FROM (SELECT DISTINCT * FROM stop_csv_drops) GROUP BY file_name, received_at)
SELECT d.file_name, d.received_at, row_count, distinct_lines, row_count - w.whole AS repeated_rows,
       rejected_rows, first_line, last_line,
       d.received_at > min(d.received_at) OVER (PARTITION BY d.file_name) AS redelivery
FROM d JOIN w USING (file_name, received_at)"""

LATE_CSV_ROWS_BY_FILE_SQL = PARSED_CTE + """
SELECT file_name, received_at, count(stop_date) AS dated_rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - stop_date > 7) AS late_rows,
       CAST(max(CAST(received_at AS DATE) - stop_date) AS INTEGER) AS max_lag_days
FROM parsed GROUP BY file_name, received_at"""

LOAD_STOP_CSV_SQL = PARSED_CTE + f""",
m AS (SELECT max(id) AS m FROM (SELECT id FROM stop_log UNION ALL SELECT id FROM stop_log_v1))
SELECT (SELECT m FROM m) + row_number() OVER (ORDER BY received_at, file_name, line_number) AS id,
       {', '.join(CSV_FIELDS).replace('search_type', "coalesce(search_type, 'unknown') AS search_type")}
FROM checked WHERE NOT rejected"""

REDELIVERY_CORRECTIONS_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM stop_csv_drops),
numbered AS (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY received_at) AS n FROM versions)
""" + "\nUNION ALL\n".join(
    f"SELECT b.file_name, b.line_number, b.received_at, '{name}' AS column_name, a.{name} AS old_value, b.{name} AS new_value "
    "FROM numbered a JOIN numbered b ON a.file_name = b.file_name AND a.line_number = b.line_number AND b.n = a.n + 1 "
    f"WHERE a.{name} IS DISTINCT FROM b.{name}"
    for name in CSV_FIELDS
)

UPSERT_REDELIVERED_STOPS_SQL = PARSED_CTE + f""",
latest AS (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY received_at DESC) AS rn
           FROM checked)
SELECT file_name, line_number, received_at, {_FILLED}
FROM latest WHERE rn = 1 AND NOT rejected"""
