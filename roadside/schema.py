"""Column layout of the stop table and of landed CSV rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The stop table's 17 columns in table order, with their SQL types.
STOP_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("stop_date", "date"),
    ("stop_time", "timestamp_ntz"),
    ("country_name", "string"),
    ("driver_gender", "string"),
    ("driver_age", "int"),
    ("driver_age_raw", "int"),
    ("driver_race", "string"),
    ("violation_raw", "string"),
    ("violation", "string"),
    ("search_conducted", "boolean"),
    ("search_type", "string"),
    ("stop_outcome", "string"),
    ("is_arrested", "boolean"),
    ("stop_duration", "string"),
    ("drugs_related_stop", "boolean"),
    ("vehicle_number", "string"),
]

STOP_COLUMN_NAMES: list[str] = [name for name, _ in STOP_COLUMNS]
STOP_TYPES: dict[str, str] = dict(STOP_COLUMNS)

# The three columns added to the table after its first layout.
ADDED_COLUMNS: list[str] = ["driver_age_raw", "driver_race", "violation_raw"]

# The 16 CSV fields in file order (every stop column but the generated id).
CSV_FIELDS: list[str] = [
    "stop_date",
    "stop_time",
    "country_name",
    "driver_gender",
    "driver_age_raw",
    "driver_age",
    "driver_race",
    "violation_raw",
    "violation",
    "search_conducted",
    "search_type",
    "stop_outcome",
    "is_arrested",
    "stop_duration",
    "drugs_related_stop",
    "vehicle_number",
]

# The same columns in the order of the CSV files, in which loads and copies return them.
LOADED_COLUMNS: list[str] = ["id", *CSV_FIELDS]

# Columns that identify one landed CSV line in one delivery.
LANDING_KEYS: list[str] = ["file_name", "line_number", "received_at"]

# The six fields on which a submitted form is matched to past stops.
MATCH_KEYS: list[str] = [
    "driver_gender",
    "driver_age",
    "search_conducted",
    "stop_duration",
    "drugs_related_stop",
    "vehicle_number",
]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}


def stop_schema() -> T.StructType:
    """StructType of the stop table; only id is non-null."""
    return T.StructType(
        [T.StructField(n, _SPARK_TYPES[t], n != "id") for n, t in STOP_COLUMNS]
    )


def csv_text_schema(with_landing: bool = False) -> T.StructType:
    """All 16 CSV fields as text, optionally preceded by the landing keys."""
    fields = []
    if with_landing:
        fields += [
            T.StructField("file_name", T.StringType(), False),
            T.StructField("line_number", T.LongType(), False),
            T.StructField("received_at", T.TimestampNTZType(), False),
        ]
    fields += [T.StructField(n, T.StringType(), True) for n in CSV_FIELDS]
    return T.StructType(fields)
