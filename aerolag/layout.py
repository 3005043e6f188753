"""The on-time record layout and the role of every column.

The landing files and the loaded history share one fixed layout of 29 fields.
Column roles decide what the delay model may use: ten columns are only known
after take-off and must never reach it, and ``ArrDelay`` is the label.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 fields of the public on-time layout, in file order, with their types.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "int"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "int"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "int"),
    ("ArrDelay", "int"),
    ("DepDelay", "int"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "int"),
    ("TaxiOut", "int"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "int"),
    ("WeatherDelay", "int"),
    ("NASDelay", "int"),
    ("SecurityDelay", "int"),
    ("LateAircraftDelay", "int"),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
INT_COLUMNS: list[str] = [name for name, kind in FLIGHT_FIELDS if kind == "int"]
STRING_COLUMNS: list[str] = [name for name, kind in FLIGHT_FIELDS if kind == "string"]

# The header line every landing file must start with.
LAYOUT_HEADER = ",".join(FLIGHT_COLUMNS)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if kind == "int" else T.StringType(), True)
        for name, kind in FLIGHT_FIELDS
    ]
)

# Columns whose values are only known after take-off; they must not feed a delay model.
LEAKAGE_COLUMNS: list[str] = [
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "TaxiIn",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

CANCELLATION_COLUMNS: list[str] = ["Cancelled", "CancellationCode"]

# The five delay-cause columns, in layout order.
CAUSE_COLUMNS: list[str] = [
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Clock-time columns holding local hhmm integers.
CLOCK_COLUMNS: list[str] = ["DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"]
# Clock-time columns that become day parts in the model table.
DAY_PART_COLUMNS: list[str] = ["DepTime", "CRSDepTime", "CRSArrTime"]

LABEL = "ArrDelay"

# Model features: six numeric ones, then seven categorical ones coded by frequency.
NUMERIC_FEATURES: list[str] = [
    "Month",
    "DayofMonth",
    "FlightNum",
    "CRSElapsedTime",
    "DepDelay",
    "Distance",
]
CATEGORICAL_FEATURES: list[str] = [
    "Date",
    "DayOfWeek",
    "CRSArrTime",
    "CRSDepTime",
    "UniqueCarrier",
    "Origin",
    "Dest",
]
FEATURES: list[str] = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Cleaned columns that never enter the model.
EXCLUDED_FROM_MODEL: list[str] = ["TailNum", "TaxiOut"]

# One flight as published: a date, a carrier, a flight number and an origin.
FLIGHT_KEY: list[str] = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]

# Codes that the feed may send with stray case or blanks.
CODE_COLUMNS: list[str] = ["UniqueCarrier", "Origin", "Dest"]

# Identifying columns carried next to a prediction.
SCORE_ID_COLUMNS: list[str] = ["Date", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


def require_columns(df_columns: list[str], wanted: list[str], what: str = "input") -> None:
    """Fail loudly when a named column is missing; ``DataFrame.drop`` would ignore it."""
    missing = [c for c in wanted if c not in df_columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; it has {list(df_columns)}")
