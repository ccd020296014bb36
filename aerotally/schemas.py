"""Declared schemas of the three aviation feeds and of the published results.

Column order is the delivery order of each feed and the jobs rely on it:
staging keeps it, CSV headers are checked against it, and ingest reads fields
by position in it.  Numeric keys are BIGINT because real identifiers exceed
32 bits; the other integers are INT and coordinates and headings FLOAT.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


# countries feed: 6 columns in declared order
COUNTRY_COLUMNS = [
    ("id", "bigint"),
    ("code", "string"),
    ("name", "string"),
    ("continent", "string"),
    ("wikipedia_link", "string"),
    ("keywords", "string"),
]

# airports feed: 18 columns in declared order
AIRPORT_COLUMNS = [
    ("id", "bigint"),
    ("ident", "string"),
    ("type", "string"),
    ("name", "string"),
    ("latitude_deg", "float"),
    ("longitude_deg", "float"),
    ("elevation_ft", "int"),
    ("continent", "string"),
    ("iso_country", "string"),
    ("iso_region", "string"),
    ("municipality", "string"),
    ("scheduled_service", "string"),
    ("gps_code", "string"),
    ("iata_code", "string"),
    ("local_code", "string"),
    ("home_link", "string"),
    ("wikipedia_link", "string"),
    ("keywords", "string"),
]

# runways feed: 20 columns in declared order; the two heading columns keep their capital T
RUNWAY_COLUMNS = [
    ("id", "bigint"),
    ("airport_ref", "bigint"),
    ("airport_ident", "string"),
    ("length_ft", "int"),
    ("width_ft", "int"),
    ("surface", "string"),
    ("lighted", "int"),
    ("closed", "int"),
    ("le_ident", "string"),
    ("le_latitude_deg", "float"),
    ("le_longitude_deg", "float"),
    ("le_elevation_ft", "int"),
    ("le_heading_degT", "float"),
    ("le_displaced_threshold_ft", "int"),
    ("he_ident", "string"),
    ("he_latitude_deg", "float"),
    ("he_longitude_deg", "float"),
    ("he_elevation_ft", "int"),
    ("he_heading_degT", "float"),
    ("he_displaced_threshold_ft", "int"),
]

# raw deliveries: one row per physical line of a delivered CSV file
FEED_LINE_COLUMNS = [
    ("file_name", "string"),
    ("feed", "string"),
    ("received_at", "timestamp"),
    ("line_no", "int"),
    ("line", "string"),
]

FEED_COLUMNS = {
    "countries": COUNTRY_COLUMNS,
    "airports": AIRPORT_COLUMNS,
    "runways": RUNWAY_COLUMNS,
}

COUNTRIES = _struct(COUNTRY_COLUMNS)
AIRPORTS = _struct(AIRPORT_COLUMNS)
RUNWAYS = _struct(RUNWAY_COLUMNS)
FEED_LINES = _struct(FEED_LINE_COLUMNS)

FEED_SCHEMAS = {"countries": COUNTRIES, "airports": AIRPORTS, "runways": RUNWAYS}

# published results
AIRPORT_COUNTS = _struct(
    [("country_code", "string"), ("country_name", "string"), ("airport_count", "bigint")]
)
COUNTRY_RANKINGS = _struct(
    [
        ("country_code", "string"),
        ("country_name", "string"),
        ("airport_count", "bigint"),
        ("rank_category", "string"),
    ]
)
RANKED_RUNWAYS = _struct(
    [
        ("runway_id", "bigint"),
        ("airport_ident", "string"),
        ("airport_code", "string"),
        ("airport_name", "string"),
        ("length_ft", "int"),
        ("width_ft", "int"),
        ("iso_country", "string"),
        ("country_code", "string"),
        ("country_name", "string"),
        ("longest_rank", "int"),
        ("shortest_rank", "int"),
    ]
)
RUNWAY_EXTREMES = _struct(
    [
        ("country_name", "string"),
        ("airport_name", "string"),
        ("length_ft", "int"),
        ("width_ft", "int"),
        ("runway_type", "string"),
    ]
)
CHECK_REPORT = _struct(
    [
        ("table_name", "string"),
        ("check_name", "string"),
        ("failures", "bigint"),
        ("passed", "boolean"),
    ]
)


def column_names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]
