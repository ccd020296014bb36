"""The jobs' results stated as plain SQL (DuckDB dialect) over the input tables.

Tests run these next to the Spark jobs on the same parquet tables and compare
rows.  They are written the straightforward way, with windows, self-joins
and UNION ALL, so they check the single-pass plans the jobs use.  Null
ordering is spelled out because DuckDB sorts nulls last by default.
"""

from __future__ import annotations

_AIRPORT_COLS = ("id, ident, type, name, latitude_deg, longitude_deg, elevation_ft, continent, "
                 "iso_country, iso_region, municipality, scheduled_service, gps_code, iata_code, "
                 "local_code, home_link, wikipedia_link, keywords")
_COUNTRY_COLS = "id, code, name, continent, wikipedia_link, keywords"
_RUNWAY_COLS = ("id, airport_ref, airport_ident, length_ft, width_ft, surface, lighted, closed, "
                "le_ident, le_latitude_deg, le_longitude_deg, le_elevation_ft, le_heading_degT, "
                "le_displaced_threshold_ft, he_ident, he_latitude_deg, he_longitude_deg, "
                "he_elevation_ft, he_heading_degT, he_displaced_threshold_ft")

STAGE_AIRPORTS = f"SELECT {_AIRPORT_COLS} FROM airports"
STAGE_COUNTRIES = f"SELECT {_COUNTRY_COLS} FROM countries"
STAGE_RUNWAYS = f"SELECT {_RUNWAY_COLS} FROM runways"
STAR_PROJECTION = f"SELECT {_RUNWAY_COLS} FROM runways"
FILTER_NOT_NULL = f"SELECT {_RUNWAY_COLS} FROM runways WHERE length_ft IS NOT NULL"
PROJECT_RENAME = "SELECT ident AS airport_code, name AS airport_name, iso_country FROM airports"
ROW_COUNT = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM runways"

JOIN_AIRPORT_COUNTRY = """
SELECT a.id AS airport_id, a.ident, a.iso_country, c.code AS country_code, c.name AS country_name
FROM airports a JOIN countries c ON a.iso_country = c.code
"""

JOIN_RUNWAY_AIRPORT = """
SELECT r.id AS runway_id, r.airport_ident, r.length_ft, r.width_ft,
       a.ident AS airport_code, a.name AS airport_name, a.iso_country
FROM runways r JOIN airports a ON r.airport_ident = a.ident
"""

JOIN_THREE_WAY = """
SELECT r.id AS runway_id, r.airport_ident, r.length_ft, r.width_ft,
       a.ident AS airport_code, a.name AS airport_name, a.iso_country,
       c.code AS country_code, c.name AS country_name
FROM runways r
JOIN airports a ON r.airport_ident = a.ident
JOIN countries c ON a.iso_country = c.code
"""

GROUP_EXTREMES_BY_AIRPORT = """
WITH measured AS (
  SELECT airport_ident, id AS runway_id, length_ft, width_ft,
    row_number() OVER (PARTITION BY airport_ident ORDER BY length_ft DESC, id ASC, width_ft ASC NULLS FIRST) AS hi,
    row_number() OVER (PARTITION BY airport_ident ORDER BY length_ft ASC, id ASC, width_ft ASC NULLS FIRST) AS lo,
    count(*) OVER (PARTITION BY airport_ident) AS n
  FROM runways WHERE length_ft IS NOT NULL)
SELECT airport_ident, 'longest' AS runway_type, runway_id, length_ft, width_ft FROM measured WHERE hi = 1 AND n >= 2
UNION ALL
SELECT airport_ident, 'shortest' AS runway_type, runway_id, length_ft, width_ft FROM measured WHERE lo = 1 AND n >= 2
"""

CHECK_NOT_NULL = f"SELECT {_AIRPORT_COLS} FROM airports WHERE ident IS NULL"

CHECK_ACCEPTED_VALUES = """
SELECT surface AS value, CAST(count(*) AS BIGINT) AS n FROM runways
WHERE surface IS NOT NULL
  AND surface NOT IN ('ASP', 'CON', 'TURF', 'GRASS', 'GRVL', 'DIRT', 'WATER')
GROUP BY surface
"""

CHECK_UNIQUE_KEY = """
SELECT ident, CAST(count(*) AS BIGINT) AS n FROM airports GROUP BY ident HAVING count(*) > 1
"""

# job name -> SQL stating its rows
BY_JOB = {
    "stage_airports": STAGE_AIRPORTS,
    "stage_countries": STAGE_COUNTRIES,
    "stage_runways": STAGE_RUNWAYS,
    "star_projection": STAR_PROJECTION,
    "filter_not_null": FILTER_NOT_NULL,
    "project_rename": PROJECT_RENAME,
    "row_count": ROW_COUNT,
    "join_airport_country": JOIN_AIRPORT_COUNTRY,
    "join_runway_airport": JOIN_RUNWAY_AIRPORT,
    "join_three_way": JOIN_THREE_WAY,
    "group_extremes_by_airport": GROUP_EXTREMES_BY_AIRPORT,
    "check_not_null": CHECK_NOT_NULL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_unique_key": CHECK_UNIQUE_KEY,
}

_DELIVERIES = """
WITH deliveries AS (
  SELECT file_name, received_at, min(feed) AS feed FROM feed_lines GROUP BY file_name, received_at)
"""

# Monday to Friday at 02:00 UTC, the first run at or after arrival
FEED_RUN_ASSIGNMENT = _DELIVERIES + """,
stamped AS (
  SELECT *, epoch_us(received_at) AS us FROM deliveries),
first_day AS (
  SELECT *, CASE WHEN us <= (us // 86400000000) * 86400000000 + 7200000000
                 THEN us // 86400000000 ELSE us // 86400000000 + 1 END AS day
  FROM stamped)
SELECT file_name, received_at, feed,
       to_timestamp((day + CASE ((day + 3) % 7) WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END)
                    * 86400 + 7200) AS run_at
FROM first_day
"""

_HEADERS = {
    "countries": "id,code,name,continent,wikipedia_link,keywords",
    "airports": ("id,ident,type,name,latitude_deg,longitude_deg,elevation_ft,continent,iso_country,"
                 "iso_region,municipality,scheduled_service,gps_code,iata_code,local_code,home_link,"
                 "wikipedia_link,keywords"),
    "runways": ("id,airport_ref,airport_ident,length_ft,width_ft,surface,lighted,closed,le_ident,"
                "le_latitude_deg,le_longitude_deg,le_elevation_ft,le_heading_degT,"
                "le_displaced_threshold_ft,he_ident,he_latitude_deg,he_longitude_deg,"
                "he_elevation_ft,he_heading_degT,he_displaced_threshold_ft"),
}

HEADER_CHECK = _DELIVERIES + """,
headers AS (
  SELECT DISTINCT file_name, received_at,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS header
  FROM feed_lines WHERE line_no = 1),
declared(feed, names) AS (VALUES """ + ", ".join(
    f"('{feed}', '{names}')" for feed, names in _HEADERS.items()) + """)
SELECT d.file_name, d.received_at, d.feed,
       coalesce(list_transform(string_split(h.header, ','),
                               lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN x[2:-2] ELSE x END)
                = string_split(n.names, ','), false) AS header_ok
FROM deliveries d
LEFT JOIN headers h ON d.file_name = h.file_name AND d.received_at = h.received_at
LEFT JOIN declared n ON d.feed = n.feed
"""

BY_JOB["feed_run_assignment"] = FEED_RUN_ASSIGNMENT
BY_JOB["header_check"] = HEADER_CHECK

UNMATCHED_JOIN_KEYS = """
WITH runway_keys AS (
  SELECT airport_ident AS key, CAST(count(*) AS BIGINT) AS rows FROM runways GROUP BY airport_ident),
airport_keys AS (
  SELECT iso_country AS key, CAST(count(*) AS BIGINT) AS rows FROM airports GROUP BY iso_country)
SELECT 'runway_airport' AS join_name, key,
       CASE WHEN key IS NULL THEN 'null'
            WHEN EXISTS (SELECT 1 FROM airports a WHERE upper(trim(a.ident)) = upper(trim(key)))
              THEN 'near_match'
            ELSE 'unknown' END AS reason, rows
FROM runway_keys
WHERE key IS NULL OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.ident = key)
UNION ALL
SELECT 'airport_country', key,
       CASE WHEN key IS NULL THEN 'null'
            WHEN EXISTS (SELECT 1 FROM countries c WHERE upper(trim(c.code)) = upper(trim(key)))
              THEN 'near_match'
            ELSE 'unknown' END, rows
FROM airport_keys
WHERE key IS NULL OR NOT EXISTS (SELECT 1 FROM countries c WHERE c.code = key)
"""

BY_JOB["unmatched_join_keys"] = UNMATCHED_JOIN_KEYS

# Measured runways per country and surface class (trimmed, upper-cased, blank as null);
# rejected rows are those the accepted-values check flags.
RUNWAY_SURFACE_MIX = """
WITH base AS (
  SELECT r.surface, c.code AS country_code, c.name AS country_name
  FROM runways r
  JOIN airports a ON r.airport_ident = a.ident
  JOIN countries c ON a.iso_country = c.code
  WHERE r.length_ft IS NOT NULL),
mix AS (
  SELECT country_code, country_name, nullif(upper(trim(surface)), '') AS surface_class,
         CAST(count(*) AS BIGINT) AS runway_count,
         CAST(count(*) FILTER (WHERE surface IS NOT NULL AND surface NOT IN
              ('ASP', 'CON', 'TURF', 'GRASS', 'GRVL', 'DIRT', 'WATER')) AS BIGINT) AS rejected_count,
         CAST(count(DISTINCT surface) AS BIGINT) AS spellings
  FROM base GROUP BY 1, 2, 3)
SELECT *, runway_count / sum(runway_count) OVER (PARTITION BY country_code, country_name) AS share
FROM mix
"""

# Per feed and due run (the first weekday 02:00 UTC run after the day in the file name),
# files dated for it, how many first arrived after it, re-sent files and the worst delay.
DELIVERY_LATENCY = _DELIVERIES + """,
per_file AS (
  SELECT file_name, min(feed) AS feed, min(received_at) AS first_at, count(*) AS deliveries
  FROM deliveries GROUP BY file_name),
dated AS (
  SELECT *, epoch_us(first_at) AS us,
         date_diff('day', DATE '1970-01-01',
                   CAST(try_strptime(regexp_extract(file_name, '^[^_]+_([0-9]{8})_', 1), '%Y%m%d')
                        AS DATE)) + 1 AS day_after
  FROM per_file),
due AS (
  SELECT *, (day_after + CASE ((day_after + 3) % 7) WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END)
            * 86400000000 + 7200000000 AS due_us
  FROM dated)
SELECT feed, to_timestamp(due_us // 1000000) AS run_at,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE us > due_us) AS BIGINT) AS late_files,
       CAST(count(*) FILTER (WHERE deliveries > 1) AS BIGINT) AS resent_files,
       max(CASE WHEN us > due_us THEN CAST(us - due_us AS DOUBLE) / 3600000000 END) AS max_hours_late
FROM due GROUP BY 1, 2
"""

BY_JOB["runway_surface_mix"] = RUNWAY_SURFACE_MIX
BY_JOB["delivery_latency"] = DELIVERY_LATENCY
