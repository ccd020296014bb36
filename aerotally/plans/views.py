"""The intermediate results as SQL that the catalog can keep.

A view stored in the catalog outlives the session and may not refer to a
DataFrame, so these five are defined as text over the stored tables.  They hold
no rows: reading one after a table was replaced gives its new result, and
publishing one costs nothing.  A session that has read a table before sees a
replacement by another session after ``REFRESH TABLE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotally import schemas
from aerotally.sources import catalog


def _columns(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}`" for name in schemas.column_names(columns))


# Airports are counted by code first, so only one row a code meets the countries.
AIRPORT_COUNTS = """
WITH codes AS (
  SELECT iso_country, count(ident) AS idents FROM {airports} GROUP BY iso_country
)
SELECT countries.code AS country_code, countries.name AS country_name,
       sum(codes.idents) AS airport_count
FROM codes JOIN {countries} AS countries ON countries.code = codes.iso_country
GROUP BY countries.code, countries.name
"""

# Measured runways with their airport and country, one row for each match.
RUNWAY_PAIRS = """
SELECT runways.id AS runway_id, runways.airport_ident, located.*,
       runways.length_ft, runways.width_ft
FROM (
  SELECT airports.ident AS airport_code, airports.name AS airport_name, airports.iso_country,
         countries.code AS country_code, countries.name AS country_name
  FROM {countries} AS countries JOIN {airports} AS airports
    ON countries.code = airports.iso_country
) AS located JOIN {runways} AS runways ON located.airport_code = runways.airport_ident
WHERE runways.length_ft IS NOT NULL
"""

# Numbers the rows of each country from both ends without a task that holds a
# country, a common length or the copies of one row.  Equal rows are counted
# (``kinds``) and dealt into cells of one length and 65536 runway ids.  Rows in
# shorter, longer and earlier cells are added up from the cells' sizes; only
# within a cell are kinds put in order.  Both numberings break ties alike, so the
# place among runways of one length serves both.  Copies are expanded at the end,
# 65536 at a time.  ``airport_code`` and ``country_code`` equal the columns they were
# joined on, so they are not moved with the rows but named at the end.
NUMBERED_RUNWAYS = """
WITH kinds AS (
  SELECT runway_id, airport_ident, airport_name, length_ft, width_ft, iso_country, country_name,
         count(*) AS copies, coalesce(runway_id div 65536, -9223372036854775808) AS id_range
  FROM {pairs}
  GROUP BY runway_id, airport_ident, airport_name, length_ft, width_ft, iso_country, country_name
), cells AS (
  SELECT iso_country, length_ft, id_range, sum(copies) AS held
  FROM kinds GROUP BY iso_country, length_ft, id_range
), lengths AS (
  SELECT iso_country, length_ft,
         sum(held) OVER (PARTITION BY iso_country ORDER BY length_ft DESC) - held AS longer,
         sum(held) OVER (PARTITION BY iso_country ORDER BY length_ft) - held AS shorter
  FROM (SELECT iso_country, length_ft, sum(held) AS held
        FROM cells GROUP BY iso_country, length_ft)
), starts AS (
  SELECT cells.iso_country, cells.length_ft, id_range, longer, shorter,
         sum(held) OVER (PARTITION BY cells.iso_country, cells.length_ft ORDER BY id_range)
           - held AS earlier
  FROM cells JOIN lengths ON cells.iso_country = lengths.iso_country
                         AND cells.length_ft = lengths.length_ft
), placed AS (
  SELECT *, sum(copies) OVER (
    PARTITION BY iso_country, length_ft, id_range
    ORDER BY runway_id, airport_ident, airport_name, country_name, width_ft
  ) - copies AS ahead
  FROM kinds
), expanded AS (
  SELECT *, explode(sequence(65536 * block + 1, least(65536 * (block + 1), copies))) AS copy
  FROM (SELECT *, explode(sequence(0, (copies - 1) div 65536)) AS block FROM placed)
)
SELECT runway_id, airport_ident, airport_ident AS airport_code, airport_name,
       expanded.length_ft, width_ft, expanded.iso_country,
       expanded.iso_country AS country_code, country_name,
       cast(longer + earlier + ahead + copy AS int) AS longest_rank,
       cast(shorter + earlier + ahead + copy AS int) AS shortest_rank
FROM expanded JOIN starts ON expanded.iso_country = starts.iso_country
                         AND expanded.length_ft = starts.length_ft
                         AND expanded.id_range = starts.id_range
"""

VIEWS = {
    "stage_countries": f"SELECT {_columns(schemas.COUNTRY_COLUMNS)} FROM {{countries}}",
    "stage_airports": f"SELECT {_columns(schemas.AIRPORT_COLUMNS)} FROM {{airports}}",
    "stage_runways": f"SELECT {_columns(schemas.RUNWAY_COLUMNS)} FROM {{runways}}",
    "airport_counts": AIRPORT_COUNTS,
    "ranked_runways": NUMBERED_RUNWAYS.replace("{pairs}", f"({RUNWAY_PAIRS})"),
}


def publish(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Creates or replaces one of ``VIEWS`` over the stored tables of ``namespace``."""
    tables = {table: catalog.full_name(spark, table, namespace)
              for table in ("countries", "airports", "runways")}
    return catalog.publish_stored_view(spark, name, VIEWS[name].format(**tables), namespace)


def row_counts(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """``view_name`` and ``row_count`` of each view, read by a session of its own."""
    reader = spark.newSession()
    rows = [(name, reader.table(catalog.full_name(spark, name, namespace)).count())
            for name in VIEWS]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")
