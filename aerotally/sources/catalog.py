"""Publishing results to the Spark catalog: views, tables and namespaces.

Tables are replaced in full, never appended to.  Each write goes to a fresh
folder under the warehouse, and only after it has completed is the catalog
entry pointed at it (``ALTER TABLE ... SET LOCATION``).  Until that single
metadata change, readers see the previous complete version; a write that
fails part way leaves the published table untouched, and rerunning writes
another fresh folder, so rows are never doubled.  Earlier version folders
are left in place for time travel and for readers still scanning them.

Stored views belong to the catalog: they are SQL text over tables, so they last
and follow the tables they name.  Session views show a DataFrame to one session.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from aerotally.session import warehouse_dir

VERSIONS_FOLDER = "aerotally_versions"


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def qualified(name: str, namespace: str | None = None) -> str:
    return f"{_quote(namespace)}.{_quote(name)}" if namespace else _quote(name)


def full_name(spark: SparkSession, name: str, namespace: str | None = None) -> str:
    """The name with its database, which no session view can hide."""
    return qualified(name, namespace or spark.catalog.currentDatabase())


def ensure_namespace(spark: SparkSession, namespace: str | None) -> None:
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")


def table_exists(spark: SparkSession, name: str, namespace: str | None = None) -> bool:
    return spark.catalog.tableExists(_plain(name, namespace))


def new_version_path(spark: SparkSession, name: str, namespace: str | None = None) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    space = namespace or spark.catalog.currentDatabase()
    root = warehouse_dir(spark).rstrip("/")
    return f"{root}/{VERSIONS_FOLDER}/{space}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def point_table(spark: SparkSession, name: str, location: str,
                namespace: str | None = None, source: str = "parquet") -> DataFrame:
    """Makes catalog table ``name`` read the data at ``location``.

    An existing table with the same columns is switched with one metadata
    change; one whose columns differ is unregistered and registered again
    (only the catalog entry goes; its data stays).  A managed table is
    switched in the same way, so a failed replacement leaves its old rows; one
    with other columns is refused, since dropping it would delete data this
    library did not write.
    """
    ensure_namespace(spark, namespace)
    target = qualified(name, namespace)
    if table_exists(spark, name, namespace):
        kind = spark.catalog.getTable(_plain(name, namespace)).tableType
        if kind == "VIEW":
            raise ValueError(f"{_plain(name, namespace)} is a view; pick another name or namespace")
        current = spark.table(target).schema
        incoming = spark.read.format(source).load(location).schema
        same_columns = ([(f.name, f.dataType) for f in current]
                        == [(f.name, f.dataType) for f in incoming])
        if kind == "MANAGED" and not same_columns:
            raise ValueError(
                f"{_plain(name, namespace)} is a managed table with other columns; "
                "pick another name or namespace")
        if same_columns:
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {target}")
            return spark.table(target)
        spark.sql(f"DROP TABLE {target}")
    spark.catalog.createTable(_plain(name, namespace), path=location, source=source)
    return spark.table(target)


def _plain(name: str, namespace: str | None) -> str:
    return f"{namespace}.{name}" if namespace else name


def write_version(df: DataFrame, name: str, namespace: str | None = None) -> str:
    """Writes ``df`` to a fresh version folder and returns its location."""
    location = new_version_path(df.sparkSession, name, namespace)
    df.write.mode("errorifexists").parquet(location)
    return location


def publish_table(df: DataFrame, name: str, namespace: str | None = None) -> DataFrame:
    """Replaces table ``name`` (in ``namespace``) with the rows of ``df``; returns the table."""
    location = write_version(df, name, namespace)
    return point_table(df.sparkSession, name, location, namespace)


def table_location(spark: SparkSession, name: str, namespace: str | None = None) -> str:
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name, namespace)}")
    row = detail.where("col_name = 'Location'").select("data_type").first()
    return row[0]


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scans a stored table by its catalog name."""
    return spark.table(qualified(name, namespace))


def publish_stored_view(spark: SparkSession, name: str, query: str,
                        namespace: str | None = None) -> DataFrame:
    """Creates or replaces a view that the catalog keeps; returns it.

    Replacing is one change of the catalog, so readers always find a definition.
    """
    ensure_namespace(spark, namespace)
    view = full_name(spark, name, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return spark.table(view)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Creates or replaces session view ``name`` over ``df``; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(_quote(name))
