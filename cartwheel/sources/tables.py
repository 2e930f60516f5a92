"""Read the raw retail tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import RAW
from cartwheel.sources.ranges import read_in_ranges


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table from the Parquet folder ``base``, with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(base, name))


#: Keys of the state tables, in the order of code points whatever the database's own order of text.
STATE_KEYS = {"personalized_offers": 'offer_id COLLATE "C"', "active_sessions": 'session_id COLLATE "C"'}
STATE_PARTS = 64


def state_table_scan(spark: SparkSession, location: str, table: str,
                     properties: dict | None = None, parts: int = STATE_PARTS) -> DataFrame:
    """Read an operational state table (offers, sessions).

    ``location`` is either a folder of Parquet snapshots or a JDBC URL, in
    which case the table is read through Spark's JDBC source with the given
    connection properties, in ``parts`` key ranges at once if its key is known.
    Its declared schema is applied either way.
    """
    if location.startswith("jdbc:"):
        if table in STATE_KEYS:
            df = read_in_ranges(spark, location, table, STATE_KEYS[table], parts, properties)
        else:
            df = spark.read.jdbc(location, table, properties=properties or {})
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in RAW[table].fields])
    return read_raw(spark, location, table)


def replace_table(df: DataFrame, name: str, database: str | None = None,
                  location: str | None = None, path: str | None = None) -> DataFrame:
    """Create or replace the catalog table ``[database.]name`` from ``df``; later steps scan it by name.

    The database is created on demand, at ``location`` when given (shared
    storage on a cluster). Later steps read the table by name. With ``path``, a
    new folder, the data goes there and the files of the earlier version stay.
    """
    spark = df.sparkSession
    if database:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        name = f"`{database}`.`{name}`"
    writer = df.write.mode("overwrite").format("parquet")
    (writer.option("path", path) if path else writer).saveAsTable(name)
    return spark.table(name)


def point_table(spark: SparkSession, name: str, database: str, location: str, path: str) -> str:
    """Let the catalog table ``database.name`` read the Parquet folder ``path`` and return its quoted name.

    An existing table of the same columns only moves there, so views on it go on and show the new rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    full, types = f"`{database}`.`{name}`", spark.read.parquet(path).dtypes
    if spark.catalog.tableExists(full) and spark.table(full).dtypes == types:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")  # the files of an external table stay
        spark.catalog.createTable(full, path, "parquet")
    return full


def stored_tables(spark: SparkSession, database: str, column: str) -> list[str]:
    """Quoted names of the tables in ``database`` that have ``column``; views hold no rows of their own and are left out."""
    if not spark.catalog.databaseExists(database):
        return []
    names = [f"`{database}`.`{t.name}`" for t in spark.catalog.listTables(database) if t.tableType in ("MANAGED", "EXTERNAL")]
    return [name for name in names if column in spark.table(name).columns]


def move_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df``, which may read the table ``name``, to the new folder ``path`` and let the table read from there."""
    df.write.parquet(path)
    df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    df.sparkSession.catalog.refreshTable(name)
