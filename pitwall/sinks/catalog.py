"""Table definitions for the stored tables, created only when absent."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Stored tables written by the loader and the season builder, with their
# partition column. Ids are strings on the sheet path and integers on the feed path.
STORED_TABLES = {
    "constructors": ("id string, name string", None),
    "drivers": ("id string, name string", None),
    "tracks": ("id string, name string", None),
    "qualifying_results": (
        "id bigint, year int, track_code string, driver_code string, constructor_code string, position string, "
        "starting_grid int, file_name string, line_no int", "year"),
    "race_results": (
        "id bigint, year int, track_code string, driver_code string, constructor_code string, position string, "
        "starting_grid int, file_name string, line_no int", "year"),
    "race_documents": (
        "race_id int, meeting_key string, circuit_key string, date string, quali_positions string, "
        "race_positions string, year int", "year"),
    "season_constructors": ("year int, constructor_id int, constructor_name string", None),
    "season_drivers": ("year int, driver_id int, driver_name string, team_name string, country_code string", None),
    "season_tracks": (
        "year int, track_id int, track_name string, circuit_key string, country_name string, location string", None),
}


def create_tables_if_absent(spark: SparkSession, location: str, database: str = "default") -> list[str]:
    """Register every stored table as a Parquet table under ``location``.

    Existing tables are left alone (``IF NOT EXISTS``). Parquet tables take no
    keys or NOT NULL rules that Spark enforces; the sinks enforce them.
    Returns the qualified names.
    """
    names = []
    for name, (columns, partition) in STORED_TABLES.items():
        qualified = f"{database}.{name}"
        part = f" PARTITIONED BY ({partition})" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet{part} "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        names.append(qualified)
    return names
