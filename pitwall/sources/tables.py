"""The landed input tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed input tables and their stored schemas.
TABLES = {
    "quali_sheet_rows": (
        "file_name string, line_no int, track string, position string, car_no string, "
        "driver string, team string, q1 string, q2 string, q3 string, laps string"
    ),
    "race_sheet_rows": (
        "file_name string, line_no int, track string, position string, car_no string, "
        "driver string, team string, starting_grid string, laps string, time_retired string, "
        "points string, plus_one_pt string, fastest_lap string, set_fastest_lap string, "
        "fastest_lap_time string"
    ),
    "team_code_map": "line_no bigint, unique_code string, constructor_name string",
    "driver_code_map": "line_no bigint, unique_code string, driver_name string",
    "track_code_map": "line_no bigint, unique_code string, track_name string",
    "feed_meetings": (
        "seq bigint, year int, meeting_key string, circuit_key string, circuit_short_name string, "
        "country_name string, location string, date_start string"
    ),
    "feed_sessions": "seq bigint, meeting_key string, session_key string, session_name string",
    "feed_session_times": "seq bigint, session_key string, date_start timestamp",
    "feed_laps": (
        "seq bigint, session_key string, meeting_key string, driver_number int, lap_number int, "
        "date_start timestamp"
    ),
    "feed_drivers": (
        "seq bigint, year int, driver_number int, full_name string, team_name string, "
        "country_code string"
    ),
    "position_samples": (
        "seq bigint, session_key string, meeting_key string, driver_number int, position int, "
        "date timestamp"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for all landed tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
