"""Reading the stored tables.

Every table is one Parquet dataset below a folder, named after the table.
Reads are lazy: Catalyst pushes column selections and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITY_LIST = "city_list"
FETCH_CURSORS = "fetch_cursors"
FETCH_RESPONSES = "fetch_responses"
MESSAGE_LOG = "weather_messages"
DAILY_TABLE = "daily_weather"
DASHBOARD_REQUESTS = "dashboard_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored below ``folder``."""
    return spark.read.parquet(table_path(folder, name))
