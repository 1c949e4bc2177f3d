"""Loading airports and routes from the delimited files in which they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_dir
from quarry.sources.files import read_declared_csv

AIRPORTS_DDL = (
    "airport_id bigint, name string, city string, country string, iata string, icao string, latitude double, "
    "longitude double, altitude int, timezone string, dst string, tz_database string, kind string, source string"
)
ROUTES_DDL = (
    "airline string, airline_id int, src_airport string, src_airport_id bigint, dst_airport string, "
    "dst_airport_id bigint, codeshare string, stops int, equipment string"
)


def load_flight_files(spark: SparkSession, airports_path: str, routes_path: str, target: str | None = None) -> DataFrame:
    """Read both sets of headerless files and store them as the tables the graph jobs read.

    Text in the files may be quoted, with quotes doubled inside, and then hold
    commas and line breaks; ``\\N`` stands for null.  The tables
    ``airports.parquet`` and ``routes.parquet`` go to ``target``, a new folder
    unless named.  Returns the stored airports.
    """
    target = target or run_dir(spark, "flight_files")
    for name, path, schema in (("airports", airports_path, AIRPORTS_DDL), ("routes", routes_path, ROUTES_DDL)):
        read_declared_csv(spark, path, schema, escape='"', multi_line=True).write.parquet(f"{target}/{name}.parquet")
    return spark.read.schema(AIRPORTS_DDL).parquet(f"{target}/airports.parquet")
