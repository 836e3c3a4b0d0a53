"""Saved county-income API responses.

Each response asked for one statistic (a line code) for one year and holds one
data element per county. Responses are stored either as the table given to
the jobs (one row per response with its body under ``BEAAPI``) or as the raw
JSON documents the API returned; both readers yield the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.schema import INCOME_RESPONSES_SCHEMA


def read_income_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses: a Parquet table if ``path`` ends in .parquet, else JSON documents."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(INCOME_RESPONSES_SCHEMA).parquet(path)
    return read_income_json(spark, path)


def read_income_json(spark: SparkSession, path: str) -> DataFrame:
    """Read API response documents, one JSON document per file.

    Where a document doesn't hold its response id and fetch time, they are
    taken from the file's path (as a hash) and its modification time.
    """
    docs = spark.read.schema(INCOME_RESPONSES_SCHEMA).option("multiLine", True).json(path)
    return docs.select(
        F.coalesce("response_id", F.xxhash64(F.col("_metadata.file_path"))).alias("response_id"),
        F.coalesce("fetched_at", F.col("_metadata.file_modification_time")).alias("fetched_at"),
        "BEAAPI",
    )


def request_parameter(name: str) -> Column:
    """Value of one request parameter (matched without regard to case), or null."""
    params = F.col("BEAAPI.Request.RequestParam")
    hit = F.filter(params, lambda p: F.upper(p["ParameterName"]) == F.lit(name.upper()))
    return F.element_at(hit, 1)["ParameterValue"]


def with_request_keys(responses: DataFrame) -> DataFrame:
    """Add ``line_code`` (int) and ``request_year`` (text) from the request parameters."""
    return responses.withColumn("line_code", request_parameter("LINECODE").try_cast("int")).withColumn(
        "request_year", F.trim(request_parameter("YEAR"))
    )


def income_elements(responses: DataFrame) -> DataFrame:
    """One row per data element of every response, with its request parameters.

    Responses without data (error responses) give no rows; an element listed
    twice in a response gives two rows.
    """
    keyed = with_request_keys(responses).where(F.col("BEAAPI.Results.Data").isNotNull())
    exploded = keyed.select(
        "response_id",
        "fetched_at",
        "line_code",
        "request_year",
        F.explode("BEAAPI.Results.Data").alias("e"),
    )
    return exploded.select(
        "response_id",
        "fetched_at",
        "line_code",
        "request_year",
        F.col("e.Code").alias("code"),
        F.col("e.GeoFips").alias("geo_fips"),
        F.col("e.GeoName").alias("geo_name"),
        F.col("e.TimePeriod").alias("time_period"),
        F.col("e.CL_UNIT").alias("cl_unit"),
        F.col("e.UNIT_MULT").alias("unit_mult"),
        F.col("e.DataValue").alias("data_value"),
        F.col("e.NoteRef").alias("note_ref"),
    )
