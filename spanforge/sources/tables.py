"""Typed readers of the input tables.

Every table is read with its declared schema from ``<data_dir>/<name>.parquet``.
Selecting columns and filtering after the read keeps Parquet column pruning and
predicate pushdown in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_span_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of a span log, unchanged: ids stay exact ``decimal(20,0)``."""
    return spark.read.schema(schemas.SPAN_LOG).parquet(path)


def read_query_log(spark: SparkSession, path: str) -> DataFrame:
    """The query log's id, initial id, type, event time and date columns."""
    return (
        spark.read.schema(schemas.QUERY_LOG)
        .parquet(path)
        .select("query_id", "initial_query_id", "type", "event_time", "event_date")
    )


class Tables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def span_log(self) -> DataFrame:
        return read_span_log(self.spark, self.path("span_log"))

    def query_log(self) -> DataFrame:
        """Full query log, all eight columns."""
        return read_table(self.spark, self.data_dir, "query_log")

    def sessions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "sessions")

    def app_spans(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "app_spans")

    def nodes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "nodes")

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "requests")

    def table_access(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "table_access")


def month_of(col) -> F.Column:
    """``year * 100 + month`` of a date or timestamp, the partition key of the tables."""
    return (F.year(col) * 100 + F.month(col)).cast("int")
