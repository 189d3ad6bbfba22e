"""Readers for the Parquet tables of a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_stats")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_lines")


def arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_events")


def over_table(fn: Callable[[DataFrame], DataFrame], table: str = "match_stats"
               ) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap a DataFrame job as ``job(spark, data_dir)`` reading one table of a folder."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_table(spark, data_dir, table))
    run.__name__ = f"{fn.__name__}_from_dir"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Run :func:`{fn.__name__}` over ``{table}`` of a data folder."
    return run
