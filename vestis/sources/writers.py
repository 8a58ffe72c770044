"""Sinks: stage tables written by executors, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vestis.session import shuffles_freed


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite ``path`` with ``df`` (header CSV when ``fmt`` is csv)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    with shuffles_freed(df.sparkSession):
        writer.save(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
