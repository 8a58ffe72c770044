"""Readers for the input tables, with declared schemas and normalisation.

A table is read with its declared schema (``vestis.sources.schemas``); a
required column missing from the file is an error, optional columns missing
from the file are simply absent from the result, and every NaN double becomes
null.  Extra file columns are dropped.  Parquet is the default format; header
CSV, ORC and JSON are read the same way, cast by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions.expr import clean_doubles
from vestis.sources.schemas import REQUIRED, SCHEMAS


class MissingColumnError(ValueError):
    """A required input column is absent."""


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns, cast to declared types and turn NaN into null."""
    present = set(df.columns)
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks required column(s): {', '.join(missing)}")
    fields = [f for f in SCHEMAS[name].fields if f.name in present]
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    return clean_doubles(typed)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table (``name`` selects its declared schema)."""
    return conform(_load(spark, path, fmt), name)


def read_purchase_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "purchase_lines", fmt)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "product_catalog", fmt)


def read_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "revenue_labels", fmt)


def read_contacts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "contact_log", fmt)


def read_audience(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "campaign_audience", fmt)


def customer_lines(lines: DataFrame) -> DataFrame:
    """Lines that belong to a customer: null customer ids are left out."""
    return lines.where(F.col("customer_id").isNotNull())


def audience_customers(audience: DataFrame) -> DataFrame:
    """Distinct non-null customers over all campaign lists."""
    return audience.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


class Tables:
    """The input tables of one run, read lazily from a folder of Parquet files.

    ``only`` names the tables the run is given, where it shall not see all."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", only: Sequence[str] | None = None):
        self.spark, self.folder, self.fmt = spark, folder, fmt
        self.only = None if only is None else tuple(sorted(only))
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.folder, name, self.fmt), name, self.fmt)
        return self._cache[name]

    def find(self, name: str) -> DataFrame | None:
        """An optional table, or None if the run is not given one.

        Only a missing path counts as absent; any other failure is an error."""
        if self.only is not None and name not in self.only:
            return None
        try:
            return self._get(name)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    @property
    def raw_lines(self) -> DataFrame:
        """All purchase lines, null customers included."""
        return self._get("purchase_lines")

    @property
    def lines(self) -> DataFrame:
        """Purchase lines with a customer."""
        return customer_lines(self.raw_lines)

    @property
    def catalog(self) -> DataFrame:
        return self._get("product_catalog")

    @property
    def labels(self) -> DataFrame:
        return self._get("revenue_labels")

    @property
    def contacts(self) -> DataFrame:
        return self._get("contact_log")

    @property
    def audience(self) -> DataFrame:
        return self._get("campaign_audience")

    def path(self, name: str) -> str:
        return table_path(self.folder, name, self.fmt)
