"""Batch ingest jobs: raw export to clean stage tables, with quarantine.

Each job reads its input with the declared schema (failing when a required
column is missing), turns NaN into null, sets aside rows that cannot be
attributed to a customer and writes the clean table, replacing earlier
output.  Values are otherwise kept exactly as exported; repeated rows are kept
because downstream costing counts every exported line and contact record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.sources.readers import read_table
from vestis.sources.writers import read_back, write_table


def _split_on_customer(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = F.col("customer_id").isNotNull()
    return df.where(known), df.where(~known)


def ingest_with_quarantine(spark: SparkSession, src: str, out_dir: str, name: str,
                           fmt: str = "parquet") -> DataFrame:
    """Write ``out_dir/<name>`` (rows with a customer) and
    ``out_dir/<name>_quarantine`` (rows without); return the written clean table."""
    df = read_table(spark, src, name, fmt)
    clean, quarantined = _split_on_customer(df)
    write_table(quarantined, f"{out_dir}/{name}_quarantine")
    write_table(clean, f"{out_dir}/{name}")
    return read_back(spark, f"{out_dir}/{name}")


def ingest_purchase_lines(spark: SparkSession, src: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean purchase-line table; lines without a customer are quarantined."""
    return ingest_with_quarantine(spark, src, out_dir, "purchase_lines", fmt)


def ingest_contact_log(spark: SparkSession, src: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per-record contact table; records without a customer are quarantined."""
    return ingest_with_quarantine(spark, src, out_dir, "contact_log", fmt)


def ingest_product_catalog(spark: SparkSession, src: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """The catalog table used by recommendations (values unchanged)."""
    df = read_table(spark, src, "product_catalog", fmt)
    write_table(df, f"{out_dir}/product_catalog")
    return read_back(spark, f"{out_dir}/product_catalog")
