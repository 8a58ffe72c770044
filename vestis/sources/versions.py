"""Outputs that are replaced as a whole: complete folders, of which the latest counts.

A job writes to a folder of its own and announces it when it is complete.  A job
that fails before leaves the earlier output in use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class Versions:
    """The versions of one output, listed in a small table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/versions"

    def add(self, folder: str, details: Sequence[str] = ()) -> None:
        """Make the complete ``folder`` the current version."""
        row = (folder, list(details), dt.datetime.now(dt.timezone.utc).isoformat())
        (self.spark.createDataFrame([row], "folder string, details array<string>, added_at string")
         .coalesce(1).write.mode("append").parquet(self.path))

    def latest(self) -> Row | None:
        """``folder`` and ``details`` of the current version, or None before the first."""
        try:
            return self.spark.read.parquet(self.path).orderBy(F.desc("added_at")).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self) -> DataFrame | None:
        """The current version as a table."""
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest["folder"])
