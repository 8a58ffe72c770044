"""Fitted models, kept by name for later applications.

A name is the caller's and says nothing of the input files, so a model goes on
scoring as new lines arrive.  Each fit is a version of its own, in use once it is
whole, so readers never meet half a model and a fit that fails changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.ml.util import DefaultParamsReader, MLWritable
from pyspark.sql import SparkSession

from vestis.session import store_dir
from vestis.sources.versions import Versions


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.root = spark, root or store_dir(spark, "models")

    def _versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        return self._versions(name).latest() is not None

    def keep(self, name: str, model: MLWritable, features: Sequence[str]) -> None:
        """Keep ``model`` with the names of its features, in order."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        model.write().save(folder)
        self._versions(name).add(folder, features)

    def load(self, name: str) -> tuple[Any, list[str]]:
        """The latest model kept under ``name``, of whatever class it is, and its features."""
        latest = self._versions(name).latest()
        if latest is None:
            raise LookupError(f"no model is kept under the name {name!r}: run the fitting job first")
        return DefaultParamsReader.loadParamsInstance(latest["folder"], self.spark), list(latest["details"])
