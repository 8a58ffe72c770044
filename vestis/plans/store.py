"""A stage store: saved stage tables and fitted models for one set of inputs.

Later stages read earlier stages' saved tables (the profit map reads the saved
scores, predictions and costs), and expensive fits (the boosted-tree model,
the factorisation) are kept for scoring runs.  The store lives in the shared
working folder under a key derived from the input files, the parameters and
the library's own source, so changed inputs or code never read stale results.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.session import store_dir
from vestis.sources.readers import Tables
from vestis.sources.writers import write_table

_CODE_HASH: str | None = None


def _code_hash() -> str:
    global _CODE_HASH
    if _CODE_HASH is None:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.sha1()
        for folder, inner, files in os.walk(root):
            inner[:] = sorted(set(inner) - {"llm"})  # corpus operators take no part in customer stages
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        digest.update(name.encode())
                        digest.update(fh.read())
        _CODE_HASH = digest.hexdigest()[:16]
    return _CODE_HASH


def _file_identity(spark: SparkSession, path: str) -> str:
    """The path with the names, sizes and times of its files, in any file system Spark reads."""
    try:
        files = spark.read.format("binaryFile").load(path)  # only what is selected is read: no contents
    except AnalysisException:
        return f"{path}: absent"
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{path}: {row[0]} {row[1]}"


def input_key(tables: Tables, extra: object = None) -> str:
    names = ("purchase_lines", "product_catalog", "revenue_labels", "contact_log", "campaign_audience")
    ident = [_file_identity(tables.spark, tables.path(n)) for n in names if tables.only is None or n in tables.only]
    blob = json.dumps({"inputs": ident, "extra": repr(extra), "code": _code_hash()}, sort_keys=True)
    return hashlib.sha1(blob.encode()).hexdigest()[:20]


def folder_key(folder: str) -> str:
    """A short name for an input folder, whatever its files hold today."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def lasting_output(spark: SparkSession, folder: str, name: str) -> str:
    """Where the jobs on an input folder keep the output ``name`` from run to run."""
    return store_dir(spark, "outputs", folder_key(folder), name)


class StageStore:
    """Saved stages of one run, keyed by its inputs and its settings (``extra``)."""

    def __init__(self, spark: SparkSession, tables: Tables, root: str | None = None, extra: object = None):
        self.spark, self.tables, self.extra, self._root = spark, tables, extra, root

    @property
    def root(self) -> str:
        """The store's folder; the inputs are looked at when it is first needed."""
        if self._root is None:
            self._root = store_dir(self.spark, input_key(self.tables, self.extra))
        return self._root

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def read(self, stage: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(stage))
        except AnalysisException:
            return None

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        write_table(df, self.path(stage))
        return self.spark.read.parquet(self.path(stage))

    def table(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The saved stage, building and saving it first when absent."""
        saved = self.read(stage)
        if saved is not None:
            return saved
        return self.write(stage, build())

    def model(self, name: str, fit: Callable[[], object], loader) -> object:
        """A saved fitted model, fitting and saving it first when absent."""
        path, mark = self.path(f"models/{name}"), f"models/{name}-saved"
        if self.read(mark) is not None:  # written last, so the model is whole
            return loader.load(path)
        model = fit()
        model.write().overwrite().save(path)
        self.write(mark, self.spark.range(1))
        return model
