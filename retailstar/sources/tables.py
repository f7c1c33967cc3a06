"""Named tables and models that outlive a run, each kept under one root.

Replacing a table writes a new version next to the old one and then adds a row
to the version log. A name always means its latest logged version, so a reader
sees either the old rows or the new ones, a write that failed half way is never
seen, and a job that still reads an older version keeps its files.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.sources.storage import shared_root

LOG_SCHEMA = "name string, version int, folder string"


@dataclass(frozen=True)
class TableStore:
    """Tables and models under ``root``. One job at a time may write a given name."""

    spark: SparkSession
    root: str

    @classmethod
    def of_data(cls, spark: SparkSession, data_dir: str) -> TableStore:
        """The store for what is derived from one input folder: the same on every call."""
        name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/retailstar/stored-{name}")

    def _latest(self, name: str) -> tuple[int, str] | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_versions")
            row = log.where(F.col("name") == name).orderBy(F.col("version").desc()).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return (row.version, row.folder) if row else None

    def new_folder(self, name: str) -> str:
        """A path under the root for a version still to be written and published."""
        return f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"

    def publish(self, name: str, path: str) -> None:
        """Make a fully written folder of :meth:`new_folder` what ``name`` means from now on."""
        latest = self._latest(name)
        folder = path.removeprefix(f"{self.root}/")
        row = (name, latest[0] + 1 if latest else 1, folder)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")

    def has(self, name: str) -> bool:
        """True if a table or model of this name was stored."""
        return self._latest(name) is not None

    def path(self, name: str) -> str:
        """Folder of the latest version; a ``LookupError`` if nothing was stored under the name."""
        latest = self._latest(name)
        if latest is None:
            raise LookupError(f"nothing is stored under {name!r} in {self.root}")
        return f"{self.root}/{latest[1]}"

    def read(self, name: str) -> DataFrame:
        """The rows of the latest version."""
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Store ``rows`` as all that the table holds, schema included, and read them back."""
        folder = self.new_folder(name)
        rows.write.partitionBy(*partition_by).parquet(folder)
        self.publish(name, folder)
        return self.spark.read.parquet(folder)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to a table that only grows."""
        known = self.has(name)
        folder = self.path(name) if known else self.new_folder(name)
        rows.write.mode("append").parquet(folder)
        if not known:
            self.publish(name, folder)

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Store a fitted pipeline as the current model of this name."""
        folder = self.new_folder(name)
        model.write().save(folder)
        self.publish(name, folder)

    def load_model(self, name: str) -> PipelineModel:
        """The current model; a ``LookupError`` if none was stored."""
        return PipelineModel.load(self.path(name))
