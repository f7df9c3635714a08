"""A lasting table on files with one row per key, loaded in parts.

The store is cut into parts.  A load merges its rows with the parts that they
fall in, writes those parts to new folders, and then publishes a new version: a
list of the folders that hold each part.  Publishing is one rename, so readers see
the store before or after a load, never between, and a load that fails changes nothing.

Of several rows with one key, the one that is greatest in ``order`` stays, whole.
So the store doesn't depend on how rows are split into loads, in which order they
come, or whether some are loaded again.  One load may run at a time.  Folders of
earlier versions are kept; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackstream.session import ensure_checkpoint_dir

PART = "_part"


class KeyedStore:
    """The store at ``path`` for rows of ``schema``; ``part`` gives the part's name from the ``keys`` of a row."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], order: list[str], part: Column):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.part = keys, order, part

    def _folder(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """Numbers of all versions, the latest last."""
        system, folder = self._folder("versions")
        return sorted(int(entry.getPath().getName()) for entry in system.listStatus(folder)) if system.exists(folder) else []

    def _parts(self, version: int | None = None) -> dict[str, str]:
        """Folder of each part in a version, by default the latest."""
        known = self.versions()
        if not known:
            return {}
        listed = self.spark.read.schema("part string, folder string").parquet(f"{self.path}/versions/{version or known[-1]:012d}")
        return {row.part: row.folder for row in listed.collect()}

    def _read_parts(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _publish(self, parts: dict[str, str]) -> None:
        staged = f"staged/{uuid.uuid4().hex}"
        listed = self.spark.createDataFrame(sorted(parts.items()), "part string, folder string")
        listed.coalesce(1).write.parquet(f"{self.path}/{staged}")
        system, source = self._folder(staged)
        _, target = self._folder(f"versions/{max(self.versions(), default=0) + 1:012d}")
        system.mkdirs(target.getParent())
        if system.exists(target) or not system.rename(source, target):
            raise RuntimeError(f"{self.path} was changed by another load; run this one again")

    def _greatest(self, rows: DataFrame) -> DataFrame:
        row = F.struct(*[name for name in self.schema.names if name not in self.keys])
        best = rows.groupBy(*self.keys).agg(F.max_by(row, F.struct(*self.order)).alias("row"))
        return best.select(*[name if name in self.keys else f"row.{name}" for name in self.schema.names])

    def load(self, rows: DataFrame) -> None:
        """Merge rows with keys into the store.  Only the parts in which they fall are read and rewritten."""
        ensure_checkpoint_dir(self.spark)
        incoming = self._greatest(rows.select(*self.schema.names)).checkpoint()
        touched = [row[0] for row in incoming.select(self.part).distinct().collect()]
        if not touched:
            return
        parts = self._parts()
        merged = incoming.union(self._read_parts([parts[part] for part in touched if part in parts]))
        folder = f"data/{uuid.uuid4().hex}"
        self._greatest(merged).withColumn(PART, self.part).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        self._publish({**parts, **{part: f"{folder}/{PART}={part}" for part in touched}})

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, by default the latest; empty before the first load."""
        return self._read_parts(sorted(self._parts(version).values()))
