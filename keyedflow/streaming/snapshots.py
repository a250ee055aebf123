"""Tables kept up to date by a stream and published as whole snapshots, one for each micro-batch.

A snapshot is complete or not there at all for its readers, which take the newest complete one while the stream goes
on. A micro-batch starts from the snapshot of the one before it in the same checkpoint, so a repeated micro-batch gives
the same table, and a stream begun afresh ignores what an earlier one left in the folder.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Older snapshots made by the same run are removed; this many stay for readers that have begun on them.
KEPT_SNAPSHOTS = 3


def key_bucket(key: Column | str, buckets: int) -> Column:
    """The bucket of a key, 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class SnapshotTable:
    """The table below ``path``; ``schema`` names its columns, those it is partitioned by (``by``) included."""

    def __init__(self, spark: SparkSession, path: str, schema: str, by: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.by = spark, path, schema, list(by)
        self.run = time.time_ns() // 1_000_000
        self._made: list[str] = []

    def _folders(self) -> list[tuple[int, int, str]]:
        """Run, batch and folder of every complete snapshot, oldest first."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(f"{self.path}/run=*/batch=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = [str(status.getPath().getParent().toString()) for status in found]
        return sorted((int(x.split("/run=")[1].split("/")[0]), int(x.rsplit("=", 1)[1]), x) for x in folders)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folders[-1])

    def current(self) -> DataFrame:
        """The newest snapshot; no rows before the first one."""
        return self._read([x[-1] for x in self._folders()])

    def before(self, batch_id: int) -> DataFrame:
        """What micro-batch ``batch_id`` starts from: the newest snapshot of the one before; nothing for the first."""
        if not batch_id:
            return self._read([])
        found = [folder for _, batch, folder in self._folders() if batch == batch_id - 1]
        if not found:
            raise FileNotFoundError(f"{self.path} lacks the snapshot of micro-batch {batch_id - 1}")
        return self._read(found)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write the table as micro-batch ``batch_id`` leaves it."""
        folder = f"{self.path}/run={self.run}/batch={batch_id}"
        writer = df.write.mode("overwrite")
        (writer.partitionBy(*self.by) if self.by else writer).parquet(folder)
        if folder not in self._made:
            self._made.append(folder)
        while len(self._made) > KEPT_SNAPSHOTS:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
