"""Tables that are replaced or added to while others read them.

A write is finished once its folder has Spark's ``_SUCCESS`` file.  Readers take
finished folders only, so they never meet a half-written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aislewise.sinks.files import write_batch_folder


def finished(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers n, in order, of the finished folders ``path/key=n``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{path}/{key}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


class OwnFolders:
    """Folders that this object has written, to be removed once they are out of
    use.  Those of earlier runs are left to the storage's own retention."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def add(self, number: int, path: str) -> None:
        self.paths[number] = path

    def remove_below(self, number: int) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for old in [n for n in self.paths if n < number]:
            path = hadoop.Path(self.paths.pop(old))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class Snapshot:
    """A table that is replaced as a whole: each version gets its own folder,
    and readers take the newest finished one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.own = OwnFolders(spark)

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the next version and return its folder.  The version
        before stays for those who still read it."""
        done = finished(self.spark, self.path, "version")
        number = done[-1] + 1 if done else 0
        folder = f"{self.path}/version={number}"
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
        self.own.add(number, folder)
        self.own.remove_below(number - 1)
        return folder

    def read(self) -> DataFrame:
        """The newest version."""
        return self.spark.read.parquet(f"{self.path}/version={finished(self.spark, self.path, 'version')[-1]}")


class BatchSums:
    """A summary kept as the sums of each micro-batch, which ``add`` adds up.

    A batch only writes its own sums, under its number, so a replay replaces
    them.  Every ``every`` batches the closed ones are added up into one total;
    readers take the newest total and the batches after it, however long the
    stream has run.
    """

    def __init__(self, spark: SparkSession, path: str, add: Callable[[DataFrame], DataFrame],
                 schema: T.StructType | str | None = None, every: int = 100):
        self.spark, self.path, self.add, self.schema, self.every = spark, path.rstrip("/"), add, schema, every
        self.own = OwnFolders(spark)

    def write(self, sums: DataFrame, batch_id: int) -> None:
        write_batch_folder(sums, self.path, batch_id)
        self.own.add(batch_id, f"{self.path}/batch_id={batch_id}")
        if batch_id and batch_id % self.every == 0:
            self.compact(batch_id - 1)  # a batch starts only after all before it are committed

    def compact(self, last: int) -> None:
        """Add up all batches to ``last`` in one total.  Batch folders go one
        total later, when no reader needs them."""
        totals = finished(self.spark, self.path, "total_to")
        if last in totals:
            return
        self._added(totals, last).write.mode("overwrite").parquet(f"{self.path}/total_to={last}")
        self.own.remove_below((totals or [0])[-1])

    def read(self) -> DataFrame:
        """The current summary."""
        return self._added(finished(self.spark, self.path, "total_to"))

    def _added(self, totals: list[int], last: int | None = None) -> DataFrame:
        closed = totals[-1] if totals else -1
        paths = [f"{self.path}/total_to={closed}"] if totals else []
        paths += [f"{self.path}/batch_id={n}" for n in finished(self.spark, self.path, "batch_id")
                  if n > closed and (last is None or n <= last)]
        if not paths and self.schema:
            return self.add(self.spark.createDataFrame([], self.schema))
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return self.add(reader.parquet(*paths))
