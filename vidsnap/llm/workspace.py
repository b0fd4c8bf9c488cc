"""Tables that one run writes to the shared scratch folder and reads again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare, scratch_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed_at_once(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries run inside go when each query ends, not when
    Spark's driver next collects its garbage."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


class Workspace:
    """A new folder under the shared checkpoint folder for one run.

    ``save`` cuts a plan: later steps read the written files, so a lost
    executor costs only the tasks it was running.  ``drop`` removes a table
    that this workspace wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = prepare(spark)
        self.root = scratch_dir(spark, name)
        self._saved: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str = "snappy", **options: int) -> DataFrame:
        if name in self._saved:
            raise ValueError(f"{name} is already written")
        path = f"{self.root}/{name}"
        with shuffles_removed_at_once(self.spark):
            df.write.options(**options).parquet(path, compression=compression)
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._saved.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
