"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from qtlforge.session import shared_dir


class Workspace:
    """A new folder for the tables that one run writes and reads again.

    Written tables cut the lineage: a lost executor costs the running stage only.
    The last result may read them lazily, so ``remove`` takes single tables that
    are no longer needed, and only ones that this workspace wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self.count = 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write the table and return it as read back."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        return out

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` returned."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)
