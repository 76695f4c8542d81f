"""Tables written one micro-batch at a time, safe to replay.

A stream's ``foreachBatch`` writes each output of batch ``B`` to
``<root>/<table>/batch_id=B``, replacing that folder.  When a batch is run
again after a failure (Spark replays the same offsets), it rewrites the same
folders with the same rows, so nothing is lost or counted twice.  Readers see
the table as the union of its batch folders, with ``batch_id`` as a column, so
a batch can read exactly what earlier batches wrote (``batch_id < B``).

A table may instead be laid out in folders by some of its columns (with
``batch_id`` among them, e.g. slice, delivery, batch, chromosome); a batch
then replaces exactly the folders it writes (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"
# The folder every table starts with, so that a table is readable (empty)
# before its first batch.
EMPTY_BATCH = -1


class BatchTables:
    """Per-batch folders of several tables under one root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, StructType],
        folders: dict[str, tuple[str, ...]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.folders = folders or {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self) -> None:
        """Write the empty first folder of every table that lacks one."""
        for table, schema in self.schemas.items():
            empty = self.spark.createDataFrame([], schema)
            if table in self.folders:
                # No rows, no folders: only the table root is created.
                empty = empty.withColumn(BATCH_COL, F.lit(EMPTY_BATCH).cast("bigint"))
                empty.write.mode("ignore").partitionBy(*self.folders[table]).parquet(self.path(table))
            else:
                empty.coalesce(1).write.mode("ignore").parquet(f"{self.path(table)}/{BATCH_COL}={EMPTY_BATCH}")

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Replace batch ``batch_id`` of ``table`` with the rows of ``df``."""
        rows = df.select(*self.schemas[table].fieldNames())
        if table in self.folders:
            (
                rows.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.folders[table])
                .parquet(self.path(table))
            )
        else:
            rows.write.mode("overwrite").parquet(f"{self.path(table)}/{BATCH_COL}={batch_id}")

    def read(self, table: str) -> DataFrame:
        """Every batch of ``table``, with its ``batch_id``."""
        schema = StructType(self.schemas[table].fields + [StructField(BATCH_COL, LongType(), False)])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def batch(self, table: str, batch_id: int) -> DataFrame:
        """The rows batch ``batch_id`` wrote (one folder; nothing else is listed)."""
        if table in self.folders:
            return self.read(table).where(F.col(BATCH_COL) == F.lit(batch_id)).drop(BATCH_COL)
        return self.spark.read.schema(self.schemas[table]).parquet(f"{self.path(table)}/{BATCH_COL}={batch_id}")

    def before(self, table: str, batch_id: int) -> DataFrame:
        """Rows written by the batches before ``batch_id``."""
        return self.read(table).where(F.col(BATCH_COL) < F.lit(batch_id)).drop(BATCH_COL)

    def latest_snapshot(self, table: str, batch_id: int | None = None) -> DataFrame:
        """Rows of the last batch (before ``batch_id`` when given) of a table
        that every batch writes whole."""
        rows = self.read(table)
        if batch_id is not None:
            rows = rows.where(F.col(BATCH_COL) < F.lit(batch_id))
        last = rows.agg(F.max(BATCH_COL).alias("_last"))
        return rows.join(F.broadcast(last), F.col(BATCH_COL) == F.col("_last"), "left_semi").drop(BATCH_COL)
