"""Read the delivered tables of one data folder with their explicit schemas."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from qtlforge import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def file_marks(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of every file of a table, on any file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where):
        return ()
    found, marks = files.listFiles(where, True), []
    while found.hasNext():
        one = found.next()
        marks.append((one.getPath().toString(), one.getLen(), one.getModificationTime()))
    return tuple(sorted(marks))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, on any file system; only for tables that the caller wrote itself."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


class Notes:
    """A folder of small numbered text files, on any file system; the newest one counts.

    A file appears whole or not at all, and never replaces another, so of two
    writers of the same number one fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._folder = self._fs.Path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._utils = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils
        self._bytes = spark.sparkContext._jvm.java.io.ByteArrayOutputStream

    def newest(self) -> tuple[int, str | None]:
        """The highest number and its text; (0, None) without any."""
        if not self._files.exists(self._folder):
            return 0, None
        names = [s.getPath().getName() for s in self._files.listStatus(self._folder)]
        numbers = [int(n) for n in names if n.isdigit()]
        if not numbers:
            return 0, None
        source, text = self._files.open(self._fs.Path(self._folder, f"{max(numbers):08d}")), self._bytes()
        self._utils.copyBytes(source, text, 4096, True)
        return max(numbers), bytes(text.toByteArray()).decode()

    def add(self, number: int, text: str) -> None:
        final, part = (self._fs.Path(self._folder, name) for name in (f"{number:08d}", f"_{number:08d}-{uuid.uuid4().hex}"))
        out = self._files.create(part, False)
        out.write(bytearray(text.encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(part, final):
            self._files.delete(part, False)
            raise FileExistsError(f"{final} was written meanwhile")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table (``<tables_dir>/<name>.parquet``) bound to its schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(tables_dir, name))


class Inputs:
    """Lazy access to the delivered tables of one folder: ``Inputs(spark, d).qtl_raw``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


# Bytes of new files that one batch of a stream takes, about, however much waits.
BATCH_BYTES = 64 << 30


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing in the folder ``path``.

    A file source watches a folder; when ``path`` is a single local file, the
    stream watches its folder for that file name only.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
