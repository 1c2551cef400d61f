"""Atomic folder writes on Hadoop file systems.

Data is written to a hidden staging folder and renamed into place, so readers never see partial
output and existing data is never overwritten or deleted. Like streaming checkpoints, this requires
a file system with atomic renames.
"""

import logging
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from floorwatch.sources.local import create_local_dataframe

# Spark raises these for both corrupt and unreachable files; the pattern matches only corruption.
READ_ERRORS = (PySparkException, Py4JJavaError)
CORRUPT_FILE_PATTERN = re.compile(
    "is not a Parquet file|ParquetDecodingException|TProtocolException"
)

log = logging.getLogger(__name__)


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this folder."""
        matches = self._files.globStatus((self / pattern)._path)
        if not matches:
            return []
        # Concatenate the paths in the JVM to fetch them all in one Py4J call.
        jvm = self.spark._jvm
        depth = pattern.count("/") + 1
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the `column=N` subfolders in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.glob(f"{column}=*"))

    def read(self, schema: str) -> DataFrame:
        """Read the folder as Parquet, returning an empty DataFrame if it does not exist."""
        paths = [self.location] if self.exists() else []
        return read_parquet(self.spark, schema, paths)

    def read_intact(self, schema: str) -> DataFrame:
        """Like `read`, but skip corrupt files. Any other error is raised."""
        df = self.read(schema)
        while True:
            try:
                df.write.format("noop").mode("append").save()
                return df
            except READ_ERRORS as error:
                files, message = df.inputFiles(), str(error)
                corrupt_files = {file for file in files if file in message}
                if not (corrupt_files and CORRUPT_FILE_PATTERN.search(message)):
                    raise
                log.warning("skipping damaged files: %s", sorted(corrupt_files))
                remaining_files = [
                    unquote(file) for file in files if file not in corrupt_files
                ]
                df = read_parquet(
                    self.spark, schema, remaining_files, basePath=self.location
                )

    def publish(self, writer: DataFrameWriter) -> bool:
        """Atomically write this folder. Return False and leave it unchanged if it exists."""
        parent = Folder(self.spark, self.qualified().rpartition("/")[0])
        with TemporaryFolder(parent, "_staging") as staging:
            writer.save(staging.location)
            return staging._move_to(self)

    def publish_new(self, writer: DataFrameWriter) -> None:
        """Like `publish`, but raise `FileExistsError` if the folder already exists."""
        if not self.publish(writer):
            raise FileExistsError(f"{self.location} was written by another job")

    def publish_partitions(self, df: DataFrame, column: str) -> None:
        """Publish one Parquet partition per value of the column, skipping existing partitions."""
        with TemporaryFolder(self, "_staging") as staging:
            df.write.partitionBy(column).parquet(staging.location)
            for partition in staging.glob(f"{column}=*"):
                (staging / partition)._move_to(self / partition)

    def publish_in_turn(self, df: DataFrame, column: str) -> Iterator[int]:
        """Publish Parquet partitions one at a time, yielding each integer value in order."""
        with TemporaryFolder(self, "_staging") as staging:
            df.write.partitionBy(column).parquet(staging.location)
            for value in staging.numbers(column):
                (staging / f"{column}={value}")._move_to(self / f"{column}={value}")
                yield value

    def publish_version(
        self,
        writer: DataFrameWriter,
        subfolder: str = "",
        resolve_version: Callable[[], "Folder"] | None = None,
    ) -> "Folder":
        """Publish the writer's output as the next version, optionally under `subfolder`.

        `resolve_version` overrides `next_version` and may raise to abort the write.
        It is called again if a concurrent writer commits that version first.
        """
        with TemporaryFolder(self, "_staging") as staging:
            writer.save(f"{staging.location}/{subfolder}")
            while True:
                version = (resolve_version or self.next_version)()
                if staging._move_to(version):
                    return version

    def next_version(self) -> "Folder":
        """Return the subfolder for the next version."""
        return self / f"version={max(self.numbers('version'), default=0) + 1}"

    def newest_version(self) -> "Folder":
        """Return the latest version's subfolder, or this folder if there are no versions."""
        versions = self.numbers("version")
        return self / f"version={versions[-1]}" if versions else self

    def _move_to(self, target: "Folder") -> bool:
        if target.exists():
            return False
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.location} to {target.location}")
        # If a concurrent writer created the target first, Hadoop moves this folder inside it.
        if (target / self._path.getName()).exists():
            raise FileExistsError(f"{target.location} was written by another job")
        return True


class TemporaryFolder(Folder):
    """A uniquely named temporary subfolder. No other type of folder is ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.location}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application ends."""
        self._files.deleteOnExit(self._path)


def read_parquet(
    spark: SparkSession, schema: str, paths: list[str], **options: str
) -> DataFrame:
    """Read zero or more Parquet paths, returning exactly the schema's columns in schema order."""
    if not paths:
        return create_local_dataframe(spark, [], schema)
    struct_type = StructType.fromDDL(schema)
    return (
        spark.read.schema(struct_type)
        .options(**options)
        .parquet(*paths)
        .selectExpr(*struct_type.names)
    )
