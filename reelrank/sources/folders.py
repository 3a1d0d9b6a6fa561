"""Output folders with atomic commits.

Output is written to a hidden staging path and then renamed, which is atomic on HDFS, ABFS
and POSIX file systems. Existing output is never overwritten.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.session import run_concurrently


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def child_numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of children named `<prefix><number>`, fetched from the JVM in one call."""
        if not self.exists():
            return []
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [
            int(number)
            for number in re.findall(
                rf"/{re.escape(prefix)}(\d+)$", listing, re.MULTILINE
            )
        ]

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Yield a hidden staging path that is renamed to this path on success and deleted on error."""
        parent = Folder(self.spark, self.hadoop_path.getParent().toString() or ".")
        staging = parent / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
            staging.publish_as(self)
        except Exception:
            staging.file_system.delete(staging.hadoop_path, True)
            raise

    def publish_as(self, target: "Folder") -> None:
        if target.exists():
            raise FileExistsError(f"{target.path} has already been written")
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_once(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet unless this path already exists, and return the stored table."""
        if not self.exists():
            with self.staged() as staging:
                df.write.parquet(staging.path)
        return self.read(df.schema)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables concurrently, each to its own subfolder."""
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, (self / name).path)
                for name, df in tables.items()
            ),
        )

    def write_parts(
        self, df: DataFrame, partition_column: str, partition_values: Sequence[str]
    ) -> None:
        """Write `df` partitioned by `partition_column` in one pass, to subfolders named after `partition_values`."""
        df.write.partitionBy(partition_column).parquet(self.path)
        for value in partition_values:
            if (partition_folder := self / f"{partition_column}={value}").exists():
                partition_folder.publish_as(self / value)
            else:
                (self / value).write_once(df.drop(partition_column).limit(0))

    def write_json(self, name: str, content: Mapping) -> None:
        with (self / name).staged() as staging:
            stream = self.file_system.create(staging.hadoop_path, False)
            try:
                stream.write(json.dumps(content, indent=2).encode())
            finally:
                stream.close()

    def read_json(self, name: str) -> dict:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, settings: Mapping, name: str = "settings.json") -> None:
        """Save the run settings on first use, and raise ValueError if a later run's settings differ."""
        if not (self / name).exists():
            self.write_json(name, settings)
        elif (saved_settings := self.read_json(name)) != json.loads(
            json.dumps(settings)
        ):
            raise ValueError(
                f"{self.path} belongs to a run with other settings or inputs: {saved_settings}"
            )
