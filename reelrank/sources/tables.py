"""Mutable Parquet tables, updated by appending batches or by writing snapshot or delta versions.

Each change is committed atomically as one new directory, so readers never see a partial write.
Concurrent writers are not supported.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.folders import Folder
from reelrank.sources.inputs import conform_to_schema, create_dataframe

MAX_REVISIONS = 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID. Appends are idempotent per batch ID."""

    folder: Folder
    schema: str

    def has(self, batch_id: str | int) -> bool:
        return self._batch_folder(batch_id).exists()

    def append(self, df: DataFrame, batch_id: str | int) -> DataFrame:
        """Append a batch and return its stored rows."""
        return self._batch_folder(batch_id).write_once(
            conform_to_schema(df, self.schema)
        )

    def read(self, without: str | None = None) -> DataFrame:
        """Read all rows, optionally excluding the batch whose ID is `without`."""
        if not self.folder.exists():
            return create_dataframe(self.folder.spark, [], self.schema)
        return (
            self.folder.read(f"{self.schema}, batch STRING")
            .filter(~F.col("batch").eqNullSafe(without))
            .drop("batch")
        )

    def _batch_folder(self, batch_id: str | int) -> Folder:
        return self.folder / f"batch={quote(str(batch_id), safe='')}"


@dataclass
class VersionStore:
    """A directory of numbered versions. The highest is current; older ones are retained for existing readers."""

    folder: Folder
    _counted: int | None = field(default=None, init=False)

    def count(self) -> int:
        """Return the number of versions written, which is also the next version number.

        The directory is listed once. Later calls only probe for the next version, regardless of history length.
        """
        if self._counted is None:
            self._counted = max(self.folder.child_numbers("version="), default=-1) + 1
        while self.version(self._counted).exists():
            self._counted += 1
        return self._counted

    def version(self, number: int) -> Folder:
        return self.folder / f"version={number}"

    def latest(self) -> Folder:
        return self.version(self.count() - 1)

    def next(self) -> Folder:
        return self.version(self.count())


@dataclass
class VersionedTable(VersionStore):
    """A merge-on-read table that supports full overwrites and upserts by `keys`.

    An upsert writes a delta (revision) with only the affected keys' rows, which readers merge with the latest
    snapshot. After `max_revisions` deltas, the next upsert compacts the table into a new snapshot.

    If `keep` is set, versions written by this instance are deleted once the latest `keep` versions no longer
    depend on them. Versions from earlier runs are never deleted.
    """

    schema: str
    keys: Sequence[str] = ()
    max_revisions: int = MAX_REVISIONS
    keep: int | None = None
    _written: deque[int] = field(default_factory=deque, init=False)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing `df` as a new snapshot."""
        with self._publishing() as staging_dir:
            conform_to_schema(df, self.schema).write.parquet(staging_dir.path)

    def revise(
        self,
        df: DataFrame,
        touched: DataFrame | None = None,
        only_touched: bool = False,
    ) -> None:
        """Upsert `df`, replacing all rows for its keys. Keys that appear only in `touched` are deleted.

        Setting `only_touched` requires `touched` to contain every key in `df`. Readers can then find the changed
        keys from the tombstones instead of scanning the data rows.
        """
        delta = conform_to_schema(df, self.schema).withColumn("_erased", F.lit(False))
        if touched is not None:
            tombstones = touched.select(*self.keys, F.lit(True).alias("_erased"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        active_versions = self._layers()
        next_version = self.count()
        has_all_tombstones = (
            only_touched and touched is not None and self._all_marked(active_versions)
        )
        if not active_versions:
            self.replace(df)
        elif len(active_versions) > self.max_revisions:
            versioned_df = self._stacked(active_versions).unionByName(
                delta.withColumn("version", F.lit(next_version))
            )
            self.replace(
                self._topmost(
                    versioned_df, active_versions[0], next_version, has_all_tombstones
                )
            )
        else:
            with self._publishing() as staging_dir:
                delta.write.parquet(staging_dir.path)
                staging_dir.write_json(
                    "_revision.json",
                    {"base": active_versions[0], "marked": has_all_tombstones},
                )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current version. The result is unaffected by later writes.

        `key_filter` can filter rows by key. It is applied at the scan, before any shuffle.
        """
        versions = self._layers()
        if not versions:
            return create_dataframe(self.folder.spark, [], self.schema)
        if len(versions) == 1:
            return key_filter(self.version(versions[0]).read(self.schema))
        return self._topmost(
            key_filter(self._stacked(versions)),
            versions[0],
            versions[-1],
            self._all_marked(versions),
        )

    @contextmanager
    def _publishing(self) -> Iterator[Folder]:
        next_version = self.count()
        with self.version(next_version).staged() as staging_dir:
            yield staging_dir
        if self.keep:
            self._written.append(next_version)
            oldest_retained = self._layers(back=self.keep - 1).start
            while self._written[0] < oldest_retained:
                expired = self.version(self._written.popleft())
                expired.file_system.delete(expired.hadoop_path, True)

    def _layers(self, back: int = 0) -> range:
        """Return the version numbers of the latest snapshot and its deltas, as of `back` versions ago."""
        latest = self.count() - 1 - back
        folder = self.version(latest)
        if (folder / "_revision.json").exists():
            return range(folder.read_json("_revision.json")["base"], latest + 1)
        return range(max(latest, 0), latest + 1)

    def _all_marked(self, versions: range) -> bool:
        """Return whether every delta has a tombstone for each of its keys, according to the last delta's metadata."""
        return len(versions) < 2 or self.version(versions[-1]).read_json(
            "_revision.json"
        ).get("marked", False)

    def _stacked(self, versions: range) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.schema}, _erased BOOLEAN, version BIGINT"
        )
        paths = [self.version(version).path for version in versions]
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _topmost(
        self,
        df: DataFrame,
        base_version: int,
        latest_version: int,
        has_all_tombstones: bool,
    ) -> DataFrame:
        """Return each key's rows from the latest version that contains the key, excluding tombstones."""
        keys, version = list(self.keys), F.col("version")
        key_rows = df.filter("_erased") if has_all_tombstones else df
        latest_by_key = (
            key_rows.filter(version > base_version)
            .groupBy(keys)
            .agg(F.max(version).alias("_last"))
        )
        older_rows = df.filter(version < latest_version).join(
            latest_by_key, keys, "left"
        )
        retained_rows = older_rows.filter(version == F.coalesce("_last", version)).drop(
            "_last"
        )
        current_rows = retained_rows.unionByName(df.filter(version == latest_version))
        return conform_to_schema(
            current_rows.filter(~F.col("_erased").eqNullSafe(True)), self.schema
        )
