"""Versioned output directories with atomic overwrites and appends. Existing data is never deleted.

Plain Parquet has no transactions, and `overwrite` deletes the old table before the new one exists.
Each write therefore goes to a new subdirectory and is committed by creating an empty marker file:

    segments/v00000001-3f2a9c1e/            full snapshot
    segments/v00000002-b07d5e44/            delta of inserted or updated rows
    segments/_committed/v00000001-3f2a9c1e.whole
    segments/_committed/v00000002-b07d5e44.change

An interrupted write leaves the previous version readable, and running queries keep their files. Each
directory supports one writer at a time. Do not delete versions by age, since the oldest is often the
table's active base snapshot; use `superseded` to find the paths that are safe to delete.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.functions.frames import top_n_per_group
from tillwise.schema import to_ddl

COMMIT_MARKER_DIR = "_committed"
# Compact a keyed table into a full snapshot after this many deltas to keep reads cheap.
COMPACTION_THRESHOLD = 16


class Version(NamedTuple):
    """A committed write: a full snapshot if `whole` is true, otherwise a delta."""

    number: int
    path: str
    whole: bool


class VersionedFolder:
    """A directory of numbered versions on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def versions(self, as_of_version: int | None = None) -> list[Version]:
        """Return the latest snapshot and subsequent deltas, ignoring versions after `as_of_version`."""
        active_versions = []
        for version in self._newest_first():
            if as_of_version is None or version.number <= as_of_version:
                active_versions.append(version)
                if version.whole:
                    break
        return active_versions[::-1]

    def number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return next((version.number for version in self._newest_first()), 0)

    def latest(self) -> Version:
        """Return the latest version. Raise `TillwiseError` if there is none."""
        return self._existing()[-1]

    def current(self) -> str:
        """Return the path of the latest version."""
        return self.latest().path

    def superseded(self) -> list[str]:
        """Return the data and marker paths that the current table no longer needs and that its owner may delete."""
        obsolete = list(self._newest_first())[len(self.versions()) :]
        return [
            path
            for version in obsolete
            for path in (self._marker(version.path, version.whole), version.path)
        ]

    def commit(
        self,
        write_fn: Callable[[str], object],
        whole: bool = True,
        number: int | None = None,
    ) -> str:
        """Call `write_fn` on a new subdirectory, then commit it as version `number` (default: the next version)."""
        path = f"{self.path}/v{number or self.number() + 1:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(path)
        self._files.create(self._hadoop_path(self._marker(path, whole)), False).close()
        return path

    def _marker(self, path: str, whole: bool) -> str:
        return f"{self.path}/{COMMIT_MARKER_DIR}/{path.rpartition('/')[2]}.{'whole' if whole else 'change'}"

    def _newest_first(self) -> Iterator[Version]:
        sorted_markers = (
            self._files.globStatus(
                self._hadoop_path(f"{self.path}/{COMMIT_MARKER_DIR}/v*")
            )
            or []
        )
        for marker in reversed(sorted_markers):
            name, suffix = marker.getPath().getName().split(".")
            yield Version(
                int(name[1 : name.index("-")]), f"{self.path}/{name}", suffix == "whole"
            )

    def _existing(self, as_of_version: int | None = None) -> list[Version]:
        versions = self.versions(as_of_version)
        if not versions:
            raise TillwiseError(f"Nothing has been committed to {self.path}")
        return versions


class KeyedTable(VersionedFolder):
    """A table with one row per non-null key. An upsert writes only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Replace the table's contents with `df`."""
        self.commit(df.write.parquet, number=number)

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Update rows with a matching key and insert the rest."""
        versions = self.versions()
        if not versions:
            self.replace(df, number)
        elif len(versions) > COMPACTION_THRESHOLD:
            combined_df = (
                self.read()
                .withColumn("_version", F.lit(0))
                .unionByName(df.withColumn("_version", F.lit(1)))
            )
            self.replace(self._newest(combined_df), number)
        else:
            number = number or versions[-1].number + 1
            self.commit(
                df.withColumn("_version", F.lit(number)).write.parquet,
                whole=False,
                number=number,
            )

    def read(self, as_of_version: int | None = None) -> DataFrame:
        """Read the table at `as_of_version`, or at the latest version by default."""
        snapshot, *deltas = self._existing(as_of_version)
        base_df = self.spark.read.parquet(snapshot.path)
        if not deltas:
            return base_df
        updates_df = self._newest(
            self.spark.read.parquet(*(delta.path for delta in deltas))
        )
        return (
            base_df.join(updates_df, self.key, "left_anti")
            .select(*base_df.columns)
            .unionByName(updates_df)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_struct = F.struct(
            *(name for name in df.columns if name != "_version")
        ).alias("_row")
        latest_df = top_n_per_group(
            df.select(*self.key, "_version", row_struct),
            self.key,
            [F.desc("_version")],
            1,
        )
        return latest_df.select("_row.*")


class TableSet(VersionedFolder):
    """A set of tables written in a single pass, with each row routed by its `table` column.

    Rows with a `section` value, such as a month, are also partitioned by it so that reads can prune partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, dict[str, str]]
    ):
        super().__init__(spark, path)
        self.tables = schemas

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of all tables with `df`."""
        self.commit(lambda path: self._write(df, path))

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append `df` to the tables."""
        self.commit(lambda path: self._write(df, path), whole=False, number=number)

    def read(
        self, *names: str, after: int = 0, sections: Iterable[str] | None = None
    ) -> DataFrame:
        """Read tables that share a schema, optionally limited to versions newer than `after` or to `sections`."""
        versions = [version for version in self.versions() if version.number > after]
        paths = [
            f"{version.path}/table={name}" for version in versions for name in names
        ]
        if sections is not None:
            prefixes = ("part-", *(f"section={section}/" for section in sections))
            entries = (
                status.getPath()
                for path in paths
                for status in self._files.listStatus(self._hadoop_path(path))
            )
            paths = [
                entry.toString()
                for entry in entries
                if f"{entry.getName()}/".startswith(prefixes)
            ]
        return self.spark.read.schema(to_ddl(self.tables[names[0]])).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(
            [name for name in ("table", "section") if name in df.columns]
        ).parquet(path)
        for name in self.tables:
            self._files.mkdirs(self._hadoop_path(f"{path}/table={name}"))
