"""Incrementally updated Parquet tables with atomic appends and upserts.

A table is a directory of commits. Each commit is a regular Spark write to a new subdirectory named
after its batch range, and becomes visible once its `_SUCCESS` file exists. A job that fails midway
therefore leaves the last committed state readable, and a replayed batch is detected by its batch
ID. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from lurewatch.sources import storage

# Compact this many commits of equal batch span into one. Reads then open few directories regardless
# of the batch count, and each row is rewritten only a logarithmic number of times.
MERGE_FAN_IN = 8

COMMIT_GLOB = "batches-*"
_LAYOUT_FILE = "_layout.json"


class Commit(NamedTuple):
    """A completed write covering batches `first` through `last`."""

    first: int
    last: int
    folder: str


class Table:
    """A Parquet-backed table. With a `key`, a row supersedes earlier rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._schema: StructType | None = None
        self._commits = _get_active_commits(self._complete_commits())
        if self._commits:
            layout_file = f"{self._commits[-1].folder}/{_LAYOUT_FILE}"
            layout = json.loads(storage.read_text(spark, layout_file))
            self._schema = StructType.fromJson(layout["schema"])
            self.key = self.key or layout["key"]

    @property
    def next_batch(self) -> int:
        """The ID of the next batch to commit."""
        return self._commits[-1].last + 1 if self._commits else 0

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commits, optionally before a given batch."""
        return bool(self._commits_before(before))

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before a given batch.

        `among` filters rows with a semi join on its columns, which must be part of the key, and
        `where` filters the stored row versions. Both apply at the scan, before any shuffle. With
        `with_deleted`, deleted keys are included with their last values.
        """
        commits = self._commits_before(before)
        if not commits:
            raise FileNotFoundError(f"Table not found: {self.path}")
        versions = self._versions(commits)
        if where is not None:
            versions = versions.filter(where)
        if among is not None:
            versions = versions.join(among, among.columns, "left_semi")
        return self._visible(
            self._newest(versions) if len(commits) > 1 else versions, with_deleted
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._commit(self._marked(df, False), 0, self.next_batch)
        return self.read()

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        replacing: DataFrame | None = None,
        deleted: Column | bool = False,
    ) -> DataFrame:
        """Append a batch, or upsert it if the table has a key, and return it as stored.

        Rows matching `deleted` are written as tombstones for their keys. The stored rows in
        `replacing` are also deleted, unless the batch has a new row with the same key. Replaying
        the last committed batch writes nothing.
        """
        if batch_id >= self.next_batch:
            self._merge_small_commits()
            changes_df = self._marked(df, deleted)
            if replacing is not None:
                changes_df = changes_df.unionByName(self._marked(replacing, True))
            self._commit(changes_df, batch_id, batch_id)
        elif self._commits[-1].first != batch_id:
            raise ValueError(f"{self.path} has moved past batch {batch_id}")
        return self._visible(self._versions(self._commits[-1:]))

    def obsolete_folders(self) -> list[str]:
        """List superseded commit directories that the owner's retention job can delete."""
        commits = self._complete_commits()
        return sorted(
            commit.folder for commit in set(commits) - set(_get_active_commits(commits))
        )

    def _complete_commits(self, pattern: str = COMMIT_GLOB) -> list[Commit]:
        commits = []
        for marker in storage.glob_paths(self.spark, self.path, f"{pattern}/_SUCCESS"):
            folder = marker.rpartition("/")[0]
            _, first_batch, last_batch, _ = folder.rsplit("-", 3)
            commits.append(Commit(int(first_batch), int(last_batch), folder))
        return commits

    def _commits_before(self, batch_id: int | None) -> list[Commit]:
        return [
            commit
            for commit in self._commits
            if batch_id is None or commit.last < batch_id
        ]

    def _commit(self, changes_df: DataFrame, first_batch: int, last_batch: int) -> None:
        name = f"batches-{first_batch:08d}-{last_batch:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{name}"
        layout = {"schema": changes_df.schema.jsonValue(), "key": self.key}
        storage.write_text(self.spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))
        # Sort by key so reads can use Parquet statistics for data skipping.
        sorted_df = changes_df.orderBy(*self.key) if self.key else changes_df
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="append", partitionBy=self.partition_by or None)
        [commit] = self._complete_commits(name)
        self._schema = changes_df.schema
        self._commits = [*self._commits_before(first_batch), commit]

    def _merge_small_commits(self) -> None:
        while len(latest_commits := self._commits[-MERGE_FAN_IN:]) == MERGE_FAN_IN:
            if len({commit.last - commit.first for commit in latest_commits}) > 1:
                return
            compacted_df = self._newest(self._versions(latest_commits)).select(
                self._schema.names
            )
            self._commit(compacted_df, latest_commits[0].first, latest_commits[-1].last)

    def _versions(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        commit_dfs = (
            reader.parquet(storage.literal_glob(folder)).withColumn(
                "_batch", lit(last_batch)
            )
            for _, last_batch, folder in commits
        )
        return reduce(lambda left, right: left.unionByName(right), commit_dfs)

    def _newest(self, versions: DataFrame) -> DataFrame:
        if not self.key:
            return versions
        dedup_window = Window.partitionBy(*self.key).orderBy(desc("_batch"), "_deleted")
        return versions.withColumn("_age", row_number().over(dedup_window)).filter(
            "_age = 1"
        )

    def _marked(self, df: DataFrame, deleted: Column | bool) -> DataFrame:
        return df.withColumn("_deleted", lit(deleted)) if self.key else df

    def _visible(self, versions: DataFrame, with_deleted: bool = False) -> DataFrame:
        visible_df = (
            versions.filter("NOT _deleted")
            if self.key and not with_deleted
            else versions
        )
        return visible_df.select(
            [name for name in self._schema.names if name != "_deleted"]
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a commit-based `Table`, or any plain Parquet file or directory."""
    storage.require_path(spark, path)
    if storage.glob_paths(spark, path, COMMIT_GLOB):
        return Table(spark, path).read()
    return spark.read.parquet(storage.literal_glob(path))


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a Parquet table rather than raw input. Raises if it is missing."""
    storage.require_path(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (storage.first_data_file(spark, path) or "").endswith(".parquet")


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits not superseded by an overwrite or compaction, oldest first."""
    active_commits: list[Commit] = []
    for commit in sorted(commits, key=lambda c: (-c.last, c.first, c.folder)):
        if not active_commits or commit.last < active_commits[-1].first:
            active_commits.append(commit)
    return active_commits[::-1]
