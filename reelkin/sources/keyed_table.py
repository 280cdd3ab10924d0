"""Upserts on plain Parquet directories, for clusters that have no table format installed."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from reelkin.sources.files import glob_paths
from reelkin.sources.location import FolderPath, Location

DELETED_COLUMN = "_deleted"

_FULL, _CHANGES = "full", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with a non-null primary key, stored as commits in ``path/_commits``.

    Each numbered commit is either a full snapshot or a delta of changed rows, so the cost of an
    upsert is proportional to the change. A commit becomes visible once Spark writes its
    ``_SUCCESS`` marker, and files are immutable: a crash loses no data, and readers never see a
    partial commit. Parquet files directly under ``path`` are the table's state before the first
    commit. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: FolderPath
    schema: str
    keys: list[str]
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def required(self) -> KeyedTable:
        """Return this table, raising if its path is missing instead of treating it as empty."""
        if not self._root():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self

    def read(self) -> DataFrame:
        """Return the current snapshot, empty for a new table. Later commits do not affect it."""
        base_commits, delta_commits = self._live_commits()
        if base_commits or not self._root():
            base_df = self.spark.read.schema(self.schema).parquet(*base_commits)
        else:
            base_df = Location.of(self.path).read(self.spark, self.schema)
        if not delta_commits:
            return base_df
        delta_schema = f"{self.schema}, {DELETED_COLUMN} boolean, _commit int"
        delta_df = self.spark.read.schema(delta_schema).parquet(*delta_commits)
        if len(delta_commits) > 1:
            latest_row = max_by(struct(*delta_df.drop(*self.keys).columns), "_commit")
            delta_df = (
                delta_df.groupBy(*self.keys)
                .agg(latest_row.alias("row"))
                .select(*self.keys, "row.*")
            )
        unchanged_df = base_df.join(delta_df, self.keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(
            delta_df.filter(~col(DELETED_COLUMN)).select(*base_df.columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a full snapshot."""
        self._commit(df.select(*self._columns()), _FULL)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or update one row per key, deleting keys whose ``DELETED_COLUMN`` is true."""
        is_deleted = (
            col(DELETED_COLUMN).eqNullSafe(True)
            if DELETED_COLUMN in changes_df.columns
            else lit(False)
        )
        if not self._root():
            self.replace(changes_df.filter(~is_deleted))
            return
        self._commit(
            changes_df.select(*self._columns(), is_deleted.alias(DELETED_COLUMN)),
            _CHANGES,
        )
        if len(self._live_commits()[1]) >= self.compact_after:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """Return commits superseded by a full snapshot, safe to delete once no reader uses them."""
        base_commits, delta_commits = self._live_commits()
        return [
            commit
            for commit in self._commits()
            if commit not in base_commits + delta_commits
        ]

    def _root(self) -> list[str]:
        return glob_paths(self.spark, os.fspath(self.path))

    def _columns(self) -> list[Column]:
        return [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        attempts = glob_paths(self.spark, f"{self.path}/_commits/[0-9]*")
        version = (
            int(os.path.basename(attempts[-1]).partition("-")[0]) + 1 if attempts else 0
        )
        commit_path = f"{self.path}/_commits/{version:010d}-{commit_type}"
        writer = df.withColumn("_commit", lit(version)).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit_path)

    def _commits(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.path}/_commits/*/_SUCCESS")
        return [os.path.dirname(marker) for marker in markers]

    def _live_commits(self) -> tuple[list[str], list[str]]:
        """Return the latest full commit, if any, and the delta commits after it."""
        commits = self._commits()
        base_commits = [commit for commit in commits if commit.endswith(_FULL)][-1:]
        return base_commits, (
            commits[commits.index(base_commits[0]) + 1 :] if base_commits else commits
        )
