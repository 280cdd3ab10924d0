"""File layout of a table directory, and resolution of its active paths.

The top-level *entries* are data files, partitions such as ``route=.../``, and named loads in
``load=<name>/``. A job that rewrites the table writes its output to ``_rewrites/<number>/`` and
commits by adding a manifest of the entries it replaces. Readers then use the rewrite instead of
those entries, plus any data appended later. Nothing is deleted, so a failed rewrite loses no data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from posixpath import basename, dirname

from pyspark.sql import SparkSession

from reelkin.sources.files import write_text_atomically, glob_paths, read_text

LOAD_COLUMN = "load"

_REWRITES, _REPLACED = "_rewrites", "_REPLACED"


@dataclass(frozen=True)
class FolderListing:
    """Snapshot of a directory's entries, its latest rewrite and the entry names it replaced."""

    path: str
    entries: list[str]
    rewrite: str | None
    replaced: frozenset[str]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> FolderListing:
        """List a directory. A single file or a nonexistent path has no entries."""
        manifests = glob_paths(spark, f"{path}/{_REWRITES}/*/{_REPLACED}")
        entries = glob_paths(spark, f"{path}/[!_.]*")
        if not manifests:
            return cls(path, entries, None, frozenset())
        replaced = frozenset(read_text(spark, manifests[-1]).split("/"))
        return cls(path, entries, dirname(manifests[-1]), replaced)

    @property
    def live(self) -> list[str]:
        """The active paths: the latest rewrite, if any, and all entries it did not replace."""
        active_entries = [
            entry for entry in self.entries if basename(entry) not in self.replaced
        ]
        return [self.rewrite, *active_entries] if self.rewrite else active_entries

    @property
    def obsolete(self) -> list[str]:
        """The replaced entries, which are safe to delete once no reader depends on them."""
        return [entry for entry in self.entries if basename(entry) in self.replaced]

    def scans(
        self, live_paths: Iterable[str] | None = None
    ) -> list[tuple[list[str], dict[str, str]]]:
        """Return (paths, reader options) pairs covering the table, or only the given ``live_paths``.

        Spark's partition discovery requires a consistent directory layout, so each layout gets its
        own scan. The load name is not exposed as a table column.
        """
        paths_by_layout, scans = defaultdict(list), []
        for path in self.live if live_paths is None else live_paths:
            column, is_partition, _ = basename(path).partition("=")
            if path == self.rewrite:
                scans.append(([path], {}))
            else:
                paths_by_layout[
                    column if is_partition and column != LOAD_COLUMN else None
                ].append(path)
        for column, paths in paths_by_layout.items():
            is_full_scan = live_paths is None and paths == self.entries
            options = {} if is_full_scan else {"basePath": self.path}
            if not column:
                options = {"recursiveFileLookup": "true"}
            scans.append(([self.path] if is_full_scan else paths, options))
        return scans or [([self.path], {})]

    def without_unfinished_loads(self, spark: SparkSession) -> FolderListing:
        """Return the listing without loads that are in progress, or failed and awaiting retry."""
        completed = set(
            map(dirname, glob_paths(spark, f"{self.path}/{LOAD_COLUMN}=*/_SUCCESS"))
        )
        loads = {
            entry
            for entry in self.entries
            if basename(entry).startswith(f"{LOAD_COLUMN}=")
        }
        return replace(self, entries=sorted(set(self.entries) - (loads - completed)))

    def next_rewrite(self, spark: SparkSession) -> str:
        """Return an unused directory path for the next rewrite."""
        attempts = glob_paths(spark, f"{self.path}/{_REWRITES}/[0-9]*")
        return f"{self.path}/{_REWRITES}/{int(basename(attempts[-1])) + 1 if attempts else 0:010d}"

    def replace_by(self, spark: SparkSession, rewrite_path: str) -> None:
        """Commit a fully written rewrite, marking this listing's entries as replaced."""
        replaced_names = self.replaced.union(map(basename, self.entries))
        write_text_atomically(
            spark, f"{rewrite_path}/{_REPLACED}", "/".join(sorted(replaced_names))
        )
