"""Storage locations for tables and topics, backed by files or by a Spark connector."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.sources.files import glob_paths
from reelkin.sources.folders import LOAD_COLUMN, FolderListing
from reelkin.sources.workspace import materialize

# Maps column names to the field names used in the service's documents.
DOCUMENT_FIELD_NAMES = {
    "doc_id": "_id",
    "user_id": "userId",
    "movie_id": "movieId",
    "rated_at": "timestamp",
}


@dataclass(frozen=True)
class Location:
    """A Spark data source format and its options, plus a path for file-based formats.

    ``names`` maps logical column names to their stored names where the two differ.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, location: LocationLike) -> Location:
        """Coerce to a ``Location``, treating a plain path as a Parquet directory."""
        return location if isinstance(location, cls) else cls(os.fspath(location))

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the path exists. Connector-backed tables are assumed to exist."""
        return self.path is None or bool(glob_paths(spark, self.path))

    def read(
        self,
        spark: SparkSession,
        schema: str | None = None,
        scans: list[tuple] | None = None,
    ) -> DataFrame:
        """Read the whole table, or only the given ``scans`` from ``FolderListing.scans``.

        Partition columns are read as regular columns. The schema is inferred if none is given.
        """
        storage_schema = StructType()
        for column in StructType.fromDDL(schema) if schema else []:
            storage_schema.add(
                self.names.get(column.name, column.name), column.dataType
            )

        def read_scan(
            paths: list[str] | None, scan_options: Mapping[str, str]
        ) -> DataFrame:
            reader = spark.read.format(self.format).options(
                **{**scan_options, **self.options}
            )
            scan_df = reader.load(paths, schema=storage_schema or None)
            return scan_df.select(*storage_schema.names) if schema else scan_df

        scans = scans or (
            FolderListing.of(spark, self.path).scans() if self.path else [(None, {})]
        )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        df = reduce(union, starmap(read_scan, scans))
        logical_names = {stored_name: name for name, stored_name in self.names.items()}
        return (
            df.toDF(*(logical_names.get(name, name) for name in df.columns))
            if logical_names
            else df
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows without modifying existing data.

        For file-based tables, passing ``load_id`` makes the append idempotent: the load gets its
        own partition, which is skipped if complete and overwritten otherwise. Connectors must
        provide idempotency themselves, using the row key.
        """
        if load_id is None or self.path is None:
            self._write(df, "append", self.path)
        elif not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"A load's name must be a plain file name, not {load_id!r}."
            )
        elif not self.has_load(df.sparkSession, load_id):
            self._write(df, "overwrite", f"{self.path}/{LOAD_COLUMN}={load_id}")

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        """Return whether the directory has the complete load, as a partition or in a rewrite."""
        partition_name = f"{LOAD_COLUMN}={load_id}"
        return self.path is not None and (
            bool(glob_paths(spark, f"{self.path}/{partition_name}/_SUCCESS"))
            or partition_name in FolderListing.of(spark, self.path).replaced
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows. Not atomic for plain directories: readers may see partial data."""
        self._write(df, "overwrite", self.path)

    def rewrite(
        self,
        spark: SparkSession,
        transform: Callable[[DataFrame], DataFrame],
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's rows with the result of applying ``transform`` to them.

        For file-based tables, the rewrite is atomic and preserves concurrent appends.
        Connectors receive the transformed rows and must upsert them by key.
        """
        if self.path is None:
            self._write(
                materialize(transform(self.read(spark, schema))), "append", None
            )
            return
        listing = FolderListing.of(spark, self.path).without_unfinished_loads(spark)
        if not listing.live:
            raise FileNotFoundError(f"{self.path} is not a folder with a table in it.")
        df = self.read(spark, schema, listing.scans(listing.live))
        rewrite_path = listing.next_rewrite(spark)
        self._write(transform(df), "errorifexists", rewrite_path, partition_by)
        listing.replace_by(spark, rewrite_path)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        path: str | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        writer = df.toDF(*(self.names.get(name, name) for name in df.columns)).write
        writer.options(**self.options).save(
            path, self.format, mode, partition_by or None
        )


FolderPath = str | os.PathLike
LocationLike = Location | FolderPath


def mongo_collection(uri: str, database: str, collection: str) -> Location:
    """Return a MongoDB collection's location. The MongoDB connector must be on the classpath."""
    options = {"connection.uri": uri, "database": database, "collection": collection}
    return Location(format="mongodb", options=options, names=DOCUMENT_FIELD_NAMES)
