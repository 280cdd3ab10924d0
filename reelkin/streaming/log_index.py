"""Look up a micro-batch's users or movies in the rating log without repeating a full scan."""

from collections.abc import Sequence
from contextvars import copy_context
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelkin import schemas
from reelkin.operators.buckets import BucketedTable
from reelkin.operators.skew import materialize_distinct_keys, semi_join
from reelkin.sources.folders import FolderListing
from reelkin.sources.location import Location, LocationLike


class LogIndex:
    """A copy of the log bucketed by ``keys`` and refreshed incrementally while a stream runs.

    The first lookup scans the log directly, which is enough for a single-batch stream. The second
    builds the index. Files, loads and partitions appended to the log directory later become new
    segments, and segments of similar size are merged, so the segment count grows only
    logarithmically. Connector-backed tables are always read directly.
    """

    def __init__(self, spark: SparkSession, log: LocationLike, keys: Sequence[str]):
        self._spark = spark
        self._log = Location.of(log)
        self._keys = keys
        # Segments must outlive the scratch scope of the micro-batch that creates them.
        self._lasting = copy_context()
        self._segments: list[BucketedTable] = []
        self._indexed: set[str] = set()
        self._used = False

    def ratings_of(self, df: DataFrame) -> DataFrame:
        """Return the log rows whose keys match any row in ``df``."""
        keys_df = materialize_distinct_keys(df, *self._keys)
        if self._used and self._log.path:
            self._lasting.run(self._catch_up)
            return reduce(
                DataFrame.union,
                (segment.rows_for(keys_df) for segment in self._segments),
            )
        self._used = True
        return semi_join(self._log.read(self._spark, schemas.RATINGS), keys_df)

    def _catch_up(self) -> None:
        listing = FolderListing.of(
            self._spark, self._log.path
        ).without_unfinished_loads(self._spark)
        live_paths = set(listing.live or [listing.path])
        if not self._indexed <= live_paths:
            self._replace(len(self._segments), [])
            self._indexed = set()
        if new_paths := sorted(live_paths - self._indexed):
            appended_df = self._log.read(
                self._spark, schemas.RATINGS, listing.scans(new_paths)
            )
            self._replace(0, [appended_df])
            self._indexed = live_paths
        while (
            len(tail := self._segments[-2:]) == 2
            and tail[0].n_rows <= 2 * tail[1].n_rows + 1
        ):
            self._replace(2, [tail[0].rows.union(tail[1].rows)])

    def _replace(self, n_to_remove: int, dfs: list[DataFrame]) -> None:
        new_segments = [BucketedTable(df, self._keys) for df in dfs]
        for _ in range(n_to_remove):
            self._segments.pop().release()
        self._segments += new_segments
