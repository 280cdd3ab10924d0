"""Tables in which looking up a few keys costs a few files, for jobs that do so again and again."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelkin import settings
from reelkin.operators.skew import semi_join
from reelkin.sources.workspace import materialize, release

# Cap on the number of partition directories. Beyond it, buckets grow in size instead.
_MAX_BUCKETS = 50_000


class BucketedTable:
    """A scratch copy of ``df``, partitioned by a hash of the ``keys`` columns."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.n_rows = df.count()
        target_buckets = math.ceil(
            self.n_rows / settings.max_group_rows(df.sparkSession)
        )
        self._n_buckets = min(max(target_buckets, 1), _MAX_BUCKETS)
        self._bucket = pmod(xxhash64(*keys), lit(self._n_buckets))
        bucketed = df.withColumn("_bucket", self._bucket).hint("rebalance", "_bucket")
        self._table = materialize(bucketed, partition_by=["_bucket"])

    @property
    def rows(self) -> DataFrame:
        """All rows, without the bucket column."""
        return self._table.drop("_bucket")

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized ``keys``, reading only their buckets."""
        table = self._table
        if self._n_buckets > 1:
            bucket_ids = [
                bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
            ]
            table = table.filter(col("_bucket").isin(bucket_ids))
        return semi_join(table.drop("_bucket"), keys)

    def release(self) -> None:
        """Delete the scratch copy."""
        release(self._table)
