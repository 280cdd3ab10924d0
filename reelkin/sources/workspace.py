"""Materialize intermediate tables in shared cluster storage, where they survive executor loss.

Tables are written as Parquet instead of using ``checkpoint()``. A checkpoint inherits its plan's
size estimate, which every join inflates. A Parquet table has an accurate size that Spark can use
to choose broadcast joins, and it supports column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelkin.settings import session_settings, task_count
from reelkin.sources.files import hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# Keep row groups small even for very large rows, so files are splittable and reads fit in memory.
_WRITE_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}

_application_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelkin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = f"{get_checkpoint_dir(spark)}/reelkin-{uuid.uuid4().hex}"
        fs, path = hadoop_path(spark, app_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _application_folders[app_id] = app_dir
    parent_dir = _scope_folder.get() or _application_folders[app_id]
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes in the outer scope, for results that must outlive the block.
    """
    scope_dir = new_work_folder(spark, "scope")
    outer_context = copy_context()
    token = _scope_folder.set(scope_dir)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scope_folder.reset(token)
        fs, path = hadoop_path(spark, scope_dir)
        fs.delete(path, True)


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, reading back through ``reader`` if given."""
    spark = reader or rows.sparkSession
    table_dir = new_work_folder(spark, "table")
    with session_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.options(**_WRITE_OPTIONS).parquet(
            table_dir, partitionBy=partition_by or None
        )
    materialized_df = spark.read.schema(rows.schema).parquet(table_dir)
    _table_folders[materialized_df] = table_dir
    return materialized_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the files of materialized DataFrames no longer in use. Other inputs are ignored."""
    for df in dfs:
        if df is not None and (table_dir := _table_folders.pop(df, None)):
            fs, path = hadoop_path(df.sparkSession, table_dir)
            fs.delete(path, True)


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    materialized_df = materialize(rows.observe(observation, *agg_exprs))
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count ``rows``. An empty result is optimized out of downstream plans."""
    materialized_df, metrics = materialize_with_aggregates(rows, count=count("*"))
    if metrics["count"]:
        return materialized_df, metrics["count"]
    release(materialized_df)
    return materialized_df.limit(0), 0


def materialize_bucketed(
    rows: DataFrame, key: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_with_aggregates``, but bucket by ``key`` into ``task_count`` buckets.

    Joins and aggregations on ``key`` then need no shuffle. Each task writes one file per bucket it
    has rows for, so inputs with many small rows should be repartitioned by the key first.
    """
    spark = rows.sparkSession
    observation = Observation()
    if aggregates:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    table_dir = new_work_folder(spark, "table")
    table_name = f"reelkin_{uuid.uuid4().hex}"
    writer = rows.write.options(**_WRITE_OPTIONS).bucketBy(task_count(spark), key)
    try:
        with session_settings(spark, _WRITE_SETTINGS):
            writer.saveAsTable(table_name, "parquet", path=table_dir)
        # Strip the table qualifier from the columns, or a union of these tables loses bucketing.
        bucketed_df = spark.table(table_name).toDF(*rows.columns)
    finally:
        # Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _table_folders[bucketed_df] = table_dir
    return bucketed_df, observation.get if aggregates else {}
