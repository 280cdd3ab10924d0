"""Helpers for building small test inputs and inspecting results and query plans."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelkin import schemas
from reelkin.queries import sql_parts
from tests.comparison import run_sql

START = datetime(2022, 1, 1, tzinfo=UTC)
TRIPLES_SCHEMA = "user_id string, movie_id bigint, rating double"
TABLE_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "stored_lists": schemas.STORED_LISTS,
    "api_requests": schemas.REQUESTS,
    "rating_posts": schemas.POSTS,
    "rating_messages": schemas.MESSAGES,
    "rating_documents": schemas.DOCUMENTS,
}

# Twelve ratings, few enough to verify the expected results by hand.
EXAMPLE_RATINGS = [
    (user_id, movie_id, float(rating))
    for user_id, user_ratings in {
        "1": {10: 5, 20: 3, 50: 5},
        "2": {10: 4, 20: 2, 30: 5},
        "3": {10: 1, 20: 5, 30: 2, 40: 4},
        "4": {50: 1},
        "5": {60: 3},
    }.items()
    for movie_id, rating in user_ratings.items()
]
EXAMPLE_RECOMMENDATIONS = {
    "1": ["40", "30"],
    "2": ["50", "40"],
    "3": ["50"],
    "4": ["10", "20"],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet_file(directory: Path, rows: Iterable[tuple], schema: str) -> Path:
    """Write the rows to a new Parquet file in a directory, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    pq.write_table(
        make_arrow_table(rows, schema), directory / f"file-{file_index}.parquet"
    )
    return directory


def write_snapshot(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all service tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def with_doc_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ``doc_id`` to each row."""
    return [(f"{index:024x}", *row) for index, row in enumerate(rows)]


def make_payload(user_id, movie_id, rating) -> str:
    return json.dumps({"userId": user_id, "movieId": movie_id, "rating": rating})


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def random_triples(seed: int, users: int, movies: int, count: int) -> list[tuple]:
    """Generate current ratings with edge-case IDs and values, skewed to one user and one movie."""
    rng = random.Random(seed)
    user_ids = ["", " 7", "07", "é", "\U0001f3ac", "￮", *map(str, range(users - 6))]
    movie_ids = [17, -3, 0, 2**53 + 1, 2**63 - 1, *range(100, 95 + movies)]
    pairs = [(rng.choice(user_ids), rng.choice(movie_ids)) for _ in range(count)]
    pairs += [("7", movie_id) for movie_id in movie_ids[:-2]] + [
        (user_id, 17) for user_id in user_ids[:-2]
    ]
    rating_values = [-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, 3.25, 4.0, 4.0, 5.0, 5.0, 10.0]
    return [(*pair, rng.choice(rating_values)) for pair in dict.fromkeys(pairs)]


def expected_current_ratings(data_dir: str) -> pd.DataFrame:
    """Compute a snapshot's current ratings with DuckDB, independently of Spark."""
    return run_sql(
        f"WITH {sql_parts.current_ratings_cte()} FROM latest", data_dir
    ).to_pandas()


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def bytes_shuffled(df: DataFrame) -> int:
    """Execute the query and return the total shuffle bytes written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return total_bytes


def count_files_read(df: DataFrame) -> int:
    """Count the files that the query scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )
