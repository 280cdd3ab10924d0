"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

import random
import shutil

import pytest
from pyspark.sql.functions import col, inline

from reelkin import schemas
from reelkin.operators import neighbors
from reelkin.operators.payloads import filter_valid
from reelkin.plans.recommendations import read_recommendations
from reelkin.plans.taste_model import ModelStore
from reelkin.sources import tables
from reelkin.sources.location import Location
from reelkin.sources.rating_log import read_log
from reelkin.sources.snapshot import Snapshot
from reelkin.streaming import taste_model
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import timestamp_at, make_payload, collect_sorted, write_parquet_file


class StreamingHarness:
    """Feed edge-case messages to a streaming job out of order and hold the job's paths."""

    def __init__(self, spark, odd_dir, base_dir):
        self.spark = spark
        self.data = Snapshot(spark, odd_dir)
        self.folder = base_dir
        dir_names = ("topic", "requests", "log", "state", "result", "rejects")
        self.topic, self.requests, self.log, self.state, self.result, self.rejects = (
            base_dir / name for name in dir_names
        )

    def run(self, job, *locations, **options):
        """Run the job after writing each third of the input, replaying the second run's batch."""
        rows_by_table = odd_tables.build()
        rng = random.Random(1)
        sources = [
            (self.topic, rows_by_table["rating_messages"], schemas.MESSAGES),
            (self.requests, rows_by_table["api_requests"], schemas.REQUESTS),
        ]
        for _, rows, _ in sources:
            rng.shuffle(rows)
        checkpoint_dir = self.folder / "progress"
        for batch_index in range(3):
            for source_dir, rows, schema in sources:
                write_parquet_file(source_dir, rows[batch_index::3], schema)
            job(self.spark, *locations, checkpoint_dir, **options).awaitTermination()
            if batch_index == 1:
                checkpoint_dir = checkpoint_without_last_commit(checkpoint_dir)

    def check(self, actual_df, reference_sql):
        expected = run_sql(reference_sql, self.data.folder)
        assert_same_rows(actual_df.select(*expected.column_names), expected)


def checkpoint_without_last_commit(checkpoint_dir):
    """Copy a checkpoint to simulate a crash just before the last batch was committed."""
    last_batch_id = max(
        int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
    )

    def ignore_last_commit(directory, names):
        return (
            [f"{last_batch_id}", f".{last_batch_id}.crc"]
            if str(directory).endswith("commits")
            else []
        )

    return shutil.copytree(
        checkpoint_dir,
        checkpoint_dir.with_name("progress-after-crash"),
        ignore=ignore_last_commit,
    )


@pytest.fixture
def service(spark, odd_dir, tmp_path):
    return StreamingHarness(spark, odd_dir, tmp_path)


def test_new_users_and_movies_are_added_to_model_without_retraining(spark, service):
    Location.of(service.log).append(service.data.ratings)
    batches = [
        [("fan", 17, 10), ("critic", 17, 0), ("fan", 4242, 10)],
        [("fan", 100, 10)],
    ]
    store = ModelStore(spark, service.state)
    trained_movies_by_batch = []
    for partition, ratings in enumerate(batches):
        messages = [
            (partition, offset, timestamp_at(), make_payload(*rating).encode())
            for offset, rating in enumerate(ratings)
        ]
        write_parquet_file(service.topic, messages, schemas.MESSAGES)
        locations = (
            service.topic,
            service.log,
            service.state,
            service.result,
            service.rejects,
        )
        checkpoint_dir = service.folder / "progress"
        taste_model.stream_update_factor_model(
            spark, *locations, checkpoint_dir
        ).awaitTermination()
        trained_movies_by_batch.append(
            collect_sorted(store.movies.read().filter("trained"))
        )

    replay_checkpoint_dir = checkpoint_without_last_commit(checkpoint_dir)
    taste_model.stream_update_factor_model(
        spark, *locations, replay_checkpoint_dir
    ).awaitTermination()
    assert read_log(spark, service.log).count() == service.data.ratings.count() + 4
    model = store.load()
    assert trained_movies_by_batch[0] == trained_movies_by_batch[1]
    assert collect_sorted(
        model.movies.filter("NOT trained AND bias > 0"), "movie_id"
    ) == [(4242,)]
    new_users_df = model.users.filter("NOT trained").select(
        "user_id", "n_ratings", col("bias") > 0
    )
    assert collect_sorted(new_users_df) == [("critic", 1, False), ("fan", 3, True)]
    recommendations_df = (
        tables.user_recommendations_table(spark, service.result)
        .read()
        .select("user_id", inline("picks"))
    )
    assert collect_sorted(recommendations_df.groupBy("user_id").count()) == [
        ("critic", 10),
        ("fan", 10),
    ]
    assert recommendations_df.join(
        read_log(spark, service.log), ["user_id", "movie_id"]
    ).isEmpty()
    assert (
        model.predict(recommendations_df)
        .filter("abs(score - prediction) > 1e-9")
        .isEmpty()
    )
