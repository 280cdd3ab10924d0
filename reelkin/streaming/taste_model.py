"""Streaming job that incrementally updates the factor model between full training runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.log import USER_MOVIE_KEY, get_current_ratings
from reelkin.operators.skew import materialize_distinct_keys, lookup_join, semi_join
from reelkin.plans.taste_model import ModelStore, train_taste_model
from reelkin.sources.location import FolderPath, LocationLike
from reelkin.sources.tables import user_recommendations_table
from reelkin.sources.workspace import materialize
from reelkin.streaming.ingest import log_writer
from reelkin.streaming.log_index import LogIndex
from reelkin.streaming.runner import start


def stream_update_factor_model(
    spark: SparkSession,
    topic: LocationLike,
    log: LocationLike,
    model: FolderPath,
    picks: FolderPath,
    rejects: LocationLike,
    progress: FolderPath,
    interval: str | None = None,
    length: int = 10,
) -> StreamingQuery:
    """Append each batch to the log, fold in its users and new movies, and update recommendations.

    User factors are fitted against the trained movie factors, which stay fixed, so they do not
    depend on how messages were batched. Movies added since training are fitted against their
    raters' factors. If no model exists yet, one is trained on the log first.
    """
    model_store = ModelStore(spark, model)
    if not model_store.exists():
        train_taste_model(spark, log, model)
    user_index, movie_index = (LogIndex(spark, log, [key]) for key in USER_MOVIE_KEY)

    def fold_in_batch(batch_df: DataFrame) -> None:
        factor_model = model_store.load()
        trained_movies_df = factor_model.movies.filter("trained")
        user_ratings_df = materialize(
            get_current_ratings(user_index.ratings_of(batch_df))
        )
        user_factors_df = materialize(
            replace(factor_model, movies=trained_movies_df).fold_in(
                user_ratings_df, "user_id"
            )
        )
        model_store.users.upsert(user_factors_df.withColumn("trained", lit(False)))

        cold_start_df = lookup_join(
            batch_df, trained_movies_df, ["movie_id"], "left_anti"
        )
        if not cold_start_df.isEmpty():
            movie_ratings_df = materialize(
                get_current_ratings(movie_index.ratings_of(cold_start_df))
            )
            rater_factors_df = semi_join(
                model_store.users.read(),
                materialize_distinct_keys(movie_ratings_df, "user_id"),
            )
            movie_factors_df = replace(factor_model, users=rater_factors_df).fold_in(
                movie_ratings_df, "movie_id"
            )
            model_store.movies.upsert(
                movie_factors_df.withColumn("trained", lit(False))
            )

        top_n_df = replace(
            factor_model, users=user_factors_df, movies=model_store.movies.read()
        ).recommend(user_ratings_df, length)
        ranked_movies = sort_array(collect_list(struct("rank", "movie_id", "score")))
        recommendations_df = top_n_df.groupBy("user_id").agg(
            ranked_movies.alias("picks")
        )
        user_recommendations_table(spark, picks).upsert(
            user_factors_df.join(recommendations_df, "user_id", "left")
        )

    return start(
        log_writer(spark, topic, log, rejects, fold_in_batch), progress, interval
    )
