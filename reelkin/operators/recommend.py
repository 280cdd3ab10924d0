"""Collaborative filtering: score the movies that a user has not rated.

All functions take the current ratings and scan them more than once, so pass a stored or
materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from reelkin.functions.measures import (
    MEAN_WEIGHTED_BY_X,
    MEAN_WEIGHTED_BY_Y,
    VETO_VALUE,
    MatchConfig,
)
from reelkin.operators.catalog import join_movie_list_details
from reelkin.operators.log import select_rating_triples
from reelkin.operators.matching import compute_matches, explode_ranked_matches
from reelkin.operators.neighbors import (
    NeighborhoodConfig,
    match_users,
    explode_neighbors,
    find_similar_movies,
)
from reelkin.operators.skew import lookup_join
from reelkin.sources.workspace import materialize, materialize_with_aggregates

MAX_RECOMMENDATIONS = 500


class UserBasedRecommender:
    """Scores a movie by the similarity-weighted mean of its ratings by the user's neighbors.

    Only neighbors with a positive weight contribute, using their full history regardless of
    sampling. If ``users`` is given, only those users are scored, with the same results as a full run.
    """

    def __init__(
        self,
        current_ratings: DataFrame,
        config: NeighborhoodConfig = NeighborhoodConfig(),
        users: DataFrame | None = None,
    ):
        self._ratings = select_rating_triples(current_ratings)
        self._matches = materialize(
            match_users(materialize(config.sample(self._ratings)), config, users)
        )

    @property
    def neighbors(self) -> DataFrame:
        """The neighbors that contribute to scores, i.e. those with a positive weight."""
        return explode_neighbors(self._matches).filter(col("weight") > 0)

    def recommendations(self, limit: int = MAX_RECOMMENDATIONS) -> DataFrame:
        """Return the top movies as ``user_id, rank, movie_id, score``; ties go to the higher id."""
        ranking = explode_ranked_matches(self._scores(limit)).drop("n")
        return ranking.toDF("user_id", "rank", "movie_id", "score")

    def titled_recommendations(
        self, movies: DataFrame, limit: int = MAX_RECOMMENDATIONS
    ) -> DataFrame:
        """Return recommendations with a ``title``. Movies not in the catalog leave rank gaps."""
        scores = self._scores(limit).drop("counts")
        ranked_lists, stats = materialize_with_aggregates(
            scores, entries=zeroifnull(F.sum(size("targets")))
        )
        with_titles = join_movie_list_details(
            ranked_lists, "targets", stats["entries"], movies, "title"
        )
        index = col("index")
        entries = inline(arrays_zip("index", "title"))
        return with_titles.select(*ranked_lists.columns, entries).select(
            col("source").alias("user_id"),
            (index + 1).alias("rank"),
            get("targets", index).alias("movie_id"),
            get("scores", index).alias("score"),
            "title",
        )

    def lists(self, limit: int = MAX_RECOMMENDATIONS) -> DataFrame:
        """Return one ``recommendation`` array per user, with movie ids as strings."""
        string_ids = col("recommendation").cast("array<string>")
        return self.id_lists(limit).withColumn("recommendation", string_ids)

    def id_lists(self, limit: int = MAX_RECOMMENDATIONS) -> DataFrame:
        """Return ``lists`` with numeric ids, which take half the space in a join."""
        return (
            self._scores(limit)
            .select("source", "targets")
            .toDF("user_id", "recommendation")
        )

    def predictions(self) -> DataFrame:
        """Return the score and neighbor count for every unrated movie that a neighbor rated."""
        scores = explode_ranked_matches(self._scores(None))
        scores = scores.select("source", "target", "score", col("n").cast("int"))
        return scores.toDF("user_id", "movie_id", "score", "n_neighbors")

    def neighbor_ratings(self, pairs: DataFrame) -> DataFrame:
        """Expand each user-movie pair to one row per neighbor of the user who rated the movie.

        Adds ``neighbor_id``, ``neighbor_rank``, ``weight`` and ``neighbor_rating``.
        """
        ratings = self._ratings.toDF("neighbor_id", "movie_id", "neighbor_rating")
        neighbors = self._matches.drop("counts").toDF(
            "user_id", "_neighbors", "_weights"
        )
        pair_neighbors = (
            pairs.join(neighbors.hint("merge"), "user_id")
            .select("*", posexplode("_neighbors").alias("_index", "neighbor_id"))
            .withColumn("neighbor_rank", col("_index") + 1)
            .withColumn("weight", get("_weights", col("_index")).cast("bigint"))
            .filter(col("weight") > 0)
            .drop("_neighbors", "_weights", "_index")
        )
        return lookup_join(pair_neighbors, ratings, ["neighbor_id", "movie_id"])

    def explanations(self, limit: int = 10) -> DataFrame:
        """Return recommendations with their neighbor count and top contributing neighbor."""
        ranking = explode_ranked_matches(self._scores(limit, explained=True))
        return ranking.withColumn("n", col("n").cast("int")).toDF(
            "user_id",
            "rank",
            "movie_id",
            "score",
            "n_neighbors",
            "top_neighbor_id",
            "weight_share",
        )

    def _scores(self, limit: int | None, explained: bool = False) -> DataFrame:
        # Add each user as their own neighbor with VETO_VALUE to exclude movies they already rated.
        neighbors_with_self = arrays_zip(
            array_append("targets", col("source")), array_append("scores", VETO_VALUE)
        )
        # Zipping builds the arrays once; an array accessed by index would be rebuilt for each row.
        weights = self._matches.select(
            "source", inline(neighbors_with_self).alias("target", "score")
        )
        weights = weights.filter((col("score") > 0) | isnan("score"))
        config = MatchConfig(MEAN_WEIGHTED_BY_X, limit, explained=explained)
        return compute_matches(weights, self._ratings, config)


def item_based_recommendations(
    current_ratings: DataFrame, limit: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Score a movie by the weighted mean of the user's own ratings of similar movies."""
    similarities = find_similar_movies(current_ratings).filter(col("weight") > 0)
    similarities = similarities.select("movie_id", "similar_movie_id", "weight")
    # Pair each movie with itself using VETO_VALUE to exclude movies the user already rated.
    self_pairs = (
        current_ratings.select("movie_id")
        .distinct()
        .select("movie_id", "movie_id", lit(VETO_VALUE))
    )
    scores = compute_matches(
        select_rating_triples(current_ratings),
        materialize(similarities.union(self_pairs)),
        MatchConfig(MEAN_WEIGHTED_BY_Y, limit),
    )
    ranking = explode_ranked_matches(scores).withColumn("n", col("n").cast("int"))
    return ranking.toDF("user_id", "rank", "movie_id", "score", "n_sources")
