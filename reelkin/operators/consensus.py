"""Movie quality estimates adjusted for rater bias and reliability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from reelkin.operators.rating_graph import MOVIE, USER, RatingGraph
from reelkin.sources.workspace import materialize, materialize_with_aggregates, release

_CHECKPOINT_INTERVAL = 3


def fit_rating_baselines(
    current_ratings: DataFrame, ridge: float = 5.0, tolerance: float = 1e-3
) -> DataFrame:
    """Fit a baseline for every user and movie: the global mean plus its bias.

    The biases minimize the squared error of ``mean + user bias + movie bias`` with an L2 penalty
    weighted by ``ridge``. Every baseline's relative error is at most ``tolerance``.
    """
    current_ratings, stats = materialize_with_aggregates(
        current_ratings, mean=avg("rating"), size=avg(F.abs("rating"))
    )
    mean = stats["mean"] or 0.0
    scale = stats["size"] or 1.0
    residual_sum = F.sum(col("rating") - mean)
    with RatingGraph(current_ratings) as graph:
        # The tighter bound is only needed for baselines near zero, which star ratings do not produce.
        for max_error in (tolerance * scale / 8, tolerance * scale / 1e8):
            movies = graph.solve(residual_sum, -1.0, ridge, max_error * col("margin"))
            user_bias = (residual_sum - F.sum("value")) / (count("*") + ridge)
            users = graph.send(
                MOVIE, movies.drop("degree"), degree=count("*"), value=user_bias
            )
            baselines, metrics = materialize_with_aggregates(
                _biases_to_baselines(users, "user", mean).union(
                    _biases_to_baselines(movies, "movie", mean)
                ),
                too_coarse=count_if(
                    tolerance * (F.abs("baseline") - max_error) < max_error
                ),
            )
            if not metrics["too_coarse"]:
                break
    return baselines


def _biases_to_baselines(biases: DataFrame, kind: str, mean: float) -> DataFrame:
    return biases.select(
        lit(kind).alias("kind"),
        col(f"{kind}_id").cast("string").alias("entity_id"),
        col("degree").alias("n_ratings"),
        (mean + col("value")).alias("baseline"),
    )


def compute_reputation_weighted_averages(
    current_ratings: DataFrame, n_iterations: int = 10, smoothing: float = 0.5
) -> DataFrame:
    """Compute mean movie ratings, down-weighting users who deviate from the consensus.

    Each iteration sets every movie's ``quality`` to its weighted mean, then sets every user's
    weight to ``1 / (smoothing + mean squared deviation from the qualities)``. Weights start at 1.
    """
    rating, weight = col("rating"), col("weight")
    deviation = rating - col("quality")
    with RatingGraph(materialize(current_ratings)) as graph:
        unweighted_aggs = {"n_raters": count("*"), "plain_average": avg(rating)}
        # Use a single rating as is: multiplying and dividing by its weight could add rounding error.
        quality = when(count("*") == 1, avg(rating)).otherwise(
            try_divide(F.sum(weight * rating), F.sum(weight))
        )
        movies, checkpoint = (
            graph.nodes(MOVIE, **unweighted_aggs, quality=avg(rating)),
            None,
        )
        for remaining in reversed(range(n_iterations - 1)):
            qualities = movies.select(MOVIE, "quality")
            users = graph.send(
                MOVIE, qualities, weight=1 / (smoothing + avg(deviation * deviation))
            )
            movies = graph.send(USER, users, **unweighted_aggs, quality=quality)
            if remaining % _CHECKPOINT_INTERVAL == 0:
                movies = materialize(movies)
                release(checkpoint)
                checkpoint = movies
    return movies
