"""Models that predict a user's rating of a movie.

Functions that take training ratings scan them more than once, so pass a materialized table.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    exp,
    get,
    lit,
    nanvl,
    stddev_pop,
    struct,
    zeroifnull,
)

from reelkin.functions.numbers import power_of_two_scale, clip_to_bound
from reelkin.operators.factors import Factors, best_unseen_movies, factorize
from reelkin.operators.log import USER_MOVIE_KEY
from reelkin.operators.skew import lookup_join
from reelkin.operators.vector_search import fit_cells
from reelkin.operators.vector_tiles import as_matrix
from reelkin.sources.workspace import materialize

RANK = 8
LIKE_THRESHOLD = 4.0

# L2 regularization: a pseudo-count of zero ratings for biases, a per-rating penalty for factors.
_BIAS_REG_PARAM = 3.0
_FACTOR_REG_PARAM = 0.2


@dataclass(frozen=True)
class MatrixFactorizationModel:
    """Predicts ``mean`` plus the user and movie biases plus the dot product of their vectors.

    ``users`` and ``movies`` have an id, ``bias``, ``vector`` and ``n_ratings``. Ratings in the log
    are unbounded, so parameters are learned in units of ``scale``, the ratings' standard deviation.
    ``centers`` holds the cell centroids used for vector search over movies, if fitted.
    """

    mean: float
    users: DataFrame
    movies: DataFrame
    scale: float = 1.0
    centers: np.ndarray | None = None

    @classmethod
    def train(cls, ratings: DataFrame, max_iter: int = 6) -> MatrixFactorizationModel:
        """Fit the biases to the current ratings, then the factor vectors to the residuals."""
        mean, scale = _mean_and_scale(ratings)
        standardized = ratings.withColumn("rating", _standardized(mean, scale))
        factors = factorize(
            standardized,
            RANK,
            _BIAS_REG_PARAM,
            regParam=_FACTOR_REG_PARAM,
            maxIter=max_iter,
        )
        return cls(mean, *factors, scale)

    def with_cells(self) -> MatrixFactorizationModel:
        """Return a copy with fitted ``centers``, so ``recommend`` does not recluster the movies."""
        return replace(self, centers=fit_cells(materialize(self._searchable_movies())))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unknown users and movies are treated as average."""
        params = struct("bias", "vector")
        users = self.users.select("user_id", params.alias("user"))
        movies = self.movies.select("movie_id", params.alias("movie"))
        joined = lookup_join(
            lookup_join(pairs, users, ["user_id"], "left"), movies, ["movie_id"], "left"
        )
        dot_product = sum(
            get("user.vector", i) * get("movie.vector", i) for i in range(RANK)
        )
        terms = (col("user.bias"), col("movie.bias"), nanvl(dot_product, lit(0.0)))
        prediction = self._as_stars(sum(map(zeroifnull, terms)))
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def recommend(self, ratings: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top predicted movies for each known user, excluding those in ``ratings``."""
        users = _append_to_vector(self.users, col("bias"), lit(1.0))
        factors = Factors(users, self._searchable_movies())
        top_movies = best_unseen_movies(factors, ratings, limit, self.centers)
        return top_movies.withColumn("score", self._as_stars(col("score")))

    def fold_in(self, ratings: DataFrame, key: str) -> DataFrame:
        """Fit a bias and vector per user or movie (``key``), holding the other side fixed.

        Spark aggregates the normal equations, so only one small system per id reaches Python.
        """
        join_key, fixed_factors = (
            ("movie_id", self.movies) if key == "user_id" else ("user_id", self.users)
        )
        features = [lit(1.0), *(zeroifnull(get("vector", i)) for i in range(RANK))]
        target = _standardized(self.mean, self.scale) - zeroifnull("bias")
        products = [
            F.sum(features[i] * features[j]) for i, j in zip(*np.triu_indices(RANK + 1))
        ]
        moments = [F.sum(feature * target) for feature in features]
        solve_udf = arrow_udf(_solve_normal_equations, "array<double>")
        solution = solve_udf(array(*products), array(*moments), count("*"))
        return (
            lookup_join(ratings, fixed_factors, [join_key], "left")
            .groupBy(key)
            .agg(solution.alias("solution"), count("*").alias("n_ratings"))
            .select(
                key,
                get("solution", 0).alias("bias"),
                F.slice("solution", 2, RANK).alias("vector"),
                "n_ratings",
            )
        )

    def _searchable_movies(self) -> DataFrame:
        return _append_to_vector(self.movies, lit(1.0), col("bias"))

    def _as_stars(self, standardized: Column) -> Column:
        return clip_to_bound(self.mean + self.scale * standardized, sys.float_info.max)


def _mean_and_scale(ratings: DataFrame) -> tuple[float, float]:
    scale_factor = power_of_two_scale(ratings.agg(F.max(F.abs("rating"))).first()[0])
    scaled_rating = col("rating") / scale_factor
    mean, stddev = ratings.agg(avg(scaled_rating), stddev_pop(scaled_rating)).first()
    return (mean or 0.0) * scale_factor, (stddev or 0.0) * scale_factor or scale_factor


def _standardized(mean: float, scale: float) -> Column:
    return col("rating") / scale - mean / scale


def _append_to_vector(factors: DataFrame, *values: Column) -> DataFrame:
    return factors.withColumn("vector", concat("vector", array(*values)))


def _solve_normal_equations(
    products: pa.Array, moments: pa.Array, counts: pa.Array
) -> pa.Array:
    gram_matrices = np.zeros((len(counts), RANK + 1, RANK + 1))
    rows, columns = np.triu_indices(RANK + 1)
    gram_matrices[:, rows, columns] = gram_matrices[:, columns, rows] = as_matrix(
        products
    )
    factor_indices = np.arange(1, RANK + 1)
    gram_matrices[:, 0, 0] += _BIAS_REG_PARAM
    gram_matrices[:, factor_indices, factor_indices] += (
        _FACTOR_REG_PARAM * counts.to_numpy()[:, None]
    )
    # A rating far outside the model's scale can overflow a matrix or make its ridge term negligible.
    inverses = np.linalg.pinv(
        np.nan_to_num(gram_matrices, posinf=0.0, neginf=0.0), hermitian=True
    )
    solutions = np.nan_to_num(inverses @ as_matrix(moments)[:, :, None]).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(solutions) + 1, RANK + 1), solutions
    )


def is_like() -> Column:
    """Return whether a row's rating is at least four stars."""
    return col("rating") >= LIKE_THRESHOLD


def predict_like_probabilities(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of a like to each user-movie pair.

    Fits a logistic regression on how far the user's and the movie's mean rating and like rate
    deviate from the global average. Training features are computed leave-one-out to avoid target
    leakage.
    """
    standardized_rating = _standardized(*_mean_and_scale(training))
    signals = {"stars": standardized_rating, "likes": is_like().cast("double")}
    means = training.agg(
        *(avg(value).alias(name) for name, value in signals.items())
    ).first()
    if means["likes"] in (None, 0.0, 1.0):
        return pairs.withColumn("probability", lit(means["likes"] or 0.0))
    contribution = {"n": lit(1)} | {
        name: signals[name] - means[name] for name in signals
    }
    sums = struct(*(F.sum(value).alias(name) for name, value in contribution.items()))
    totals = {
        key: materialize(training.groupBy(key).agg(sums.alias(f"of_{key}")))
        for key in USER_MOVIE_KEY
    }

    def with_features(df: DataFrame, excluded: dict[str, Column | int]) -> DataFrame:
        features = []
        for key in USER_MOVIE_KEY:
            df = lookup_join(df, totals[key], [key], "left")
            adjusted = {
                name: col(f"of_{key}")[name] - excluded[name] for name in excluded
            }
            features += [
                zeroifnull(adjusted[name] / (adjusted["n"] + _BIAS_REG_PARAM))
                for name in signals
            ]
        return df.withColumn("features", array(*features))

    examples = with_features(training, contribution).select(
        array_to_vector("features").alias("features"), signals["likes"].alias("label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        w * get("features", i) for i, w in enumerate(weights)
    )
    pair_features = with_features(pairs, dict.fromkeys(contribution, 0))
    return pair_features.select(
        *pairs.columns, (1 / (1 + exp(-log_odds))).alias("probability")
    )
