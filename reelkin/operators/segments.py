"""User segmentation by rating behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, rint, stddev_pop

from reelkin.functions.numbers import power_of_two_scale
from reelkin.sources.workspace import materialize_with_aggregates


def user_segments(
    current_ratings: DataFrame, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster users by k-means on the standardized log count, mean and stddev of their ratings."""
    current_ratings, rating_stats = materialize_with_aggregates(
        current_ratings, size=F.max(F.abs("rating"))
    )
    scale_factor = power_of_two_scale(rating_stats["size"])
    user_stats = current_ratings.groupBy("user_id").agg(
        count("*").alias("n_movies"),
        (avg(col("rating") / scale_factor) * scale_factor).alias("mean_rating"),
        stddev_pop(col("rating") / scale_factor).alias("spread"),
    )
    raw_features = (log("n_movies"), col("mean_rating") / scale_factor, col("spread"))
    # Quantize to 1e-9 so users with equal statistics map to one point despite floating-point error.
    features = [rint(1e9 * value) for value in raw_features]
    user_stats, feature_stats = materialize_with_aggregates(
        user_stats,
        means=array(*map(avg, features)),
        deviations=array(*map(stddev_pop, features)),
    )
    if not any(feature_stats["deviations"]):
        return user_stats.drop("spread").withColumn("segment", lit(0))
    standardized = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            features, feature_stats["means"], feature_stats["deviations"]
        )
    ]
    features_df = user_stats.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(k=num_segments, maxIter=100, tol=0.02, solver="row", seed=seed)
    model = kmeans.setPredictionCol("segment").fit(features_df)
    return model.transform(features_df).drop("spread", "features")
