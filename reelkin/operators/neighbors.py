"""User-user and movie-movie similarity, computed over co-ratings."""

import math
from dataclasses import dataclass, replace
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelkin import settings
from reelkin.functions.measures import (
    COSINE,
    MatchConfig,
    Measure,
    weight_to_similarity,
)
from reelkin.operators import parcels
from reelkin.operators.matching import compute_matches, explode_ranked_matches
from reelkin.operators.ordering import top_n_per_group
from reelkin.operators.pairs import (
    MAX_RATERS,
    SAMPLE_SEED,
    first_co_rating_pair,
    sample_raters,
)
from reelkin.operators.skew import lookup_join, semi_join, bloom_prefilter, tiled_join
from reelkin.sources.workspace import materialize

DEFAULT_NUM_NEIGHBORS = 100

# Stored neighbor rows compared per task, as a multiple of the session's max_group_rows.
_COMPARED_ROWS_FACTOR = 2


@dataclass(frozen=True)
class NeighborhoodConfig:
    """Settings for selecting a user's neighbors.

    Norms cover co-rated movies only, so two users with a single movie in common look identical
    regardless of their ratings. Raise ``min_common`` to require more overlap.
    """

    size: int | None = DEFAULT_NUM_NEIGHBORS
    min_common: int = 1
    measure: Measure = COSINE
    max_raters: int = MAX_RATERS
    seed: int = SAMPLE_SEED

    def sample(self, current_ratings: DataFrame) -> DataFrame:
        """Sample the ratings used to compare users."""
        return sample_raters(current_ratings, self.max_raters, self.seed)


def match_users(
    sample: DataFrame, config: NeighborhoodConfig, users: DataFrame | None = None
) -> DataFrame:
    """Return per-user neighbor arrays from a materialized ``sample``, optionally only for ``users``."""
    source_ratings = (
        sample if users is None else semi_join(sample, users.select("user_id"))
    )
    return compute_matches(
        source_ratings.select("user_id", "movie_id", "rating"),
        sample.select("movie_id", "user_id", "rating"),
        MatchConfig(config.measure, config.size, config.min_common, peers=True),
    )


def explode_neighbors(matches: DataFrame) -> DataFrame:
    """Explode ``match_users`` output to ``user_id, rank, neighbor_id, weight, n_common``."""
    neighbors = explode_ranked_matches(matches).toDF(
        "user_id", "rank", "neighbor_id", "weight", "n_common"
    )
    return neighbors.withColumn("weight", col("weight").cast("bigint"))


def find_nearest_neighbors(
    current_ratings: DataFrame,
    config: NeighborhoodConfig = NeighborhoodConfig(),
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's most similar users, by weight, then co-rated movie count, then lowest id.

    ``users`` restricts whose neighbors are computed. Any user can still be a neighbor.
    """
    return explode_neighbors(
        match_users(materialize(config.sample(current_ratings)), config, users)
    )


def find_changed_neighbors(
    stored_neighbors: DataFrame,
    sample: DataFrame,
    config: NeighborhoodConfig,
    users: DataFrame,
) -> DataFrame:
    """Diff the neighbors of ``users`` computed from ``sample`` against ``stored_neighbors``.

    ``users`` should be materialized. Rows hold the stored ``old_weight`` and ``old_n_common`` and
    the new ``weight`` and ``n_common``. Old values are null for an added neighbor and new values for
    a removed one. Neighbor rows outnumber ratings several times over, so both sides are shuffled
    with ``parcels`` to avoid a sort-merge join.
    """
    spark = stored_neighbors.sparkSession
    join_keys = ["user_id", "neighbor_id"]
    value_cols = ["weight", "n_common"]
    old_value_cols = [f"old_{name}" for name in value_cols]
    n_rows = (
        users.count() * config.size
        if config.size
        else stored_neighbors.count() + sample.count()
    )
    n_tasks = math.ceil(
        n_rows / (settings.max_group_rows(spark) * _COMPARED_ROWS_FACTOR)
    )
    n_tasks = max(n_tasks, spark.sparkContext.defaultParallelism)
    inputs = {
        "old": bloom_prefilter(stored_neighbors, users)
        .select(*join_keys, *value_cols)
        .toDF(*join_keys, *old_value_cols),
        "new": explode_neighbors(match_users(sample, config, users)).drop("rank"),
        "users": users,
    }
    arrow_schemas = {
        kind: to_arrow_schema(df.schema.toNullable()) for kind, df in inputs.items()
    }

    def diff_partition(received: parcels.PayloadsByKind) -> parcels.Batches:
        def read_input(kind: str) -> pa.Table:
            return (
                parcels.unpack(received[kind])
                if received[kind]
                else arrow_schemas[kind].empty_table()
            )

        old = read_input("old")
        old = old.filter(pc.is_in(old["user_id"], read_input("users")["user_id"]))
        joined = old.join(
            read_input("new"), join_keys, join_type="full outer", use_threads=False
        )
        is_unchanged = pc.and_(
            *(pc.equal(joined[name], joined[f"old_{name}"]) for name in value_cols)
        )
        changed = joined.filter(pc.invert(is_unchanged.fill_null(False)))
        yield from changed.select(
            [*join_keys, *old_value_cols, *value_cols]
        ).to_batches()

    partition_id = pmod(F.hash("user_id"), lit(n_tasks))
    old_payloads, new_payloads, user_payloads = (
        parcels.serialize_to_blocks(df, partition_id, kind)
        for kind, df in inputs.items()
    )
    schema = ", ".join(
        map(" ".join, dict(inputs["old"].dtypes + inputs["new"].dtypes).items())
    )
    return parcels.shuffle_and_apply(
        old_payloads.union(new_payloads).union(user_payloads),
        n_tasks,
        diff_partition,
        schema,
    )


def build_similarity_edges(
    current_ratings: DataFrame, config: NeighborhoodConfig = NeighborhoodConfig()
) -> DataFrame:
    """Build the full similarity graph, with an edge each way between users who co-rated a movie.

    With a symmetric measure, each pair is computed once and yields both edges without a shuffle.
    """
    if not config.measure.symmetric:
        return find_nearest_neighbors(current_ratings, replace(config, size=None)).drop(
            "rank"
        )
    edges = (
        struct(col(src).alias("user_id"), col(dst).alias("neighbor_id"))
        for src, dst in permutations(["user_a", "user_b"])
    )
    return find_similar_user_pairs(current_ratings, config).select(
        inline(array(*edges)), "weight", "n_common"
    )


def find_similar_user_pairs(
    current_ratings: DataFrame, config: NeighborhoodConfig = NeighborhoodConfig()
) -> DataFrame:
    """Score each pair of users with a co-rated movie once, with ``user_a`` less than ``user_b``."""
    sample = materialize(config.sample(current_ratings))
    is_symmetric = config.measure.symmetric
    matches = compute_matches(
        sample.select("user_id", "movie_id", "rating"),
        sample.select("movie_id", "user_id", "rating"),
        MatchConfig(
            config.measure,
            None,
            config.min_common,
            peers=True,
            one_way=True,
            mutual=is_symmetric,
        ),
    )
    return (
        explode_neighbors(matches)
        .drop("rank")
        .toDF("user_a", "user_b", "weight", "n_common")
    )


def with_similarity(df: DataFrame, output_col: str = "similarity") -> DataFrame:
    """Replace the integer ``weight`` with the similarity between -1 and 1 that it encodes."""
    return df.withColumnRenamed("weight", output_col).withColumn(
        output_col, weight_to_similarity(col(output_col))
    )


def find_similar_movies(
    current_ratings: DataFrame, size: int = DEFAULT_NUM_NEIGHBORS, min_common: int = 3
) -> DataFrame:
    """Return each movie's most similar movies, by cosine similarity over all common raters.

    ``current_ratings`` should be materialized.
    """
    rater_counts = (
        current_ratings.groupBy("movie_id").count().where(col("count") >= min_common)
    )
    eligible_ratings = materialize(
        lookup_join(current_ratings, rater_counts, ["movie_id"], "left_semi")
    )
    matches = compute_matches(
        eligible_ratings.select("movie_id", "user_id", "rating"),
        eligible_ratings.select("user_id", "movie_id", "rating"),
        MatchConfig(COSINE, size, min_common, peers=True, mutual=True),
    )
    return explode_ranked_matches(matches).toDF(
        "movie_id", "rank", "similar_movie_id", "weight", "n_common"
    )


def find_first_pair_neighbors(
    current_ratings: DataFrame, config: NeighborhoodConfig = NeighborhoodConfig()
) -> DataFrame:
    """Find neighbors using one directed pair per movie, from its first sampled rater to its second."""
    weight = config.measure.aggregate(col("rating_a"), col("rating_b"))
    candidates = (
        first_co_rating_pair(config.sample(current_ratings))
        .groupBy(col("user_a").alias("user_id"), col("user_b").alias("neighbor_id"))
        .agg(weight.alias("weight"), count("*").alias("n_common"))
        .where(col("n_common") >= config.min_common)
    )
    order = [desc("weight"), desc("n_common"), "neighbor_id"]
    return top_n_per_group(candidates, ["user_id"], order, config.size)


def join_neighbor_ratings(
    neighbors: DataFrame, current_ratings: DataFrame
) -> DataFrame:
    """Join each row of ``neighbors`` to that neighbor's ratings. Both inputs should be materialized."""
    neighbor_ratings = current_ratings.withColumnRenamed("user_id", "neighbor_id")
    joined = tiled_join(neighbors, neighbor_ratings, "neighbor_id")
    return joined.select(*neighbors.columns, "movie_id", "rating")


def rank_by_mean_rating(neighbors: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """Rank each user's neighbors with non-zero weight by their mean rating, highest first."""
    mean_ratings = current_ratings.groupBy(col("user_id").alias("neighbor_id")).agg(
        avg("rating").alias("score")
    )
    score_window = Window.partitionBy("user_id").orderBy(
        desc("score"), desc("neighbor_id")
    )
    return lookup_join(
        neighbors.where(col("weight") != 0), mean_ratings, ["neighbor_id"]
    ).select(
        "user_id", row_number().over(score_window).alias("rank"), "neighbor_id", "score"
    )
