"""Graph algorithms on the rating graph: connected components, k-core and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from reelkin.operators.buckets import BucketedTable
from reelkin.operators.components import label_components
from reelkin.operators.rating_graph import MOVIE, OPPOSITE, USER, RatingGraph
from reelkin.operators.skew import lookup_join, semi_join
from reelkin.sources.workspace import (
    materialize,
    materialize_with_aggregates,
    release,
    scratch_scope,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each user's component id (its minimum movie id) and its user and movie counts."""
    edges = materialize(edges)
    # Linking each of a user's movies to their minimum movie id preserves connectivity without user nodes.
    min_movie_per_user = materialize(
        edges.groupBy(USER).agg(F.min(MOVIE).alias("node"))
    )
    movie_edges = lookup_join(edges, min_movie_per_user, [USER]).select(
        "node", col(MOVIE).alias("other")
    )
    movie_components = label_components(movie_edges)
    user_components = materialize(
        lookup_join(min_movie_per_user, movie_components, ["node"])
    )
    component_sizes = (
        movie_components.groupBy("component")
        .agg(F.min("node").alias("component_id"), count("*").alias("n_movies"))
        .join(
            user_components.groupBy("component").agg(count("*").alias("n_users")),
            "component",
        )
    )
    return lookup_join(user_components, component_sizes, ["component"]).select(
        USER, "component_id", "n_users", "n_movies"
    )


def bipartite_k_core(
    ratings: DataFrame, min_movies: int = 5, min_raters: int = 5
) -> DataFrame:
    """Return the largest subset of the current ratings that meets both minimum degrees.

    Users with fewer than ``min_movies`` movies and movies with fewer than ``min_raters`` raters are
    pruned iteratively. Each iteration reads only the edges of the nodes just removed, and lost edges
    are tracked only for the neighbors of removed nodes.
    """
    ratings = materialize(ratings)
    min_degrees = {USER: min_movies, MOVIE: min_raters}
    with scratch_scope(ratings.sparkSession) as retain:
        # The first pass removes by far the most edges, so run it before bucketing them.
        edges = ratings
        for side, min_degree in min_degrees.items():
            eligible_nodes = (
                edges.groupBy(side).count().filter(col("count") >= min_degree)
            )
            edges = materialize(
                semi_join(edges, materialize(eligible_nodes.select(side)))
            )
        incoming_edges, states = {}, {}
        for side, min_degree in min_degrees.items():
            degree_slack = materialize(
                edges.groupBy(side).agg((count("*") - min_degree).alias("spare"))
            )
            edges_with_slack = lookup_join(
                edges.select(USER, MOVIE), degree_slack, [side]
            )
            incoming_edges[side] = BucketedTable(edges_with_slack, [OPPOSITE[side]])
            low_degree_nodes = degree_slack.filter(col("spare") < 0)
            states[side] = low_degree_nodes.withColumns(
                {"lost": lit(0), "just_gone": lit(True)}
            )

        side, n_removed, is_removed = MOVIE, 1, col("lost") > col("spare")
        while n_removed:
            frontier = states[OPPOSITE[side]].filter("just_gone").select(OPPOSITE[side])
            lost_edges = (
                incoming_edges[side]
                .rows_for(frontier)
                .select(side, "spare", lit(1).alias("lost"))
            )
            state, metrics = materialize_with_aggregates(
                lost_edges.withColumn("before", lit(False))
                .union(states[side].select(side, "spare", "lost", is_removed))
                .groupBy(side, "spare")
                .agg(F.sum("lost").alias("lost"), bool_or("before").alias("before"))
                .select(
                    side,
                    "spare",
                    "lost",
                    (is_removed & ~col("before")).alias("just_gone"),
                ),
                n_gone=count_if("just_gone"),
            )
            release(states[side])
            states[side], side, n_removed = state, OPPOSITE[side], metrics["n_gone"]

        for side, state in states.items():
            edges = lookup_join(edges, state.filter(is_removed), [side], "left_anti")
        return retain(edges.select(*ratings.columns))


def movie_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each movie's PageRank in the user-movie graph, scaled so that all nodes average 1.

    Every score's relative error is at most ``tolerance``.
    """
    # Solve for the per-edge contribution (score / degree), which makes the linear system symmetric.
    with RatingGraph(materialize(edges)) as graph:
        contributions = graph.solve(
            lit(1 - damping), damping, 0.0, tolerance * col("goal")
        )
    score = col("degree") * col("value")
    return contributions.select(
        MOVIE, col("degree").alias("n_raters"), score.alias("score")
    )
