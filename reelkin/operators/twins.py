"""Near-duplicate account detection using MinHash LSH to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelkin import settings
from reelkin.operators.ordering import SkewSafeWindow
from reelkin.operators.pairs import with_dot_products
from reelkin.operators.skew import (
    KeySalter,
    materialize_distinct_keys,
    lookup_join,
    semi_join,
    tiled_join,
)
from reelkin.sources.workspace import materialize, materialize_with_count


def find_near_duplicate_accounts(
    rated_pairs: DataFrame,
    threshold: float = 0.7,
    min_movies: int = 5,
    bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Find pairs of users whose movie sets have a Jaccard similarity of at least ``threshold``.

    Each band hashes the movies and buckets a user by their ``band_size`` smallest hashes. Users
    with fewer movies than that in common never share a bucket, however popular those movies are.
    With the defaults, recall is over 99% for near-duplicates, and identical sets are always found.
    Candidate pairs are verified with the exact similarity.
    """
    rated_pairs = materialize(rated_pairs)
    accounts = _with_representatives(rated_pairs, min_movies)
    is_representative = col("user_id") == col("leader")
    buckets = _lsh_buckets(
        rated_pairs, accounts.filter(is_representative).drop("leader"), bands, band_size
    )
    candidates = _candidate_pairs(materialize(buckets), rated_pairs, threshold)

    n_common = col("product")
    jaccard = n_common / (col("n_a") + col("n_b") - n_common)
    similar_pairs = (
        with_dot_products(candidates, rated_pairs.withColumn("value", lit(1)))
        .select("a", "b", n_common.alias("n_common"), jaccard.alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
    exact_duplicates = accounts.filter(~is_representative).select(
        "leader", "leader", "n_movies", lit(1.0)
    )
    return _expand_to_member_pairs(
        similar_pairs.union(exact_duplicates.distinct()), accounts
    )


def _with_representatives(rated_pairs: DataFrame, min_movies: int) -> DataFrame:
    """Return ``user_id, n_movies, leader``, where ``leader`` represents all accounts with the same movies."""
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "movie_id")) for seed in (1, 2)))
    accounts = (
        rated_pairs.groupBy("user_id")
        .agg(count("*").alias("n_movies"), fingerprint.alias("fingerprint"))
        .filter(col("n_movies") >= min_movies)
    )
    dedup_keys = ["fingerprint", "n_movies"]
    representatives = accounts.groupBy(*dedup_keys).agg(
        F.min("user_id").alias("leader")
    )
    return materialize(
        lookup_join(accounts, representatives, dedup_keys).select(
            "user_id", "n_movies", "leader"
        )
    )


def _lsh_buckets(
    rated_pairs: DataFrame, users: DataFrame, bands: int, band_size: int
) -> DataFrame:
    """Return ``user_id, n_movies, bucket`` per band. Very long histories are salted to limit skew."""
    salter = KeySalter(rated_pairs, "user_id")
    movie_hashes = transform("movies", lambda movie: xxhash64("band", movie))
    signatures = (
        salter.split(rated_pairs, "movie_id")
        .groupBy(*salter.keys)
        .agg(collect_list("movie_id").alias("movies"))
        .join(users, "user_id")
        .repartition(settings.task_count(rated_pairs.sparkSession), *salter.keys)
        .withColumn("band", explode(sequence(lit(1), lit(bands))))
        .withColumn("first", F.slice(sort_array(movie_hashes), 1, band_size))
    )
    if salter.keys != ["user_id"]:
        merged_signature = F.slice(
            sort_array(flatten(collect_list("first"))), 1, band_size
        )
        signatures = signatures.groupBy("user_id", "n_movies", "band").agg(
            merged_signature.alias("first")
        )
    return signatures.select("user_id", "n_movies", xxhash64("first").alias("bucket"))


def _candidate_pairs(
    buckets: DataFrame, rated_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return ``a, n_a, b, n_b`` for candidate pairs that share a bucket, with ``n_a <= n_b``."""
    max_bucket_size = settings.tile_side_length(rated_pairs.sparkSession)
    hot_buckets, n_hot_buckets = materialize_with_count(
        buckets.groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
        .drop("count")
    )
    smaller = larger = buckets
    if n_hot_buckets:
        smaller, larger = _split_hot_buckets(
            buckets, hot_buckets, rated_pairs, threshold
        )
    collisions = tiled_join(
        smaller.toDF("a", "n_a", "key"), larger.toDF("b", "n_b", "key"), "key"
    )
    is_ordered = struct("n_a", "a") < struct("n_b", "b")
    return (
        collisions.filter(is_ordered & (col("n_a") / col("n_b") >= threshold))
        .drop("key")
        .distinct()
    )


def _split_hot_buckets(
    buckets: DataFrame, hot_buckets: DataFrame, rated_pairs: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Split hot buckets by prefix filtering on each user's rarest movies, without losing recall.

    Near-duplicates share a known minimum fraction of their movies, so their rarest shared movie is
    in the prefix of both histories when sorted by rarity. Users who share only popular movies are
    separated. The fraction is higher for the smaller set of a pair, so this returns the buckets for
    the smaller set and for the larger set separately.
    """
    members = semi_join(buckets, hot_buckets)
    popularity = rated_pairs.groupBy("movie_id").count()
    histories = lookup_join(
        rated_pairs,
        materialize_distinct_keys(members, "user_id", "n_movies"),
        ["user_id"],
    )
    histories = materialize(lookup_join(histories, popularity, ["movie_id"]))
    rarity_window = SkewSafeWindow.of(histories, ["user_id"], ["count", "movie_id"])
    ranked_movies = materialize(rarity_window.with_number("place").rows)
    small_buckets = lookup_join(buckets, hot_buckets, ["bucket"], "left_anti")

    def split_by_prefix(min_overlap_ratio: float) -> DataFrame:
        in_prefix = col("place") - 1 <= col("n_movies") * (1 - min_overlap_ratio) + 1e-9
        sub_buckets = lookup_join(
            ranked_movies.filter(in_prefix), members.drop("n_movies"), ["user_id"]
        )
        sub_buckets = sub_buckets.withColumn("bucket", xxhash64("bucket", "movie_id"))
        return materialize(
            sub_buckets.select(*buckets.columns).unionByName(small_buckets)
        )

    return split_by_prefix(2 * threshold / (1 + threshold)), split_by_prefix(threshold)


def _expand_to_member_pairs(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expand pairs of representatives ``a, b`` into pairs of all the accounts they represent."""
    for side in ("a", "b"):
        members = accounts.select("leader", "user_id").toDF(side, f"member_{side}")
        pairs = tiled_join(materialize(pairs), members, side)
    is_canonical_pair = (col("a") != col("b")) | (col("member_a") < col("member_b"))
    return pairs.filter(is_canonical_pair).select(
        least("member_a", "member_b").alias("user_a"),
        greatest("member_a", "member_b").alias("user_b"),
        "n_common",
        "jaccard",
    )
