"""Point-in-time filtering of captured pages by the blocklists and allowlists valid at fetch time.

A list is a timestamped change log with these columns:

* ``list_name`` and ``verdict`` (``block`` or ``allow``);
* ``pattern``: a domain, which also matches its subdomains, with an optional path prefix;
* ``action`` (``add`` or ``remove``) and ``listed_at``, the time it takes effect;
* ``expires_at``: when an addition expires, or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
)

from reelkin.llm.columns import bind, columns_except
from reelkin.operators.ordering import SkewSafeWindow
from reelkin.operators.skew import lookup_join
from reelkin.sources.workspace import materialize, materialize_with_aggregates

_RESULT_COLUMNS = (
    "host",
    "kept",
    "verdict",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
)
# Times are epoch microseconds. These sentinels represent an unbounded start and an unbounded end.
_DAWN, _NEVER = -(1 << 61), 1 << 61
# Time buckets at each scale are 2**4 times as wide as those at the previous scale.
_SCALE_BITS = 4
# Matches an optional scheme and userinfo, then the host, an optional port and the path.
_URL_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals in which each ``pattern`` was on each list.

    An addition is valid until the list's next entry for that pattern or until it expires. A null
    bound means unbounded, and an entry without a timestamp sorts before all others. For entries
    with the same timestamp, an addition overrides a removal and the latest expiry wins, so
    duplicates have no effect. Entries with no host or an unknown action or verdict are ignored.
    """
    bounds = (
        _micros_to_timestamp(col(name)).alias(name)
        for name in ("valid_from", "valid_to")
    )
    return _build_intervals(entries).select("list_name", "verdict", "pattern", *bounds)


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture (``url``, ``fetched_at``) against the entries valid at its fetch time.

    The most specific match takes precedence: longest domain, then longest path, then ``block`` over
    ``allow``, then the first list by name. Adds the capture's ``host``, a ``kept`` flag and the
    winning entry's ``verdict``, ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``,
    replacing existing columns with those names. Case, scheme, userinfo, port and query are ignored.

    Returns one row per input row, including duplicates. A capture without a URL matches nothing and
    is kept. A capture without a timestamp is matched against open-ended entries only.
    """
    intervals, max_depths = materialize_with_aggregates(
        _build_intervals(entries), labels=F.max("n_labels"), folders=F.max("n_folders")
    )
    # URL components beyond the longest pattern cannot affect the match, so captures with the same
    # truncated URL and fetch time share a single lookup.
    max_labels = max_depths["labels"] or 0
    max_segments = max_depths["folders"] or 0
    url = col("url").cast("string")
    lookup_key = struct(
        F.slice(reverse(_get_host_labels(url)), 1, max_labels).alias("labels"),
        F.slice(_get_path_segments(url), 1, max_segments).alias("folders"),
        coalesce(_to_epoch_micros("fetched_at"), lit(_NEVER - 1)).alias("at"),
    )
    keyed_captures = captures.select(
        struct(*columns_except(captures, _RESULT_COLUMNS)).alias("capture"),
        nullif(array_join(_get_host_labels(url), "."), lit("")).alias("host"),
        lookup_key.alias("request"),
    )
    precedence = struct(
        -col("n_labels"),
        -col("n_folders"),
        col("verdict") == "allow",
        *("list_name", "verdict", "pattern", "valid_from", "valid_to"),
    )
    distinct_keys = keyed_captures.select("request").distinct()
    probes = distinct_keys.withColumn(
        "pattern", explode(_expand_covering_patterns(col("request")))
    )
    matches = _as_of_join(probes, intervals)
    best_matches = matches.groupBy("request").agg(F.min(precedence).alias("entry"))
    return lookup_join(keyed_captures, best_matches, ["request"], "left").select(
        "capture.*",
        "host",
        (~col("entry.verdict").eqNullSafe("block")).alias("kept"),
        *(f"entry.{name}" for name in ("verdict", "list_name", "pattern")),
        *(
            _micros_to_timestamp(col("entry")[name]).alias(name)
            for name in ("valid_from", "valid_to")
        ),
    )


def _build_intervals(entries: DataFrame) -> DataFrame:
    pattern = col("pattern").cast("string")
    is_add = col("action") == "add"
    entry_key = struct(
        col("list_name").cast("string").alias("list_name"),
        col("verdict").cast("string").alias("verdict"),
        _build_pattern(_get_host_labels(pattern), _get_path_segments(pattern)).alias(
            "pattern"
        ),
        size(_get_host_labels(pattern)).alias("n_labels"),
        size(_get_path_segments(pattern)).alias("n_folders"),
    )
    listed_at = coalesce(_to_epoch_micros("listed_at"), lit(_DAWN))
    expiry = when(
        is_add, coalesce(_to_epoch_micros("expires_at"), lit(_NEVER))
    ).otherwise(_DAWN)
    changes = (
        entries.filter(col("action").isin("add", "remove"))
        .filter(
            col("verdict").isin("block", "allow")
            & (size(_get_host_labels(pattern)) > 0)
        )
        .select(
            entry_key.alias("subject"),
            listed_at.alias("valid_from"),
            expiry.alias("expiry"),
        )
        .groupBy("subject", "valid_from")
        .agg(F.max("expiry").alias("expiry"))
        .withColumn("age", -col("valid_from"))
    )
    newest_first = SkewSafeWindow.of(materialize(changes), ["subject"], ["age"])
    return (
        newest_first.with_previous("next_change", "valid_from")
        .rows.select(
            "subject.*", "valid_from", least("expiry", "next_change").alias("valid_to")
        )
        .filter(col("valid_from") < col("valid_to"))
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the intervals of its ``pattern`` that contain its timestamp.

    Time bucketing avoids a cross product of probes and intervals for a hot pattern with a long
    history. Each interval is assigned to the one or two buckets it overlaps at the finest scale
    whose buckets are wider than the interval, and each probe checks one bucket per scale that the
    pattern uses. A list's intervals do not overlap, so it has fewer than twenty per bucket.
    """
    duration_bits = length(F.bin(col("valid_to") - col("valid_from")))
    scale = least(ceil(duration_bits / _SCALE_BITS) * _SCALE_BITS, lit(63)).cast("int")
    scaled = intervals.withColumn("scale", scale)
    probe_time = col("request.at")

    def to_bucket(time: Column) -> Column:
        return call_function("shiftright", time, col("scale"))

    buckets = sequence(to_bucket(col("valid_from")), to_bucket(col("valid_to") - 1))
    bucketed = scaled.withColumn("cell", explode(buckets))
    scaled_probes = lookup_join(
        probes, scaled.select("pattern", "scale").distinct(), ["pattern"]
    )
    candidates = lookup_join(
        scaled_probes.withColumn("cell", to_bucket(probe_time)),
        bucketed,
        ["pattern", "scale", "cell"],
    )
    return candidates.filter(
        (col("valid_from") <= probe_time) & (probe_time < col("valid_to"))
    )


def _expand_covering_patterns(lookup_key: Column) -> Column:
    """Return every combination of domain suffix and path prefix for a lookup key."""
    labels = lookup_key["labels"]
    segments = lookup_key["folders"]

    def expand_path_prefixes(_: Column, index: Column) -> Column:
        domain = reverse(F.slice(labels, 1, index + 1))
        depths = sequence(lit(0), size(segments))
        return transform(
            depths, lambda depth: _build_pattern(domain, F.slice(segments, 1, depth))
        )

    return flatten(transform(labels, expand_path_prefixes))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _get_host_labels(url: Column) -> Column:
    return _split_url_part(url, 1, r"\.")


def _get_path_segments(url: Column) -> Column:
    return _split_url_part(url, 2, "/")


def _split_url_part(url: Column, group: int, separator: str) -> Column:
    part = regexp_extract(lower(trim(coalesce(url, lit("")))), _URL_PATTERN, group)
    return array_remove(split(part, separator), "")


def _to_epoch_micros(col_name: str) -> Column:
    micros = unix_micros(col(col_name).try_cast("timestamp"))
    return bind(micros, lambda value: when(value.between(_DAWN, _NEVER - 1), value))


def _micros_to_timestamp(micros: Column) -> Column:
    return when(~micros.isin(_DAWN, _NEVER), timestamp_micros(micros))
