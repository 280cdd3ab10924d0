"""Scoring measures computed from sums over paired values ``x`` and ``y``.

Each formula is defined once and works both as a Spark aggregate and on NumPy arrays inside a
task. Similarities are scaled to integer *weights*, so that equal similarities tie exactly and
weighted sums of star ratings do not depend on summation order.
"""

import math
from collections.abc import Callable
from types import SimpleNamespace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, sqrt, when

WEIGHT_SCALE = 1e9

# Sentinel for x or y that excludes every match it contributes to.
VETO_VALUE = float("nan")

# A variance below this fraction of the mean square is floating-point error and is treated as zero.
_EPSILON = 1e-13

_COLUMN_OPS = SimpleNamespace(
    sqrt=sqrt,
    floor=floor,
    where=lambda cond, if_true, if_false: when(cond, if_true).otherwise(if_false),
)


class Measure(NamedTuple):
    """A scoring formula and the moments it requires, e.g. ``"xy"`` for the sum of x times y."""

    moments: tuple[str, ...]
    formula: Callable
    one_pair_scores_y: bool = False
    symmetric: bool = False

    def terms(self, x, y) -> dict:
        """Return the contribution of one pair of values to each moment."""
        factors = {"x": x, "y": y}
        return {
            name: math.prod(
                (factors[variable] for variable in name[1:]), start=factors[name[0]]
            )
            for name in self.moments
        }

    def of_sums(self, sums: dict[str, Column]) -> Column:
        """Compute the score from pre-aggregated moment columns and the count ``n``."""
        return self.formula(_COLUMN_OPS, **sums)

    def aggregate(self, x: Column, y: Column) -> Column:
        """Return an aggregate expression that scores a group's rows, for use in ``agg``."""
        sums = {name: F.sum(term) for name, term in self.terms(x, y).items()}
        return self.of_sums({"n": count("*"), **sums})


def _compute_weight(ops, dot_product, norm_product):
    similarity = ops.where(
        (norm_product > 0) & (norm_product < math.inf), dot_product / norm_product, 0.0
    )
    return ops.floor(WEIGHT_SCALE * similarity + 0.5)


def _cosine_weight(ops, n, xy, xx, yy):
    return _compute_weight(ops, xy, ops.sqrt(xx) * ops.sqrt(yy))


def _pearson_weight(ops, n, xy, xx, yy, x, y):
    def scaled_stddev(sum_squares, total):
        scaled_variance = n * sum_squares - total * total
        return ops.sqrt(
            ops.where(
                scaled_variance > _EPSILON * n * sum_squares, scaled_variance, 0.0
            )
        )

    return _compute_weight(
        ops, n * xy - x * y, scaled_stddev(xx, x) * scaled_stddev(yy, y)
    )


COSINE = Measure(("xy", "xx", "yy"), _cosine_weight, symmetric=True)
PEARSON = Measure(("xy", "xx", "yy", "x", "y"), _pearson_weight, symmetric=True)
DOT_PRODUCT = Measure(("xy",), lambda ops, n, xy: xy)
MEAN_WEIGHTED_BY_X = Measure(
    ("xy", "x"), lambda ops, n, xy, x: xy / x, one_pair_scores_y=True
)
MEAN_WEIGHTED_BY_Y = Measure(("xy", "y"), lambda ops, n, xy, y: xy / y)


class MatchConfig(NamedTuple):
    """Scoring and filtering options for ``operators.matching.compute_matches``.

    Attributes:
        measure: The measure used to score each source-target pair.
        keep: Number of top matches per source, or None for all matches in no particular order.
        min_common: Minimum number of join keys (``via``) that a source and target must share.
        peers: Whether sources and targets are the same entities. If so, self-matches are excluded
            and ties are broken by most shared join keys, then lowest target. Otherwise ties are
            broken by highest target.
        one_way: Match peers only to those with a higher id, so each pair is computed once.
        explained: Also return each match's top contributor (``lead``): the join key with the
            largest x times y, with ties broken by lowest key.
        mutual: Whether both peer tables hold the same ratings and the measure is symmetric.
    """

    measure: Measure
    keep: int | None
    min_common: int = 1
    peers: bool = False
    one_way: bool = False
    explained: bool = False
    mutual: bool = False

    @property
    def probed_lists(self) -> int:
        """Number of posting lists per source that can be probed, not expanded, without loss.

        A match with ``min_common`` shared join keys is still found when any ``min_common - 1``
        lists are skipped during candidate generation. And with a mean weighted by x, a target that
        appears in only one list scores its y, so only that list's top entries can be kept. This
        limits skew: an account that rated the whole catalog neither generates every movie pair nor
        makes the whole catalog a candidate for each of its neighbors.
        """
        ranks_by_y = (
            self.measure.one_pair_scores_y and self.keep is not None and not self.peers
        )
        return max(self.min_common - 1, int(ranks_by_y))


def weight_to_similarity(weight: Column) -> Column:
    """Convert an integer weight to a similarity between -1 and 1."""
    return weight / WEIGHT_SCALE
