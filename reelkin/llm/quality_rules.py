"""Rule-based quality filtering: a table of thresholds, compiled into one native projection."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelkin.llm.columns import WORD_PATTERN, bind, columns_except, text_or_empty

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_SIZE = 5

# Common function words by language. Running prose is full of them; keyword lists are not.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """A document passes if ``count``, or ``count / per``, lies between ``low`` and ``high``.

    Both name a count of ``apply_rules``. Ratios say little about a handful of words, so documents
    with fewer than ``from_words`` pass, as do those whose count is unknown or whose ``per`` is 0.
    """

    name: str
    count: str
    per: str | None = None
    low: float = -math.inf
    high: float = math.inf
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        """Whether a struct of counts breaks the rule."""
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        outside = ~value.between(self.low, self.high) & (
            counts["n_words"] >= self.from_words
        )
        return coalesce(outside, lit(False))


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("word_length", "word_chars", "n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.05, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, from_words=50),
    QualityRule(
        "cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.5, from_words=50
    ),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
    QualityRule("stuttering", "n_echo_words", "n_words", high=0.35),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """``docs`` with their counts, the ``failed_rules`` and whether they are ``kept``.

    Words are separated by white space, and lines count only if they have a word. The counts:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
    * ``n_stop_words``: those of any listed language; null if ``lang`` names an unlisted one;
    * ``n_echo_words``: words equal to the one before;
    * ``n_repeat_words``: words inside any five-word window that the text has more than once;
    * ``n_lines``, ``n_dup_lines`` (equal to an earlier one), ``n_bullet_lines`` and
      ``n_ellipsis_lines``.

    Every row is judged alone and whole, in one pass without a shuffle, so repeated rows and null
    ids need no care. A null text has no words. A value right at a threshold passes. Input columns
    that are named like a result are replaced.
    """
    verdict = inline(array(_evaluate_rules(docs, rules, stop_words)))
    return docs.select(*columns_except(docs, docs.select(verdict).columns), verdict)


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``apply_rules`` keeps, with all their columns as they are."""
    # Behind a generator, the rules are not pushed below a repartitioning that spreads their work.
    kept = explode(array(_evaluate_rules(docs, rules, stop_words)["kept"])).alias(
        "kept"
    )
    return (
        docs.select(struct("*").alias("document"), kept)
        .filter("kept")
        .select("document.*")
    )


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, str]
) -> Column:
    listed = lit(True)
    if "lang" in docs.columns:
        listed = coalesce(col("lang").cast("string").isin(list(stop_words)), listed)
    vocabulary = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    counts = _compute_text_stats(text_or_empty(), vocabulary, listed)
    names = docs.select(counts).schema[0].dataType.names

    def judge(known: Column) -> Column:
        broken = [when(rule.broken(known), rule.name) for rule in rules]
        failed = array_compact(array(*broken).cast("array<string>"))
        return struct(
            *(known[name].cast("long").alias(name) for name in names),
            failed.alias("failed_rules"),
            (size(failed) == 0).alias("kept"),
        )

    return bind(counts, judge)


def _compute_text_stats(text: Column, stop_words: list[str], listed: Column) -> Column:
    def count(words: Column, lines: Column) -> Column:
        stops = F.filter(words, lambda word: lower(word).isin(stop_words))
        echoes = F.filter(words, lambda word, index: word == get(words, index - 1))
        bullets = F.filter(
            lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
        )
        cut_off = F.filter(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        )
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            when(listed, size(stops)).alias("n_stop_words"),
            size(echoes).alias("n_echo_words"),
            bind(_hash_word_windows(words), _count_words_in_repeats).alias(
                "n_repeat_words"
            ),
            size(lines).alias("n_lines"),
            (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
            size(bullets).alias("n_bullet_lines"),
            size(cut_off).alias("n_ellipsis_lines"),
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        all_words, lambda words: bind(all_lines, lambda lines: count(words, lines))
    )


def _hash_word_windows(words: Column) -> Column:
    """A 64-bit hash of every window of words."""

    def slide(hashes: Column) -> Column:
        firsts = F.slice(
            hashes, 1, greatest(size(hashes) - (_REPEAT_WINDOW_SIZE - 1), lit(0))
        )
        steps = range(1, _REPEAT_WINDOW_SIZE)
        return transform(
            firsts,
            lambda first, at: xxhash64(first, *(get(hashes, at + n) for n in steps)),
        )

    return bind(transform(words, lambda word: xxhash64(word)), slide)


def _count_words_in_repeats(windows: Column) -> Column:
    """How many words the repeated windows cover. Sorting puts equal windows side by side."""

    def repeat_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["hash"] for step in (-1, 1))
            return (window["hash"] == before) | (window["hash"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        width = lit(_REPEAT_WINDOW_SIZE)
        gains = transform(
            starts, lambda start, at: least(start - get(starts, at - 1), width)
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    placed = transform(
        windows, lambda key, at: struct(key.alias("hash"), at.alias("start"))
    )
    any_repeat = size(array_distinct(windows)) < size(windows)
    return when(
        any_repeat, bind(bind(sort_array(placed), repeat_starts), covered)
    ).otherwise(0)
