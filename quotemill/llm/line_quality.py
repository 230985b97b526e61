"""Quality filtering: remove non-prose lines, then reject documents that lose too much text.

Filtering lines first preserves a good article surrounded by a menu and a footer, which a
document-level rule would either keep uncleaned or discard. All logic uses built-in per-row
expressions, so the job is a single scan without a shuffle.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quotemill.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_struct_fields,
    words,
)

RULES = ("boilerplate", "navigation", "punctuation")

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

# Link labels, matched only when they appear alone on a line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?~^=_{}\\]"
_MENU_SEPARATOR = r"[|»›•·]| [>/] "
_SENTENCE_MARK = r"[.!?…。！？؟।]"


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for the line-level and document-level filters."""

    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_LABELS
    max_notice_chars: int = 160
    max_menu_item_words: int = 3
    max_noise_share: float = 0.15
    max_lost_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_pct: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and quality metrics to every row of ``docs``.

    A document is kept unless it is ``base_failed`` (too few words, or too many in repeated n-grams)
    or its failing lines contain more than ``max_lost_share`` of its characters. The
    ``n_<rule>_lines`` columns count the lines removed by each rule.

    A null text is treated as empty; it has no words and is not kept. Only ``text`` is read, so
    nulls in other columns have no effect and duplicate rows get the same result. Texts are never
    truncated. Input columns with the same name as an output column are overwritten.
    """
    text = null_to_empty("text")
    metrics = with_struct_fields(
        with_struct_fields(docs, _compute_text_statistics(text, rules)),
        _clean_lines(text, rules),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_pct * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_filters = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_filters})


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first rule in ``RULES`` that a line fails, or null. Blank lines pass.

    * boilerplate: a short line containing a footer or banner phrase;
    * navigation: a standalone link label, or three or more short, delimited items;
    * punctuation: no sentence-ending punctuation anywhere, or too many symbols.
    """
    is_short = length(line) <= rules.max_notice_chars
    is_boilerplate = is_short & line.rlike(
        f"(?iu){_build_alternation(rules.boilerplate)}"
    )
    is_link = is_short & line.rlike(
        rf"(?iu)^\W*{_build_alternation(rules.navigation)}\W*$"
    )
    n_items = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    n_words = regexp_count(line, lit(r"[\p{L}\p{N}]+"))
    is_menu = (n_items >= 3) & (n_words <= rules.max_menu_item_words * n_items)
    n_noise_chars = regexp_count(line, lit(_NOISE))
    is_noisy = n_noise_chars > greatest(lit(3), rules.max_noise_share * length(line))
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_boilerplate, "boilerplate")
        .when(is_link | is_menu, "navigation")
        .when(~line.rlike(_SENTENCE_MARK) | is_noisy, "punctuation")
    )


def _build_alternation(phrases: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), first_failed_line_rule(line, rules).alias("failure")
        )

    def summarize(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line.failure.isNull()).line
        failed = F.filter(lines, lambda line: line.failure.isNotNull()).line
        n_removed_chars = length(array_join(failed, ""))
        return struct(
            array_join(passed, "\n").alias("clean_text"),
            *(
                _count_occurrences(lines.failure, rule).alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            (n_removed_chars / greatest(length(text), lit(1))).alias("lost_share"),
        )

    return let(transform(split(text, "\n"), classify_line), summarize)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _compute_text_statistics(text: Column, rules: QualityRules) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def summarize(tokens: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(tokens, rules.repeat_window),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    return let(words(text), summarize)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(tokens[start + offset] for offset in range(ngram_size)))

    def count_covered(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda text, i: struct(text.alias("text"), i.alias("at"))
        )
        starts = let(sort_array(indexed), _find_repeat_starts)
        count = let(
            starts,
            lambda sorted_starts: _count_covered_words(sorted_starts, ngram_size),
        )
        return when(_count_duplicates(ngrams) > 0, count).otherwise(0)

    all_ngrams = transform(sequence(lit(0), size(tokens) - ngram_size), build_ngram)
    return when(size(tokens) > ngram_size, let(all_ngrams, count_covered)).otherwise(0)


def _find_repeat_starts(sorted_ngrams: Column) -> Column:
    """Return the ascending start positions of repeated n-grams. Input must be sorted by text."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(sorted_ngrams, index + offset).text for offset in (-1, 1)
        )
        return (ngram.text == prev_text) | (ngram.text == next_text)

    return sort_array(F.filter(sorted_ngrams, is_duplicate).at)


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
    )
    return aggregate(lengths, lit(0), lambda total, count: total + count)
