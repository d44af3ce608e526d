"""Remove low-quality lines, then filter out documents that lose too much text or are too short or repetitive.

All logic uses built-in per-row expressions, so there are no shuffles or Python UDFs. Every step is at most
O(n log n) in the length of the text.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import let, text_or_empty

# In Java regexes, whitespace means the space character and U+0009 to U+000D.
_WORD_PATTERN = r"\S+"
_WORD_ENDS_PATTERN = r"(?=(\S))\S*(\S)\s*|\s+"
# Size of a word's first and last characters in UTF-32.
_SIGNATURE_BYTES_PER_WORD = 8
_LOW_32_BITS_MASK = 2**32 - 1
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>!?]"
# Allowed regardless of line length, so that short exclamations and prices are not flagged as noise.
_ALLOWED_NOISE_CHARS = 2
# Sentence punctuation (periods, question marks, etc.) in Latin, Chinese, Arabic and Devanagari scripts.
_SENTENCE_PUNCTUATION_PATTERN = "[.!?:…。！？؟।]"
_MENU_SEPARATOR_PATTERN = " [|>»›·•/] "

# Link labels that appear alone on a line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal notices, cookie banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filters.

    Attributes:
        max_noise_share: Maximum fraction of a line's characters that may be symbols, "!" or "?".
        max_menu_item_words: A line with separators is a menu if its items average at most this many words.
        max_notice_length: Longer lines are treated as prose, even if they contain a boilerplate phrase.
        max_lost_share: Maximum fraction of a document's characters that may be in rejected lines.
        min_words: Minimum number of words in a document.
        repeat_window: N-gram size. A word is repeated if it is in an n-gram that occurs more than once in the text.
        max_repeat_percent: Maximum percentage of a document's words that may be repeated.
    """

    max_noise_share: float = 0.15
    max_menu_item_words: int = 3
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_length: int = 200
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


DEFAULT_RULES = QualityRules()


def judge_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add quality metrics and pass/fail flags. Rows are evaluated independently, so duplicates get the same result.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` are computed on the original text.
    - `clean_text` omits the `n_failed_lines` lines flagged by `line_rejection_reason`.
    - `lost_share` is the fraction of characters in those lines.
    - `base_failed` is true if the text is too short or too repetitive. Null and empty texts count as too short.
    - `kept` is true if `base_failed` is false and `lost_share` is within the limit.

    Only `text` is read. Existing columns with these names are overwritten, and empty input returns no rows.
    """
    metrics = let(
        text_or_empty(),
        lambda text: let(
            _text_signature(text),
            lambda signature: _quality_metrics(text, signature, rules),
        ),
    )
    metric_cols = (
        documents.select(metrics.alias("measures")).select("measures.*").columns
    )
    # A generator blocks predicate pushdown, so filtering on the flags does not recompute the metrics.
    with_metrics = documents.drop(*metric_cols).select("*", F.inline(F.array(metrics)))
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passed})


def clean_documents(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with their original columns and cleaned `text`."""
    evaluated = judge_quality(
        documents.select(F.struct("*").alias("row"), "text"), rules
    )
    return (
        evaluated.filter("kept")
        .select(F.col("row").withField("text", F.col("clean_text")).alias("row"))
        .select("row.*")
    )


def line_rejection_reason(line: Column, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Return "navigation", "boilerplate" or "punctuation" for a rejected line, or null for a valid or blank one."""
    is_short = F.length(line) <= rules.max_notice_length
    is_nav_label = is_short & line.rlike(
        rf"(?iU)^\W*(?:{_alternation_pattern(rules.navigation_labels)})\W*$"
    )
    phrases = F.lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    is_boilerplate = is_short & let(
        F.lower(line),
        lambda lower: F.exists(phrases, lambda phrase: lower.contains(phrase)),
    )
    max_noise_chars = F.greatest(
        rules.max_noise_share * F.length(line), F.lit(_ALLOWED_NOISE_CHARS)
    )
    is_noisy = F.regexp_count(line, F.lit(_NOISE_PATTERN)) > max_noise_chars
    return (
        F.when(~line.rlike(_WORD_PATTERN), None)
        .when(is_nav_label | _is_menu(line, rules), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_PUNCTUATION_PATTERN) | is_noisy, "punctuation")
    )


def _is_menu(line: Column, rules: QualityRules) -> Column:
    def has_short_items(n_separators: Column) -> Column:
        return (n_separators > 0) & (
            F.size(_extract_words(line)) - n_separators
            <= rules.max_menu_item_words * (n_separators + 1)
        )

    return let(F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)), has_short_items)


def _quality_metrics(text: Column, signature: Column, rules: QualityRules) -> Column:
    def build_metrics(lines: Column, valid_lines: Column) -> Column:
        counts = {
            "n_words": _word_count(signature),
            "word_chars": F.length(
                F.regexp_replace(F.replace(text, F.lit(" ")), r"\s", "")
            ),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(lines, lambda line: line.rlike(_WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(
                text, signature, rules.repeat_window
            ),
            "n_failed_lines": F.size(lines) - F.size(valid_lines),
        }
        retained_ratio = F.coalesce(
            F.try_divide(_total_length(valid_lines), _total_length(lines)), F.lit(1.0)
        )
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            (1 - retained_ratio).alias("lost_share"),
            F.array_join(valid_lines, "\n").alias("clean_text"),
        )

    def evaluate_lines(lines: Column) -> Column:
        valid_lines = F.filter(
            lines, lambda line: line_rejection_reason(line, rules).isNull()
        )
        return let(valid_lines, lambda valid: build_metrics(lines, valid))

    return let(F.split(text, "\n"), evaluate_lines)


def _count_repeated_words(text: Column, signature: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of `ngram_size` words that occur more than once.

    Equal n-grams have equal signatures, which are much cheaper to slice. Only n-grams with a duplicate signature
    hash are compared word by word, so most texts never need to be split into words.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            F.substring(
                signature,
                start * _SIGNATURE_BYTES_PER_WORD + 1,
                ngram_size * _SIGNATURE_BYTES_PER_WORD,
            )
        )

    def verify_candidates(candidates: Column, words: Column) -> Column:
        return _filter_duplicate_starts(
            candidates,
            lambda start: F.concat_ws(
                " ", *(words[start + i] for i in range(ngram_size))
            ),
        )

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        duplicate_starts = let(
            _extract_words(text),
            lambda words: let(
                _find_hash_collisions(hashes),
                lambda candidates: verify_candidates(candidates, words),
            ),
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            let(F.sort_array(duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), _word_count(signature) - ngram_size)
    return F.when(
        _word_count(signature) > ngram_size,
        let(F.transform(starts, hash_ngram), count_from_hashes),
    ).otherwise(0)


def _find_hash_collisions(hashes: Column) -> Column:
    """Return the indices of `hashes` whose upper 32 bits collide, ordered so that colliding entries are adjacent."""
    packed = F.transform(
        hashes, lambda value, i: value.bitwiseAND(~_LOW_32_BITS_MASK) + i
    )
    collisions = _filter_adjacent_duplicates(
        F.sort_array(packed), lambda value: value.bitwiseAND(~_LOW_32_BITS_MASK)
    )
    return F.transform(
        collisions, lambda value: value.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
    )


def _filter_duplicate_starts(
    starts: Column, get_ngram: Callable[[Column], Column]
) -> Column:
    """Return the `starts` whose n-gram matches that of another start. Some may be returned twice.

    Consecutive equal n-grams are marked as duplicates up front, and only the first of each run is sorted. This
    avoids materializing all n-grams at once for a text that repeats one phrase a million times.
    """

    def find_duplicates(matches_prev: Column) -> Column:
        adjacent = F.filter(
            starts, lambda _, i: matches_prev[i] | F.get(matches_prev, i + 1)
        )
        run_starts = F.filter(starts, lambda _, i: ~matches_prev[i])
        ngrams = F.transform(
            run_starts,
            lambda start: F.struct(
                get_ngram(start).alias("content"), start.alias("start")
            ),
        )
        non_adjacent = _filter_adjacent_duplicates(
            F.sort_array(ngrams), lambda ngram: ngram["content"]
        )
        return F.concat(adjacent, non_adjacent["start"])

    def equals_previous_ngram(start: Column, i: Column) -> Column:
        return F.when(i > 0, get_ngram(start) == get_ngram(starts[i - 1])).otherwise(
            False
        )

    return let(F.transform(starts, equals_previous_ngram), find_duplicates)


def _filter_adjacent_duplicates(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of `values` whose `key` equals that of the previous or next element."""

    def select_duplicates(elements: Column) -> Column:
        def has_adjacent_duplicate(value: Column, i: Column) -> Column:
            prev_key = key(F.get(elements, i - 1))
            next_key = key(F.get(elements, i + 1))
            return key(value).eqNullSafe(prev_key) | key(value).eqNullSafe(next_key)

        return F.filter(elements, has_adjacent_duplicate)

    return let(values, select_duplicates)


def _text_signature(text: Column) -> Column:
    """Encode the first and last character of each word, using a fixed number of bytes per word."""
    return F.encode(F.regexp_replace(text, _WORD_ENDS_PATTERN, "$1$2"), "UTF-32")


def _word_count(signature: Column) -> Column:
    return (F.octet_length(signature) / _SIGNATURE_BYTES_PER_WORD).cast("int")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_duplicates(values: Column) -> Column:
    """Count the duplicates in `values`, excluding the first occurrence of each value."""
    return F.size(values) - F.size(F.array_distinct(values))


def _alternation_pattern(literals: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, literals)) or "(?!)"
