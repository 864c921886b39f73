"""Per-document word, symbol and repetition counts using only built-in Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates any expression referenced inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts for non-null text. All counts are 0 for empty text.

    `n_words` and `word_chars` count words and their code points, and `n_symbols` counts characters in `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    five-word windows that occur more than once, including the first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "word_chars": F.length(text) - _count_chars(text, WHITESPACE_CHARS),
        "n_symbols": _count_chars(text, SYMBOLS),
        "n_dup_lines": let(
            lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound))
        ),
    }

    def build_struct(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            **counts,
            "n_repeat_words": let(_hash_windows(words), _count_repeated_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(extract_words(text), build_struct)


def _count_chars(text: Column, characters: str) -> Column:
    """Count occurrences of the given ASCII characters in the text. This is much faster than a regex."""
    stripped = text
    for character in characters:
        stripped = F.replace(stripped, F.lit(character))
    return F.octet_length(text) - F.octet_length(stripped)


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `WINDOW_WORDS` words."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + n] for n in range(1, WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1).hash == window.hash) | (
                F.get(sorted_windows, i + 1).hash == window.hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # Count each window only up to the start of the next. `least` ignores the null after the last window.
        counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )
