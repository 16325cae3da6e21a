"""Text quality counts and ratios, computed as Spark expressions without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridshade.llm.corpus import WORD_PATTERN, let, empty_if_null, split_words

REPEAT_WINDOW = 5
SEGMENT_WORDS = 200
_SYMBOLS = "[#*$%&|<>]"

# Maps each ratio name to its (numerator, denominator) count fields.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "fresh_word_share": ("n_fresh_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def counts(text: Column | str) -> Column:
    """Return a struct of counts over the whole text, all 0 for null. Lengths are in code points.

    Fields include `n_symbols` (characters in ``#*$%&|<>``), `n_lines` (lines containing a word),
    `n_dup_lines` (those that duplicate an earlier line), `n_repeat_words` (words covered by a
    repeated five-word window) and `n_fresh_words` (distinct words per 200-word segment, summed).
    """
    lines = F.filter(
        F.split(empty_if_null(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Most characters are lowercase or whitespace, so strip those before counting character classes.
    other_chars = F.regexp_replace(empty_if_null(text), r"[a-z\x20\x09-\x0D]+", "")
    parts = F.struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        other_chars.alias("unusual"),
    )
    return let(parts, _counts_of_parts)


def features(text_counts: Column) -> dict[str, Column]:
    """Derive the features used by rules from a `counts` struct. A 0/0 ratio evaluates to 0."""
    ratios = {
        name: text_counts[numerator] / F.greatest(text_counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {**ratios, "n_words": text_counts["n_words"].cast("double")}


def _counts_of_parts(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    other_chars = parts["unusual"]

    def count_chars(pattern: str) -> Column:
        return F.length(other_chars) - F.length(
            F.regexp_replace(other_chars, f"{pattern}+", "")
        )

    fields = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_hash_windows(words), _count_words_in_repeats),
        "n_lines": F.size(lines),
        "n_fresh_words": _count_distinct_words_by_segment(words),
        "n_upper": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _count_distinct_words_by_segment(words: Column) -> Column:
    """Sum distinct word counts per segment, since the whole-text ratio falls with text length."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(SEGMENT_WORDS)
    )
    return F.aggregate(
        starts,
        F.lit(0),
        lambda acc, start: acc
        + F.size(F.array_distinct(F.slice(words, start, SEGMENT_WORDS))),
    )


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `REPEAT_WINDOW` words."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    indexed = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    n_covered = let(let(F.sort_array(indexed), _repeated_starts), _count_covered_words)
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)


def _repeated_starts(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_hash = F.get(by_hash, i - 1)["hash"]
        next_hash = F.get(by_hash, i + 1)["hash"]
        return window["hash"].eqNullSafe(prev_hash) | window["hash"].eqNullSafe(
            next_hash
        )

    return F.sort_array(
        F.transform(F.filter(by_hash, is_duplicate), lambda window: window["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    width = F.lit(REPEAT_WINDOW)
    increments = F.transform(
        starts, lambda start, i: F.least(width, start - F.get(starts, i - 1))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
