"""Text statistics computed with Spark SQL expressions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let, evaluate_once
from portal_lake.llm.columns import has_word, lines, words

REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "for",
        "it",
        "with",
        "be",
        "have",
    ),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "ist"),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
    *("que", "el", "y", "los", "del", "se", "las", "por"),
)


def with_text_statistics(df: DataFrame, text: Column) -> DataFrame:
    """Add the following bigint count columns for ``text``, which must not be null.

    - ``n_words``, ``n_distinct_words``, ``n_stop_words``: total, distinct and stop words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: lines containing a word.
    - ``n_dup_lines``: lines containing a word that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once.
    - ``n_upper_words``, ``n_letterless_words``: uppercase words and words with no letters.
    - ``n_exclamations``, ``n_sentence_ends``: exclamation marks and sentence endings.
    """
    tokenized = df.select("*", evaluate_once(words(text)).alias("_words")).select(
        "*", evaluate_once(F.filter(lines(text), has_word)).alias("_lines")
    )
    words_col = F.col("_words")
    lines_col = F.col("_lines")
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": _count_matches(text, "[#*$%&|<>]"),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(words_col),
        "n_distinct_words": F.size(F.array_distinct(words_col)),
        "n_stop_words": F.size(
            F.filter(words_col, lambda word: word.isin(*STOP_WORDS))
        ),
        "n_upper_words": _count_words_starting_with(text, r"\p{Lu}{2,}+(?!\p{Ll})"),
        "n_letterless_words": _count_words_starting_with(text, r"[^\p{L}\s]++(?!\S)"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_sentence_ends": _count_matches(
            text, r"[.?!。！？]++(?![\p{L}\p{N}&&[^\p{Lo}]])"
        ),
    }
    return tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop("_words", "_lines")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_words_starting_with(text: Column, pattern: str) -> Column:
    """Count words whose prefix matches ``pattern``. Anchoring on whitespace avoids most character class checks."""
    return _count_matches(F.concat(F.lit(" "), text), rf"\s{pattern}")


def _count_repeated_words(words_col: Column) -> Column:
    """Count the words in repeated windows, comparing hashes first and actual words only for duplicate hashes."""

    def get_window_text(position: Column) -> Column:
        return F.concat_ws(" ", F.slice(words_col, position + 1, REPEAT_WINDOW))

    def verify_duplicates(candidates: Column) -> Column:
        return F.transform(
            _duplicate_positions(F.transform(candidates, get_window_text)),
            lambda i: F.get(candidates, i),
        )

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(
                let(_duplicate_positions(hashes), verify_duplicates),
                _count_covered_words,
            )
        )

    return F.when(F.size(words_col) <= REPEAT_WINDOW, 0).otherwise(
        let(_window_hashes(words_col), count_from_hashes)
    )


def _window_hashes(words_col: Column) -> Column:
    """Hash every eight-word window. Each step combines two adjacent n-grams into one of twice the length."""

    def double_ngram_length(ngrams: Column, length: int) -> Column:
        def hash_adjacent_pairs(values: Column) -> Column:
            halves = (
                F.slice(values, start, F.size(values) - length)
                for start in (1, 1 + length)
            )
            return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

        return let(ngrams, hash_adjacent_pairs)

    return reduce(double_ngram_length, (1, 2, 4), words_col)


def _duplicate_positions(values: Column) -> Column:
    """Return the sorted positions of values that occur more than once. Sorting by value makes duplicates adjacent."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_entries, i - 1).value == entry.value) | (
                F.get(sorted_entries, i + 1).value == entry.value
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).place)

    entries = F.transform(
        values,
        lambda value, position: F.struct(value.alias("value"), position.alias("place")),
    )
    return let(F.sort_array(entries), find_duplicates)


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by the windows starting at ``places``, which must be sorted."""
    increments = F.transform(
        places,
        lambda position, i: F.least(
            position - F.get(places, i - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
