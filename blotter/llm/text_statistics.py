"""Text quality counts and ratios, computed per row with native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_evaluated_once
from blotter.llm.frames import (
    WORD_PATTERN,
    let,
    isolate_columns,
    strided_range,
    text_or_empty,
    split_non_empty,
)

REPEAT_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS` and `RATIOS` columns, computed over each full `text`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. A duplicate
    line is a non-blank line identical to an earlier one. A word counts as repeated if it is part
    of an n-gram of `REPEAT_WORDS` words that occurs at least twice in the text. All statistics
    are 0 for null or empty text.
    """
    df, restore = isolate_columns(docs, "text")
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = with_columns_evaluated_once(
        df, {"words": split_non_empty(text), "lines": lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(_window_hashes(F.col("words")), _count_repeated_words),
    }
    with_counts = with_columns_evaluated_once(
        tokenized, {name: count.cast("long") for name, count in counts.items()}
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return restore(with_counts.withColumns(ratios), *COUNT_COLUMNS, *RATIOS)


def _window_hashes(words: Column) -> Column:
    starts = strided_range(F.size(words) - REPEAT_WORDS + 1)
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start + 1, REPEAT_WORDS))
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. To avoid double-counting overlaps, each duplicate
    window contributes only its words before the start of the next one.
    """

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window.hash.isin(
                F.get(windows, index - 1).hash, F.get(windows, index + 1).hash
            )

        return F.sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    windows = F.transform(
        hashes, lambda value, index: F.struct(value.alias("hash"), index.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
    )
